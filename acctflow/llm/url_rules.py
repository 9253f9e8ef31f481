"""URL filter rules, found by their rarest literal token.

A rule is a pattern for the part of a URL after `://`, up to `?` or `#`. Each
rule is filed under one of its literal tokens: the one that the fewest URLs
hold. A URL looks up its own tokens, and only the rules filed under them run
their regular expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed, sized, unused

TOKEN = r"[a-z0-9]+"


class Rule(NamedTuple):
    """`name` is reported; among matching rules the highest `rank` wins, then the smallest name.

    `tokens` are runs of a-z and 0-9 that stand as whole tokens in every URL
    the pattern matches.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host and its subdomains below a path; the longest such rule wins.

    The path's last token may go on in the URL, so it isn't filed under it
    unless a mark follows.
    """
    whole = re.findall(rf"(?<![A-Za-z0-9]){TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                (*re.findall(TOKEN, host), *whole), 1000 + len(host + path))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold `word` between marks, in the host or the path."""
    marks = r"[^A-Za-z0-9]"
    return Rule(word, verdict, rf"(?i)(?:^|{marks}){re.escape(word)}(?:{marks}|$)", tuple(re.findall(TOKEN, word)), 0)


# Words of hosts and paths that mark pages as advertising, gambling, adult or spam.
UNWANTED_WORDS = ("spam", "pills", "viagra", "cialis", "casino", "poker", "jackpot", "betting", "porn", "xxx", "escort",
                  "payday", "replica", "warez", "torrent", "keygen", "clickbait", "doubleclick", "adserver", "malware")


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay, so that they can't join a token."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://` or for null.

    The host ends at `/`, `?` or `#`, the path at `?` or `#`.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    rest = F.substring_index(F.substring_index(F.coalesce(rest, F.lit("")), "?", 1), "#", 1)
    host = F.substring_index(rest, "/", 1)
    return _lower(host), F.substr(rest, F.char_length(host) + F.lit(1))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule (the winner's name or null) and verdict.

    These four replace columns of the same names. A URL that no rule matches,
    a null one included, gets the verdict `default`. Each different URL is
    judged once.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    urls = checkpointed(urls)
    found = urls.select("url", F.concat("host", "path").alias("address"))
    tokens = F.array_distinct(F.regexp_extract_all(_lower(F.col("address")), F.lit(f"({TOKEN})"), F.lit(1)))
    tokens = found.select("url", "address", F.explode(tokens).alias("token"))
    listed = checkpointed(spark.createDataFrame(
        [(*r[:3], sorted(set(r.tokens)), r.rank) for r in rules],
        "name string, verdict string, pattern string, tokens array<string>, rank int"))
    literal = listed.select("name", "pattern", F.explode("tokens").alias("token"))
    wanted = checkpointed(literal.select("token").distinct())
    common = tokens.join(sized(wanted, 64), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = (literal.join(common, "token", "left").groupBy("name", "pattern")
                     .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    index = checkpointed(listed.drop("tokens").join(rarest, ["name", "pattern"]))
    best = (tokens.join(sized(index, 512), "token").filter(F.expr("address rlike pattern"))
                  .groupBy("url").agg(F.min_by(F.struct("name", "verdict"), F.struct(-F.col("rank"), F.col("name"))).alias("won")))
    (at,) = unused(pages, "_url")
    judged = urls.join(best.withColumnRenamed("url", "_won_url"), F.col("url") == F.col("_won_url"), "left").select(
        F.col("url").alias(at), "host", "path", F.col("won.name").alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
    kept = pages.drop(*({"host", "path", "rule", "verdict"} - {url_col}))
    return kept.join(judged, kept[url_col].eqNullSafe(judged[at])).drop(at)
