"""Boilerplate lines: lines that stand on too large a share of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import BROADCAST_LIMIT_BYTES, SPACES, checkpointed, unused

# A line is boilerplate if more than this share of its host's pages hold it.
MAX_RATIO = 0.02
# Fewer pages than this never make a line boilerplate, so that small hosts keep their text.
MIN_PAGES = 3
# A page with more than this share of its characters in repeated lines is a copy or an edition of another.
EDITION_SHARE = 0.8


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def _per_host(lines: DataFrame) -> DataFrame:
    """(_host, _found): the lines of each host in one array, broadcast while they are few."""
    by_host = lines.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_found"))
    return F.broadcast(by_host) if lines.count() * 32 <= BROADCAST_LIMIT_BYTES else by_host


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, line): hashes of the lines on over `max_ratio` of the host's pages, outer white space aside.

    Pages of a host with the same text count as one page, and so do all pages
    that mostly consist of repeated lines: an article's editions don't turn
    its own lines into boilerplate. A null host is a host.
    """
    text = docs.filter(F.col(text_col).isNotNull()).select(F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    full = F.filter(_lines(F.col("text")), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    sized_lines = F.transform(full, lambda x: F.struct(_key(x).alias("line"), F.length(x).alias("size")))
    pages = text.select("host", F.xxhash64("text").alias("page"), F.array_distinct(sized_lines).alias("lines")).dropDuplicates(["host", "page"])
    # One row per page and line, and one with a null line per page, which counts the host's pages.
    each = F.explode(F.array_append(F.array_distinct("lines.line"), F.lit(None).cast("bigint")))
    counts = pages.select("host", each.alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = checkpointed(counts.filter((F.col("n") >= min_pages) | F.col("line").isNull()))
    total = counts.filter("line is null").select(F.col("host").alias("_host"), F.col("n").alias("_pages"))

    def common(found: DataFrame) -> DataFrame:
        return (found.join(total, F.col("host").eqNullSafe(F.col("_host")))
                     .filter((F.col("n") >= min_pages) & (F.col("n") > max_ratio * F.col("_pages"))).select("host", "line"))

    repeated = checkpointed(common(counts.filter("line is not null")))
    by_host = _per_host(repeated)
    held = F.filter("lines", lambda x: F.array_contains("_found", x["line"]))
    size = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + x["size"])
    again = (pages.join(by_host, F.col("host").eqNullSafe(F.col("_host")))
                  .select("host", F.array_distinct(held["line"]).alias("held"),
                          (size(held) > EDITION_SHARE * size(F.col("lines"))).alias("edition"))
                  .select("host", "edition", F.explode("held").alias("line")).groupBy("host", "line")
                  .agg((F.count_if(~F.col("edition")) + F.max(F.col("edition").cast("int"))).alias("n")))
    return common(again)


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """`docs` with boilerplate lines taken out of the text.

    Rows, their other columns and the order of the lines left stay as they
    are. A null text stays null; a text of boilerplate alone becomes empty.
    A host has at most (lines per page / `max_ratio`) boilerplate lines. They
    are broadcast while they are few, and else joined by host.
    """
    host, drop = unused(docs, "_host", "_found")
    by_host = _per_host(checkpointed(boilerplate_lines(docs, host_col, text_col, max_ratio, min_pages))).toDF(host, drop)
    left = F.filter(_lines(F.col(text_col)), lambda x: ~F.array_contains(drop, _key(x)))
    text = F.when(F.col(drop).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    out = docs.join(by_host, F.col(host_col).eqNullSafe(F.col(host)), "left")
    return out.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
