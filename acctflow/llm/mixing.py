"""Mixing sources to target weights by subset-sum budget fitting.

A source's target is met in whole passes over its documents plus a chosen part
of them. For the part, documents are counted by exact length. Every length
gives its fair share, and the words lost by rounding down go to the next longer
one; a bounded knapsack over the counts left fits the last of them to the word.
Which documents of a length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed, words
from acctflow.operators.prefix import running_sum

# Largest budget, in words, that is left to the knapsack when shorter documents can fill the rest.
EXACT_WORDS = 1 << 14


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to `budget` or just below it."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    order = np.argsort(-lengths)
    take, seen, taken = np.zeros(len(counts), np.int64), 0, 0
    for i in order[::-1]:  # the words taken keep up with the budget's share of the words seen
        n, length = int(counts[i]), int(lengths[i])
        seen += n * length
        take[i] = min(n, (seen * budget // total - taken) // length) if length else n * budget // total
        taken += int(take[i]) * length
    left = budget - taken  # less than the longest document
    for i in order:  # only documents beyond EXACT_WORDS leave more than can be fitted exactly
        n = min(int(counts[i] - take[i]), max(0, left - EXACT_WORDS) // int(lengths[i])) if lengths[i] else 0
        take[i] += n
        left -= n * int(lengths[i])
    # Bit b of `sums` tells that some choice makes b words; `steps` has each state before a bundle was offered.
    sums, steps, full = 1, [], (1 << left + 1) - 1
    for i in order:  # long documents first, as the fewest change the shares least
        n, bundle = int(counts[i] - take[i]), 1
        while n and 0 < lengths[i] * bundle <= left and not sums >> left & 1:
            bundle = min(bundle, n)
            steps.append((i, bundle, sums))
            sums |= sums << int(lengths[i]) * bundle & full
            n, bundle = n - bundle, bundle * 2
    at = sums.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            take[i] += bundle
            at -= int(lengths[i]) * bundle
    return take


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    The sources share `share` times all words by weight. A target stops at
    `most` times its source's size, and the excess goes to the others by
    weight, until no target is above.
    """
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    cap = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        below = F.col("weight") * F.lit(level) < cap
        r = sizes.agg(F.sum(F.when(~below, cap)).alias("capped"), F.sum(F.when(below, F.col("weight"))).alias("weight"),
                      F.count_if(~below).alias("full")).first()
        if r["full"] == full or not r["weight"]:
            break
        level, full = (total - (r["capped"] or 0.0)) / r["weight"], r["full"]
    return sizes.select("source", "source_size", F.least(F.col("weight") * F.lit(level), cap).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 7,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        draw_by: Sequence[str] = ()) -> DataFrame:
    """(id, source, size, source_size, target, times) per row of `docs`.

    `weights` (source, weight) weighs every source, a null one included.
    `size` is the number of words, 0 for a null text, and `times` how often
    the mix takes the document, `most` times at most. A run on the same
    rows gives the same result. The draw follows from the columns `draw_by`,
    or else from the id; rows equal in them are told apart by the id. Documents without words are taken as often
    as their source is passed whole. Other columns are left out.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    F.size(words(F.col(text_col))).cast("bigint").alias("size"),
                                    F.xxhash64(F.lit(seed), *(draw_by or [id_col])).alias("order")))
    by_size = checkpointed(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    aims = checkpointed(targets(checkpointed(totals.join(w, totals["source"].eqNullSafe(w["_source"])).drop("_source")),
                                share, most))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        words_there, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        passes = int(target // words_there) if words_there else 0
        part = part.sort_values("size")
        taken = fit(part["size"].to_numpy(), part["n"].to_numpy(), round(target - passes * words_there))
        return part.assign(passes=passes, taken=taken)[["source", "size", "n", "source_size", "target", "passes", "taken"]]

    sized = _by_source(by_size, aims)
    plan = checkpointed(sized.groupBy("source").applyInPandas(
        choose, "source string, size bigint, n bigint, source_size bigint, target double, passes bigint, taken bigint"))
    ranked = running_sum(rows.withColumn("one", F.lit(1)), ["source", "size"], ["order", "id"], "one",
                         F.shiftright("order", 54), "place")
    p = plan.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "passes", "taken")
    return (ranked.join(p, ranked["source"].eqNullSafe(p["_source"]) & (ranked["size"] == p["_size"]))
                  .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                          (F.col("passes") + (F.col("place") <= F.col("taken")).cast("int")).cast("int").alias("times")))


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    r = right.withColumnRenamed("source", "_source")
    return left.join(r, left["source"].eqNullSafe(r["_source"])).drop("_source")


def weights_in_turn(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), source_col: str = "source") -> DataFrame:
    """(source, weight): the sources by code point, a null one last, weighed by `weights` in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    null_last: Column = F.col("source").asc_nulls_last()
    placed = sources.orderBy(null_last).rdd.zipWithIndex().map(lambda x: (x[0][0], float(weights[x[1] % len(weights)])))
    return placed.toDF("source string, weight double")
