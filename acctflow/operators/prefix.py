"""Running sums that stay parallel under a hot key.

A plain `sum(...) OVER (PARTITION BY customer ORDER BY ...)` puts every row
of a customer in one task; one customer may send a third of all records.
Here the order is cut into buckets (ranges of the order column). Phase one
totals each (key, bucket) with map-side partial aggregation; phase two
accumulates those small totals per key; phase three runs the window inside
each (key, bucket) only, with the carried total as a first row of its own, so
the rows are shuffled once and joined with nothing. No task ever holds more
than one bucket of one key. Where the keys with many rows are known, only
those are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that one task may sum up.
WHOLE_ROWS = 500_000


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                bucket: Column, out: str = "total", frame: str = "rows",
                long: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """Append `out`: the sum of `value` over rows of the same `keys` up to and
    including this row in `order`.

    `bucket` must not decrease along `order` within a key. With
    `frame="rows"` the order must be unique within a key; with
    `frame="range"` rows tied in order include each other.

    `long` has the few `keys` whose rows are too many for one task (see
    `WHOLE_ROWS`); the others are then summed in one piece. Without it every
    key is cut. `before`, only taken with `long`, has sums to start from: `keys`,
    once each, and `value`.
    """
    keys = list(keys)
    d = df.withColumns({"_bucket": bucket.cast("bigint"), "_add": F.col(value).cast("bigint"), "_start": F.lit(False)})
    cut = d
    if long is not None:
        known = F.broadcast(long.select(F.struct(*keys).alias("_key"), F.lit(True).alias("_long")))
        d = (d.join(known, F.struct(*keys) == F.col("_key"), "left")
              .withColumn("_bucket", F.when(F.col("_long"), F.col("_bucket"))).drop("_key", "_long"))
        cut = d.filter(F.col("_bucket").isNotNull())
    sums = cut.groupBy(*keys, "_bucket").agg(F.sum("_add").alias("_sum"), F.lit(False).alias("_given"))
    if before is not None:
        sums = sums.unionByName(before.select(*keys, F.lit(None).cast("bigint").alias("_bucket"), F.col(value).cast("bigint").alias("_sum"),
                                                  F.lit(True).alias("_given")))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.when(F.col("_given"), F.col("_sum")).otherwise(F.sum("_sum").over(earlier))
    starts = sums.select(*keys, "_bucket", carried.alias("_add"), F.lit(True).alias("_start")).filter("_add is not null")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col("_start").desc(), *[F.col(c) for c in order])
    up_to = inside.rangeBetween if frame == "range" else inside.rowsBetween
    summed = d.unionByName(starts, allowMissingColumns=True).withColumn(
        out, F.sum("_add").over(up_to(Window.unboundedPreceding, Window.currentRow)))
    return summed.filter(~F.col("_start")).drop("_bucket", "_add", "_start")


def seq_bucket(col: str, width: int) -> Column:
    """Bucket of a unique integral order column: at most `width` rows each."""
    return F.floor(F.col(col) / F.lit(width))


def time_bucket(ts: Column, width_ms: int) -> Column:
    """Bucket of a timestamp order column by fixed spans of `width_ms`."""
    return F.floor(F.unix_millis(ts) / F.lit(width_ms))
