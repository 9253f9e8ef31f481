"""Category lookup: updates, the current table, label history and enrichment.

The category log carries code -> label updates; a null value deletes the
code and an empty value is the label ''. Codes and labels are compared
byte for byte. The lookup side is small, so joins broadcast it, but only
after checking its size; a larger table falls back to a shuffle join.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.binary import utf8_text
from acctflow.session import checkpoint_root

# Largest lookup table (in bytes of code and label text) that joins broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_ORDER = ("arrival", "partition", "offset")


def category_updates(log: DataFrame) -> DataFrame:
    """Typed updates: partition, offset, arrival, code, label, is_delete."""
    return (log.filter(F.col("key").isNotNull())
               .select("partition", "offset", F.col("timestamp").alias("arrival"),
                       utf8_text(F.col("key")).alias("code"),
                       utf8_text(F.col("value")).alias("label"),
                       F.col("value").isNull().alias("is_delete")))


def current_labels(updates: DataFrame) -> DataFrame:
    """The current table (code, label): last write wins, a delete removes the code."""
    latest = updates.groupBy("code").agg(
        F.max_by(F.struct("label", "is_delete"), F.struct(*_ORDER)).alias("_last"))
    return (latest.filter(~F.col("_last.is_delete"))
                  .select("code", F.col("_last.label").alias("label")))


def label_history(updates: DataFrame) -> DataFrame:
    """Validity intervals: partition, offset, code, label, valid_from, valid_until.

    A label holds from its update's append time until the code's next
    update of any kind (exclusive); the last one stays open (null).
    """
    w = Window.partitionBy("code").orderBy(*_ORDER)
    return (updates.withColumn("valid_until", F.lead("arrival").over(w))
                   .filter(~F.col("is_delete"))
                   .select("partition", "offset", "code", "label",
                           F.col("arrival").alias("valid_from"), "valid_until"))


def first_use(txn: DataFrame, updates: DataFrame, arrival: str = "arrival", category: str = "category") -> DataFrame:
    """(category, first_used, first_labelled, first_label, used_before_label) per code that transactions use.

    A code that never got a label counts as used before it. At the same
    instant the label goes first.
    """
    used = txn.filter(F.col(category).isNotNull()).groupBy(F.col(category).alias("category")).agg(F.min(arrival).alias("first_used"))
    first = updates.filter(~F.col("is_delete")).groupBy("code").agg(F.min(F.struct(*_ORDER, "label")).alias("_first"))
    out = used.join(first, F.col("category") == F.col("code"), "left")
    return out.select("category", "first_used", F.col("_first.arrival").alias("first_labelled"), F.col("_first.label").alias("first_label"),
                      F.coalesce(F.col("_first.arrival") > F.col("first_used"), F.lit(True)).alias("used_before_label"))


def broadcast_if_small(lookup: DataFrame, text_cols: tuple[str, ...] = ("code", "label"),
                       limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """`lookup` under a broadcast hint when its measured size is within the limit.

    The measurement is one small aggregate over the lookup side; beyond the
    limit the join is left to the planner (shuffle join, skew-split by AQE).
    """
    row_bytes = reduce(operator.add, [F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(16) for c in text_cols])
    size = lookup.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return F.broadcast(lookup) if size <= limit_bytes else lookup


def enrich_categories(txn: DataFrame, labels: DataFrame, category: str = "category") -> DataFrame:
    """Replace `category` by the code's current label; keep the code when it has none.

    One row out per row in (left join on an exact code match).
    """
    lk = broadcast_if_small(labels).select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    out = txn.join(lk, txn[category] == lk["_code"], "left")
    return out.withColumn(category, F.coalesce(F.col("_label"), F.col(category))).drop("_code", "_label")


def relabelled(txn: DataFrame, updates: DataFrame, arrival: str = "timestamp", category: str = "category") -> DataFrame:
    """The rows whose label has changed since they arrived, with `published` (the label then) and `current`."""
    coded = txn.filter(F.col(category).isNotNull()).withColumn("published", F.col(category))
    then = enrich_as_of_arrival(coded, updates, arrival, "published").withColumn("current", F.col(category))
    return enrich_categories(then, current_labels(updates), "current").filter("published <> current")


def _day(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(86400))


def enrich_as_of_arrival(txn: DataFrame, updates: DataFrame, arrival: str = "arrival", category: str = "category",
                         limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Replace `category` by the label in force when the row arrived.

    An update appended at the same instant as the transaction goes first. The
    updates are read once. While they are small, every task gets each code's
    history, cut into days; beyond `limit_bytes` see :func:`_merged_as_of_arrival`.
    """
    checkpoint_root(updates.sparkSession)
    log = (updates.select("code", "label", "is_delete", *_ORDER)
                  .withColumn("_until", F.lead("arrival").over(Window.partitionBy("code").orderBy(*_ORDER))).checkpoint())
    days = F.sequence(_day(F.col("arrival")), _day(F.coalesce("_until", "arrival")))
    held = F.size(days) * (F.octet_length("code") + F.coalesce(F.octet_length("label"), F.lit(0)) + F.lit(48))
    if (log.agg(F.sum(held)).first()[0] or 0) > limit_bytes:
        return _merged_as_of_arrival(txn, log, arrival, category)
    ended = (log.filter(~F.col("is_delete") & (F.col("arrival") < F.col("_until")))
                .select(F.col("code").alias("_code"), F.col("label").alias("_label"), F.col("arrival").alias("_from"), "_until",
                        F.explode(days).alias("_on")))
    latest = log.groupBy("code").agg(F.max_by(F.struct("label", "is_delete", "arrival"), F.struct(*_ORDER)).alias("_last")).filter(
        "not _last.is_delete").select(F.col("code").alias("_latest_code"), F.col("_last.label").alias("_latest"), F.col("_last.arrival").alias("_since"))
    in_force = ((txn[category] == F.col("_code")) & (_day(txn[arrival]) == F.col("_on"))
                & (F.col("_from") <= txn[arrival]) & (txn[arrival] < F.col("_until")))
    out = (txn.join(F.broadcast(ended), in_force, "left")
              .join(F.broadcast(latest), (txn[category] == F.col("_latest_code")) & (F.col("_since") <= txn[arrival]), "left"))
    named = F.coalesce("_label", "_latest", txn[category]).alias(category)
    return out.select(*[named if c == category else txn[c] for c in txn.columns])


def _merged_as_of_arrival(txn: DataFrame, log: DataFrame, arrival: str, category: str) -> DataFrame:
    """The same by one order of updates and transactions, per code and minute of arrival.

    Inside a minute the last update before a row gives its label; a row without
    one takes the label that the code had at the minute's start, which is
    carried over the minutes that have updates or rows. So no task holds a
    code's whole history, however often the code is used.
    """
    minute = lambda c: F.floor(F.unix_seconds(c) / F.lit(60))
    row = F.struct(*[F.col(c) for c in txn.columns]).alias("_row")
    none = F.lit(None)
    change = F.struct("label", "is_delete")
    both = (txn.select(F.col(category).alias("_code"), F.col(arrival).alias("_at"), F.lit(1).alias("_turn"), none.cast("int").alias("_p"),
                       none.cast("bigint").alias("_o"), none.cast("struct<label:string,is_delete:boolean>").alias("_change"), row)
               .unionByName(log.select(F.col("code").alias("_code"), F.col("arrival").alias("_at"), F.lit(0).alias("_turn"),
                                       F.col("partition").alias("_p"), F.col("offset").alias("_o"), change.alias("_change")),
                            allowMissingColumns=True)
               .withColumn("_minute", minute(F.col("_at"))))
    inside = Window.partitionBy("_code", "_minute").orderBy("_at", "_turn", "_p", "_o").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_start_code").orderBy("_start_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = (both.groupBy(F.col("_code").alias("_start_code"), F.col("_minute").alias("_start_minute"))
                  .agg(F.max_by("_change", F.when(F.col("_turn") == 0, F.struct("_at", "_p", "_o"))).alias("_end"))
                  .withColumn("_carried", F.last("_end", ignorenulls=True).over(before)))
    found = (both.withColumn("_own", F.last("_change", ignorenulls=True).over(inside)).filter("_turn = 1")
                 .join(starts, F.col("_code").eqNullSafe(F.col("_start_code")) & F.col("_minute").eqNullSafe(F.col("_start_minute")), "left"))
    named = F.coalesce(F.coalesce("_own", "_carried")["label"], "_code").alias(category)
    return found.select(*[named if c == category else F.col("_row")[c].alias(c) for c in txn.columns])
