"""Compacted views of changelog logs and decoding of published totals.

A compacted log keeps, per (topic, key bytes), the record with the highest
offset, and drops keys whose latest record is a tombstone (null value).
The `row_number() = 1` filter is planned with a per-task partial limit, so
a hot key shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.binary import bytes_to_long, utf8_text, windowed_key_customer, windowed_key_start
from acctflow.schemas import CUSTOMER_TOTAL_TOPIC, ROLLING_TOTAL_TOPIC, WINDOW_MS


def latest_records(log: DataFrame) -> DataFrame:
    """Per (topic, key) the highest-offset record, tombstones included."""
    w = Window.partitionBy("topic", "key").orderBy(F.col("offset").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def compact(log: DataFrame) -> DataFrame:
    """The log as a fully compacted reader sees it: latest per key, deletes removed."""
    return latest_records(log).filter(F.col("value").isNotNull())


def latest_per_key(log: DataFrame) -> DataFrame:
    """(topic, key, value, partition, offset) of each live key."""
    return compact(log).select("topic", "key", "value", "partition", "offset")


def decode_total_log(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per record: topic, partition, offset, customer, window_start, total, status.

    status is 'tombstone' (null value), 'bad_length' (not 8 bytes) or 'ok'.
    """
    rolling = F.col("topic") == ROLLING_TOTAL_TOPIC
    status = (F.when(F.col("value").isNull(), F.lit("tombstone"))
               .when(F.octet_length("value") != 8, F.lit("bad_length"))
               .otherwise(F.lit("ok")))
    return log.select(
        "topic", "partition", "offset",
        F.when(rolling, windowed_key_customer(F.col("key"))).otherwise(utf8_text(F.col("key"))).alias("customer"),
        F.when(rolling, windowed_key_start(F.col("key"))).alias("window_start"),
        bytes_to_long(F.col("value")).alias("total"),
        status.alias("status"))


def current_totals(log: DataFrame) -> DataFrame:
    """(customer, total) from the customer-total log as a compacted reader sees it;
    a damaged value gives a null total."""
    live = compact(log.filter(F.col("topic") == CUSTOMER_TOTAL_TOPIC))
    return live.select(utf8_text(F.col("key")).alias("customer"), bytes_to_long(F.col("value")).alias("total"))


def current_rolling_totals(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """(customer, window_start, window_end, total) from the windowed-total log."""
    live = compact(log.filter(F.col("topic") == ROLLING_TOTAL_TOPIC))
    ws = windowed_key_start(F.col("key"))
    return live.select(windowed_key_customer(F.col("key")).alias("customer"),
                       ws.alias("window_start"), (ws + F.lit(size_ms)).alias("window_end"),
                       bytes_to_long(F.col("value")).alias("total"))


def window_total_updates(log: DataFrame) -> DataFrame:
    """(customer, window_start, updates, collapsed) per key of the windowed-total log.

    `collapsed` counts the updates that a reader of the compacted log no longer
    sees: all but the last, or all of them when the last one deletes the key.
    """
    records = log.filter(F.col("topic") == ROLLING_TOTAL_TOPIC).select(
        "key", "partition", "offset", F.col("value").isNull().alias("deletes")).distinct()
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("updates"), F.max_by("deletes", "offset").alias("deleted"))
    return per_key.select(windowed_key_customer(F.col("key")).alias("customer"), windowed_key_start(F.col("key")).alias("window_start"),
                          "updates", (F.col("updates") - F.when(F.col("deleted"), 0).otherwise(1)).alias("collapsed"))


def latest_state(changelog: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Collapse any changelog to its current table: per `keys`, the `value` of
    the row latest in `order`; a null latest value deletes the key.

    Aggregated with `max_by`, which combines partially in each task, so a
    hot key costs one row per task in the shuffle.
    """
    latest = changelog.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order)).alias(value))
    return latest.filter(F.col(value).isNotNull())
