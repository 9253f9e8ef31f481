"""Projections of tables and changelogs onto log records.

Values follow the byte layouts readers of each log expect: JSON objects
with nulls kept for transactions, 8-byte big-endian longs for totals, and
customer bytes plus the 8-byte window start for windowed keys. A record's
log partition is a hash of the customer's bytes, so one key always lands
in one partition; offsets rise with the source order within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions.binary import long_to_bytes, utf8_bytes, windowed_key
from acctflow.operators.prefix import running_sum
from acctflow.schemas import (CUSTOMER_TOTAL_TOPIC, DELIVERY_ID_HEADER, ENHANCED_TOPIC, LOG_PARTITIONS,
                              ROLLING_TOTAL_TOPIC, TRANSACTION_TOPIC, TXN_FIELDS)


def log_partition(key_bytes: Column, partitions: int = LOG_PARTITIONS) -> Column:
    """Partition of a key: equal keys share one (null keys all go to one)."""
    return F.pmod(F.xxhash64(key_bytes), F.lit(partitions)).cast("int")


def numbered(records: DataFrame, after: int, order: list[str], bucket: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """`records` with offsets above `after`, rising along `order` in each log partition.

    `bucket` cuts the order into ranges, so no task numbers a whole partition.
    The order columns are dropped, but for those in `keep`.
    """
    one = records.drop("offset").withColumn("_one", F.lit(1))
    counted = running_sum(one, ["partition"], order, "_one", bucket, "_n")
    return counted.withColumn("offset", F.lit(after).cast("bigint") + F.col("_n")).drop("_one", "_n", *[c for c in order if c not in keep])


def payload_json(fields: tuple[str, ...] = TXN_FIELDS) -> Column:
    """The fields as one JSON object, nulls written as null, text unchanged."""
    return utf8_bytes(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def transaction_records(txn: DataFrame, offset_base: int | Column, topic: str = TRANSACTION_TOPIC,
                        publisher: str = "legacy", seq: str = "seq",
                        partitions: int = LOG_PARTITIONS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions as customer-keyed JSON records with a `delivery_id` header.

    `offset` is `offset_base + seq`: unique, and rising with `seq` for a
    key. The delivery id, `<publisher>-<seq>`, names the source row, so a
    re-send of the same row is recognisable downstream.
    """
    key = utf8_bytes(F.col("customer"))
    did = utf8_bytes(F.concat(F.lit(publisher + "-"), F.col(seq).cast("string")))
    return txn.select(
        key.alias("key"), payload_json().alias("value"), F.lit(topic).alias("topic"),
        log_partition(key, partitions).alias("partition"),
        (F.lit(offset_base) + F.col(seq)).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.array(F.struct(F.lit(DELIVERY_ID_HEADER).alias("key"), did.alias("value"))).alias("headers"), *keep)


def enriched_records(txn: DataFrame, offset_base: int | Column, seq: str | None = "seq",
                     partitions: int = LOG_PARTITIONS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched transactions for the enhanced-transaction log (key unchanged).

    With `seq=None` the offset is left null for the caller to assign.
    """
    key = utf8_bytes(F.col("customer"))
    offset = (F.lit(offset_base) + F.col(seq)) if seq else F.lit(None)
    return txn.select(
        key.alias("key"), payload_json().alias("value"), F.lit(ENHANCED_TOPIC).alias("topic"),
        log_partition(key, partitions).alias("partition"), offset.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"), *keep)


def total_records(changelog: DataFrame, offset_base: int | Column, keyed_by_window: bool | None = None,
                  topic: str = CUSTOMER_TOTAL_TOPIC, order: str | None = "seq",
                  partitions: int = LOG_PARTITIONS, keep: tuple[str, ...] = ()) -> DataFrame:
    """A totals changelog (customer, [window_start,] total, order) as log records.

    With `keyed_by_window` the key is the customer's bytes followed by the
    8-byte window start; otherwise the customer's bytes. The partition
    always follows the customer, so a compacted reader finds one
    customer's keys together. With `order=None` the offset is left null for
    the caller to assign; `keep` columns are carried along.
    """
    cust = utf8_bytes(F.col("customer"))
    key = windowed_key(F.col("customer"), F.col("window_start")) if keyed_by_window else cust
    offset = (F.lit(offset_base) + F.col(order)) if order else F.lit(None)
    return changelog.select(
        key.alias("key"), long_to_bytes(F.col("total")).alias("value"), F.lit(topic).alias("topic"),
        log_partition(cust, partitions).alias("partition"), offset.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"), *keep)


def rolling_total_records(changelog: DataFrame, offset_base: int | Column, key: str = "window",
                          order: str | None = "seq", keep: tuple[str, ...] = ()) -> DataFrame:
    """Windowed totals for the rolling-total log, keyed by customer and window
    (`key="window"`) or by customer alone (`key="customer"`)."""
    return total_records(changelog, offset_base, keyed_by_window=(key == "window"),
                         topic=ROLLING_TOTAL_TOPIC, order=order, keep=keep)
