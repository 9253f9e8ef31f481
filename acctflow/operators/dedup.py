"""Counting each delivery once.

A producer retry appends the same record again at a later offset, with the
same `delivery_id` header. A copy of the log may also repeat a record whole
(same topic, partition and offset). Both collapse in one shuffle: rows are
partitioned by their delivery identity, or by their record identity when
they carry none, and the earliest by (append time, partition, offset) wins.
Spark plans the `row_number() = 1` filter with a partial per-task limit
before the exchange, so repeated deliveries are dropped map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.headers import delivery_id
from acctflow.operators.ingest import validate_log
from acctflow.schemas import TXN_FIELDS, TXN_PAYLOAD

RECORD_ID = ("topic", "partition", "offset")
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def first_per_identity(df: DataFrame, identity: str = "delivery_id",
                       order: Sequence[str] = ARRIVAL_ORDER,
                       record_id: Sequence[str] = RECORD_ID) -> DataFrame:
    """Keep the earliest row per non-null `identity`; rows without one are kept
    once per record id."""
    ident = F.col(identity)
    parts = [ident] + [F.when(ident.isNull(), F.col(c)) for c in record_id]
    w = Window.partitionBy(*parts).orderBy(*[F.col(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_redeliveries(log: DataFrame) -> DataFrame:
    """Raw log records, each delivery identity once (the earliest); records
    without a `delivery_id` header all kept, whole-row copies once."""
    with_id = log.withColumn("_did", delivery_id(F.col("headers")))
    return first_per_identity(with_id, "_did").drop("_did")


def counted_transactions(log: DataFrame) -> DataFrame:
    """The records every total counts: accepted, copies once, one per delivery.

    Columns: topic, partition, offset, timestamp, customer, amount,
    category, occurred, delivery_id.
    """
    v = validate_log(log.select("topic", "partition", "offset", "timestamp", "value", "headers"),
                     TXN_PAYLOAD, "occurred")
    accepted = (v.filter(F.col("reason").isNull())
                 .select("topic", "partition", "offset", "timestamp", "customer", "amount",
                         "category", "occurred", delivery_id(F.col("headers")).alias("delivery_id")))
    return first_per_identity(accepted, "delivery_id")


def replayable_transactions(log: DataFrame, approved: Sequence[str]) -> DataFrame:
    """Records refused only because of fields that are now approved, each delivery once.

    Columns: partition, offset, arrival, customer, amount, category, occurred.
    A delivery that another record already got accepted isn't replayed: such
    records go first in the choice of one record per delivery.
    """
    new = [name for name in approved if name not in TXN_FIELDS]
    v = validate_log(log.select("topic", "partition", "offset", "timestamp", "value", "headers"),
                     TXN_PAYLOAD, "occurred", ignored=new)
    names = F.array(*[F.lit(name) for name in new]).cast("array<string>")
    passed = (v.filter(F.col("reason").isNull())
               .select("topic", "partition", "offset", "timestamp", *TXN_FIELDS, delivery_id(F.col("headers")).alias("delivery_id"),
                       F.arrays_overlap(F.json_object_keys(F.col("value").cast("string")), names).alias("_refused")))
    once = first_per_identity(passed, "delivery_id", ("_refused", *ARRIVAL_ORDER))
    return once.filter("_refused").select("partition", "offset", F.col("timestamp").alias("arrival"), *TXN_FIELDS)


def accepted_transactions(log: DataFrame) -> DataFrame:
    """Accepted records, whole-row copies once, redeliveries kept."""
    v = validate_log(log.select("topic", "partition", "offset", "timestamp", "value"),
                     TXN_PAYLOAD, "occurred")
    return (v.filter(F.col("reason").isNull())
             .select("topic", "partition", "offset", "timestamp", "customer", "amount",
                     "category", "occurred")
             .distinct())


def distinct_legacy(legacy: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Legacy rows once each: export overlaps repeat rows whole, `seq` included.

    Copies agree on every column, so a distinct over `seq` and the columns a
    job needs is exact; it reads only those columns and aggregates by hash,
    map side first.
    """
    if cols is not None:
        legacy = legacy.select("seq", *[c for c in cols if c != "seq"])
    return legacy.distinct()
