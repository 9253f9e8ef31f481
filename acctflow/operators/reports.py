"""Monitoring and reconciliation reports over the logs and the extract."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.functions.binary import utf8_bytes
from acctflow.functions.headers import delivery_id
from acctflow.functions.windows import window_start
from acctflow.operators.ingest import distinct_records, validate_log
from acctflow.operators.totals import customer_totals
from acctflow.schemas import TXN_PAYLOAD, WINDOW_MS


def redelivery_report(log: DataFrame) -> DataFrame:
    """Delivery identities seen on two or more records, with their arrival span."""
    recs = distinct_records(log.select("topic", "partition", "offset", "timestamp",
                                       delivery_id(F.col("headers")).alias("_did")))
    return (recs.filter(F.col("_did").isNotNull())
                .groupBy(F.col("_did").cast("string").alias("delivery_id"))
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.min("timestamp").alias("first_arrival"),
                     F.max("timestamp").alias("last_arrival"))
                .filter(F.col("deliveries") >= 2))


def rejected_reason_summary(rejected: DataFrame) -> DataFrame:
    """Daily (UTC, by append time) count of quarantined records per reason."""
    return (rejected.groupBy(F.to_date("arrival").alias("day"), "reason")
                    .agg(F.count(F.lit(1)).alias("records")))


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then Unicode lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def customer_name_variants(txn: DataFrame) -> DataFrame:
    """Normal forms shared by two or more byte-different customer names.

    Names are counted first (partial aggregation), so the Python
    normalisation runs once per distinct name, in Arrow batches.
    """
    names = (txn.filter(F.col("customer").isNotNull())
                .groupBy("customer").agg(F.count(F.lit(1)).alias("_n")))
    return (names.withColumn("normal", normal_name(F.col("customer")))
                 .groupBy("normal")
                 .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("records"))
                 .filter(F.col("variants") >= 2))


def legacy_duplicate_payloads(legacy_distinct: DataFrame) -> DataFrame:
    """Payloads repeated under two or more sequence numbers (nulls match nulls)."""
    return (legacy_distinct.groupBy("customer", "amount", "category", "occurred")
                           .agg(F.count(F.lit(1)).alias("copies"),
                                F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
                           .filter(F.col("copies") >= 2))


def late_records(txn: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Records appended at or after the end of their event window."""
    ws = window_start(F.col("occurred"), size_ms)
    arrival_ms = F.unix_millis("timestamp")
    return (txn.withColumn("window_start", ws)
               .filter(arrival_ms >= F.col("window_start") + F.lit(size_ms))
               .select("partition", "offset", "customer", "occurred",
                       F.col("timestamp").alias("arrival"), "window_start",
                       (arrival_ms - F.col("occurred")).alias("delay_ms")))


# Windows whose estimate is below this are counted exactly; with a 1%
# relative error target no window of fewer than 100 customers can reach it.
EXACT_BELOW = 1000


def approx_active_customers(txn: DataFrame, size_ms: int = WINDOW_MS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per window (HyperLogLog++), exact for small windows.

    Small windows are recounted exactly from (window, customer) pairs of
    those windows only; their list is bounded by the number of windows.
    """
    t = (txn.filter(F.col("customer").isNotNull())
            .select(window_start(F.col("occurred"), size_ms).alias("window_start"), "customer"))
    est = t.groupBy("window_start").agg(F.approx_count_distinct("customer", rsd).alias("_est"))
    small = est.filter(F.col("_est") < EXACT_BELOW).select("window_start")
    exact = (t.join(F.broadcast(small), "window_start", "left_semi")
              .groupBy("window_start").agg(F.count_distinct("customer").alias("_exact")))
    return (est.join(exact, "window_start", "left")
               .select("window_start", F.coalesce("_exact", "_est").cast("bigint").alias("customers")))


def balance_reconciliation(published: DataFrame, txn: DataFrame) -> DataFrame:
    """Customers whose published total differs (null-safe) from the recomputed one."""
    recomputed = customer_totals(txn).select("customer", F.col("total").alias("recomputed"))
    pub = published.select("customer", F.col("total").alias("published"))
    j = pub.join(recomputed, "customer", "full_outer")
    return (j.filter(~F.col("published").eqNullSafe(F.col("recomputed")))
             .select("customer", "published", "recomputed",
                     (F.coalesce("recomputed", F.lit(0)) - F.coalesce("published", F.lit(0)))
                     .cast("bigint").alias("difference")))


def totals_as_of_arrival(txn: DataFrame, as_of: Column) -> DataFrame:
    """Balances counting only records appended at or before `as_of`."""
    return customer_totals(txn.filter(F.col("timestamp") <= as_of))


def upsert_totals(published: DataFrame, new_txn: DataFrame) -> DataFrame:
    """Merge new amounts into published totals: update touched, insert new, keep others.

    `published` is (customer, total) where a null total is unknown and stays
    null; `new_txn` has customer and amount.
    """
    delta = customer_totals(new_txn).select("customer", F.col("total").alias("_delta"))
    pub = published.select("customer", F.col("total").alias("_pub"), F.lit(True).alias("_known"))
    j = pub.join(delta, "customer", "full_outer")
    total = F.when(F.col("_known") & F.col("_pub").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce("_pub", F.lit(0)) + F.coalesce("_delta", F.lit(0)))
    return j.select("customer", total.cast("bigint").alias("total"))


def miskeyed_transactions(log: DataFrame) -> DataFrame:
    """(partition, offset, key, customer, amount) of accepted records whose log key isn't their customer.

    Totals grouped by log key would credit them to another customer or to none.
    Bytes are compared; a null key agrees with a null customer.
    """
    v = validate_log(log.select("topic", "partition", "offset", "key", "value", "timestamp"), TXN_PAYLOAD, "occurred")
    wrong = v.filter(F.col("reason").isNull() & ~F.col("key").eqNullSafe(utf8_bytes(F.col("customer"))))
    return wrong.select("topic", "partition", "offset", "key", "customer", "amount").distinct().drop("topic")
