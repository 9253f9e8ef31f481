"""Account jobs over the transaction log: statements, refunds, merged names, repaired and re-keyed logs.

Jobs that write do so under `folder` (a fresh one under the session's
checkpoint folder when none is given) and may be run again on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.functions.binary import utf8_bytes
from acctflow.operators import accounts, publish
from acctflow.operators.compaction import latest_records
from acctflow.operators.ingest import validate_log
from acctflow.operators.prefix import time_bucket
from acctflow.plans import inputs
from acctflow.schemas import CUSTOMER_TOTAL_TOPIC
from acctflow.session import saved, work_path
from acctflow.sinks import files, snapshots
from acctflow.sinks.log_folder import append_batch, append_table_batch, max_offset, read_log_folder, read_table_folder

STATEMENT = "customer string, month string, opening bigint, spent bigint, refunded bigint, late bigint, closing bigint"

# Ranges of keys, or span of arrival, whose records one task may number for a log partition.
KEY_RANGES = 4096
HOUR_MS = 60 * 60 * 1000


def refund_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund with the purchase it takes back; those without one need a look."""
    return accounts.match_refunds(inputs.counted(spark, data_dir))


def _last_issued(spark: SparkSession, folder: str) -> str:
    """The month up to which statements are issued ('' before the first)."""
    return max((n.removeprefix("batch-") for n in files.list_names(spark, f"{folder}/issued") if n.startswith("batch-")), default="")


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Issued statements, and those of the months still open."""
    still_open = snapshots.read_current(spark, f"{folder}/open", STATEMENT)
    return read_table_folder(spark, f"{folder}/issued", STATEMENT).unionByName(
        still_open.filter(F.col("month") >= _last_issued(spark, folder)))


def account_statements_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Issue each customer's monthly statements.

    Months before that of the log's latest append are closed: their statements
    are appended once and never written again. The others are replaced by
    every run. Files hold ranges of months.
    """
    folder = folder or work_path(spark, "statements")
    statements = saved(spark, accounts.monthly_statements(inputs.counted(spark, data_dir)).repartitionByRange("month", "customer"), "months")
    issued = _last_issued(spark, folder)
    now = inputs.txn_log(spark, data_dir).agg(F.date_format(F.max("timestamp"), "yyyy-MM")).first()[0] or ""
    month = F.col("month")
    if now > issued:
        append_table_batch(spark, statements.filter((month >= issued) & (month < now)), f"{folder}/issued", now)
    snapshots.write_version(spark, statements.filter(month >= max(now, issued)), f"{folder}/open")
    return read_statements(spark, folder)


def _append_totals(spark: SparkSession, records: DataFrame, after: int, folder: str, name: str) -> None:
    """Append records (topic, key, value, partition) above offset `after`."""
    order = ["_range", "_topic", "_key"]
    ready = records.select(
        "topic", "key", "value", "partition", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), F.lit(None).alias("headers"),
        F.pmod(F.xxhash64("key"), F.lit(KEY_RANGES)).alias("_range"), F.col("topic").alias("_topic"), F.col("key").alias("_key"))
    append_batch(spark, publish.numbered(ready, after, order, F.col("_range")), folder, f"{name}-{uuid.uuid4().hex}")


def merge_customers_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish one balance per person who goes by several names, and delete the surplus keys.

    Keys whose latest record in the customer-total log already says so are left out.
    """
    merged = saved(spark, accounts.merged_names(inputs.counted(spark, data_dir)), "merged-names")
    folder = folder or work_path(spark, "customer-total-log")
    log = read_log_folder(spark, folder)
    said = latest_records(log.filter(F.col("topic") == CUSTOMER_TOTAL_TOPIC)).select("key", F.col("value").alias("_said"), F.lit(True).alias("_known"))
    records = publish.total_records(merged, 0, order=None).select("topic", "key", "value", "partition").join(said, "key", "left")
    new = records.filter(F.col("_known").isNull() | ~F.col("value").eqNullSafe(F.col("_said")))
    _append_totals(spark, new.drop("_said", "_known"), max_offset(log), folder, "merge")
    return merged


def repair_total_logs_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append to the total logs what brings them back into agreement with the transaction log.

    `folder` continues the `total_log` table: readers take both.
    """
    folder = folder or work_path(spark, "total-log-repairs")
    log = inputs.total_log(spark, data_dir).unionByName(read_log_folder(spark, folder))
    wrong = saved(spark, accounts.total_corrections(log, inputs.counted(spark, data_dir)), "total-corrections")
    partition = F.coalesce("partition", publish.log_partition(utf8_bytes(F.col("customer"))))
    _append_totals(spark, wrong.withColumn("partition", partition), max_offset(log), folder, "repair")
    return wrong.select("topic", "customer", "window_start", "published", "total")


def repartition_log_job(spark: SparkSession, data_dir: str, partitions: int = 12, folder: str | None = None) -> DataFrame:
    """Copy the transaction log into one with `partitions` partitions, keyed by customer.

    Records that fail validation keep their key. Offsets follow arrival; the
    old log stays as it is. Copies of a record get the same place, so they are
    dropped where the records are numbered, after the only shuffle.
    """
    log = validate_log(inputs.txn_log(spark, data_dir))
    key = F.when(F.col("reason").isNull(), utf8_bytes(F.col("customer"))).otherwise(F.col("key"))
    records = log.select(
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), key.alias("key"), "value", "topic",
        "timestamp", "timestampType", "headers", time_bucket(F.col("timestamp"), HOUR_MS).alias("_hour"))
    place, arrival = ["partition", "_hour"], ["timestamp", "old_partition", "old_offset", "topic"]
    placed = records.withColumn("partition", accounts.key_partition(F.col("key"), partitions, "old_partition", "old_offset")).repartition(*place)
    once = placed.withColumn("_copy", F.row_number().over(Window.partitionBy(*place, *arrival).orderBy("timestampType"))).filter("_copy = 1")
    rekeyed = saved(spark, once.withColumn("_n", F.row_number().over(Window.partitionBy(*place).orderBy(*arrival))).drop("_copy"), "rekeyed")
    earlier = Window.partitionBy("partition").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = rekeyed.groupBy(*place).count().select(*place, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    copies = rekeyed.join(F.broadcast(before), place).withColumn("offset", F.col("_before") + F.col("_n") - 1)  # a row per partition and hour
    append_batch(spark, copies, folder or work_path(spark, "transaction-log"), f"copy-{partitions}")
    return copies.select("old_partition", "old_offset", "key", "value", "partition", "offset", "timestamp", "headers")
