"""Batch jobs over the legacy extract and the raw logs.

Each function takes (spark, data_dir) and returns its result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.functions.windows import utc_month, window_start
from acctflow.operators import categories as cat
from acctflow.operators import changelog, compaction, ingest, reports, totals
from acctflow.operators.dedup import drop_redeliveries as drop_redeliveries_op
from acctflow.plans import inputs
from acctflow.schemas import WINDOW_MS
from acctflow.session import work_path
from acctflow.sinks import snapshots

# --- totals over the legacy extract ---------------------------------------


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balance per customer."""
    return totals.customer_totals(inputs.legacy(spark, data_dir, "customer", "amount"))


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer per 30-day tumbling window."""
    return totals.window_totals(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer per UTC calendar month."""
    return totals.monthly_totals(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def current_window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend so far in the window holding the latest event time; 0 when none."""
    return totals.current_window_spend(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def top_spenders_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-spending customers per 30-day window."""
    return totals.top_spenders_per_window(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals changelog: balance after every transaction in arrival order."""
    return changelog.running_totals(inputs.legacy(spark, data_dir, "customer", "amount"))


def window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed changelog: spend in the row's own window after every transaction."""
    return changelog.window_running_totals(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, the customer's spend in the trailing 30 days of event time."""
    return changelog.trailing_spend(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy transactions with a UTC event time; unrepresentable times dropped."""
    return ingest.with_event_time(inputs.legacy(spark, data_dir))


def legacy_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy payloads repeated under different sequence numbers."""
    return reports.legacy_duplicate_payloads(inputs.legacy(spark, data_dir))


# --- category lookup --------------------------------------------------------


def category_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed code / label / delete updates of the category log."""
    return inputs.updates(spark, data_dir)


def category_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current code -> label table: last write wins, a null value deletes."""
    return inputs.labels(spark, data_dir)


def category_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which label each code had from when until when."""
    return cat.label_history(inputs.updates(spark, data_dir))


def enrich_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy transactions with codes replaced by current labels."""
    txn = inputs.legacy(spark, data_dir)
    return cat.enrich_categories(txn, inputs.labels(spark, data_dir)).select(
        "seq", "customer", "amount", "category", "occurred")


def category_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per current label per month.

    Amounts are summed per (code, month) before the lookup join, so the join
    sees one row per code and month instead of one per transaction.
    """
    pre = (inputs.legacy(spark, data_dir, "amount", "category", "occurred")
           .groupBy("category", utc_month(F.col("occurred")).alias("month"))
           .agg(F.sum(F.col("amount").cast("bigint")).alias("total")))
    named = cat.enrich_categories(pre, inputs.labels(spark, data_dir))
    return named.groupBy("category", "month").agg(F.sum("total").cast("bigint").alias("total"))


def customer_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lifetime spend per current label (pre-aggregated per code)."""
    pre = (inputs.legacy(spark, data_dir, "customer", "amount", "category").filter(F.col("customer").isNotNull())
           .groupBy("customer", "category").agg(F.sum(F.col("amount").cast("bigint")).alias("total")))
    named = cat.enrich_categories(pre, inputs.labels(spark, data_dir))
    return named.groupBy("customer", "category").agg(F.sum("total").cast("bigint").alias("total"))


# --- the transaction log ----------------------------------------------------


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction log and write the typed table; returns the table."""
    typed = ingest.ingest_transactions(inputs.txn_log(spark, data_dir))
    path = work_path(spark, "typed-transactions")
    typed.write.parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records failing validation with a reason; returns the written table."""
    bad = ingest.rejected_transactions(inputs.txn_log(spark, data_dir))
    path = work_path(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log records with each delivery identity kept once (the earliest)."""
    return drop_redeliveries_op(inputs.txn_log(spark, data_dir)).select(
        "key", "value", "partition", "offset", "timestamp", "headers")


def ingest_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic JSON log ingestion under a caller-given record schema.

    Here the transaction log is typed with 64-bit amounts and no event-time
    rule, as another consumer of the same log might read it; the accept,
    coerce and quarantine rules are those of the transaction ingestion.
    """
    record = T.StructType([T.StructField("customer", T.StringType()), T.StructField("amount", T.LongType()),
                           T.StructField("category", T.StringType()), T.StructField("occurred", T.LongType())])
    return ingest.ingest_json_log(inputs.txn_log(spark, data_dir), record, time_field=None)


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected top-level payload fields and how many records carry each."""
    return ingest.unknown_payload_fields(inputs.txn_log(spark, data_dir))


def rejected_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of quarantined records per reason."""
    return reports.rejected_reason_summary(ingest.rejected_transactions(inputs.txn_log(spark, data_dir)))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery identities that reached the log more than once."""
    return reports.redelivery_report(inputs.txn_log(spark, data_dir))


def log_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals straight from the raw log, each delivery counted once."""
    return totals.customer_totals(inputs.counted(spark, data_dir))


def log_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed totals straight from the raw log, each delivery counted once."""
    return totals.window_totals(inputs.counted(spark, data_dir))


def daily_spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer per UTC day of event time, for account statements."""
    return totals.daily_spend(inputs.counted(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: records, balance, first/last event and arrival, to spot
    dormant accounts and late feeds."""
    return totals.activity_summary(inputs.counted(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after their 30-day event window closed."""
    return reports.late_records(inputs.counted(spark, data_dir))


def approx_active_customers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per 30-day window."""
    return reports.approx_active_customers(inputs.counted(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only by case, surrounding blanks or Unicode form."""
    return reports.customer_name_variants(inputs.counted(spark, data_dir))


# Default instant of the historical balance view.
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def totals_as_of_arrival(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Balances as the compacted totals log showed them at `as_of`."""
    return reports.totals_as_of_arrival(inputs.counted(spark, data_dir), F.lit(as_of))


def unknown_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction codes without a current label, with counts and amounts.

    Aggregated per code first; the anti-join then sees one row per code.
    """
    per_code = (inputs.counted(spark, data_dir).filter(F.col("category").isNotNull())
                .groupBy("category").agg(F.count(F.lit(1)).alias("records"),
                                         F.sum(F.col("amount").cast("bigint")).cast("bigint").alias("total")))
    lk = cat.broadcast_if_small(inputs.labels(spark, data_dir))
    return per_code.join(lk, per_code["category"] == lk["code"], "left_anti")


def category_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category code's first arrival in transactions against the first label it got."""
    return cat.first_use(inputs.accepted(spark, data_dir), inputs.updates(spark, data_dir), arrival="timestamp")


def miskeyed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted transactions whose log key is not their customer."""
    return reports.miskeyed_transactions(inputs.txn_log(spark, data_dir))


def window_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates per customer and window, and how many of them compaction removes."""
    return compaction.window_total_updates(inputs.total_log(spark, data_dir))


def enrich_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log transactions with the label in force at their arrival."""
    txn = inputs.accepted(spark, data_dir).withColumnRenamed("timestamp", "arrival")
    out = cat.enrich_as_of_arrival(txn, inputs.updates(spark, data_dir))
    return out.select("partition", "offset", "customer", "amount", "category", "occurred")


def spend_by_category_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per label (as of arrival) per 30-day window."""
    txn = inputs.counted(spark, data_dir).withColumnRenamed("timestamp", "arrival")
    named = cat.enrich_as_of_arrival(txn, inputs.updates(spark, data_dir))
    return (named.groupBy("category", window_start(F.col("occurred"), WINDOW_MS).alias("window_start"))
                 .agg(F.sum(F.col("amount").cast("bigint")).cast("bigint").alias("total")))


# --- published total logs ---------------------------------------------------


def decode_total_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode published total records, flagging tombstones and damaged values."""
    return compaction.decode_total_log(inputs.total_log(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total logs as a fully compacted reader sees them."""
    return compaction.latest_per_key(inputs.total_log(spark, data_dir))


def current_totals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published total per customer."""
    return compaction.current_totals(inputs.total_log(spark, data_dir))


def current_rolling_totals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published total per customer and window."""
    return compaction.current_rolling_totals(inputs.total_log(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose published balance disagrees with the log."""
    published = compaction.current_totals(inputs.total_log(spark, data_dir))
    return reports.balance_reconciliation(published, inputs.counted(spark, data_dir))


def upsert_current_totals(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
                          table: str | None = None) -> DataFrame:
    """Merge transactions appended after `cutoff` into the published current totals.

    The published totals are the customer-total log as a compacted reader
    sees it; `cutoff` defaults to the log's latest append time. The merged
    table is committed as a new version of `table`; rerunning with the same
    inputs commits the same rows.
    """
    tl = inputs.total_log(spark, data_dir)
    published = compaction.current_totals(tl)
    cut = F.lit(cutoff) if cutoff is not None else tl.agg(F.max("timestamp")).scalar()
    new = inputs.counted(spark, data_dir).filter(F.col("timestamp") > cut)
    merged = reports.upsert_totals(published, new)
    table = table or work_path(spark, "current-totals")
    snapshots.write_version(spark, merged, table)
    return snapshots.read_current(spark, table, "customer string, total bigint")


def compact_total_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rewrite the total logs as a compacted copy, committed as one new version."""
    compacted = compaction.compact(inputs.total_log(spark, data_dir)).select(
        "key", "value", "topic", "partition", "offset", "timestamp")
    folder = folder or work_path(spark, "compacted-total-log")
    snapshots.write_version(spark, compacted, folder)
    return snapshots.read_current(spark, folder, "key binary, value binary, topic string, partition int, "
                                                 "offset bigint, timestamp timestamp")
