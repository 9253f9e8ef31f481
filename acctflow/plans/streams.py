"""Streaming jobs run to the end of the available input.

Each function starts its query with `availableNow`, in fresh output and
checkpoint folders under the session's checkpoint folder, waits for it to
finish, and returns what the sink holds as a batch DataFrame. Run again on
the same folders, a query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.session import prepare, table_path, work_path
from acctflow.sinks import keyed_table
from acctflow.sinks.log_folder import read_log_folder, read_table_folder
from acctflow.streaming import app, jobs

ACCEPTED = ("partition int, offset bigint, arrival timestamp, customer string, "
            "amount int, category string, occurred bigint, event_time timestamp")
ALERT = "customer string, window_start bigint, partition int, offset bigint, arrival timestamp, total bigint"
REJECTED = "partition int, offset bigint, arrival timestamp, value binary, reason string"


def _log(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a log table; also pins the session to UTC, as event times are UTC."""
    prepare(spark)
    return table_path(data_dir, name)


def read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accepted transactions read as a stream from the earliest record."""
    out, ck = work_path(spark, "typed-stream"), work_path(spark, "checkpoint")
    jobs.read_transaction_stream(spark, _log(spark, data_dir, "txn_log"), out, ck)
    return spark.read.schema(ACCEPTED).parquet(out)


def stream_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records, appended while the stream runs."""
    out, ck = work_path(spark, "quarantine-stream"), work_path(spark, "checkpoint")
    jobs.stream_rejected_transactions(spark, _log(spark, data_dir, "txn_log"), out, ck)
    return spark.read.schema(REJECTED).parquet(out)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with each delivery identity passing once."""
    out, ck = work_path(spark, "first-deliveries"), work_path(spark, "checkpoint")
    jobs.stream_drop_redeliveries(spark, _log(spark, data_dir, "txn_log"), out, ck)
    schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp, " \
             "headers array<struct<key:string,value:binary>>"
    return read_table_folder(spark, out, schema)


def stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of lifetime totals kept by a streaming aggregation."""
    table, ck = work_path(spark, "totals-table"), work_path(spark, "checkpoint")
    jobs.stream_totals(spark, _log(spark, data_dir, "txn_log"), table, ck)
    return keyed_table.read(spark, table, "customer string, total bigint", ["customer"])


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of 30-day window totals, nothing dropped as late."""
    table, ck = work_path(spark, "window-totals-table"), work_path(spark, "checkpoint")
    jobs.stream_window_totals(spark, _log(spark, data_dir, "txn_log"), table, ck)
    return keyed_table.read(spark, table, "customer string, window_start bigint, window_end bigint, total bigint",
                            ["customer", "window_start"])


# Lateness bound of the late-dropping window totals.
LATENESS = "7 days"


def stream_window_totals_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals with a lateness bound: expired windows release their state."""
    table, ck = work_path(spark, "window-totals-late"), work_path(spark, "checkpoint")
    jobs.stream_window_totals(spark, _log(spark, data_dir, "txn_log"), table, ck, lateness=LATENESS)
    return jobs.window_totals_table(spark, table)


def stream_upsert_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance table merged per micro-batch from counted records."""
    table, ck = work_path(spark, "balances"), work_path(spark, "checkpoint")
    jobs.stream_upsert_totals_table(spark, _log(spark, data_dir, "txn_log"), table, ck)
    return keyed_table.read(spark, table, "customer string, total bigint", ["customer"])


def stream_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code -> label table kept current from the category log stream."""
    table, ck = work_path(spark, "category-table"), work_path(spark, "checkpoint")
    jobs.stream_category_table(spark, _log(spark, data_dir, "category_log"), table, ck)
    return jobs.current_category_table(spark, table)


_CHANGES = "partition int, offset bigint, timestamp timestamp, customer string, total bigint"
_WINDOW_CHANGES = ("partition int, offset bigint, timestamp timestamp, customer string, "
                   "window_start bigint, total bigint, window_end bigint")


def stream_totals_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record totals changelog on a stream (redeliveries count)."""
    out, ck = work_path(spark, "totals-changelog"), work_path(spark, "checkpoint")
    jobs.stream_totals_per_record(spark, _log(spark, data_dir, "txn_log"), out, ck)
    return read_table_folder(spark, out, _CHANGES).select("partition", "offset", "customer", "total")


def stream_window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record windowed totals changelog on a stream."""
    out, ck = work_path(spark, "window-changelog"), work_path(spark, "checkpoint")
    jobs.stream_totals_per_record(spark, _log(spark, data_dir, "txn_log"), out, ck, by_window=True)
    return read_table_folder(spark, out, _WINDOW_CHANGES).select(
        "partition", "offset", "customer", "window_start", "window_end", "total")


def _counted(spark: SparkSession, data_dir: str) -> str:
    """Quarantine bad records and count each delivery once; returns the counted folder."""
    log = _log(spark, data_dir, "txn_log")
    counted = work_path(spark, "counted")
    q1 = jobs.stream_rejected_transactions(spark, log, work_path(spark, "quarantine"),
                                           work_path(spark, "checkpoint"), wait=False)
    q2 = jobs.count_into(spark, log, counted, work_path(spark, "checkpoint"), wait=False)
    jobs.finish(q1)
    jobs.finish(q2)
    return counted


def customer_total_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals job: validate, quarantine, count each delivery once, and
    publish every customer's running total to the customer-total log."""
    counted = _counted(spark, data_dir)
    out, pub = work_path(spark, "totals-changelog"), work_path(spark, "customer-total-log")
    jobs.stream_totals_per_record(spark, counted, out, work_path(spark, "checkpoint"), counted=True, publish_to=pub)
    return read_table_folder(spark, out, _CHANGES).select("partition", "offset", "customer", "total")


def rolling_total_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling totals job: as the totals job, per 30-day window, published
    keyed by customer and window start."""
    counted = _counted(spark, data_dir)
    out, pub = work_path(spark, "window-changelog"), work_path(spark, "rolling-total-log")
    jobs.stream_totals_per_record(spark, counted, out, work_path(spark, "checkpoint"), by_window=True,
                                  counted=True, publish_to=pub)
    return read_table_folder(spark, out, _WINDOW_CHANGES).select(
        "partition", "offset", "customer", "window_start", "window_end", "total")


def spend_limit_alert_stream_job(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Alert once per customer and 30-day window, as soon as the spend in it passes `limit`."""
    counted = _counted(spark, data_dir)
    out = work_path(spark, "spend-alerts")
    jobs.spend_limit_alerts(spark, counted, limit, out, work_path(spark, "checkpoint"))
    return read_table_folder(spark, out, ALERT)


def enriched_txn_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted transactions with the label in force at arrival, published as JSON."""
    counted = _counted(spark, data_dir)
    pub = work_path(spark, "enhanced-transaction-log")
    out = work_path(spark, "enriched-transactions")
    jobs.enriched_txn_stream(spark, counted, _log(spark, data_dir, "category_log"), pub, work_path(spark, "checkpoint"), out=out)
    return read_table_folder(spark, out, "partition int, offset bigint, customer string, amount int, category string, occurred bigint")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions enriched from the category table as of each micro-batch."""
    out, ck = work_path(spark, "enriched-stream"), work_path(spark, "checkpoint")
    jobs.stream_enrich(spark, _log(spark, data_dir, "txn_log"), _log(spark, data_dir, "category_log"), out, ck)
    return read_table_folder(spark, out, ACCEPTED + ", batch_id bigint")


def account_activity_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole streaming application; returns the record count and a checksum of each output."""
    f = app.run_app(spark, _log(spark, data_dir, "txn_log"), _log(spark, data_dir, "category_log"),
                    work_path(spark, "account-activity"))
    return app.outputs(spark, f)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the live application part-way, restart it, and rebuild it from the earliest records.

    One row per output: its records after the restart and in the rebuild, and
    whether both hold the same contents.
    """
    txn, cats = _log(spark, data_dir, "txn_log"), _log(spark, data_dir, "category_log")
    folders, queries = app.start_app(spark, txn, cats, work_path(spark, "account-activity"), trigger={"processingTime": "0 seconds"})
    app.stop_after_first_batch(queries)
    restarted = app.outputs(spark, app.run_app(spark, txn, cats, folders.root))
    rebuilt = app.outputs(spark, app.run_app(spark, txn, cats, work_path(spark, "account-activity-rebuild")))
    both = rebuilt.select("output", F.col("records").alias("rebuilt"), F.col("content").alias("_content"))
    return restarted.join(both, "output").select(
        "output", F.col("records").alias("after_restart"), "rebuilt", F.col("content").eqNullSafe(F.col("_content")).alias("same_content"))
