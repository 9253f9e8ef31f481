"""Publishing jobs: the producer, the result logs, and the round-trip check.

Each writes to a log folder (a fresh one under the session's checkpoint
folder when none is given) and returns the folder's records.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.functions.binary import utf8_bytes
from acctflow.functions.headers import delivery_id
from acctflow.operators import categories as cat
from acctflow.operators import changelog, publish
from acctflow.operators.dedup import replayable_transactions
from acctflow.operators.ingest import ingest_transactions, rejected_transactions, with_event_time
from acctflow.operators.prefix import WHOLE_ROWS, time_bucket
from acctflow.plans import inputs
from acctflow.sinks import snapshots
from acctflow.sinks.log_folder import append_batch, append_table_batch, max_offset, read_log_folder, read_sent, read_table_folder
from acctflow.schemas import DELIVERY_ID_HEADER, ROLLING_TOTAL_TOPIC
from acctflow.session import saved, table_path, work_path
from acctflow.sources.tables import read_legacy


# Span of times whose records one task may number for a log partition.
MINUTE_MS = 60_000


def _delivery(publisher: str, *cols: str) -> Column:
    """The delivery id of a row: its publisher and the columns that name it."""
    return F.encode(F.concat_ws("-", F.lit(publisher), *[F.col(c).cast("string") for c in cols]), "UTF-8")


def _headers(did: Column) -> Column:
    return F.array(F.struct(F.lit(DELIVERY_ID_HEADER).alias("key"), did.alias("value")))


# Which rows a batch holds: a bit per `seq`, in blocks of 32768, and the block's highest offset.
_SENT = "publisher string, block bigint, bits binary, last bigint"
_BLOCK, _BIT = F.bitmap_bucket_number, F.bitmap_bit_position


def _unsent(rows: DataFrame, sent: DataFrame) -> DataFrame:
    """The rows whose `seq` no batch of the publisher holds yet."""
    blocks = sent.groupBy(F.col("block").alias("_block")).agg(F.bitmap_or_agg("bits").alias("_bits"))
    found = rows.withColumn("_bit", _BIT("seq")).join(blocks, _BLOCK("seq") == F.col("_block"), "left")
    held = F.expr("shiftright(cast(conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10) as int), int(_bit % 8)) & 1 = 1")
    return found.filter(~F.coalesce(held, F.lit(False))).drop("_bit", "_block", "_bits")


def _publish(spark: SparkSession, rows: DataFrame, source: DataFrame, folder: str, publisher: str,
             records_of: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Append the records of the rows that the log doesn't hold yet; the whole log.

    Every batch carries a small record of its rows, so a rerun finds the new
    ones without reading the log. Offsets rise with `seq`, above the log's
    highest: `source` has every `seq` that `rows` may have, and its smallest
    is cheaper to find there.
    """
    sent, others = read_sent(spark, folder, _SENT)
    top = max(max_offset(others), max_offset(sent.select(F.col("last").alias("offset"))))
    base = top + 1 - int(source.agg(F.min("seq")).first()[0] or 0)
    new = saved(spark, _unsent(rows, sent.filter(F.col("publisher") == publisher)), "unsent")
    record = new.groupBy(_BLOCK("seq").alias("block")).agg(F.bitmap_construct_agg(_BIT("seq")).alias("bits"), (F.max("seq") + base).alias("last"))
    records = records_of(new, base).withColumn("headers", _headers(_delivery(publisher, "seq"))).drop("seq")
    append_batch(spark, records, folder, f"{publisher}-{uuid.uuid4().hex}", record.select(F.lit(publisher).alias("publisher"), "block", "bits", "last"))
    return read_log_folder(spark, folder)


def publish_transactions(spark: SparkSession, txn: DataFrame, folder: str, publisher: str = "legacy") -> DataFrame:
    """Publish typed rows (seq, customer, amount, category, occurred) to a
    transaction log folder, skipping rows whose delivery id is already there."""
    return _publish(spark, txn, txn, folder, publisher,
                    lambda r, base: publish.transaction_records(r, base, publisher=publisher, keep=("seq",)))


def transaction_producer_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the legacy extract to the transaction log as customer-keyed JSON."""
    folder = folder or work_path(spark, "transaction-log")
    out = publish_transactions(spark, inputs.legacy(spark, data_dir), folder)
    return out.select("key", "value", "topic", "partition", "offset", "headers")


def _publish_changelog(spark: SparkSession, data_dir: str, records_of: Callable[[DataFrame, int], DataFrame],
                       rows: DataFrame, name: str, folder: str | None) -> DataFrame:
    source = read_legacy(spark, table_path(data_dir, "legacy_txn")).select("seq")
    log = _publish(spark, rows, source, folder or work_path(spark, name), name, records_of)
    return log.select("key", "value", "topic", "partition", "offset")


def publish_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the totals changelog to the customer-total log."""
    rows = changelog.running_totals(inputs.legacy(spark, data_dir, "customer", "amount"))
    return _publish_changelog(spark, data_dir, lambda r, b: publish.total_records(r, b, keep=("seq",)), rows, "customer-total-log", folder)


def publish_window_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the windowed changelog keyed by customer and window start."""
    rows = changelog.window_running_totals(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))
    return _publish_changelog(spark, data_dir, lambda r, b: publish.rolling_total_records(r, b, key="window", keep=("seq",)),
                              rows, "rolling-total-log", folder)


def publish_window_totals_by_customer(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the windowed changelog keyed by customer alone."""
    rows = changelog.window_running_totals(inputs.legacy(spark, data_dir, "customer", "amount", "occurred"))
    return _publish_changelog(spark, data_dir, lambda r, b: publish.rolling_total_records(r, b, key="customer", keep=("seq",)),
                              rows, "rolling-total-log-by-customer", folder)


def publish_enriched(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write legacy rows with current labels to the enhanced-transaction log."""
    rows = cat.enrich_categories(inputs.legacy(spark, data_dir), inputs.labels(spark, data_dir))
    return _publish_changelog(spark, data_dir, lambda r, b: publish.enriched_records(r, b, keep=("seq",)), rows, "enhanced-transaction-log", folder)


def quarantine_replay_job(spark: SparkSession, data_dir: str, approved: tuple[str, ...] = ("channel",),
                          root: str | None = None) -> DataFrame:
    """Replay the quarantined transactions that were refused only because of fields now approved.

    Under `root`, the replayed records are appended once to the table
    `transactions`, and `quarantine` gets a new version without all that were
    ever replayed.
    """
    log = inputs.txn_log(spark, data_dir)
    passed = saved(spark, replayable_transactions(log, approved), "replayed")
    root = root or work_path(spark, "quarantine-replay")
    table, record = f"{root}/transactions", ["partition", "offset"]
    new = passed.join(read_table_folder(spark, table, passed.schema).select(*record), record, "left_anti")
    append_table_batch(spark, new, table, f"replay-{uuid.uuid4().hex}")
    replayed = read_table_folder(spark, table, passed.schema).select(*record)
    snapshots.write_version(spark, rejected_transactions(log).join(replayed, record, "left_anti"), f"{root}/quarantine")
    return passed


def relabel_enriched_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish transactions again whose category label has changed since they arrived.

    A correction is skipped if the last one of the same transaction in the
    enhanced-transaction log says the same.
    """
    changed = cat.relabelled(inputs.counted(spark, data_dir), inputs.updates(spark, data_dir)).select(
        "partition", "offset", "timestamp", "customer", "amount", "occurred", F.col("category").alias("code"), "published", "current")
    changed = saved(spark, changed, "relabelled")
    folder = folder or work_path(spark, "enhanced-transaction-log")
    log = read_log_folder(spark, folder)
    sent = log.groupBy(delivery_id(F.col("headers")).alias("_did")).agg(F.max_by("value", "offset").alias("_sent"))
    order = ["_arrival", "_partition", "_offset"]
    source = changed.select("customer", "amount", F.col("current").alias("category"), "occurred", F.col("timestamp").alias("_arrival"),
                            F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    records = publish.enriched_records(source, 0, seq=None, keep=tuple(order)).withColumn("_did", _delivery("relabel", "_partition", "_offset"))
    new = (records.join(sent, "_did", "left").filter(~F.col("value").eqNullSafe(F.col("_sent")))
                  .withColumn("headers", _headers(F.col("_did"))).drop("_did", "_sent"))
    append_batch(spark, publish.numbered(new, max_offset(log), order, time_bucket(F.col("_arrival"), MINUTE_MS)), folder,
                 f"relabel-{uuid.uuid4().hex}")
    return changed.drop("timestamp")


def trailing_balance_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish each customer's spend of the last 30 days whenever it changes, down to 0, keyed by customer.

    The batch is named by its contents: a rerun on the same log adds nothing,
    and changed balances are published as a whole behind the old ones.
    """
    txn = saved(spark, inputs.counted(spark, data_dir).select("customer", "amount", "occurred"), "counted")
    long = txn.groupBy("customer").count().filter(2 * F.col("count") > WHOLE_ROWS).select("customer")  # each enters and leaves
    balances = saved(spark, changelog.trailing_balance(txn, long=long), "trailing-balances")
    folder = folder or work_path(spark, "rolling-total-log")
    content = balances.agg(F.sum(F.xxhash64("customer", "changed_at", "total").cast("decimal(38,0)"))).first()[0] or 0
    placed = publish.numbered(balances.withColumn("partition", publish.log_partition(utf8_bytes(F.col("customer")))),
                              max_offset(read_log_folder(spark, folder)), ["changed_at", "customer"],
                              F.floor(F.col("changed_at") / F.lit(MINUTE_MS)), keep=("customer",))
    append_batch(spark, publish.total_records(placed, 0, topic=ROLLING_TOTAL_TOPIC, order="offset"), folder, f"trailing-balance-{content}")
    return balances


def publish_readback_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract to a fresh log, read it back through ingestion, and
    list tuples whose counts differ (none for a faithful round trip)."""
    legacy = inputs.legacy(spark, data_dir)
    folder = work_path(spark, "readback-log")
    log = publish_transactions(spark, legacy, folder)
    cols = ["customer", "amount", "category", "occurred"]
    expected = with_event_time(legacy).groupBy(*cols).agg(F.count(F.lit(1)).alias("expected"))
    found = ingest_transactions(log).groupBy(*cols).agg(F.count(F.lit(1)).alias("found"))
    cond = None
    for c in cols:
        term = expected[c].eqNullSafe(found[c])
        cond = term if cond is None else cond & term
    j = expected.join(found, cond, "full_outer")
    return (j.select(*[F.coalesce(expected[c], found[c]).alias(c) for c in cols],
                     F.coalesce("expected", F.lit(0)).alias("expected"),
                     F.coalesce("found", F.lit(0)).alias("found"))
             .filter(F.col("expected") != F.col("found")))
