"""Publishing: round trips through the log byte layouts, and idempotent re-runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from acctflow.operators.compaction import current_rolling_totals, current_totals
from acctflow.plans import batch, inputs, publishing
from acctflow.sinks.log_folder import read_log_folder, read_sent
from tests.compare import assert_same, spark_rows


def test_producer_round_trip_and_rerun(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="txn-log-")
    first = publishing.transaction_producer_job(spark, odd_dir, folder=folder)
    n = first.count()
    assert n == inputs.legacy(spark, odd_dir).count()
    assert first.select("partition", "offset").distinct().count() == n
    again = publishing.publish_transactions(spark, inputs.legacy(spark, odd_dir), folder)
    assert again.count() == n
    payload = F.from_json(F.col("value").cast("string"), "customer string, amount int, category string, occurred bigint")
    back = first.select(payload.alias("p"), "headers").select("p.*")
    legacy = inputs.legacy(spark, odd_dir).select("customer", "amount", "category", "occurred")
    assert_same(spark_rows(back), spark_rows(legacy))
    assert publishing.publish_readback_diff(spark, odd_dir).count() == 0


def test_published_totals_compact_to_lifetime_totals(spark, odd_dir):
    log = publishing.publish_totals(spark, odd_dir)
    with_ts = log.withColumn("timestamp", F.current_timestamp())
    assert_same(spark_rows(current_totals(with_ts)), spark_rows(batch.customer_totals(spark, odd_dir)))
    keys = log.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert keys.filter("n > 1").count() == 0


def test_published_window_totals_compact_to_window_totals(spark, odd_dir):
    log = publishing.publish_window_totals(spark, odd_dir)
    got = current_rolling_totals(log.withColumn("timestamp", F.current_timestamp()))
    assert_same(spark_rows(got), spark_rows(batch.window_totals(spark, odd_dir)))
    by_customer = publishing.publish_window_totals_by_customer(spark, odd_dir)
    assert by_customer.count() == log.count()


def test_published_enriched_parses_to_enriched_rows(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="enhanced-")
    log = publishing.publish_enriched(spark, odd_dir, folder=folder)
    payload = F.from_json(F.col("value").cast("string"), "customer string, amount int, category string, occurred bigint")
    got = log.select(payload.alias("p")).select("p.*")
    expected = batch.enrich_categories(spark, odd_dir).select("customer", "amount", "category", "occurred")
    assert_same(spark_rows(got), spark_rows(expected))
    publishing.publish_enriched(spark, odd_dir, folder=folder)
    assert read_log_folder(spark, folder).count() == log.count()


def test_compacted_copy_is_stable(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="compacted-")
    first = batch.compact_total_log(spark, odd_dir, folder=folder)
    assert_same(spark_rows(first.select("topic", "key", "value", "partition", "offset")),
                spark_rows(batch.latest_per_key(spark, odd_dir)))
    second = batch.compact_total_log(spark, odd_dir, folder=folder)
    assert_same(spark_rows(second), spark_rows(first))


def test_window_log_by_customer_keeps_last_updated_window(spark, odd_dir):
    log = publishing.publish_window_totals_by_customer(spark, odd_dir)
    latest = current_totals(log.withColumn("topic", F.lit("customer-total-topic"))
                               .withColumn("timestamp", F.current_timestamp()))
    changes = batch.window_running_totals(spark, odd_dir)
    last = changes.groupBy("customer").agg(F.max_by("total", "seq").alias("total"))
    assert_same(spark_rows(latest), spark_rows(last))


def test_a_grown_extract_adds_only_its_new_rows(spark, tmp_path):
    # Made-up payments for the test.
    schema = "seq bigint, customer string, amount int, category string, occurred bigint"
    rows = [(1, "ines", 5, "K1", 10), (2, "omar", 7, None, 20), (3, "ines", 11, "K1", 30), (4, "omar", -2, "K2", 40)]
    jobs = {"txn": publishing.transaction_producer_job, "total": publishing.publish_totals,
            "window": publishing.publish_window_totals, "customer": publishing.publish_window_totals_by_customer}
    for upto, runs in ((2, 1), (4, 2)):
        data = str(tmp_path / f"upto-{upto}")
        spark.createDataFrame(rows[:upto], schema).write.parquet(f"{data}/legacy_txn.parquet")
        for _ in range(runs):
            for name, job in jobs.items():
                log = job(spark, data, folder=str(tmp_path / name))
                assert log.count() == upto
                assert log.select("partition", "offset").distinct().count() == upto


def test_sent_rows_are_known_without_the_log(spark, tmp_path):
    """Only the small records of the batches tell what was sent, for any `seq`, and also rows between older ones."""
    folder = str(tmp_path / "log")
    rows = lambda seqs: spark.createDataFrame([(s, "a", 1, None, 0) for s in seqs], "seq bigint, customer string, amount int, category string, occurred bigint")
    seqs = [-40000, -1, 0, 1, 7, 8, 32767, 32768, 32769, 10 ** 12]
    publishing.publish_transactions(spark, rows(seqs[::2]), folder)
    sent, others = read_sent(spark, folder, "publisher string, block bigint, bits binary, last bigint")
    assert others.count() == 0 and sent.count() <= 5
    log = publishing.publish_transactions(spark, rows(seqs), folder)
    assert log.count() == log.select("offset").distinct().count() == len(seqs)
    assert publishing.publish_transactions(spark, rows(seqs), folder).count() == len(seqs)
    assert publishing.publish_transactions(spark, rows(seqs), folder, publisher="other").count() == 2 * len(seqs)
