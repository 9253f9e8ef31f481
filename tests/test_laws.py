"""Laws that tie the jobs together, checked on the mid-size tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from acctflow.plans import batch, inputs
from acctflow.sources.transactions import read_transactions
from tests.compare import assert_same, spark_rows


def sums(df, key="customer", col="total"):
    return spark_rows(df.groupBy(key).agg(F.sum(col).cast("bigint").alias(col)))


def test_window_and_month_totals_sum_to_lifetime(spark, sf_mid):
    life = spark_rows(batch.customer_totals(spark, sf_mid))
    assert sums(batch.window_totals(spark, sf_mid)) == life
    assert sums(batch.monthly_totals(spark, sf_mid)) == life
    assert sums(batch.customer_category_totals(spark, sf_mid)) == life


def test_enrichment_keeps_rows(spark, sf_mid):
    assert batch.enrich_categories(spark, sf_mid).count() == inputs.legacy(spark, sf_mid).count()
    accepted = inputs.accepted(spark, sf_mid)
    assert batch.enrich_as_of_arrival(spark, sf_mid).count() == accepted.count()


def test_accepted_and_rejected_make_up_the_log(spark, sf_mid):
    records = inputs.txn_log(spark, sf_mid).select("topic", "partition", "offset").distinct().count()
    ok = batch.ingest_transactions(spark, sf_mid).count()
    bad = batch.rejected_transactions(spark, sf_mid).count()
    assert ok + bad == records


def test_reader_matches_ingestion(spark, sf_mid):
    path = os.path.join(sf_mid, "txn_log.parquet")
    assert_same(spark_rows(read_transactions(spark, path)), spark_rows(batch.ingest_transactions(spark, sf_mid)))


def test_current_labels_are_latest_history_intervals(spark, sf_mid):
    hist = batch.category_label_history(spark, sf_mid).filter(F.col("valid_until").isNull())
    assert_same(spark_rows(hist.select("code", "label")), spark_rows(batch.category_lookup_job(spark, sf_mid)))
