"""Streaming jobs equal their batch forms, however the log is cut into micro-batches.

The test log is the small table split, in arrival order, into several files
read one per micro-batch.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctflow.functions.headers import delivery_id
from acctflow.operators import categories as cat
from acctflow.operators.compaction import current_totals
from acctflow.operators.dedup import counted_transactions, drop_redeliveries
from acctflow.operators.ingest import ingest_transactions, rejected_transactions
from acctflow.plans.streams import ALERT
from acctflow.sinks.log_folder import read_log_folder, read_table_folder
from acctflow.sources.tables import read_log
from acctflow.streaming import jobs
from tests import brute
from tests.compare import assert_same, rows, spark_rows

PARTS = 4


def split_log(src: str, folder: str, parts: int = PARTS, first: int | None = None) -> None:
    """Write `src` as `parts` files in arrival order, oldest file first.

    With `first`, only the first `first` files are written now.
    """
    t = pq.read_table(src).sort_by([("timestamp", "ascending"), ("partition", "ascending"),
                                    ("offset", "ascending")])
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if first is None else first):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def add_rest(src: str, folder: str, done: int, parts: int = PARTS) -> None:
    t = pq.read_table(src).sort_by([("timestamp", "ascending"), ("partition", "ascending"),
                                    ("offset", "ascending")])
    n = t.num_rows
    for i in range(done, parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def logs(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-logs-")
    txn = os.path.join(root, "txn")
    cats = os.path.join(root, "cat")
    split_log(os.path.join(sf_small, "txn_log.parquet"), txn)
    split_log(os.path.join(sf_small, "category_log.parquet"), cats, parts=2)
    return {"txn": txn, "cat": cats, "root": root,
            "txn_table": os.path.join(sf_small, "txn_log.parquet"),
            "cat_table": os.path.join(sf_small, "category_log.parquet")}


def fresh(logs, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=logs["root"])


def test_read_and_quarantine_streams_equal_batch(spark, logs):
    out, bad = fresh(logs, "typed"), fresh(logs, "bad")
    jobs.read_transaction_stream(spark, logs["txn"], out, fresh(logs, "ck"), max_files=1)
    jobs.stream_rejected_transactions(spark, logs["txn"], bad, fresh(logs, "ck"), max_files=1)
    log = read_log(spark, logs["txn_table"])
    assert_same(spark_rows(spark.read.parquet(out)), spark_rows(ingest_transactions(log)))
    assert_same(spark_rows(spark.read.parquet(bad)), spark_rows(rejected_transactions(log)))


def test_quarantine_remembers_rejected_records_only(spark, logs):
    bad = fresh(logs, "bad")
    q = jobs.stream_rejected_transactions(spark, logs["txn"], bad, fresh(logs, "ck"))
    added = sum(op["numRowsUpdated"] for p in q.recentProgress for op in p["stateOperators"])
    assert added == spark.read.parquet(bad).count() > 0


def test_logs_of_many_splits_are_parsed_where_they_are_read(spark, logs):
    records = read_log(spark, logs["txn"], spread=False)
    shuffled = lambda log, max_files=None: "Repartition" in jobs._dealt(
        spark, log, records, max_files, *jobs.RECORD_ID)._jdf.queryExecution().optimizedPlan().toString()
    assert not shuffled(logs["txn"])
    assert shuffled(logs["txn_table"]) and shuffled(logs["txn"], max_files=1) and shuffled(records)


def test_streams_that_count_every_record_carry_no_raw_payload(spark, logs):
    assert not {"key", "value", "headers"} & set(jobs.judged_stream(spark, logs["txn"]).columns)


def test_stream_category_table_equals_batch(spark, logs):
    table = fresh(logs, "cats")
    jobs.stream_category_table(spark, logs["cat"], table, fresh(logs, "ck"), max_files=1)
    expected = cat.current_labels(cat.category_updates(read_log(spark, logs["cat_table"])))
    assert_same(spark_rows(jobs.current_category_table(spark, table)), spark_rows(expected))


def test_stream_drop_redeliveries_equals_batch(spark, logs):
    out = fresh(logs, "first")
    jobs.stream_drop_redeliveries(spark, logs["txn"], out, fresh(logs, "ck"), max_files=1)
    got = read_table_folder(spark, out, "key binary, value binary, partition int, offset bigint, "
                                        "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    expected = drop_redeliveries(read_log(spark, logs["txn_table"])).select(*got.columns)
    assert_same(spark_rows(got), spark_rows(expected))
    ids = delivery_id(F.col("headers"))
    assert got.filter(ids.isNotNull()).groupBy(ids).count().filter("count > 1").count() == 0


def test_enriched_stream_equals_as_of_arrival_batch(spark, logs):
    pub, counted = fresh(logs, "enhanced"), fresh(logs, "counted")
    jobs.count_into(spark, logs["txn"], counted, fresh(logs, "ck"), max_files=1)
    jobs.enriched_txn_stream(spark, counted, logs["cat_table"], pub, fresh(logs, "ck"), max_batches=1)
    recs = read_log_folder(spark, pub)
    payload = F.from_json(F.col("value").cast("string"), "customer string, amount int, category string, occurred bigint")
    got = recs.select(payload.alias("p")).select("p.*")
    txn = counted_transactions(read_log(spark, logs["txn_table"])).withColumnRenamed("timestamp", "arrival")
    expected = cat.enrich_as_of_arrival(txn, cat.category_updates(read_log(spark, logs["cat_table"])))
    assert_same(spark_rows(got), spark_rows(expected.select("customer", "amount", "category", "occurred")))


def write_records(folder: str, batches: list[list[tuple]]) -> None:
    """One parquet file per micro-batch of (partition, offset, value, delivery_id, append ms)."""
    import pandas as pd
    import pyarrow as pa

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                        ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())])))])
    for i, batch in enumerate(batches):
        rows = [{"key": b"dean", "value": v, "topic": "transaction-topic", "partition": p, "offset": o,
                 "timestamp": pd.Timestamp(ts, unit="ms", tz="UTC"), "timestampType": 0,
                 "headers": [] if d is None else [{"key": "delivery_id", "value": d}]}
                for p, o, v, d, ts in batch]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def payload(amount: int, occurred: int) -> bytes:
    # A made-up transaction for the test.
    return ('{"customer":"dean","amount":%d,"category":null,"occurred":%d}' % (amount, occurred)).encode()


def test_late_records_are_dropped_once_the_watermark_passes(spark, logs):
    folder = fresh(logs, "late")
    write_records(folder, [[(0, 0, payload(1, 1000), None, 1000)], [(0, 1, payload(10, 500000), None, 500000)],
                           [(0, 2, payload(100, 2000), None, 500001)], [(0, 3, payload(1000, 3000), None, 500002)]])
    table = fresh(logs, "late-table")
    jobs.stream_window_totals(spark, folder, table, fresh(logs, "ck"), lateness="60 seconds",
                              size_ms=30000, max_files=1)
    got = {r["window_start"]: r["total"] for r in jobs.window_totals_table(spark, table).collect()}
    assert got == {0: 101, 480000: 10}


def test_a_record_from_the_far_future_closes_no_other_window(spark, logs):
    folder = fresh(logs, "future")
    far = 253402300000000  # in the year 9999
    write_records(folder, [[(0, 0, payload(1, 1000), None, 1000)], [(0, 1, payload(50, far), None, 2000)],
                           [(0, 2, payload(100, 2000), None, 3000)], [(0, 3, payload(6000, 4000), None, 5000)]])
    table = fresh(logs, "future-table")
    jobs.stream_window_totals(spark, folder, table, fresh(logs, "ck"), lateness="60 seconds", size_ms=30000, max_files=1)
    got = {r["window_start"]: r["total"] for r in jobs.window_totals_table(spark, table).collect()}
    assert got == {0: 6101, far - far % 30000: 50}


def test_stream_enrich_uses_the_table_of_each_micro_batch(spark, logs):
    out = fresh(logs, "enriched-now")
    jobs.stream_enrich(spark, logs["txn"], logs["cat_table"], out, fresh(logs, "ck"), max_files=1)
    got = read_table_folder(spark, out, "partition int, offset bigint, category string, batch_id bigint")
    assert got.select("batch_id").distinct().count() == PARTS
    labels = cat.current_labels(cat.category_updates(read_log(spark, logs["cat_table"])))
    expected = cat.enrich_categories(ingest_transactions(read_log(spark, logs["txn_table"])), labels)
    assert_same(spark_rows(got.select("partition", "offset", "category")),
                spark_rows(expected.select("partition", "offset", "category")))


def test_restart_job_reports_equal_contents(spark, sf_small):
    from acctflow.plans import streams
    rows = streams.restart_after_stop(spark, sf_small).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["after_restart"] == r["rebuilt"] > 0 and r["same_content"], r


def test_spend_alerts_come_once_across_a_stop(spark, logs):
    txn, counted, out = fresh(logs, "alert-log"), fresh(logs, "counted"), fresh(logs, "alerts")
    counting, alerting = fresh(logs, "ck"), fresh(logs, "ck")
    paid = sorted(((r.timestamp, r.partition, r.offset), v) for r, v in brute.counted(pd.read_parquet(logs["txn_table"])) if v[0] is not None)
    limit = 100
    spent, expected = {}, {}
    for (arrival, partition, offset), (customer, amount, _, occurred) in paid:
        key = customer, occurred - occurred % brute.WINDOW_MS
        spent[key] = spent.get(key, 0) + amount
        if spent[key] > limit:
            expected.setdefault(key, (*key, partition, offset, arrival, spent[key]))
    split_log(logs["txn_table"], txn, first=2)
    for done in (2, PARTS, PARTS):  # stopped after two files, resumed, and run again with nothing new
        if done == PARTS:
            add_rest(logs["txn_table"], txn, 2)
        jobs.count_into(spark, txn, counted, counting, max_files=1)
        jobs.spend_limit_alerts(spark, counted, limit, out, alerting, max_batches=1)
        seen = spark_rows(read_table_folder(spark, out, ALERT))
        assert seen and (done == PARTS or sum(seen.values()) < len(expected))
    assert_same(seen, rows(expected.values()))
