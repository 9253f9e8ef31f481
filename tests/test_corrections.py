"""Jobs that correct or extend what was published, against row-at-a-time Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from acctflow.operators.compaction import latest_per_key
from acctflow.plans import batch, publishing
from acctflow.sinks import snapshots
from acctflow.sinks.log_folder import read_log_folder, read_table_folder
from tests import brute
from tests.compare import assert_same, rows, spark_rows


@pytest.fixture(scope="module", params=["odd_dir", "sf_small"])
def tables(request):
    return request.getfixturevalue(request.param)


def _read(tables, name):
    return pd.read_parquet(f"{tables}/{name}.parquet")


def _order(r):
    return r.timestamp, r.partition, r.offset


def test_replay_takes_records_refused_for_an_approved_field(spark, tables, tmp_path):
    log = _read(tables, "txn_log")
    accepted = {brute.delivery_id(r.headers) for r in brute.records(log) if brute.judge(r.value)[0] is None}
    best = {}
    for r in sorted(brute.records(log), key=_order):
        did = brute.delivery_id(r.headers)
        if brute.judge(r.value)[0] == "unknown_field" and brute.judge(r.value, ("channel",))[0] is None:
            if did is None or did not in accepted:
                best.setdefault(did if did is not None else (r.partition, r.offset), r)
    expected = rows((r.partition, r.offset, r.timestamp, *brute.judge(r.value, ("channel",))[1]) for r in best.values())
    for _ in range(2):  # the second replay adds nothing
        assert_same(spark_rows(publishing.quarantine_replay_job(spark, tables, root=str(tmp_path))), expected)
        table = read_table_folder(spark, str(tmp_path / "transactions"), "partition int, offset bigint")
        assert table.count() == len(best)
        left = snapshots.read_current(spark, str(tmp_path / "quarantine"), "partition int, offset bigint")
        assert left.count() == batch.rejected_transactions(spark, tables).count() - len(best)
        assert left.join(table, ["partition", "offset"]).isEmpty()
    assert publishing.quarantine_replay_job(spark, tables, approved=()).isEmpty()


def test_replay_skips_a_delivery_that_was_accepted(spark, tmp_path):
    # Made-up records for the test.
    def record(offset, did, value):
        return (b"k", value.encode(), "transaction-topic", 0, offset, dt.datetime(2024, 1, 1 + offset), 0, [("delivery_id", did)])

    log = [record(0, b"a", '{"amount": 1, "channel": {"x": [1]}}'), record(1, b"a", '{"amount": 1}'),
           record(2, b"b", '{"amount": 2, "channel": null}'), record(3, b"b", '{"amount": 2, "channel": 7}'),
           record(4, b"c", '{"amount": 3, "Channel": 7}'), record(5, b"d", '{"amount": "x", "channel": 7}')]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
              "headers array<struct<key:string,value:binary>>")
    spark.createDataFrame(log, schema).write.parquet(str(tmp_path / "txn_log.parquet"))
    assert [r["offset"] for r in publishing.quarantine_replay_job(spark, str(tmp_path)).collect()] == [2]


def test_relabelled_transactions(spark, tables, tmp_path):
    updates = defaultdict(list)
    for r in sorted(_read(tables, "category_log").itertuples(), key=_order):
        if r.key is not None:
            updates[r.key].append(r)

    def label(code, until=None):
        seen = [r.value for r in updates[code.encode()] if until is None or r.timestamp <= until]
        return code if not seen or seen[-1] is None else seen[-1].decode()

    expected = [(r.partition, r.offset, v[0], v[1], v[3], v[2], label(v[2], r.timestamp), label(v[2]))
                for r, v in brute.counted(_read(tables, "txn_log")) if v[2] is not None]
    expected = [e for e in expected if e[-1] != e[-2]]
    for _ in range(2):  # a rerun publishes nothing
        assert_same(spark_rows(publishing.relabel_enriched_job(spark, tables, folder=str(tmp_path))), rows(expected))
        log = read_log_folder(spark, str(tmp_path))
        assert log.count() == len(expected) == log.select("partition", "offset").distinct().count()
    said = log.select(F.from_json(F.col("value").cast("string"), "customer string, amount int, category string, occurred bigint").alias("v"))
    assert_same(spark_rows(said.select("v.*")), rows((e[2], e[3], e[7], e[4]) for e in expected))


def test_trailing_balances(spark, tables, tmp_path):
    paid = defaultdict(list)
    for _, (customer, amount, _, occurred) in brute.counted(_read(tables, "txn_log")):
        if customer is not None:
            paid[customer].append((occurred, amount))
    expected = [(c, t, sum(a for o, a in p if t - brute.WINDOW_MS < o <= t))
                for c, p in paid.items() for t in {o for o, _ in p} | {o + brute.WINDOW_MS for o, _ in p}]
    for _ in range(2):  # a rerun publishes nothing
        assert_same(spark_rows(publishing.trailing_balance_job(spark, tables, folder=str(tmp_path))), rows(expected))
        log = read_log_folder(spark, str(tmp_path))
        assert log.count() == len(expected) == log.select("partition", "offset").distinct().count()
    last = latest_per_key(log).select("key", "value").collect()
    assert {bytes(r["key"]).decode() for r in last} == set(paid)
    assert {bytes(r["value"]) for r in last} == {bytes(8)}
