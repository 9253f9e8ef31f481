"""Account jobs against row-at-a-time Python."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from acctflow.operators import accounts
from acctflow.operators.compaction import latest_per_key
from acctflow.plans import accounts as jobs
from acctflow.plans import batch
from acctflow.session import saved
from acctflow.sinks.log_folder import read_log_folder
from acctflow.sources.tables import read_log
from tests import brute
from tests.compare import assert_same, rows, spark_rows


@pytest.fixture(scope="module", params=["odd_dir", "sf_small"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(tables):
    return pd.read_parquet(f"{tables}/txn_log.parquet")


def _paid(log):
    return [(r, v) for r, v in brute.counted(log) if v[0] is not None]


def _refunds(txn):
    """Refunds with their purchase, from (partition, offset, customer, category, amount, occurred)."""
    free, out = defaultdict(list), []
    for t in sorted(txn, key=lambda t: (t[5], t[0], t[1])):
        if t[4] > 0:
            free[t[2], t[3], t[4]].append((t[0], t[1], t[5]))
        elif t[4] < 0:
            stack = free[t[2], t[3], -t[4]]
            out.append((*t, *(stack.pop() if stack else (None, None, None))))
    return rows(out)


def test_refunds_take_the_latest_free_purchase(spark, tables, log):
    txn = [(r.partition, r.offset, customer, category, amount, occurred) for r, (customer, amount, category, occurred) in _paid(log)]
    assert_same(spark_rows(jobs.refund_matching_job(spark, tables)), _refunds(txn))


def test_refunds_of_one_busy_customer(spark):
    rng = random.Random(5)
    txn = [(rng.randrange(2), i, rng.choice("ab"), rng.choice([None, "x"]), rng.choice([-7, 7, 7, -3, 3, 0, -2**31]), rng.randrange(40))
           for i in range(3000)]
    txn.append((0, 3000, None, "x", -7, 41))
    df = spark.createDataFrame(txn, "partition int, offset bigint, customer string, category string, amount int, occurred bigint")
    expected = _refunds([t for t in txn if t[2] is not None])
    for bucket_ms in (1, 10, 1000):
        assert_same(spark_rows(accounts.match_refunds(df, bucket_ms)), expected)


def _statements(log):
    months = defaultdict(list)
    for r, (customer, amount, _, occurred) in _paid(log):
        own = brute.utc(occurred).strftime("%Y-%m")
        month = max(own, r.timestamp.strftime("%Y-%m"))
        months[customer, month].append((amount, own < month))
    balance, out = Counter(), []
    for (customer, month), paid in sorted(months.items()):
        opening = balance[customer]
        balance[customer] += sum(a for a, _ in paid)
        out.append((customer, month, opening, sum(a for a, _ in paid if a > 0), sum(a for a, _ in paid if a < 0),
                    sum(late for _, late in paid), balance[customer]))
    return rows(out)


def test_statements(spark, tables, log, tmp_path):
    for _ in range(2):
        assert_same(spark_rows(jobs.account_statements_job(spark, tables, folder=str(tmp_path))), _statements(log))


def test_issued_statements_stay(spark, tables, log, tmp_path):
    cut = log["timestamp"].min() + (log["timestamp"].max() - log["timestamp"].min()) / 2
    spark.read.parquet(f"{tables}/txn_log.parquet").filter(F.col("timestamp") <= F.lit(cut.to_pydatetime())).write.parquet(str(tmp_path / "txn_log.parquet"))
    folder = str(tmp_path / "statements")
    jobs.account_statements_job(spark, str(tmp_path), folder=folder)
    issued = {p: p.stat().st_mtime_ns for p in (tmp_path / "statements" / "issued").rglob("*.parquet")}
    assert_same(spark_rows(jobs.account_statements_job(spark, tables, folder=folder)), _statements(log))
    assert issued and all(p.stat().st_mtime_ns == t for p, t in issued.items())


def test_merged_names(spark, tables, log, tmp_path):
    people = defaultdict(lambda: defaultdict(list))
    for _, v in _paid(log):
        people[unicodedata.normalize("NFC", v[0]).strip().lower()][v[0]].append(v[1])
    expected = []
    for names in people.values():
        main = min(names, key=lambda n: (-len(names[n]), n.encode()))
        if len(names) > 1:
            expected += [(n, main, sum(a), sum(map(sum, names.values())) if n == main else None) for n, a in names.items()]
    for _ in range(2):  # a rerun publishes nothing
        assert_same(spark_rows(jobs.merge_customers_job(spark, tables, folder=str(tmp_path))), rows(expected))
        published = read_log_folder(spark, str(tmp_path))
        assert_same(spark_rows(published.select("key", "value")),
                    rows((n.encode(), None if t is None else t.to_bytes(8, "big", signed=True)) for n, _, _, t in expected))


def test_repaired_total_logs_agree(spark, tables, tmp_path):
    wrong = spark_rows(jobs.repair_total_logs_job(spark, tables, folder=str(tmp_path)))
    assert wrong and jobs.repair_total_logs_job(spark, tables, folder=str(tmp_path)).isEmpty()
    repairs = read_log_folder(spark, str(tmp_path))
    table = spark.read.parquet(f"{tables}/total_log.parquet")
    assert repairs.count() == sum(wrong.values())
    assert repairs.agg(F.min("offset")).first()[0] > table.agg(F.max("offset")).first()[0]

    def value(total):
        return total.to_bytes(8, "big", signed=True)

    totals = {("customer-total-topic", r["customer"].encode()): value(r["total"]) for r in batch.log_customer_totals(spark, tables).collect()}
    totals |= {("customer-rolling-total-topic", r["customer"].encode() + value(r["window_start"])): value(r["total"])
               for r in batch.log_window_totals(spark, tables).collect()}
    seen = latest_per_key(table.select(repairs.columns).union(repairs)).collect()
    assert {(r["topic"], bytes(r["key"])): bytes(r["value"]) for r in seen} == totals


def test_rekeyed_log(spark, tables, log, tmp_path):
    copies = jobs.repartition_log_job(spark, tables, partitions=5, folder=str(tmp_path))
    expected = []
    for r in brute.records(log):
        reason, v = brute.judge(r.value)
        key = r.key if reason else None if v[0] is None else v[0].encode()
        expected.append((r.partition, r.offset, key, r.value, r.timestamp))
    assert_same(spark_rows(copies.select("old_partition", "old_offset", "key", "value", "timestamp")), rows(expected))
    got = copies.collect()
    assert {r["partition"] for r in got} == set(range(5))
    assert len({(bytes(r["key"]), r["partition"]) for r in got if r["key"] is not None}) == len({bytes(r["key"]) for r in got if r["key"] is not None})
    for p in range(5):
        own = sorted((r for r in got if r["partition"] == p), key=lambda r: r["offset"])
        arrival = [(r["timestamp"], r["old_partition"], r["old_offset"]) for r in own]
        assert arrival == sorted(arrival) and len({r["offset"] for r in own}) == len(own)
    assert read_log_folder(spark, str(tmp_path)).count() == len(got)


def test_rekeyed_log_shuffles_its_records_once(spark, tables, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs, "saved", lambda s, df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or saved(s, df, name))
    monkeypatch.setattr(jobs.inputs, "txn_log", lambda s, folder: read_log(s, f"{folder}/txn_log.parquet", spread=False))
    jobs.repartition_log_job(spark, tables)
    assert len(plans) == 1 and plans[0].count("Repartition") == 1 and not any(n in plans[0] for n in ("Join", "Aggregate"))
