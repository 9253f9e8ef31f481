"""Worked examples: totals, windows, lookups and byte layouts on tiny inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from acctflow.functions.binary import bytes_to_long, long_to_bytes, windowed_key, windowed_key_customer, windowed_key_start
from acctflow.operators import categories as cat
from acctflow.operators import totals
from acctflow.operators.compaction import compact
from acctflow.operators.prefix import running_sum, seq_bucket
from acctflow.schemas import LOG

T0 = 1700000010000  # 2023-11-14 22:13:30 UTC, the start of a 30-second window
TXN = "seq long, customer string, amount int, category string, occurred long"


def txn(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], TXN)


def by_seq(df, col="total"):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_current_window_spend_resets(spark):
    t = txn(spark, [("c", 7, None, 1000), ("d", 5, None, 30000)])
    got = dict(tuple(r) for r in totals.current_window_spend(t, as_of=30000, size_ms=30000).collect())
    assert got == {"c": 0, "d": 5}


def test_top_spenders_rank_without_gaps(spark):
    t = txn(spark, [("b", 5, None, 0), ("a", 5, None, 0), ("c", 9, None, 0), ("d", 1, None, 0)])
    got = [(r["rank"], r["customer"]) for r in totals.top_spenders_per_window(t, k=3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


@pytest.fixture
def lookup_case(spark):
    ts = pd.Timestamp("2024-01-01", tz="UTC")

    def at(i):
        return (ts + pd.Timedelta(seconds=i)).to_pydatetime()

    updates = spark.createDataFrame([
        (b"CG01", b"Rent", "c", 0, 1, at(1), 0, None),
        (b"CG01", b"Housing", "c", 0, 3, at(3), 0, None),
        (b"CG02", b"Food", "c", 0, 4, at(4), 0, None),
        (b"CG02", None, "c", 0, 6, at(6), 0, None),
    ], LOG)
    rows = [(0, "CG01"), (2, "CG01"), (5, "CG02"), (7, "CG02"), (8, None)]
    txns = spark.createDataFrame([(i, "dean", 100, code, 0, at(i)) for i, code in rows],
                                 "seq long, customer string, amount int, category string, occurred long, arrival timestamp")
    return txns, cat.category_updates(updates)


def test_lookup_as_of_arrival_and_current(spark, lookup_case):
    txns, updates = lookup_case
    as_of = {r["seq"]: r["category"] for r in cat.enrich_as_of_arrival(txns, updates).collect()}
    assert as_of == {0: "CG01", 2: "Rent", 5: "Food", 7: "CG02", 8: None}
    current = {r["seq"]: r["category"] for r in cat.enrich_categories(txns, cat.current_labels(updates)).collect()}
    assert current == {0: "Housing", 2: "Housing", 5: "CG02", 7: "CG02", 8: None}


def test_published_bytes(spark):
    df = spark.createDataFrame([(250, "Zoë", 1565568000000), (-1, "a", 0)], "total long, customer string, ws long")
    out = df.select(F.hex(long_to_bytes(F.col("total"))).alias("v"),
                    F.hex(windowed_key(F.col("customer"), F.col("ws"))).alias("k"),
                    bytes_to_long(long_to_bytes(F.col("total"))).alias("back"),
                    windowed_key_customer(windowed_key(F.col("customer"), F.col("ws"))).alias("c"),
                    windowed_key_start(windowed_key(F.col("customer"), F.col("ws"))).alias("w")).collect()
    assert out[0]["v"] == "00000000000000FA" and out[1]["v"] == "FFFFFFFFFFFFFFFF"
    assert out[0]["k"] == "5A6FC3AB0000016C831FE000"
    assert [(r["back"], r["c"], r["w"]) for r in out] == [(250, "Zoë", 1565568000000), (-1, "a", 0)]


def test_compaction_is_idempotent(spark):
    ts = pd.Timestamp("2024-01-01", tz="UTC").to_pydatetime()
    log = spark.createDataFrame([(b"k", b"1", "t", 0, 0, ts, 0, None), (b"k", b"2", "t", 0, 5, ts, 0, None),
                                 (b"j", b"3", "t", 1, 0, ts, 0, None), (b"j", None, "t", 1, 9, ts, 0, None)], LOG)
    once = compact(log)
    assert [(r["key"], r["value"]) for r in once.collect()] == [(b"k", b"2")]
    assert sorted(map(tuple, compact(once).collect())) == sorted(map(tuple, once.collect()))


def test_bucketed_running_sum_equals_plain_running_sum(spark):
    rng = random.Random(7)
    rows = []
    for seq in rng.sample(range(10_000), 600):
        customer = "hot" if rng.random() < 0.4 else f"c{rng.randrange(20)}"
        rows.append((seq, customer, rng.randrange(-50, 100)))
    df = spark.createDataFrame(rows, "seq long, customer string, amount long")
    got = {r["seq"]: r["total"] for r in running_sum(df, ["customer"], ["seq"], "amount", seq_bucket("seq", 37)).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "customer", "amount"]).sort_values("seq")
    pdf["total"] = pdf.groupby("customer")["amount"].cumsum()
    assert got == dict(zip(pdf["seq"], pdf["total"]))


def test_running_sum_cuts_long_keys_only_and_starts_from_earlier_sums(spark):
    rows = [(i, c, i + 1) for i in range(60) for c in ("hot", "b", None)]
    df = spark.createDataFrame(rows, "seq long, customer string, amount long")
    long = spark.createDataFrame([("hot",)], "customer string")
    before = spark.createDataFrame([("hot", 1000), ("b", 500)], "customer string, amount long")
    summed = running_sum(df, ["customer"], ["seq"], "amount", seq_bucket("seq", 7), long=long, before=before)
    start = {"hot": 1000, "b": 500, None: 0}
    assert {(r["seq"], r["customer"]): r["total"] for r in summed.collect()} == {
        (i, c): start[c] + (i + 1) * (i + 2) // 2 for i, c, _ in rows}


def test_running_sum_joins_its_rows_with_nothing(spark):
    df = spark.range(100).selectExpr("id as seq", "id % 3 as customer", "id as amount")
    plan = running_sum(df, ["customer"], ["seq"], "amount", seq_bucket("seq", 7))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_window_total_updates_count_what_compaction_removes(spark):
    from acctflow.functions.binary import windowed_key
    from acctflow.operators.compaction import window_total_updates
    # Made-up log records: (offset, customer, window start, value); one row is repeated whole.
    rows = [(1, "ann", 0, b"a"), (2, "ann", 0, None), (3, "ann", 0, b"c"), (3, "ann", 0, b"c"), (4, "bo", -5, b"x"), (6, "bo", -5, None)]
    log = spark.createDataFrame(rows, "offset bigint, customer string, start bigint, value binary").select(
        F.lit("customer-rolling-total-topic").alias("topic"), F.lit(0).alias("partition"), "offset", "value",
        windowed_key(F.col("customer"), F.col("start")).alias("key"))
    assert sorted(map(tuple, window_total_updates(log).collect())) == [("ann", 0, 3, 2), ("bo", -5, 2, 2)]


def test_first_use_of_codes_against_their_first_label(spark):
    # Made-up arrivals and labels.
    txn = spark.createDataFrame([("a", 5), ("a", 9), ("b", 5), ("c", 1), ("d", 3), (None, 0)], "category string, arrival int")
    labels = spark.createDataFrame([("a", 5, "A", False), ("a", 6, "AA", False), ("b", 1, None, True), ("b", 6, "", False),
                                    ("d", 1, None, True)], "code string, arrival int, label string, is_delete boolean")
    updates = labels.withColumns({"partition": F.lit(0), "offset": F.col("arrival")})
    assert sorted(map(tuple, cat.first_use(txn, updates).collect())) == [
        ("a", 5, 5, "A", False), ("b", 5, 6, "", True), ("c", 1, None, None, True), ("d", 3, None, None, True)]


def test_miskeyed_transactions_compare_bytes(spark):
    from acctflow.operators.reports import miskeyed_transactions
    # Made-up records: (offset, key, customer as JSON).
    rows = [(0, b"ann", '"ann"'), (1, b"Ann", '"ann"'), (2, None, '"ann"'), (3, None, "null"), (4, b"7", "7"), (5, b"", "null")]
    log = spark.createDataFrame(rows, "offset bigint, key binary, c string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "key", F.current_timestamp().alias("timestamp"),
        F.encode(F.concat(F.lit('{"amount":1,"occurred":1,"customer":'), "c", F.lit("}")), "UTF-8").alias("value"))
    assert sorted(r["offset"] for r in miskeyed_transactions(log).collect()) == [1, 2, 5]
