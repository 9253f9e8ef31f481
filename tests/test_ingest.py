"""Validation of transaction payloads, quarantine and delivery dedup."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctflow.operators.ingest import _plain_object, ingest_transactions, rejected_transactions, validate_log
from acctflow.plans import batch
from acctflow.schemas import LOG, TXN_FIELDS
from tests import brute
from tests.compare import assert_same, rows, spark_rows

# Payloads and the expected outcome: accepted values or the rejection reason.
# Invented for the test.
CASES = [
    (b'{"customer":"a","amount":5,"category":"X","occurred":1}', ("a", 5, "X", 1)),
    (b'{"customer":"a"}', ("a", 0, None, 0)),
    (b'{"customer":7,"amount":null}', ("7", 0, None, 0)),
    (b'{"customer":"a","amount":"5"}', ("a", 5, None, 0)),
    (b'{"customer":"a","amount":-5.9}', ("a", -5, None, 0)),
    (b'{"customer":"a","amount":"5.9"}', ("a", 5, None, 0)),
    (b'{"customer":1.50,"category":-2e3}', ("1.50", 0, "-2e3", 0)),
    (b'{"customer":"1.50 \\"2.0\\\\","amount":2.5}', ('1.50 "2.0\\', 2, None, 0)),
    (b'{"amount":0.99999999999999999999,"occurred":2.99999999999999999999}', (None, 0, None, 2)),
    (b'{"amount":"5\\n"}', "bad_number"),
    (b'{"amount":1,"amount":2}', (None, 2, None, 0)),
    (b'  {\n "occurred" : 1718050718360.9 }\n', (None, 0, None, 1718050718360)),
    (b'{"amount":"-2147483648.7"}', (None, -2147483648, None, 0)),
    (b'{"amount":3000000000}', "bad_number"),
    (b'{"amount":true}', "bad_number"),
    (b'{"amount":"null"}', "bad_number"),
    (b'{"amount":{"n":1}}', "bad_number"),
    (b'{"occurred":"soon"}', "bad_number"),
    (b'{"amount":5,"x":1}', "unknown_field"),
    (b'{"Amount":1}', "unknown_field"),
    (b'{"occurred":-1}', "bad_time"),
    (b'{"occurred":9223372036854775807}', "bad_time"),
    (b'{"occurred":253402300800000}', "bad_time"),
    (b'{"occurred":"253402300799999.9"}', (None, 0, None, 253402300799999)),
    (b'{"customer":', "malformed"),
    (b"{'amount':1}", "malformed"),
    (b'[{"amount":1}]', "malformed"),
    (b'null', "malformed"),
    (b'"text"', "malformed"),
    (b'{"amount":1} trailing', "malformed"),
    (b'{"amount":1}{"amount":2}', "malformed"),
    (b'{"amount":1} junk}', "malformed"),
    (b'{"amount":1},{"amount":2}', "malformed"),
    (b'{"amount":NaN}', "malformed"),
    (b'{"amount":1,}', "malformed"),
    (b'{"amount":1"occurred":2}', "malformed"),
    (b'{"amount":01}', "malformed"),
    (b'{"customer":"a\nb"}', "malformed"),
    (b'{' + b'"amount":1,' * 40 + b'"amount":3}', (None, 3, None, 0)),
    (b'', "empty"),
    (None, "empty"),
]


@pytest.fixture(scope="module")
def case_log(spark):
    data = [(b"k", v, "transaction-topic", 0, i, pd.Timestamp("2024-01-01", tz="UTC").to_pydatetime(), 0, [])
            for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(data, LOG)


def test_each_payload_gets_its_outcome(case_log):
    got = {r["offset"]: r for r in validate_log(case_log).collect()}
    for i, (_, expected) in enumerate(CASES):
        r = got[i]
        if isinstance(expected, str):
            assert r["reason"] == expected, (CASES[i][0], r["reason"])
            assert r["customer"] is None and r["amount"] is None
        else:
            assert r["reason"] is None, (CASES[i][0], r["reason"])
            assert (r["customer"], r["amount"], r["category"], r["occurred"]) == expected


def test_plain_payloads_are_recognised_in_one_match(spark):
    # Payloads made up for the test.
    plain = ['{"customer":"a","amount":5,"category":null,"occurred":1}', ' {\n "amount" : -7 ,\n "customer" : "é }" }\n']
    other = ['{"amount":5,"x":1}', '{"amount":1.5}', '{"amount":-0}', '{"customer":"a\\"b"}', '{"amount":1}{"amount":2}', '{"amount":1,}', None]
    log = spark.createDataFrame([(t,) for t in plain + other], "t string")
    got = [r[0] for r in log.select(_plain_object(F.col("t"), TXN_FIELDS)).collect()]
    assert got == [True] * len(plain) + [False] * len(other)


def test_python_rules_agree_on_cases():
    for value, expected in CASES:
        reason, vals = brute.judge(value)
        assert (reason if isinstance(expected, str) else vals) == expected, value


def _log_pdf(data_dir):
    return pq.read_table(os.path.join(data_dir, "txn_log.parquet")).to_pandas()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_ingest_and_quarantine_partition_the_log(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = _log_pdf(data_dir)
    recs = brute.records(pdf)
    exp_ok, exp_bad = [], []
    for r in recs:
        reason, vals = brute.judge(r.value)
        if reason is None:
            exp_ok.append((r.partition, r.offset, r.timestamp, *vals, brute.utc(vals[3])))
        else:
            exp_bad.append((r.partition, r.offset, r.timestamp, r.value, reason))
    log = spark.read.schema(LOG).parquet(os.path.join(data_dir, "txn_log.parquet"))
    assert_same(spark_rows(ingest_transactions(log)), rows(exp_ok))
    assert_same(spark_rows(rejected_transactions(log)), rows(exp_bad))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_log_totals_count_each_delivery_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counted = brute.counted(_log_pdf(data_dir))
    totals = Counter()
    for _, (customer, amount, _, _) in counted:
        if customer is not None:
            totals[customer] += amount
    assert_same(spark_rows(batch.log_customer_totals(spark, data_dir)), rows(totals.items()))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drop_redeliveries_keeps_earliest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = _log_pdf(data_dir)
    best = {}
    for r in brute.records(pdf):
        did = brute.delivery_id(r.headers)
        k = ("d", did) if did is not None else ("r", r.topic, r.partition, r.offset)
        order = (r.timestamp, r.partition, r.offset)
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    expected = rows((r.partition, r.offset) for _, r in best.values())
    got = spark_rows(batch.drop_redeliveries(spark, data_dir).select("partition", "offset"))
    assert_same(got, expected)
    again = batch.drop_redeliveries(spark, data_dir)
    assert again.count() == sum(expected.values())


def test_unknown_payload_fields(spark, odd_dir):
    pdf = _log_pdf(odd_dir)
    counts = Counter()
    for r in brute.records(pdf):
        if r.value is None:
            continue
        try:
            obj = brute.json.loads(r.value.decode("utf-8"), object_pairs_hook=brute._Pairs,
                                   parse_constant=brute._strict_constant)
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(obj, brute._Pairs):
            for k in {k for k, _ in obj} - set(brute.FIELDS):
                counts[k] += 1
    assert_same(spark_rows(batch.unknown_payload_fields(spark, odd_dir)), rows(counts.items()))


def test_rejected_reason_summary_counts_quarantine(spark, odd_dir):
    bad = batch.rejected_transactions(spark, odd_dir)
    summary = batch.rejected_reason_summary(spark, odd_dir)
    assert summary.agg(F.sum("records")).first()[0] == bad.count()
