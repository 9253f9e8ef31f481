"""Log-based reports against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctflow.operators import categories as cat
from acctflow.plans import batch, inputs
from tests import brute
from tests.compare import assert_same, rows, spark_rows

FOLDERS = ["sf_small", "odd_dir"]


def pdf_of(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pandas()


def ms(ts) -> int:
    return int(ts.timestamp() * 1000) if ts.microsecond % 1000 == 0 else int(ts.value // 1_000_000)


def window_of(occurred: int) -> int:
    return occurred - occurred % brute.WINDOW_MS


def current_labels(cat_pdf):
    best = {}
    for r in cat_pdf.itertuples(index=False):
        if r.key is None:
            continue
        code = r.key.decode("utf-8")
        order = (r.timestamp, r.partition, r.offset)
        if code not in best or order > best[code][0]:
            best[code] = (order, None if r.value is None else r.value.decode("utf-8"))
    return {c: v for c, (_, v) in best.items() if v is not None}


def label_at(cat_pdf, code, t):
    best = None
    for r in cat_pdf.itertuples(index=False):
        if r.key is None or r.key.decode("utf-8") != code or r.timestamp > t:
            continue
        order = (r.timestamp, r.partition, r.offset)
        if best is None or order > best[0]:
            best = (order, None if r.value is None else r.value.decode("utf-8"))
    return None if best is None else best[1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_window_totals_and_late_records(spark, request, folder):
    d = request.getfixturevalue(folder)
    counted = brute.counted(pdf_of(d, "txn_log"))
    win, late = Counter(), []
    for r, (customer, amount, _, occurred) in counted:
        ws = window_of(occurred)
        if customer is not None:
            win[(customer, ws, ws + brute.WINDOW_MS)] += amount
        arrival = ms(r.timestamp)
        if arrival >= ws + brute.WINDOW_MS:
            late.append((r.partition, r.offset, customer, occurred, r.timestamp, ws, arrival - occurred))
    assert_same(spark_rows(batch.log_window_totals(spark, d)), rows((*k, v) for k, v in win.items()))
    assert_same(spark_rows(batch.late_records(spark, d)), rows(late))


@pytest.mark.parametrize("folder", FOLDERS)
def test_redelivery_report(spark, request, folder):
    d = request.getfixturevalue(folder)
    seen = defaultdict(list)
    for r in brute.records(pdf_of(d, "txn_log")):
        did = brute.delivery_id(r.headers)
        if did is not None:
            seen[did.decode("utf-8")].append(r.timestamp)
    expected = [(k, len(v), min(v), max(v)) for k, v in seen.items() if len(v) >= 2]
    assert_same(spark_rows(batch.redelivery_report(spark, d)), rows(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_totals_as_of_arrival(spark, request, folder):
    d = request.getfixturevalue(folder)
    cut = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    got = Counter()
    for r, (customer, amount, _, _) in brute.counted(pdf_of(d, "txn_log")):
        if customer is not None and r.timestamp <= cut:
            got[customer] += amount
    assert_same(spark_rows(batch.totals_as_of_arrival(spark, d)), rows(got.items()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_codes_and_spend_by_label_window(spark, request, folder):
    d = request.getfixturevalue(folder)
    cats = pdf_of(d, "category_log")
    labels = current_labels(cats)
    counted = brute.counted(pdf_of(d, "txn_log"))
    unknown = defaultdict(lambda: [0, 0])
    spend = Counter()
    for r, (_, amount, category, occurred) in counted:
        if category is not None and category not in labels:
            unknown[category][0] += 1
            unknown[category][1] += amount
        label = label_at(cats, category, r.timestamp) if category is not None else None
        spend[(label if label is not None else category, window_of(occurred))] += amount
    assert_same(spark_rows(batch.unknown_category_codes(spark, d)),
                rows((k, n, t) for k, (n, t) in unknown.items()))
    assert_same(spark_rows(batch.spend_by_category_window(spark, d)), rows((*k, v) for k, v in spend.items()))


def test_enrich_as_of_arrival_matches_python(spark, sf_small):
    cats = pdf_of(sf_small, "category_log")
    expected = []
    for r in brute.records(pdf_of(sf_small, "txn_log")):
        reason, vals = brute.judge(r.value)
        if reason is None:
            customer, amount, category, occurred = vals
            label = label_at(cats, category, r.timestamp) if category is not None else None
            expected.append((r.partition, r.offset, customer, amount,
                             label if label is not None else category, occurred))
    assert_same(spark_rows(batch.enrich_as_of_arrival(spark, sf_small)), rows(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_name_variants(spark, request, folder):
    d = request.getfixturevalue(folder)
    names = Counter(vals[0] for _, vals in brute.counted(pdf_of(d, "txn_log")) if vals[0] is not None)
    groups = defaultdict(list)
    for name, n in names.items():
        groups[unicodedata.normalize("NFC", name).strip().lower()].append(n)
    expected = [(k, len(v), sum(v)) for k, v in groups.items() if len(v) >= 2]
    assert_same(spark_rows(batch.customer_name_variants(spark, d)), rows(expected))


def test_approx_active_customers_within_bounds(spark, sf_mid):
    exact = Counter()
    per_window = defaultdict(set)
    for _, (customer, _, _, occurred) in brute.counted(pdf_of(sf_mid, "txn_log")):
        if customer is not None:
            per_window[window_of(occurred)].add(customer)
    exact = {k: len(v) for k, v in per_window.items()}
    got = dict(tuple(r) for r in batch.approx_active_customers_per_window(spark, sf_mid).collect())
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n < 100:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_reconciliation_and_upsert(spark, request, folder):
    d = request.getfixturevalue(folder)
    published = {r["customer"]: r["total"] for r in batch.current_totals_from_log(spark, d).collect()}
    counted = brute.counted(pdf_of(d, "txn_log"))
    recomputed = Counter()
    for _, (customer, amount, _, _) in counted:
        if customer is not None:
            recomputed[customer] += amount
    expected = []
    for c in set(published) | set(recomputed):
        p, q = published.get(c), recomputed.get(c)
        if p != q:
            expected.append((c, p, q, (q or 0) - (p or 0)))
    assert_same(spark_rows(batch.balance_reconciliation(spark, d)), rows(expected))

    tl = pdf_of(d, "total_log")
    cutoff = tl["timestamp"].max()
    delta = Counter()
    for r, (customer, amount, _, _) in counted:
        if customer is not None and r.timestamp > cutoff:
            delta[customer] += amount
    merged = {c: (None if t is None else t + delta.get(c, 0)) for c, t in published.items()}
    for c, v in delta.items():
        merged.setdefault(c, v)
    table = batch.upsert_current_totals(spark, d)
    assert_same(spark_rows(table), rows(merged.items()))
    assert_same(spark_rows(batch.upsert_current_totals(spark, d)), spark_rows(table))


def test_rejected_reason_summary_matches_python(spark, odd_dir):
    counts = Counter()
    for r in brute.records(pdf_of(odd_dir, "txn_log")):
        reason, _ = brute.judge(r.value)
        if reason is not None:
            counts[(r.timestamp.date(), reason)] += 1
    assert_same(spark_rows(batch.rejected_reason_summary(spark, odd_dir)),
                rows((*k, v) for k, v in counts.items()))


def test_generic_ingestion_types_by_caller_schema(spark, sf_small):
    got = batch.ingest_json_log(spark, sf_small)
    assert dict(got.dtypes)["amount"] == "bigint"
    typed = batch.ingest_transactions(spark, sf_small)
    # 64-bit amounts accept what the transaction rules reject as beyond 32 bits.
    in_range = got.filter(F.col("occurred").between(0, brute.MAX_MS)
                          & F.col("amount").between(-(2 ** 31), 2 ** 31 - 1))
    assert_same(spark_rows(in_range.select("partition", "offset", "customer", "occurred")),
                spark_rows(typed.select("partition", "offset", "customer", "occurred")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_spend_and_activity_summary(spark, request, folder):
    d = request.getfixturevalue(folder)
    daily = defaultdict(lambda: [0, 0])
    summary = {}
    for r, (customer, amount, _, occurred) in brute.counted(pdf_of(d, "txn_log")):
        if customer is None:
            continue
        day = brute.utc(occurred).date()
        daily[(customer, day)][0] += amount
        daily[(customer, day)][1] += 1
        s = summary.setdefault(customer, [0, 0, occurred, occurred, r.timestamp, r.timestamp])
        s[0] += 1
        s[1] += amount
        s[2], s[3] = min(s[2], occurred), max(s[3], occurred)
        s[4], s[5] = min(s[4], r.timestamp), max(s[5], r.timestamp)
    assert_same(spark_rows(batch.daily_spend_by_customer(spark, d)),
                rows((c, day, t, n) for (c, day), (t, n) in daily.items()))
    assert_same(spark_rows(batch.customer_activity_summary(spark, d)),
                rows((c, *v) for c, v in summary.items()))


def test_a_large_label_history_is_merged_in_time_order(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        txn, updates = inputs.accepted(spark, folder).withColumnRenamed("timestamp", "arrival"), inputs.updates(spark, folder)
        looked_up = cat.enrich_as_of_arrival(txn, updates)
        merged = cat.enrich_as_of_arrival(txn, updates, limit_bytes=0)
        assert merged.columns == looked_up.columns
        assert_same(spark_rows(merged), spark_rows(looked_up))
