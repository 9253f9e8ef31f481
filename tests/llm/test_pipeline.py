"""Stages of the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    """Two documents without an id, and one row that comes twice."""
    r = random.Random(6)
    a, b, c = (" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(3))
    return spark.createDataFrame([(None, a, "s"), (None, b, "s"), (5, c, "s"), (5, c, "s")], "doc_id bigint, text string, source string")


def test_one_of_each_group_stays(spark, docs):
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.distinct().collect()))


def test_a_document_with_an_id_stands_for_its_group(spark, docs):
    copies = docs.selectExpr("coalesce(doc_id, 7) doc_id", "text", "source").unionByName(docs)
    got = corpus_pipeline.keep_one_of_each_group(spark, copies, "").collect()
    assert sorted(r["doc_id"] for r in got) == [5, 7, 7]


def test_rows_come_as_often_as_the_mix_takes_them(spark, docs):
    got = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert sum(got.values()) == 6  # half as many words again as there are
    assert all(n <= 2 * docs.filter(docs.text == t).count() for t, n in got.items()) and len(got) == 3


def test_stages_keep_columns_of_any_name(spark, docs):
    named = docs.selectExpr("*", "11 _row", "12 _key", "13 _id", "14 _times", "15 _copy", "16 _copies", "17 n_chars", "18 _drop", "19 _host")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_sources, corpus_pipeline.drop_boilerplate_lines):
        got = stage(spark, named, "")
        assert got.columns == named.columns
        assert {tuple(r)[3:9] for r in got.collect()} == {(11, 12, 13, 14, 15, 16)}


def test_stages_take_an_empty_table(spark, docs, sf_small):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.selectExpr("*", "1 n_chars").limit(0), sf_small).count() == 0


def test_an_article_in_many_copies_and_editions_keeps_a_whole_document(spark, sf_small):
    """A clean text with 100 copies, and five editions of one article on one host, reach the end of the filtering stages."""
    table = corpus_pipeline.jobs.table(spark, sf_small, "documents")
    clean = table.join(corpus_pipeline.jobs.trusted_ids(spark, sf_small), "doc_id").filter("n_chars between 600 and 3000")
    a, b = [r["text"] for r in clean.orderBy("doc_id").select("text").distinct().limit(2).collect()]
    lines = [b[i:i + 90] for i in range(0, len(b), 90)]
    rows = [(10 ** 6 + i, a, "en", "many", len(a)) for i in range(100)]
    rows += [(2 * 10 ** 6 + i, "\n".join([f"Edition {i}", *lines]), "en", "src1", len(b)) for i in range(5)]
    docs = table.unionByName(spark.createDataFrame(rows, table.schema))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf_small).checkpoint()
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert a in left.values()
    assert any(t.endswith("\n".join(lines)) for t in left.values())
