"""Resampling, packing and phrase mining against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from acctflow.llm import packing, phrases, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, rank string, words int, task string, length int"


def texts() -> list[str | None]:
    r = random.Random(8)
    word = lambda: r.choice(["the", "of", "New", "York", "São", "Paulo", "don't", "x1", "ÉTÉ", "日本語", "b" * r.randint(1, 40)])
    base = [" ".join(word() + r.choice(["", "", "", ",", ". ", "\n", "\t"]) for _ in range(n)) for n in (1, 2, 3, 19, 20, 21, 60, 300, 300, 900)]
    return [None, "", " \n\t ", *base, base[7], base[7], "new york. New York", "a\x00b\x7fc", "w" * 3000, "!?", "<|endoftext|> a", "c d " * 700]


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "r", 1, "t", 2) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts())]
    return [*found, found[9], (None, texts()[9], "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def features(text: str | None) -> list[str]:
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def test_resampling_equals_plain_counts(spark, docs, rows):
    target = ["New York, New York", "the of the São Paulo", None]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, buckets=97).collect()
    bucket = lambda f: zlib.crc32(f.encode()) % 97
    own = Counter(bucket(f) for _, t, _ in rows for f in features(t))
    aim = Counter(bucket(f) for t in target for f in features(t))
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * (own.total() + 97) / ((own[b] + 1) * (aim.total() + 97)))) for b in range(97)}
    expected = []
    for i, t, _ in rows:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features(t))
        n = len([f for f in features(t) if " " not in f])
        expected.append((i, n, len(features(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0] is None, e[0]))
    order = able[:40 * len(able) // 100]
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == order
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(order) + 1))


def test_interning_tells_equal_hashes_apart():
    data = np.frombuffer(b"abcdefghij abcdefghik abcdefghij ab" + bytes(8), np.uint8)
    start, size = np.array([0, 11, 22, 33]), np.array([10, 10, 10, 2])
    slot, owner = resampling.intern(np.full(4, 6, np.uint64), data, start, size)
    assert slot[0] == slot[2] and len(set(slot)) == 3 and (owner >= 0).sum() == 3


def test_resampling_takes_empty_tables(spark, docs):
    none = docs.limit(0)
    assert resampling.resample(none, docs).collect() == []
    assert resampling.resample(docs, none).count() == docs.count()


def test_packing_places_every_token_once(docs, rows, tokenizer_path):
    length = 256
    got = packing.pack_documents(docs, tokenizer_path, length=length, with_ids=True).collect()
    tok = Tokenizer.from_file(tokenizer_path)
    ids_of = {t: [*tok.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    copies = Counter(i for i, _, _ in rows)
    for i, t, _ in rows:
        found = Counter((r["start"], tuple(r["ids"]), r["doc_tokens"]) for r in by_doc[i])
        ids = ids_of[t]
        assert found == Counter({(a, tuple(ids[a:a + length]), len(ids)): copies[i] for a in range(0, len(ids), length)})
    for spans in by_sequence.values():
        ends = [0]
        for offset, n in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] <= length
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_packing_leaves_little_room():
    r = np.random.default_rng(3)
    counts = np.bincount(np.minimum(r.geometric(0.004, 20000), 1024), minlength=1025)
    filled = Counter()
    plan = packing.plan(counts, 1024).tolist()
    for (n, rank, copies, first, _), after in zip(plan, [*plan[1:], [0] * 5], strict=True):
        end = after[1] if after[0] == n else counts[n]
        for sequence in range(first, first + (end - rank) // copies):
            filled[sequence] += copies * n
    assert filled.total() == (counts * np.arange(1025)).sum() and max(filled.values()) <= 1024
    assert filled.total() > 0.99 * 1024 * len(filled)


def test_packing_takes_an_empty_table(docs, tokenizer_path):
    assert packing.pack_documents(docs.limit(0), tokenizer_path).collect() == []


def brute_phrases(rows, min_count: int, top: int) -> set[tuple]:
    f, n = Counter(), Counter()
    for _, t, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (t or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = defaultdict(list)
    candidates = {p: a for p, a in f.items() if a >= min_count and len(p[1]) > 1}
    for (lang, p), a in candidates.items():
        inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(x == lang and b >= a and inside(q) for (x, q), b in candidates.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("how", [{"shards": 2}, {"shards": 50}, {"known_limit": 60}, {"known_limit": 1}])
def test_collocations_equal_plain_counts(docs, rows, how):
    """Mined in two shards, in more shards than the support, and with limits that force the other ways to count."""
    got = phrases.collocations(docs, min_count=6, top=40, **how).collect()
    assert len(got) > 40 and {tuple(r) for r in got} == brute_phrases(rows, 6, 40) and len(got) == len(set(got))


def test_collocations_of_languages_with_few_words(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("so it goes on and on", "en"), ("na ja", "de"), ("oui", "fr"), ("", "it"), (None, None)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    assert {tuple(r) for r in phrases.collocations(docs, min_count=3).collect()} == brute_phrases(rows, 3, 2000)


def test_phrases_are_counted_in_bounded_parts():
    """However much text a task gets, it holds one part of it at a time."""
    texts = pa.record_batch([pa.array([np.arange(1 << 16, dtype=np.int32).tobytes()] * 200)], ["words"])
    sizes = [len(s) for s in phrases._streams(iter([texts]))]
    assert sum(sizes) == 200 << 16 and max(sizes) * 4 <= 1 << 23


def test_collocations_take_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).collect() == []
