"""Document operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from acctflow.llm import line_dedup, mixing, quality, sharding, simhash, winnowing

SCHEMA = "doc_id bigint, text string, source string, _id string, fp int, size string, shard int, host string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    base = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 19, 20, 40, 200, 900)]
    return [None, "", " \t\n", *base, base[5], base[5], base[6] + " end", base[7].replace("a", "A"),
            "x y z " * 40, "same line\nsame line\n\nother $$$ <b>", "\U0001f600 a\x0bb\x0cc", "w" * 5000]


def table(spark, rows):
    """Documents with columns that bear the names operators use inside."""
    return spark.createDataFrame([(i, t, s, "x", 1, "s", 7, None) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(texts())]
    return table(spark, [*rows, rows[6]]).repartition(3)


def simhash_of(text: str | None) -> int:
    w = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not w:
        return 0
    runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_equal_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {i: simhash_of(t) for i, t in enumerate(texts())}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert len(got) == len(prints) + 1
    assert {(r["doc_id"], r["fp"] % (1 << 64), r["component_id"]) for r in got} == {(i, prints[i], group[i]) for i in prints}


def test_covering_masks_miss_no_pair():
    r = random.Random(1)
    masks = simhash.covering_masks(list(range(64)), 3)
    assert all(28 <= 64 - m.bit_count() <= 32 for m in masks)
    for _ in range(3000):
        differ = sum(1 << b for b in r.sample(range(64), 3))
        first = next(m for m in masks if not m & differ)
        free = [b for b in range(64) if not first >> b & 1]
        finer = simhash.covering_masks(free, 3)
        assert any(not m & differ for m in finer) and all(len(free) - m.bit_count() <= 16 for m in finer)


def test_large_table_keys_are_divided(spark):
    r = random.Random(2)
    prints = sorted({r.getrandbits(7) | 5 << 40 for _ in range(60)} | {r.getrandbits(63) for _ in range(40)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), group_limit=4).collect()
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_quality_counts(spark, docs):
    trusted = spark.createDataFrame([(i,) for i in range(3, 11)], "doc_id bigint")
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, trusted).collect()}
    for i, t in enumerate(texts()):
        w, r = WORDS.findall(t or ""), got[i]
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        many = Counter(windows)
        repeat = len({k + j for k, x in enumerate(windows) if many[x] > 1 for j in range(8)})
        lines = [x for x in (t or "").split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), repeat), i
        assert r["base_failed"] == (len(w) < 20 or 100 * repeat > 30 * len(w))
    assert quality.keep_good(docs, trusted).columns == docs.columns
    assert not quality.log_ratios(docs, trusted.limit(0)).any()


def test_quality_tells_junk_from_trusted_text(spark):
    r = random.Random(3)
    good = lambda: " ".join(r.choice("ka lo mi sun ter vad wol xen".split()) + r.choice(("", "", ".")) for _ in range(60))
    rows = [(i, good() if i % 4 else good().replace(" ", " ||| "), "s") for i in range(200)]
    trusted = spark.createDataFrame([(i,) for i in range(1, 100) if i % 4], "doc_id bigint")
    kept = {x["doc_id"] for x in quality.judge_quality(table(spark, rows), trusted).filter("kept").collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_quality_tells_unnatural_order_from_trusted_text(spark):
    """Junk made up of the trusted words, each said three times in a row."""
    r = random.Random(4)
    vocabulary = [a + b for a in "ka lo mi sun ter vad wol xen".split() for b in "ra ne sto lim".split()]

    def good():
        at = r.randrange(32)
        return [vocabulary[(at := at * 5 + r.choice((1, 3, 9, 17))) % 32] for _ in range(60)]

    def junk():
        return [w for w in r.choices(vocabulary, k=20) for _ in range(3)]

    rows = [(i, " ".join(good() if i % 8 else junk()), "s") for i in range(400)]
    trusted = spark.createDataFrame([(i,) for i in range(1, 200) if i % 8], "doc_id bigint")
    got = quality.judge_quality(table(spark, rows), trusted).collect()
    assert not any(x["base_failed"] for x in got)
    assert {x["doc_id"] for x in got if x["kept"]} == {i for i in range(400) if i % 8}


@pytest.mark.parametrize("row_bytes", [32, 1 << 20])
def test_quality_counts_all_trusted_documents(spark, monkeypatch, row_bytes):
    """With every document trusted, both shares are equal, also when the ids are too many to broadcast."""
    monkeypatch.setattr(quality, "TRUSTED_ROW_BYTES", row_bytes)
    rows = spark.range(200_100).selectExpr("id doc_id", "concat('w', id % 100) text")
    assert np.allclose(quality.log_ratios(rows, rows.select("doc_id")), 0, atol=1e-9)


def test_quality_splits_texts_once_per_pass(spark, monkeypatch):
    splits, words = [], quality.words
    monkeypatch.setattr(quality, "words", lambda text: splits.append(text) or words(text))
    rows = table(spark, [(i, f"one two three {i}", "s") for i in range(4)])
    quality.log_ratios(rows, rows.select("doc_id").limit(2))
    assert len(splits) == 2  # for the keys that find copies, and for the grams


def test_quality_verdicts_ignore_copies(spark):
    """A clean, unlabelled text is kept however many copies and near copies of it there are."""
    r = random.Random(9)
    vocabulary = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]
    prose = lambda: r.choices(vocabulary, k=80)
    own = [*r.choices(vocabulary, k=72), *("".join(r.choices("stuvwxyz", k=5)) for _ in range(8))]
    edited = lambda: " ".join([*own[:(i := r.randrange(80))], "edit", *own[i + 1:]])
    others = [(i, " ".join(prose()), "s") for i in range(300)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id bigint")
    scores = {}
    for name, copies in (("one", [" ".join(own)]), ("copies", [" ".join(own)] * 100), ("near copies", [" ".join(own), *(edited() for _ in range(99))])):
        got = quality.judge_quality(table(spark, [*others, *((1000 + i, t, "s") for i, t in enumerate(copies))]), trusted).collect()
        scores[name] = next(x["score"] for x in got if x["doc_id"] == 1000)
        assert all(x["kept"] for x in got), (name, scores)
    assert abs(scores["copies"] - scores["one"]) < 0.001 and abs(scores["near copies"] - scores["one"]) < 0.25


def boilerplate_of(pages: list[str], ratio: float, least: int) -> set[str]:
    """The boilerplate lines of one host, from its different pages."""
    lines = [{x.strip(" \t\n\x0b\x0c\r"): len(x) for x in p.split("\n") if x.strip(" \t\n\x0b\x0c\r")} for p in set(pages)]
    common = lambda n: {x for x, c in n.items() if c >= least and c > ratio * len(lines)}
    repeated = common(Counter(x for p in lines for x in p))
    counts, editions = Counter(), set()
    for p in lines:
        held = [x for x in p if x in repeated]
        if sum(p[x] for x in held) > 0.8 * sum(p.values()):
            editions.update(held)
        else:
            counts.update(held)
    return common(counts + Counter(editions))


@pytest.mark.parametrize("seed", range(3))
def test_boilerplate_equals_plain_counts(spark, seed):
    r = random.Random(seed)
    line = lambda n: " ".join("".join(r.choices("abcdef", k=4)) for _ in range(r.randint(2, 9))) + str(n)
    menu, story = [line(i) for i in range(6)], [line(i) for i in range(12)]
    page = lambda: "\n".join([*r.sample(menu, r.randint(0, 4)), *(line(i) for i in range(r.randint(1, 8)))])
    rows = [(i, page(), r.choice(["a", "b", None])) for i in range(90)]
    rows += [(100 + i, "\n".join([f"Edition {i}", *story]), "a") for i in range(5)]
    got = {x["doc_id"]: x["text"] for x in line_dedup.drop_boilerplate(table(spark, rows), max_ratio=0.1).collect()}
    for host in ("a", "b", None):
        gone = boilerplate_of([t for _, t, h in rows if h == host], 0.1, 3)
        assert gone and not gone & set(story)
        for i, text, h in rows:
            if h == host:
                assert got[i] == "\n".join(x for x in text.split("\n") if x not in gone)


def test_boilerplate_takes_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, f"Menu\nown line of page {i}", "a", i, "k") for i in range(9)], "doc_id int, text string, source string, _found int, _host string")
    got = line_dedup.drop_boilerplate(rows).collect()
    assert {tuple(r) for r in got} == {(i, f"own line of page {i}", "a", i, "k") for i in range(9)}


def test_boilerplate_lines_go(spark):
    rows = [(i, f"Menu \nown {i}\n\nFooter", "a") for i in range(8)] + [(100 + i, "Copy\nof one text", "a") for i in range(30)]
    rows += [(200, "Menu\nelsewhere", None), (201, None, "a"), (202, "Menu", "a")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(table(spark, rows), max_ratio=0.5).collect()}
    assert got == {**{i: f"own {i}\n" for i in range(8)}, **{100 + i: "Copy\nof one text" for i in range(30)},
                   200: "Menu\nelsewhere", 201: None, 202: ""}


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_minimax(seed):
    r = np.random.default_rng(seed)
    sizes, shards = r.integers(0, 50, 12), 4
    if seed == 5:
        sizes[3] = 1000
    ends = [0, *sharding.cuts(sizes, shards)]
    largest = max(sizes[a:b].sum() for a, b in zip(ends, ends[1:], strict=False))

    def best(at, left):
        if left == 1:
            return sizes[at:].sum()
        return min(max(sizes[at:e].sum(), best(e, left - 1)) for e in range(at, len(sizes) + 1))

    assert ends[-1] == len(sizes) and largest == best(0, shards)


def test_shards_keep_equal_texts_together(docs):
    got = sharding.shard_documents(docs, 3).collect()
    assert len(got) == docs.count()
    for s in {r["shard"] for r in got}:
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    of = {}
    for r in got:
        t = (texts()[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(t) + 1, zlib.crc32(t))
        assert of.setdefault(t, r["shard"]) == r["shard"]


@pytest.mark.parametrize("seed", range(8))
def test_fit_meets_the_budget(seed):
    r = np.random.default_rng(seed)
    lengths = np.unique(r.integers(0, 40, 12))
    counts = r.integers(1, 6, len(lengths))
    sums = {0}
    for n, c in zip(lengths, counts, strict=True):
        sums = {s + k * int(n) for s in sums for k in range(c + 1)}
    for budget in (0, 1, 17, int((lengths * counts).sum() * 0.6), 10**6):
        taken = mixing.fit(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        total = int((taken * lengths).sum())
        assert total <= budget and (total == min(budget, max(sums)) or budget - total <= int(lengths.max()))


def test_fit_takes_short_and_long_alike():
    r = np.random.default_rng(1)
    lengths, counts = np.unique(np.exp(r.normal(5, 1, 2000)).astype(int) + 1, return_counts=True)
    budget = int((lengths * counts).sum() * 0.84)
    taken = mixing.fit(lengths, counts, budget)
    assert (taken * lengths).sum() == budget
    fifth = np.minimum(np.cumsum(counts) * 5 // (counts.sum() + 1), 4)
    for f in range(5):
        assert abs(taken[fifth == f].sum() / counts[fifth == f].sum() - 0.84) < 0.03


def test_mix_meets_targets(docs):
    weights = mixing.weights_in_turn(docs)
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"a": 3.0, "b": 1.0, None: 2.0}
    got = mixing.mix(docs, weights).collect()
    sizes = [len(WORDS.findall(texts()[r["doc_id"]] or "")) for r in got]
    assert [r["size"] for r in got] == sizes
    assert abs(sum({r["source"]: r["target"] for r in got}.values()) - 1.5 * sum(sizes)) < 1e-6
    for s in ("a", "b", None):
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6 and all(0 <= r["times"] <= 2 for r in own)
        assert abs(sum(r["times"] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    again = mixing.mix(docs.repartition(5), weights).collect()
    key = lambda r: (r["doc_id"], r["times"])
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_winnowing_keeps_rightmost_minima():
    r = np.random.default_rng(0)
    for n in (1, 2, 5, 39, 40, 41, 300):
        h = r.integers(0, 6, n).astype(np.uint32)
        w = min(n, 40)
        want = sorted({max(i for i in range(s, s + w) if h[i] == h[s:s + w].min()) for s in range(n - w + 1)})
        assert winnowing.winnow(h, 40).tolist() == want
    text = "".join(r.choice(list("abcdé "), 500))
    shared = winnowing.fingerprint("x" * 77 + text[100:164])[1]
    assert len(np.intersect1d(shared, winnowing.fingerprint(text)[1]))
    assert (winnowing.gram_hashes(text[10:])[:50] == winnowing.gram_hashes(text)[10:60]).all()


def test_short_texts_share_hashes_with_their_edits():
    r = random.Random(7)
    made_up = lambda n: "".join(r.choices("abcdefghij klmnop", k=n))
    for n in range(30, 128):
        text = made_up(n)
        edited = winnowing.edit_with_next(text, made_up(n))
        assert winnowing.likeness(winnowing.fingerprint(text)[1], winnowing.fingerprint(edited)[1]) > 0


def test_edits_take_the_next_text(spark):
    rows = [(i * 7, t, "s") for i, t in enumerate(texts())]
    got = {r["doc_id"]: r for r in winnowing.compare_with_next(table(spark, rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for (i, t, _), (_, after, _) in zip(rows, [*rows[1:], rows[0]], strict=True):
        t, half = t or "", len(t or "") // 2
        edited = t[:len(t) - half] + (after or "")[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i]["near_next"] == 1 or got[i]["fingerprint"] != winnowing.fingerprint(after or "")[0]


def test_empty_tables(spark):
    none = table(spark, [(1, "x", "s")]).limit(0)
    ids = none.select("doc_id")
    for df in (simhash.near_duplicates(none), quality.judge_quality(none, ids), line_dedup.drop_boilerplate(none),
               sharding.shard_documents(none), mixing.mix(none, mixing.weights_in_turn(none)), winnowing.compare_with_next(none)):
        assert df.count() == 0
