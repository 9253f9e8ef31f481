"""Phrase collocations: runs of words that stand together more often than their parts would.

Frequent phrases are found length by length (Agrawal and Srikant, "Fast
Algorithms for Mining Association Rules"). A phrase is frequent only if its
first and last words but one are, so each length counts no others. Spark sums
the counts, and a task holds one part of its texts at a time.

Texts become frequent words' numbers first, of four bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed, sized
from acctflow.llm.tokens import byte_set, parts, split_words

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# A phrase goes if a longer one around it has this many percent of its occurrences.
COVERED_PERCENT = 100
NO_LANG = "und"

BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
OUTSIDE = BREAKS | byte_set(b" \t")

# Fewest shards of the texts that phrases are counted in, one task each.
SHARDS = 24
# Most frequent words, and most frequent phrases of one length, that tasks get to know.
KNOWN_LIMIT = 2_000_000


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                       F.col(text_col).cast("string").alias("text"))


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for part in parts(batch):
            for lang in part["lang"].unique().to_pylist():
                yield lang, part.filter(pc.equal(part["lang"], lang))["text"]


def word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, word, n) for words that occur `min_count` times, and with a null word for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_lang(batches):
            code, known, ends = split_words(texts, OUTSIDE).coded()
            words = [known[a:b - 1] for a, b in zip([0, *ends], ends, strict=False)] + [None]
            n = np.append(np.bincount(code, minlength=len(ends)), len(code))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(words, pa.binary()).cast(pa.string(), safe=False), pa.array(n)],
                                             ["lang", "word", "n"])

    found = _texts(docs, text_col, lang_col).mapInArrow(count, "lang string, word string, n bigint")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("word").isNull() | (F.col("n") >= min_count))


def _coded(batches: Iterator[pa.RecordBatch], number: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Per text with words their numbers, with -1 for other words and after each piece."""
    for lang, texts in _by_lang(batches):
        w, of = split_words(texts, OUTSIDE, BREAKS), number.get(lang, {})
        code, known, ends = w.coded()
        numbers = np.array([of.get(known[a:b - 1], -1) for a, b in zip([0, *ends], ends, strict=False)], np.int32)[code]
        pieces, rows = (np.flatnonzero(np.diff(x)) + 1 for x in (w.piece, w.row))
        stream = np.append(np.insert(numbers, pieces, -1), np.int32(-1))
        starts = np.concatenate([[0], rows + np.searchsorted(pieces, rows, side="right"), [len(stream)]])
        offsets, data = pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(stream)
        yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, data])], ["words"])


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers of many texts on end, a bounded part of them at a time."""
    for batch in batches:
        for part in parts(batch, "words"):
            yield np.frombuffer(b"".join(part["words"].to_pylist()), np.int32)


def _longer(runs: np.ndarray, words: np.ndarray, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of k words starts whose first and last k - 1 are known runs, and its key: first run and last word."""
    starts = max(len(words) - k + 1, 0)
    at = np.flatnonzero((runs[:starts] >= 0) & (runs[1:starts + 1] >= 0))
    return at, runs[at].astype(np.int64) * size + words[at + k - 1]


def candidates(words: np.ndarray, size: int, known: list[np.ndarray]) -> np.ndarray:
    """The keys of a stream's runs one word longer than the `known` ones, whose first and last words but one are known.

    `known` has the sorted keys of frequent phrases of 2, 3, ... words.
    """
    runs = words
    for k, keys in enumerate(known, 2):
        at, key = _longer(runs, words, k, size)
        place = np.searchsorted(keys, key)
        there = np.flatnonzero(keys[np.minimum(place, len(keys) - 1)] == key)
        runs = np.full(len(words), -1, np.int32)
        runs[at[there]] = place[there]
    return _longer(runs, words, len(known) + 2, size)[1]


def mine(words: np.ndarray, size: int, max_words: int, support: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases of 2, 3, ... words, as rows of word numbers below `size`, that occur `support` times in a stream; and their counts."""
    runs, phrases = words, np.arange(size, dtype=np.int32)[:, None]
    for k in range(2, max_words + 1):
        at, key = _longer(runs, words, k, size)
        keys, which, n = np.unique(key, return_inverse=True, return_counts=True)
        kept = n >= support
        phrases = _extended(phrases, keys[kept], size)
        yield phrases, n[kept]
        place = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
        runs = np.full(len(words), -1, np.int32)
        runs[at] = place[which]


def _extended(phrases: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """The phrases that `keys` stand for: one of `phrases`, and a word more."""
    return np.hstack([phrases[keys // size], (keys % size).astype(np.int32)[:, None]])


def _rows(phrases: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases.ravel())), pa.array(n)], ["words", "n"])


def _frequent(found: DataFrame, by: str, min_count: int) -> DataFrame:
    return found.groupBy(by).agg(F.sum("n").alias("f")).filter(F.col("f") >= min_count)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                     min_count: int = MIN_COUNT, shards: int = SHARDS, known_limit: int = KNOWN_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) for phrases that occur `min_count` times, single words included; and (lang, n), all words.

    Texts in fewer than `shards` partitions are dealt out again. Once more than
    `known_limit` phrases of one length are frequent, longer ones are counted
    without leaving any out. With more frequent words than that, phrases are
    counted by a plain grouping.
    """
    counts = checkpointed(word_counts(docs, text_col, lang_col, min_count))
    total = counts.filter("word is null").select("lang", "n")
    single = counts.filter("word is not null").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    if single.count() > known_limit:
        return single.unionByName(grouped_phrases(docs, text_col, lang_col, max_words, min_count)), total
    known = single.orderBy("lang", "phrase").toArrow()
    size = max(known.num_rows, 1)
    number: dict[str, dict[bytes, int]] = {}
    for i, (lang, word) in enumerate(zip(known["lang"].to_pylist(), known["phrase"].to_pylist(), strict=True)):
        number.setdefault(lang, {})[word.encode()] = i
    words = known["phrase"].combine_chunks()
    langs = known["lang"].combine_chunks()
    codes = checkpointed(_texts(docs, text_col, lang_col).mapInArrow(lambda batches: _coded(batches, number), "words binary"))
    if codes.rdd.getNumPartitions() < shards:
        codes = checkpointed(codes.repartition(shards))

    def counted(keys: list[np.ndarray]) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for stream in _streams(batches):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(candidates(stream, size, keys), return_counts=True)], ["key", "n"])
        return _frequent(codes.mapInArrow(count, "key bigint, n bigint"), "key", min_count)

    def counted_all(longer_than: int) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for stream in _streams(batches):
                for found, n in mine(stream, size, max_words, 1):
                    if found.shape[1] > longer_than:
                        yield _rows(found, n)
        return _frequent(codes.mapInArrow(count, "words array<int>, n bigint"), "words", min_count)

    def spelled(frequent: DataFrame, phrases: np.ndarray | None = None) -> DataFrame:
        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                of = batch[0] if phrases is None else _rows(_extended(phrases, batch[0].to_numpy(), size), batch["f"])["words"]
                first = of.values.take(of.offsets[:-1])
                joined = pc.binary_join(pa.ListArray.from_arrays(of.offsets, words.take(of.values)), " ")
                yield pa.RecordBatch.from_arrays([langs.take(first), joined, pc.list_value_length(of), batch["f"]], ["lang", "phrase", "size", "f"])
        return frequent.mapInArrow(spell, "lang string, phrase string, size int, f bigint")

    out, keys, phrases = single, [], np.arange(size, dtype=np.int32)[:, None]
    for k in range(2, max_words + 1):
        frequent = checkpointed(counted(keys))
        out = out.unionByName(spelled(frequent, phrases))
        n = frequent.count()
        if n > known_limit and k < max_words:
            return out.unionByName(spelled(counted_all(k))), total
        if n == 0:
            break
        keys = [*keys, np.sort(frequent.select("key").toArrow()["key"].to_numpy())]
        phrases = _extended(phrases, keys[-1], size)
    return out, total


def grouped_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, f) for phrases of 2 to `max_words` words that occur `min_count` times, by grouping all phrases."""
    lower = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    piece = F.explode(F.split(lower, r"[.,;:!?\x0A-\x0D]"))
    split = _texts(docs, text_col, lang_col).select("lang", piece.alias("p")).select(
        "lang", F.array_remove(F.split(F.translate("p", "\t", " "), " "), "").alias("w"))
    cut = split.withColumn("size", F.explode(F.sequence(F.lit(2), F.lit(max_words)))).filter(F.size("w") >= F.col("size"))
    run = F.transform(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1), lambda i: F.array_join(F.slice("w", i, F.col("size")), " "))
    return (cut.select("lang", F.explode(run).alias("phrase"), "size").groupBy("lang", "phrase", "size")
                 .agg(F.count("*").alias("f")).filter(F.col("f") >= min_count))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = COVERED_PERCENT, shards: int = SHARDS,
                 known_limit: int = KNOWN_LIMIT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of 2 to `max_words` words.

    Cut in two, a phrase with `a` occurrences and parts with `l` and `r` scores
    1000 a n / (l r), rounded down, where n counts the language's words. The
    lowest-scoring cut counts, the first of equals. Phrases that a longer one covers go.
    A null language is `und`; null and empty texts hold no words; repeated rows
    count as often as they come. Other columns are left out.
    """
    found, total = frequent_phrases(docs, text_col, lang_col, max_words, min_count, shards, known_limit)
    found = checkpointed(found)
    phrases = found.filter("size > 1").withColumn("w", F.split("phrase", " "))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
                   .select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("_left"),
                           part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right")))
    f_of = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(n))
    scored = (cuts.join(f_of("_left", "l"), ["lang", "_left"]).join(f_of("_right", "r"), ["lang", "_right"])
                  .join(sized(total, 64), "lang"))
    score = F.expr("1000BD * cast(a as decimal(38,0)) * cast(n as decimal(38,0)) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    lowest = (scored.withColumn("score", score).groupBy("lang", "phrase")
                    .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("_cut")).select("lang", "phrase", "_cut.*"))
    # A phrase inside a longer one lies in one a word longer that is at least as frequent.
    around = (phrases.filter("size > 2").select("lang", "f", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("f").alias("_around")))
    left = (lowest.join(around, ["lang", "phrase"], "left")
                  .filter(F.coalesce(100 * wide("_around") < covered_percent * wide("a"), F.lit(True))))
    first = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (left.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
