"""Importance resampling: documents drawn by how much they look like a target's texts.

Features are the runs of one to three words, hashed into buckets. A bucket's
gain is the log ratio of its share in the target to its share in the documents,
and a document's weight is the sum over its features (Xie et al., "Data
Selection for Language Models via Importance Resampling"). Gumbel noise from the
document's id turns the highest weights into a draw without replacement.

Inside a task, features are interned in an open-addressed hash table, so each
different one is bucketed and counted once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed
from acctflow.llm.tokens import Words, byte_set, parts, split_words

BUCKETS = 10_000
MAX_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Gains and noise are whole thousandths, so that sums don't depend on their order.
UNIT = 1000

# Words whose features one table holds.
TABLE_WORDS = 1 << 16
# An odd number with mixed bits, by which hashes are multiplied.
MIX = np.uint64(0x9E3779B97F4A7C15)

# ASCII apart from digits and letters.
OUTSIDE = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def _shift_tables() -> np.ndarray:
    """What 2^i more zero bytes make of a CRC-32, per i, byte place and byte value."""
    one = np.zeros((4, 256), np.uint32)
    one[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for place in range(1, 4):
        one[place] = np.arange(256, dtype=np.uint32) << np.uint32(8 * place - 8)
    tables = [one]
    for _ in range(31):
        tables.append(_through(tables[-1], _through(tables[-1], np.arange(256, dtype=np.uint32) << 8 * np.arange(4, dtype=np.uint32)[:, None])))
    return np.array(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFT = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of two byte strings in a row, from that of each and the second's size."""
    out = first.copy()
    for bit in range(int(size.max(initial=0)).bit_length()):
        at = np.flatnonzero(size >> bit & 1)
        out[at] = _through(SHIFT[bit], out[at])
    return out ^ second


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the `size` bytes from `a` equal those from `b`; `data` has 8 bytes to spare at its end."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same, at, live = np.ones(len(a), bool), 0, np.arange(len(a))
    while len(live):
        spare = np.maximum(8 - (size[live] - at), 0).astype(np.uint64) * np.uint64(8)
        same[live] = (eight[a[live] + at] ^ eight[b[live] + at]) << spare == 0
        at += 8
        live = live[same[live] & (size[live] > at)]
    return same


def intern(key: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each byte string (`size` bytes of `data` from `start`), and one string's number per slot (-1: free).

    Equal strings share a slot and different ones never do. A string tries the
    slot that its hash `key` names and then the next ones. `data` has 8 bytes to spare at its end.
    """
    last = (1 << (2 * len(key)).bit_length()) - 1
    slot, owner = (key & np.uint64(last)).astype(np.int64), np.full(last + 1, -1, np.int32)
    live, at = np.arange(len(key), dtype=np.int32), slot
    while len(live):
        free = owner[at] < 0
        owner[at[free]] = live[free]
        held = owner[at]
        same = held == live
        check = np.flatnonzero(~same)
        a, b = held[check], live[check]
        alike = (key[a] == key[b]) & (size[a] == size[b])
        check, a, b = check[alike], a[alike], b[alike]
        same[check] = _same_bytes(data, start[a], start[b], size[a])
        live = live[~same]
        at = slot[live] + 1 & last
        slot[live] = at
    return slot, owner


def tables(w: Words, buckets: int, max_run: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of the words: each feature's text number and slot, and each slot's bucket and count.

    A feature's key mixes the XXH64 hashes of its words, and its CRC-32 follows from theirs.
    """
    if not len(w.row):
        return
    code, known, ends = w.coded()
    known = [known[a:b - 1] for a, b in zip([0, *ends], ends, strict=False)]
    hashes = np.array([xxhash.xxh64_intdigest(x) for x in known], np.uint64)[code]
    crc = np.array([zlib.crc32(x) for x in known], np.uint32)[code]
    size = np.diff(w.start) - 1
    spaced = joined_crc(crc, np.full(len(crc), zlib.crc32(b" "), np.uint32), np.ones(len(crc), np.int64))
    data, n = np.concatenate([w.data, np.zeros(8, np.uint8)]), len(w.row)

    def crc_of(word: np.ndarray, run: int) -> np.ndarray:
        """The CRC-32 of the run of `run` words from each given word."""
        before = spaced[word]
        for k in range(1, run - 1):
            before = joined_crc(before, spaced[word + k], size[word + k] + 1)
        return joined_crc(before, crc[word + run - 1], size[word + run - 1]) if run > 1 else crc[word]

    for begin in range(0, n, TABLE_WORDS):
        first, key = [], []
        for run in range(max_run):
            at = np.arange(begin, min(begin + TABLE_WORDS, n - run))
            at = at[w.row[at] == w.row[at + run]]
            mixed = hashes[at]
            for k in range(1, run + 1):
                mixed = (mixed ^ mixed >> np.uint64(29)) * MIX + hashes[at + k]
            first.append(at)
            key.append(mixed)
        word, run = np.concatenate(first), np.repeat(np.arange(max_run), list(map(len, first)))
        start = w.start[word]
        slot, owner = intern(np.concatenate(key), data, start, w.start[word + run + 1] - 1 - start)
        used = np.flatnonzero(owner >= 0)
        mine, bucket = owner[used], np.zeros(len(owner), np.int64)
        for r in range(max_run):
            of = run[mine] == r
            bucket[used[of]] = crc_of(word[mine[of]], r + 1) % buckets
        yield w.row[word], slot, bucket, np.bincount(slot, minlength=len(owner))


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, max_run: int = MAX_RUN) -> np.ndarray:
    """How many features of all texts lie in each bucket. One row per bucket returns to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in parts(batch):
                for _, _, bucket, n in tables(split_words(part["text"], OUTSIDE), buckets, max_run):
                    total += np.bincount(bucket, n, buckets).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = (texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
                  .groupBy("bucket").agg(F.sum("n").alias("n"))).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed share in the target to that in the raw texts, in thousandths."""
    own, other = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((t + 1.0) * own / ((s + 1.0) * other)))
                     for t, s in zip(target.tolist(), raw.tolist(), strict=True)], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
            max_run: int = MAX_RUN) -> DataFrame:
    """(id, n_words, n_features, weight) per row of `docs`: the sum of `gain` over a text's features."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                w, n = split_words(part["text"], OUTSIDE), part.num_rows
                features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for row, slot, bucket, _ in tables(w, len(gain), max_run):
                    features += np.bincount(row, minlength=n)
                    weight += np.bincount(row, gain[bucket][slot], n).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.bincount(w.row, minlength=n)), pa.array(features),
                                                  pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(weigh, f"id {id_type}, n_words bigint, n_features bigint, weight bigint")
                .withColumnRenamed("id", id_col))


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that follows from `key` alone (null counts as empty)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-float(UNIT) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """`rows` with their place `rank` along `order`, from 1.

    Tasks hold ranges of the order. A row's number inside its task and the
    sizes of the tasks before give its place, so no task sees all rows.
    """
    placed = checkpointed(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("_at", 33)
    sizes = placed.groupBy(task.alias("task")).count().orderBy("task").collect()  # one row per task
    before, total = {}, 0
    for r in sizes:
        before[r["task"]], total = total, total + r["count"]
    if not before:
        return placed.withColumnRenamed("_at", "rank")
    starts = rows.sparkSession.createDataFrame(list(before.items()), "_task bigint, _before bigint")
    return (placed.join(F.broadcast(starts), task == F.col("_task"))
                  .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
                  .drop("_at", "_task", "_before"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, max_run: int = MAX_RUN,
             seed: int = SEED) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) per row of `docs`.

    `percent` of the documents with at least `min_words` words are drawn, the
    highest scores first and smaller ids first among equals; `rank` is null
    for the others. A null or empty text has no features and weight 0. Copies
    of a text differ by their ids' noise; whole rows that repeat are drawn
    apart. Null ids come last among equals. Without target texts every bucket is
    judged by the raw texts alone. Other columns are left out.
    """
    raw = bucket_counts(docs, text_col, buckets, max_run)
    gain = gains(bucket_counts(target, target_text, buckets, max_run), raw)
    found = weighed(docs, gain, id_col, text_col, max_run)
    scored = checkpointed(found.withColumn("score", F.col("weight") + gumbel(F.col(id_col), seed)))
    able = scored.filter(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    first = ranked(able, [F.col("score").desc(), F.col(id_col).asc_nulls_last()])
    rest = scored.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    return first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
