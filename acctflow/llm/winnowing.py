"""Document fingerprints by winnowing.

Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting".
Every run of GRAM code points has a rolling hash. From every WINDOW hashes in a
row the smallest is kept, of equal ones the rightmost, with its position. Two
texts that share GRAM + WINDOW - 1 code points in a row therefore share a hash.
Both are small, so that short texts keep hashes in common after an edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Powers:
    """Powers of the hash's base and of its inverse, modulo 2^64, up to the longest text so far."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, b, np.uint64)]), dtype=np.uint64)
                                for b in (BASE, INVERSE))
        return cls.up[:n], cls.down[:n]


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of `gram` code points; of the whole text if it is shorter."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    gram = min(gram, len(c))
    up, down = Powers.to(len(c))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(c * down, dtype=np.uint64)])
    h = (sums[gram:] - sums[:-gram]) * up[gram - 1:]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(32)).astype(np.uint32)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Ascending positions of the smallest hash of every window, the rightmost of equal ones."""
    window = min(window, len(hashes))
    least, at, width = hashes, np.arange(len(hashes)), 1
    while width < window:  # minima of windows twice as wide, the last step to the width asked for
        step = min(width, window - width)
        right = least[step:] <= least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        width += step
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def fingerprint(text: str) -> tuple[str, np.ndarray]:
    """The kept hashes as `position:hash` in order, and as a sorted set; both empty for an empty text."""
    if not text:
        return "", np.zeros(0, np.uint32)
    h = gram_hashes(text)
    at = winnow(h)
    return " ".join(f"{p}:{x:08x}" for p, x in zip(at.tolist(), h[at].tolist(), strict=True)), np.unique(h[at])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two sorted sets; 1 for two empty ones."""
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending `bounds` are at or below `value`; 0 for null. Looks at about 2 sqrt(n) of them."""
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) or 1
    count = lambda some: F.size(F.filter(some, lambda b: b <= value))
    coarse = count(F.lit(bounds[::step])) - 1
    return F.when(coarse < 0, F.lit(0)).otherwise(
        F.greatest(coarse, F.lit(0)) * step + count(F.slice(F.lit(bounds), F.greatest(coarse, F.lit(0)) * step + 1, step)))


def edit_with_next(text: str, after: str) -> str:
    """`text` with its last half (rounded down) replaced by as much of the start of `after`, or all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + after[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of its edited text, and their likeness.

    (id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next) per row of `docs`. The next document is the one with the next
    higher id (null ids come first, equal ids in the order of their texts),
    after the last the one with the smallest. Null texts count as empty. Other
    columns are left out.

    Documents move once, into ranges of ids. The first document of a range is
    also sent to the range before, so no range needs another one's rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(id_col).cast("bigint").alias("id"))
    split = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts).alias("b"),
                    F.min("id").alias("first")).first()
    bounds = sorted({b for b in split["b"] or [] if b > split["first"]})
    place = _range_of(F.col("id"), bounds)
    # Where each row goes: its own range, and the one before if it is the first of its range.
    to = [F.struct(place.alias("part"), F.lit(0).alias("ahead"))]
    if bounds:
        to.append(F.when(F.array_contains(F.lit(bounds), F.col("id")), F.struct((place - 1).alias("part"), F.lit(1).alias("ahead"))))
    if split["first"] is not None:
        to.append(F.when(F.col("id") == split["first"], F.struct(F.lit(len(bounds)).alias("part"), F.lit(2).alias("ahead"))))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt = (rows.select("id", "text", F.explode(F.array_compact(F.array(*to))).alias("to")).select("id", "text", "to.*")
                 .repartitionById(len(bounds) + 1, F.col("part"))
                 .sortWithinPartitions("part", "ahead", "id", "text"))
    out = dealt.mapInArrow(_compared, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")
    return out.withColumnRenamed("id", id_col)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for rows in order; a row waits until its next document has come."""
    schema = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    nothing = fingerprint("")

    def result(doc: tuple, after: str, after_set: np.ndarray) -> tuple:
        id_, text, print_, own = doc
        edited = edit_with_next(text, after)
        edited_print, edited_set = fingerprint(edited)
        sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return id_, len(text), sha, print_, edited_print, likeness(own, edited_set), likeness(own, after_set)

    waiting, part, out = None, None, []
    for whole in batches:
        for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
            for id_, text, to, ahead in zip(*(batch[c].to_pylist() for c in ("id", "text", "part", "ahead")), strict=True):
                if waiting and to != part:
                    out.append(result(waiting, "", nothing[1]))
                    waiting = None
                part = to
                if ahead and not waiting:
                    continue
                print_, own = fingerprint(text)
                if waiting:
                    out.append(result(waiting, text, own))
                waiting = None if ahead else (id_, text, print_, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)]
                                             if out else [pa.array([], f.type) for f in schema], schema=schema)
            out = []
    if waiting:
        last = result(waiting, "", nothing[1])
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, schema, strict=True)], schema=schema)
