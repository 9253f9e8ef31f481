"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles. Fingerprints that differ in at most `radius` bits are
linked, and linked documents form groups.

Candidates come from a covering family of bit masks (Pagh, "Locality-sensitive
hashing without false negatives"). Bit i carries a vector m(i) of radius + 1
bits, and for each non-zero vector v one mask keeps the bits with an odd inner
product <m(i), v>. Any `radius` bits span at most `radius` dimensions, so some
v is orthogonal to all of them: its mask keeps none of the differing bits, and
the pair shares that mask's table key. No pair within the radius is missed.

Equal fingerprints are one entry from the start. A table key shared by many
different fingerprints is divided again by the same construction over the bits
that its mask left free. After that at most 2^16 different values can meet
under one key, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from acctflow.llm.common import checkpointed
from acctflow.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Different fingerprints under one table key that are compared without a second division.
GROUP_LIMIT = 512


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 without words.

    A-Z count as a-z. A text shorter than a shingle hashes as a whole. A bit
    is 1 if it is set in over half the shingle hashes, repeats included.
    """
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    if len(w) < shingle:
        w, shingle = [b" ".join(w)], 1
    of = xxhash.xxh64_intdigest
    runs = zip(*(w[i:] for i in range(shingle)), strict=False)
    hashes = np.fromiter((of(b" ".join(r), HASH_SEED) for r in runs), np.uint64, len(w) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes.astype(">u8"), len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit column, never null."""

    @F.pandas_udf(LongType())
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in part], np.uint64).view(np.int64))

    return hashed(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions; for any `radius` of them, one mask keeps none.

    The non-zero vectors are dealt to the bits in turn, so every mask keeps
    about half of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << b for i, b in enumerate(bits) if ((i % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask: the mask and the bits it keeps."""
    tables = F.array(*[F.lit(_signed(m)).cast("bigint") for m in masks])
    return (prints.select("fp", F.explode(tables).alias("mask"))
                  .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))


def near_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect `values` (different 64-bit numbers) exactly as all pairs within `radius` would.

    One link per value that is reached, not one per pair.
    """
    left = np.ones(len(values), bool)
    links = []
    for start in range(len(values)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached and left.any():
            i = reached.pop()
            rest = np.flatnonzero(left)
            near = rest[np.bitwise_count(values[rest] ^ values[i]) <= radius]
            left[near] = False
            reached.extend(near.tolist())
            links.extend((i, j) for j in near.tolist())
    return links


def _links(groups: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) between the fingerprints gathered in each row's `fps`."""

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            src, dst = [], []
            for fps in part["fps"]:
                v = np.sort(np.asarray(fps, np.int64)).view(np.uint64)
                for i, j in near_links(v, radius):
                    src.append(v[i])
                    dst.append(v[j])
            yield pd.DataFrame({"src": np.array(src, np.uint64).view(np.int64),
                                "dst": np.array(dst, np.uint64).view(np.int64)})

    return groups.select("fps").mapInPandas(link, "src bigint, dst bigint")


def fingerprint_links(prints: DataFrame, radius: int = 3, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (src, dst) that connect the different fingerprints `fp` within `radius` bits."""
    masks = covering_masks(list(range(BITS)), radius)
    keyed = _keyed(prints, masks)
    counts = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
    counts = checkpointed(counts)
    small = keyed.join(counts.filter(F.col("n") <= group_limit), ["mask", "key"])
    links = _links(small.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")), radius)
    large = counts.filter(F.col("n") > group_limit)
    if large.isEmpty():
        return links.distinct()
    finer = []
    for m in masks:
        free = [b for b in range(BITS) if not m >> b & 1]
        finer.append(F.array(*[F.lit(_signed(m | x)).cast("bigint") for x in covering_masks(free, radius)]))
    second = F.create_map(*[x for m, f in zip(masks, finer, strict=True)
                            for x in (F.lit(_signed(m)).cast("bigint"), f)])
    divided = (keyed.join(large.select("mask", "key"), ["mask", "key"])
                    .select("fp", F.explode(F.element_at(second, F.col("mask"))).alias("mask"))
                    .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")).distinct())
    # At most 2^16 different fingerprints share a key here: all other bits are equal.
    groups = divided.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    return links.unionByName(_links(groups, radius)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(id, fp, component_id) per row of `docs`.

    `component_id` is the smallest id among the documents reachable over
    fingerprints that differ in at most `radius` bits, the row itself
    included. Null and empty texts have fingerprint 0 and link like any
    other. Repeated rows come back as often. A null id never names a group
    unless the group has no other id. Other columns are left out.
    """
    prints = checkpointed(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("fp")))
    first = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("first")))
    links = fingerprint_links(first.select("fp"), radius)
    groups = connected_components(links)
    smallest = (groups.join(first, groups["node"] == first["fp"])
                      .groupBy("component").agg(F.min("first").alias("smallest")))
    linked = groups.join(smallest, "component").select(F.col("node").alias("fp"), "smallest")
    named = first.join(linked, "fp", "left").select(
        F.col("fp").alias("_fp"), F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(named, prints["fp"] == named["_fp"]).select(F.col("id").alias(id_col), "fp", "component_id")
