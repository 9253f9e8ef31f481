"""Shards of near equal size by a minimax contiguous partition.

Equal texts must not be parted. Texts are dealt into a fixed number of ordered
atoms by the leading bits of their hash, so equal texts share an atom. The
shards are runs of atoms; the largest shard is as small as it can be. The
smallest capacity that is enough is found by binary search, each time filling
shards one after another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed
from acctflow.operators.prefix import running_sum

# Ordered atoms; their sizes are all that reaches the driver.
ATOM_BITS = 16
# Documents are numbered within runs of ids of this width.
ID_RUN = 1 << 16


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Ends (exclusive) of `shards` runs over `sizes` whose largest sum is the least possible."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def full(at: int, capacity: int) -> int:
        """The end of the longest run from `at` that fits."""
        return int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = full(at, capacity)
        return at == len(sizes)

    total = int(ends[-1])
    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    # Many cuts reach this capacity. Take those nearest to equal sizes from which the rest still fits.
    least = [len(sizes)]
    for _ in range(shards - 1):
        least.append(int(np.searchsorted(ends, ends[least[-1]] - low, side="left")))
    out = [0]
    for i, first in enumerate(reversed(least), 1):
        even = int(np.abs(ends - total * i / shards).argmin())
        out.append(min(max(even, first, out[-1]), full(out[-1], low)))
    return np.array(out[1:])


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row of `docs`.

    `size` is the text's UTF-8 length plus 1. Shards hold near equal sums of
    it, as far as equal texts, which stay together, allow. `slot` numbers a
    shard's rows from 0 in the order of the ids, nulls first. A null text
    counts as an empty one. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS).cast("int").alias("atom")))
    sizes = np.zeros(1 << ATOM_BITS, np.int64)
    for r in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect():
        sizes[r["atom"]] = r["size"]
    ends = cuts(sizes, shards)
    shard = sum((F.col("atom") >= int(e)).cast("int") for e in ends[:-1]) if shards > 1 else F.lit(0)
    placed = rows.withColumns({"shard": shard, "one": F.lit(1)})
    numbered = running_sum(placed, ["shard"], ["id", "text_crc32"], "one", F.floor(F.col("id") / ID_RUN), "slot")
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
