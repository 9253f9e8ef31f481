"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that are worked on at once; a longer text is a part of its own.
PART_BYTES = 1 << 23


def byte_set(pattern: bytes) -> np.ndarray:
    """A table that is true for the byte values in `pattern`."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern, np.uint8)] = True
    return table


@dataclass
class Words:
    """The words of some texts: `data` holds each word and a space after it."""

    data: np.ndarray
    start: np.ndarray  # where each word begins in `data`, and the end of the last
    row: np.ndarray    # the text that each word comes from
    piece: np.ndarray  # a number that changes where a breaking byte or a text's end lies between two words

    def coded(self) -> tuple[np.ndarray, bytes, list[int]]:
        """Each word's number in a list of the different words; that list, joined with a space after each; where each ends."""
        offsets, data = pa.py_buffer(self.start.astype(np.int64)), pa.py_buffer(self.data)
        found = pa.Array.from_buffers(pa.large_binary(), len(self.row), [None, offsets, data]).dictionary_encode()
        _, ends, known = found.dictionary.buffers()
        ends = np.frombuffer(ends, np.int64)[1:len(found.dictionary) + 1].tolist()
        return found.indices.to_numpy(zero_copy_only=False), known.to_pybytes(), ends


def parts(batch: pa.RecordBatch, text: str = "text", part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in slices of at most `part_bytes` of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + part_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, outside: np.ndarray, breaks: np.ndarray | None = None, lower: bool = True) -> Words:
    """The words of `texts` (null: none): runs of bytes that `outside` doesn't hold.

    `breaks` are the bytes of `outside` that also end a piece. With `lower`, A-Z become a-z.
    """
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), none), none, space)
    _, offsets, data = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]] if len(spaced) else np.zeros(0, np.uint8)
    written = np.arange(256, dtype=np.uint8)
    written[65:91] += 32 * lower
    written[outside] = 32
    out = outside[raw]
    last = out.copy()  # the first byte after each word
    last[1:] &= ~out[:-1]
    last[:1] = False
    ends = np.flatnonzero(last)
    kept = written[raw[~out | last]]
    size = np.diff(np.concatenate([[0], np.cumsum(~out)[ends]])) + 1
    row = np.searchsorted(offsets[1:] - offsets[0], ends, side="right") if len(ends) else ends
    piece = row if breaks is None else row + (np.cumsum(breaks[raw]) - breaks[raw])[ends]
    return Words(kept, np.concatenate([[0], np.cumsum(size)]), row, piece)
