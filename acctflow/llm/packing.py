"""Packing tokenized documents into sequences of fixed length.

Only the histogram of piece lengths is planned (Krell et al., "Efficient Sequence
Packing without Cross-contamination"): from the longest length down, pieces go
into the shortest sequences that there are. Sequences filled alike are one
pattern with a count, so the plan's size depends on the sequence length and not
on the number of documents. Pieces find their places by their rank among the
pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from acctflow.llm.common import SPACES, checkpointed
from acctflow.llm.tokens import byte_set, parts, split_words

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
WHITE = byte_set(SPACES.encode())
LETTER = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARK = byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
# Small letters below this one are letters of Latin script that normalizing leaves alone.
PLAIN_BELOW = "\u0180"
# Text bytes that are encoded at once.
PART_BYTES = 1 << 21
# Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000


class Spelling:
    """The ids of single words, by a tokenizer that drops white space and reads words alike whatever stands around them.

    Words of small Latin letters need neither normalizing nor splitting, so
    they skip both and are encoded many in one text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.special = [t.content.lower()[:2].encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.plain.model.end_of_word_suffix
        self.last = np.zeros(self.whole.get_vocab_size(), bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def of(self, words: list[bytes]) -> np.ndarray:
        """The number of each of the different `words`; word n has the next `size[n]` of `ids`."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.number]
        plain, rest = [w for w in new if w.isalpha() and w.islower()], []
        for w in [w for w in new if not w.isalpha() or not w.islower()]:
            text = w.decode("utf-8", "replace")
            latin = text.isalpha() and text.islower() and max(text) < PLAIN_BELOW
            (plain if latin else rest).append(w)
        texts = [b" ".join(plain[i:i + 500]).decode() for i in range(0, len(plain), 500)]
        ids = np.array([i for e in self.plain.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], np.uint32)
        found = [e.ids for e in self.whole.encode_batch_fast([w.decode("utf-8", "replace") for w in rest], add_special_tokens=False)]
        self.number.update(zip(plain + rest, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.size = np.concatenate([self.size, np.diff(np.flatnonzero(self.last[ids]), prepend=-1), np.array(list(map(len, found)), np.int64)])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


spelling = cache(Spelling)


def _spread(order: np.ndarray, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `ids` of the units in `order`, where `size` tells how many each unit has; and where each unit's begin and the last end."""
    at = np.concatenate([[0], np.cumsum(size[order])])
    return ids[np.repeat((np.cumsum(size) - size)[order] - at[:-1], size[order]) + np.arange(at[-1])], at


def _parted(known: bytes, ends: list[int]) -> pa.Array:
    """The words in `known` as texts, with a space wherever an ASCII letter meets ASCII punctuation."""
    raw = np.frombuffer(known, np.uint8)
    meet = np.flatnonzero(LETTER[raw[:-1]] & MARK[raw[1:]]) + 1
    offsets = np.concatenate([[0], ends])
    offsets += np.searchsorted(meet, offsets)
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.insert(raw, meet, 32))])


def token_ids(texts: pa.Array, path: str, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, `end_token` after each, and where each text's ids begin and the last end.

    Only the different words are encoded, see :class:`Spelling`.
    """
    spell, w = spelling(path), split_words(texts, WHITE, lower=False)
    code, known, ends = w.coded()
    if any(x in known for x in spell.special):  # special tokens mix letters and punctuation, and case counts in them
        units = [known[a:b - 1] for a, b in zip([0, *ends], ends, strict=False)]
        order, per_word = np.arange(len(ends)), np.ones(len(ends), np.int64)
    else:
        u = split_words(_parted(known, ends), WHITE)
        order, units, at = u.coded()
        units = [units[a:b - 1] for a, b in zip([0, *at], at, strict=False)]
        per_word = np.bincount(u.row, minlength=len(ends))
    number = spell.of(units)
    ids, at = _spread(number[order], spell.ids, spell.size)
    ids, size = np.append(ids, np.uint32(end_token)), np.diff(at[np.concatenate([[0], np.cumsum(per_word)])])
    per_text = np.bincount(w.row, minlength=len(texts))
    ids, at = _spread(np.insert(code.astype(np.int64), np.cumsum(per_text), len(ends)), ids, np.append(size, 1))
    return ids, at[np.concatenate([[0], np.cumsum(per_text + 1)])]


def pieces(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
           end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, task, nth[, ids]) per piece: documents cut after every `length` ids.

    `nth` counts the task's pieces of that length from 0. With `with_ids` the
    token ids come along.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for part in parts(batch, part_bytes=PART_BYTES):
                ids, at = token_ids(part["text"], path, end_token)
                tokens = np.diff(at)
                cuts = -(-tokens // length)
                row = np.repeat(np.arange(len(tokens)), cuts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * length
                size = np.minimum(tokens[row] - start, length)
                begin = at[row] + start
                order = np.argsort(size, kind="stable")
                many = np.bincount(size, minlength=length + 1)
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(seen, many)
                seen += many
                little = ids.astype("<u4")
                crc = [zlib.crc32(little[a:b]) for a, b in zip(begin.tolist(), (begin + size).tolist(), strict=True)]
                columns = [part["id"].take(pa.array(row)), pa.array(start), pa.array(size), pa.array(crc, pa.int64()),
                           pa.array(tokens[row]), pa.array(np.full(len(row), task, np.int32)), pa.array(nth)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, at[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = (f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task int, nth bigint"
              + ", ids array<int>" * with_ids)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, schema)


def plan(counts: np.ndarray, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for `counts[n]` pieces of each length n, as rows (n, rank, copies, sequence, offset) in that order.

    From `rank` on, pieces of length n go into the sequences from `sequence` on,
    `copies` into each, one behind the other from `offset`.
    """
    places, patterns, sequences = [], [], 0  # a pattern: fill, first sequence, how many
    for n in range(length, 0, -1):
        left, rank = int(counts[n]), 0
        while left:
            if patterns and patterns[0][0] + n <= length:
                fill, first, many = heapq.heappop(patterns)
                copies = 1
            else:
                fill, first, copies = 0, sequences, min(length // n, left)
                many = left // copies
                sequences += many
            if many > left:
                heapq.heappush(patterns, (fill, first + left, many - left))
                many = left
            places.append((n, rank, copies, first, fill))
            heapq.heappush(patterns, (fill + copies * n, first, many))
            rank += copies * many
            left -= copies * many
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]) per piece of a document.

    The tokenizer file at `path` must be there on every executor. A document
    is its ids and `end_token`; null and empty texts are `end_token` alone. One
    longer than `length` is cut after every `length` ids. Every id lies in one
    piece, and a sequence's pieces stand without gaps from offset 0. Repeated
    rows are packed each on its own. Other columns are left out.
    """
    cut = checkpointed(pieces(docs, path, id_col, text_col, length, end_token, with_ids))
    by_task = checkpointed(cut.groupBy("length", "task").agg(F.count("*").alias("n")))
    found = by_task.groupBy("length").agg(F.sum("n").alias("n")).toArrow()  # one row per length
    counts = np.zeros(length + 1, np.int64)
    counts[found["length"].to_numpy()] = found["n"].to_numpy()
    table = plan(counts, length)
    before = by_task.selectExpr("length as _length", "task as _task",
                                "sum(n) over (partition by length order by task) - n as _before")
    ranked = (cut.join(before, (F.col("length") == F.col("_length")) & (F.col("task") == F.col("_task")))
                 .withColumn("rank", F.col("_before") + F.col("nth")).drop("_length", "_task", "_before", "task", "nth"))
    names = [c for c in ranked.columns if c != "rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.searchsorted(table[:, 0], np.arange(length + 2))  # the plan's rows per piece length
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.empty(len(size), np.int64)
            for n in np.unique(size):
                of = size == n
                row[of] = ends[n] + np.searchsorted(table[ends[n]:ends[n + 1], 1], rank[of], side="right") - 1
            _, first, copies, sequence, offset = table[row].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(sequence + nth // copies),
                                              pa.array(offset + nth % copies * size)], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.select(names).schema)
    return ranked.mapInArrow(place, schema + ", sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)
