"""Sampled subword segmentation with a SentencePiece vocabulary, and its exact inverse.

A text is a row of words, each with the space before it. No piece goes past a
space, so every word has a lattice of its own. Forward filtering sums the
weights of all ways to reach each place of a word; backward sampling then
draws one segmentation, piece by piece from the end, with its exact
probability. The random numbers come from the row's key, so a rerun draws the
same pieces whatever the partitions are.

A character outside the vocabulary becomes its UTF-8 bytes, so decoding returns
the text as it was.

The filter runs over all different words of some texts at once: each step
advances every word by a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
# Stand for the start of a word, and for a SPACE sign that the text itself holds.
START, LITERAL_SPACE = 0x110000, 0x110001
# Power of the piece probabilities: 1 samples by them, smaller values vary more.
SMOOTHING = 0.5
# Code points that a worker encodes at once.
PART_CHARS = 1 << 21
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SLOT_BITS = 18


def _slot(keys: np.ndarray, table: int) -> np.ndarray:
    return (keys * MIX >> np.uint64(64 - SLOT_BITS - 7 * table) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


class Vocabulary:
    """Pieces of a model, their weights and bytes, and hash tables that find them."""

    def __init__(self, path: str, smoothing: float):
        with open(path, "rb") as f:
            sp = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        self.size = sp.vocab_size()
        ids = [i for i in range(self.size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        normal = [i for i in ids if not sp.is_byte(i)]
        scores = np.array([sp.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():  # ranks of merges, not log probabilities: frequency falls with rank
            scores = -np.log(scores.max() - scores + 2)
        self.weight = np.zeros(self.size)
        self.weight[normal] = np.exp(smoothing * scores)
        self.rare = float(self.weight[normal].min())
        surface = [b""] * self.size
        for b, i in self.bytes.items():
            surface[i] = bytes([b])
        keys = np.zeros(len(normal), np.uint64)
        for n, i in enumerate(normal):
            piece = sp.id_to_piece(i)
            surface[i] = piece.replace(SPACE, " ").encode()
            for c in piece:
                keys[n:n + 1] = keys[n:n + 1] * BASE + np.uint64(ord(c) + 1)
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array(list(map(len, surface)))
        self.surface_at = np.cumsum(self.surface_size) - self.surface_size
        self.longest = max(len(sp.id_to_piece(i)) for i in normal)
        # A piece whose slot is taken goes to the next table.
        self.tables, left, values = [], keys, np.array(normal)
        while len(left):
            at, first = np.unique(_slot(left, len(self.tables)), return_index=True)
            found, key = np.full(1 << SLOT_BITS, -1, np.int32), np.zeros(1 << SLOT_BITS, np.uint64)
            found[at], key[at] = values[first], left[first]
            self.tables.append((key, found))
            left, values = np.delete(left, first), np.delete(values, first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 for none."""
        out = np.full(len(keys), -1, np.int32)
        for n, (key, found) in enumerate(self.tables):
            at = _slot(keys, n)
            hit = np.flatnonzero(key[at] == keys)
            out[hit] = found[at[hit]]
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str, smoothing: float = SMOOTHING) -> Vocabulary:
    return Vocabulary(path, smoothing)


class Lattices:
    """The lattices of some words, filtered forward.

    Places are numbered by their step in the word and then by word, longer
    words first, so a step of all words is one slice. The arcs into a place
    lie together: `piece`, `back` (the place before it) and `upto`, which
    rises by each arc's probability.
    """

    def __init__(self, words: list[str], v: Vocabulary):
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.cumsum(length + 1) - length - 1
        chars = np.frombuffer("".join("\0" + SPACE + w for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        chars[chars == ord(SPACE)] = LITERAL_SPACE
        chars[start], chars[start + 1] = START, ord(SPACE)

        order = np.argsort(-length, kind="stable")
        steps = np.arange(int(length.max(initial=0)) + 1)
        live = np.searchsorted(-length[order], -steps, side="right")
        off = np.concatenate([[0], np.cumsum(live)])
        step = np.repeat(steps, live)
        word = np.arange(off[-1]) - off[step]
        row = start[order][word] + step

        arcs, keys = [], chars + np.uint64(1)
        for n in range(min(v.longest, len(steps) - 1)):
            if n:  # the hash of one more character, from the hash that ends one place before
                keys[n:] = keys[n - 1:-1] * BASE + chars[n:] + np.uint64(1)
            found = v.find(keys[row[off[n + 1]:]]).astype(np.int64)
            if n == 0:
                found = np.where(found < 0, v.size + chars[row[off[1]:]].astype(np.int64), found)
            hit = np.flatnonzero(found >= 0)
            arcs.append((hit + off[n + 1], found[hit]))
        self.first = np.zeros(off[-1] + 1, np.int64)
        for place, _ in arcs:
            self.first[place + 1] += 1
        counts = self.first[1:].copy()
        self.first = np.cumsum(self.first)
        self.piece, self.back = np.zeros(self.first[-1], np.int64), np.zeros(self.first[-1], np.int64)
        filled = self.first[:-1].copy()
        for n, (place, found) in enumerate(arcs):
            at = filled[place]
            self.piece[at], self.back[at] = found, off[step[place] - n - 1] + word[place]
            filled[place] += 1
        share = np.concatenate([v.weight, [v.rare]])[np.minimum(self.piece, v.size)]

        ways = np.ones(off[-1])
        for t in steps[1:]:
            a, b = off[t], off[t + 1]
            arc = slice(self.first[a], self.first[b])
            share[arc] *= ways[self.back[arc]]
            total = np.add.reduceat(share[arc], self.first[a:b] - self.first[a])
            share[arc] /= np.repeat(total, counts[a:b])
            ways[a:b] = total
            if t % 32 == 0:  # only ratios between near places matter
                for n in range(min(v.longest, t)):
                    ways[off[t - n]:off[t - n] + len(total)] /= total
        self.upto = np.concatenate([[0.0], np.cumsum(share)])
        self.words = off[1] if len(off) > 1 else 0
        self.end = np.zeros(len(words), np.int64)
        self.end[order] = off[length[order]] + np.arange(len(words))

    def draw(self, place: np.ndarray, u: np.ndarray) -> np.ndarray:
        """For each place, the arc into it that a random number draws."""
        arc, last = self.first[place], self.first[place + 1] - 1
        aim = self.upto[arc] + u * (self.upto[last + 1] - self.upto[arc])
        later = np.flatnonzero((arc < last) & (self.upto[arc + 1] <= aim))
        while len(later):
            arc[later] += 1
            a = arc[later]
            later = later[(a < last[later]) & (self.upto[a + 1] <= aim[later])]
        return arc


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit seeds and a step (the SplitMix64 mix)."""
    z = seeds + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(24)) * 2.0**-40


def _spelled(units: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of `units`, where a number from the vocabulary's size on is a character to spell in
    bytes; and how many ids each unit has."""
    counts, at = np.ones(len(units), np.int64), np.flatnonzero(units >= v.size)
    if not len(at):
        return units, counts
    codes, which = np.unique(units[at] - v.size, return_inverse=True)
    ids = [[v.bytes[b] for b in (SPACE if c == LITERAL_SPACE else chr(c)).encode()] for c in codes.tolist()]
    sizes = np.array(list(map(len, ids)))
    counts[at] = sizes[which]
    out, first = np.repeat(units, counts), np.cumsum(counts) - counts
    for n in range(4):
        more = sizes[which] > n
        out[first[at[more]] + n] = np.array([x[n] if len(x) > n else 0 for x in ids])[which[more]]
    return out, counts


def sample(texts: pa.Array, keys: list[str], v: Vocabulary, seed: int) -> pa.ListArray:
    """One sampled list of piece ids per text; null for null, empty for empty."""
    split = pc.split_pattern(pa.array([t or None for t in texts.to_pylist()], pa.string()), " ")
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    lattices = Lattices(coded.dictionary.to_pylist(), v)
    key = np.array([xxhash.xxh64_intdigest(k, seed) for k in keys], np.uint64)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = np.repeat(key, counts) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    drawn, live, size, place = [], np.arange(len(which)), np.zeros(len(which), np.int64), lattices.end[which]
    while len(live):
        arc = lattices.draw(place, _uniform(seeds[live], len(drawn) + 1))
        drawn.append((live, lattices.piece[arc]))
        size[live] += 1
        place = lattices.back[arc]
        more = place >= lattices.words
        live, place = live[more], place[more]
    ends, units = np.cumsum(size), np.zeros(int(size.sum()), np.int64)
    for step, (at, found) in enumerate(drawn):
        units[ends[at] - 1 - step] = found
    ids, spelled = _spelled(units, v)
    before = np.concatenate([[0], np.cumsum(spelled)])[np.concatenate([[0], ends])]
    offsets = before[np.concatenate([[0], np.cumsum(counts)])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()), mask=pc.is_null(texts))


def decode(ids: pa.ListArray, v: Vocabulary) -> pa.Array:
    """The texts that lists of piece ids spell; the space before the first word goes."""
    pieces = ids.values.to_numpy()
    size = v.surface_size[pieces]
    ends = np.concatenate([[0], np.cumsum(size)])
    # Copies every piece's bytes to its place in the text.
    spelled = v.surface[np.repeat(v.surface_at[pieces] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
    ends = ends[ids.offsets.to_numpy()].tolist()
    return pa.array([spelled[a + 1:b].decode() if ok else None
                     for a, b, ok in zip(ends, ends[1:], ids.is_valid().to_pylist(), strict=False)], pa.string())


def encode_documents(docs: DataFrame, model_path: str, seed: int = 1, smoothing: float = SMOOTHING,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece_ids, decoded) per row of `docs`.

    Every executor must find the model at `model_path`. `decoded` is what the
    pieces spell, the text itself. Null gives nulls, an empty text no pieces.
    Rows with equal id and text get equal pieces. Other columns are left out.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model_path, smoothing)
        for batch in batches:
            start, lengths = 0, np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            while start < batch.num_rows:
                before = lengths[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(lengths, before + PART_CHARS, side="right")))
                part = batch.slice(start, stop - start)
                ids = sample(part["text"], part["key"].to_pylist(), v, seed)
                yield pa.RecordBatch.from_arrays([part["id"], ids, decode(ids, v)], ["id", "piece_ids", "decoded"])
                start = stop

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {id_type}, piece_ids array<int>, decoded string").withColumnRenamed("id", id_col)
