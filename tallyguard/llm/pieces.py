"""SentencePiece encoding with sampled segmentations, and lossless decoding.

All ways to cut a word into vocabulary pieces form a lattice.  Forward
filtering sums the weight of every way to reach each position; backward
sampling then draws a segmentation from the end, each with its probability.
No piece holds a space behind other characters, so the lattice of a text falls
apart into those of its words: each distinct word of a chunk is filtered once,
and only the drawing is done for every occurrence.  Draws depend on the row key
and the place in the text alone, never on how rows are dealt to tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 0x2581
SHARPNESS = 1.0
CHUNK_CHARS = 1_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)
UNITS = re.compile(r" *[^ ]+| +\Z")


@dataclass
class Vocabulary:
    """Pieces by length: sorted hashes of all their beginnings, the piece that ends there (-1: none)."""

    prefixes: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]


def load_vocabulary(model_file: str, sharpness: float = SHARPNESS) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    A piece weighs less the later it was merged, by Zipf's law; a larger
    ``sharpness`` prefers frequent pieces more.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    bytes_of = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in ids if model.is_byte(i)}
    if len(bytes_of) != 256:
        raise ValueError("the vocabulary has no byte pieces, so it can't spell every text")
    plain = [i for i in ids if not (i in bytes_of or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    by_length: list[dict[int, int]] = [{} for _ in range(max(len(model.id_to_piece(i)) for i in plain))]
    for i in plain:
        code, piece = 0, model.id_to_piece(i)
        for k, c in enumerate(piece):
            code = (code * int(PRIME) + ord(c) + 1) % (1 << 64)
            by_length[k].setdefault(code, -1)
        by_length[k][code] = i
    prefixes = [(np.array(sorted(d), np.uint64), np.array([d[h] for h in sorted(d)], np.int64)) for d in by_length]
    weights = np.array([(3 - model.get_score(i)) ** -sharpness for i in ids])
    byte_ids = np.array([i for i, _ in sorted(bytes_of.items(), key=lambda x: x[1])])
    spelled = [bytes_of.get(i, b"" if i not in plain_set else model.id_to_piece(i).replace("▁", " ").encode()) for plain_set in [set(plain)] for i in ids]
    return Vocabulary(prefixes, weights, byte_ids, spelled)


class Lattice:
    """Filtered lattices of distinct words, for all words at once, position by position.

    Words lie side by side, longest first, so those that reach a position are a
    prefix of its row.  ``upto[k, place]`` is the chance that the piece which ends
    there has at most ``k + 1`` characters, ``pieces[k, place]`` the one with so
    many; a negative piece is a character without one, minus one.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-lengths, kind="stable")
        self.rank = np.empty(len(words), np.int64)
        self.rank[order] = np.arange(len(words))
        self.length = lengths
        reach = len(words) - np.concatenate([[0], np.cumsum(np.bincount(lengths))])[1:-1]
        self.row = np.concatenate([[0], np.cumsum(reach)])
        raw = np.frombuffer(" ".join(["", *words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        place = np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        laid = np.empty(len(raw), np.int64)
        laid[self.row[place] + np.repeat(self.rank, lengths)] = raw
        code = (np.where(laid == 0x20, SPACE, np.where(laid == SPACE, -2, laid)) + 1).astype(np.uint64)

        longest = len(vocabulary.prefixes)
        self.upto = np.zeros((longest, len(raw)), np.float32)  # first the weights of pieces
        self.pieces = np.zeros((longest, len(raw)), np.int32)
        self.pieces[0] = -1 - laid
        self.upto[0] = vocabulary.weights.min() / 100
        depth = np.repeat(np.arange(len(reach)), reach)
        word = np.arange(len(raw)) - self.row[depth]
        rolled = np.zeros(len(raw), np.uint64)
        for k, (hashes, found) in enumerate(vocabulary.prefixes):
            if k:
                depth = depth + 1
                keep = np.flatnonzero(depth < lengths[order[word]])
                depth, word, rolled = depth[keep], word[keep], rolled[keep]
            end = self.row[depth] + word
            rolled = rolled * PRIME + code[end]
            i = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            known = np.flatnonzero(hashes[i] == rolled)
            piece, end = found[i[known]], end[known]
            hit = piece >= 0
            self.pieces[k, end[hit]] = piece[hit]
            self.upto[k, end[hit]] = vocabulary.weights[piece[hit]]
            depth, word, rolled = depth[known], word[known], rolled[known]

        recent = np.ones((1, len(words)))  # weight of all ways to the last positions, over that to the last one
        for a, b in zip(self.row, self.row[1:]):
            ways = recent[:, : b - a] * self.upto[: len(recent), a:b]
            chance = np.cumsum(ways, axis=0)
            total = chance[-1]
            self.upto[: len(recent), a:b] = np.where(chance > total * (1 - 1e-6), 2, chance / total)
            recent = np.vstack([np.ones(b - a), recent[: longest - 1, : b - a] / total])

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces for all ``words`` in order, and how many each has; ``keys`` seed the draws."""
        left, rank, who = self.length[words], self.rank[words], np.arange(len(words))
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        n = np.zeros(len(words), np.int64)
        while len(who):
            keys = keys + PRIME
            u = (_mixed(keys) / 2.0**53).astype(np.float32)
            node = self.row[left - 1] + rank
            size = np.zeros(len(who), np.int64)
            more = np.flatnonzero(self.upto[0][node] <= u)
            while len(more):
                size[more] += 1
                more = more[self.upto[size[more], node[more]] <= u[more]]
            steps.append((who, self.pieces[size, node]))
            n[who] += 1
            left = left - size - 1
            on = np.flatnonzero(left)
            left, rank, who, keys = left[on], rank[on], who[on], keys[on]
        ends = np.cumsum(n)
        out = np.empty(n.sum(), np.int32)
        for back, (who, piece) in enumerate(steps):
            out[ends[who] - 1 - back] = piece
        return out, n


def spell_out(pieces: np.ndarray, sizes: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pieces`` with each character that has no piece as its bytes; ``sizes`` of consecutive groups grow with it."""
    strange = np.flatnonzero(pieces < 0)
    if not len(strange):
        return pieces, sizes
    spelled = [byte_ids[list(chr(-1 - p).encode())] for p in pieces[strange].tolist()]
    width = np.ones(len(pieces), np.int64)
    width[strange] = list(map(len, spelled))
    ends = np.concatenate([[0], np.cumsum(width)])
    out = np.repeat(pieces, width)
    out[np.repeat(width > 1, width) | np.repeat(pieces < 0, width)] = np.concatenate(spelled)
    return out, np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])


def _mixed(x: np.ndarray) -> np.ndarray:
    """53 well mixed bits of each unsigned long."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(11)


def sample_pieces(texts: list[str], keys: list[int], vocabulary: Vocabulary, seed: int = 0) -> pa.ListArray:
    """A sampled segmentation of each text, as piece ids; an empty text has none."""
    number: defaultdict[str, int] = defaultdict(count().__next__)
    parts, sizes = [], []
    for text in texts:
        units = text.split(" ") if text else []
        if "" in units:
            units = [u[1:] for u in UNITS.findall(" " + text)]
        parts.append(np.fromiter(map(number.__getitem__, units), np.int64, len(units)))
        sizes.append(len(units))
    if not number:
        return pa.ListArray.from_arrays(pa.array([0] * (len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
    rows = _mixed((np.array([k % (1 << 64) for k in keys], np.uint64) + np.uint64(seed)) * PRIME)
    place = np.arange(sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.repeat(rows, sizes) ^ _mixed(place.astype(np.uint64) + np.uint64(1))
    ids, n = spell_out(*Lattice(list(number), vocabulary).draw(np.concatenate(parts), starts * PRIME), vocabulary.byte_ids)
    upto = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids, pa.int32()))


def decode_pieces(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that ``ids`` spell, exactly as it was encoded."""
    return b"".join(map(vocabulary.spelled.__getitem__, ids))[1:].decode()


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes of text, a longer text alone."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def encode(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """``(doc_id, pieces, n_pieces, lossless)`` for every row: one segmentation drawn per text, the same in every run.

    ``lossless`` tells whether decoding gave back the very text.  A null text
    has no pieces, as an empty one; a null id counts as 0 for the draw.
    Repeated rows get the same pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                texts = [t or "" for t in rows["text"].to_pylist()]
                pieces = sample_pieces(texts, [k or 0 for k in rows["doc_id"].to_pylist()], shared.value, seed)
                ids, ends = pieces.values.to_numpy(), pieces.offsets.to_numpy()
                same = [decode_pieces(ids[a:b].tolist(), shared.value) == text for a, b, text in zip(ends, ends[1:], texts)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pieces, pa.array(np.diff(ends)), pa.array(same, pa.bool_())], ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch, "doc_id long, pieces array<int>, n_pieces int, lossless boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, text)`` of rows ``(doc_id, pieces)``; null pieces give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [decode_pieces(ids or [], shared.value) for ids in rows["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(per_batch, "doc_id long, text string")
