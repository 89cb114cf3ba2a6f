"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

Each word enters as its own vector and the mean vector of its character
fragments, so unseen forms of known words are recognised.  Two recurrent layers
read a window of words in both directions, attention pools their states, and a
text scores as its most toxic window.  The windows cover the whole text, each overlaps the
next, and all are scored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import cut
from tallyguard.llm.pieces import chunks
from tallyguard.llm.recurrent import Adam, gru_back, gru_step, sigmoid, summed

WINDOW, STRIDE = 32, 24
WORD_SIZE, STATE = 8, 8
FRAGMENT, FRAGMENT_ROWS = 5, 1 << 15
TEXT_BYTES = 1_000_000
WINDOWS_AT_ONCE = 2048
# Most bytes of text that are trained on, which bounds the memory it takes.
TRAINING_BYTES = 13_000_000
ROUNDS, RATE, BATCH = 5, 0.01, 256


class Words:
    """Numbered distinct words of some texts, the windows over them, and each word's fragments."""

    def __init__(self, texts: list[bytes]):
        number: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        words = [np.fromiter(map(number.__getitem__, t.lower().split()), np.int64) for t in texts]
        self.words = [b"", *number]
        sizes = np.array([len(w) for w in words], np.int64)
        flat = np.concatenate([*words, np.zeros(WINDOW, np.int64)])
        self.per_text = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        starts = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(texts)), self.per_text)
        self.first = np.cumsum(self.per_text) - self.per_text
        start = starts[text] + STRIDE * (np.arange(len(text)) - self.first[text])
        self.flat, self.start, self.left = flat, start, (starts + sizes)[text] - start

        joined = np.frombuffer(b" " + b" ".join(self.words) + b" ", np.uint8).astype(np.uint64)
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.fragments = np.maximum(0, lengths + 3 - FRAGMENT)
        self.fragment_first = np.cumsum(self.fragments) - self.fragments
        begin = np.cumsum(lengths + 1) - lengths - 1
        at = np.arange(self.fragments.sum()) + np.repeat(begin - self.fragment_first, self.fragments)
        code = np.zeros(len(at), np.uint64)
        for i in range(FRAGMENT):
            code = code * np.uint64(257) + joined[at + i]
        self.fragment = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int64)

    def window_words(self, windows: np.ndarray) -> np.ndarray:
        """Word numbers of the ``windows``, a column each; 0 stands after the end of a text."""
        step = np.arange(WINDOW)[:, None]
        return np.where(step < self.left[windows], self.flat[np.minimum(self.start[windows] + step, len(self.flat) - 1)], 0)

    def some_fragments(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fragments of ``words``, and for each the place of its word in ``words``."""
        n = self.fragments[words]
        at = np.arange(n.sum()) + np.repeat(self.fragment_first[words] - np.cumsum(n) + n, n)
        return self.fragment[at], np.repeat(np.arange(len(words)), n)


def _mean_vectors(fragment: np.ndarray, owner: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Mean fragment vector for each of ``n`` words; ``owner`` rises."""
    out = np.zeros((n, vectors.shape[1]), np.float32)
    if len(owner):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[starts]] = np.add.reduceat(vectors[fragment], starts, axis=0) / np.diff(np.r_[starts, len(owner)])[:, None]
    return out


@dataclass
class ToxicityModel:
    """``known`` numbers the words with a vector of their own; the others share vector 0."""

    known: dict[bytes, int]
    weights: dict[str, np.ndarray]

    def inputs(self, words: Words, some: np.ndarray) -> tuple[np.ndarray, tuple]:
        known = np.fromiter((self.known.get(words.words[i], 0) for i in some.tolist()), np.int64, len(some))
        fragment, owner = words.some_fragments(some)
        x = np.hstack([self.weights["word"][known], _mean_vectors(fragment, owner, self.weights["fragment"], len(some))])
        return x, (known, fragment, owner)

    def read(self, table: np.ndarray, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple | None]:
        """Logits of windows from projected inputs by word; a kept past is what gradients need."""
        steps, n = ids.shape
        w, half = self.weights, 3 * STATE
        states = np.empty((steps, n, 2 * STATE), np.float32)
        past: list[list] = [[None] * steps, [None] * steps]
        for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            h = np.zeros((n, STATE), np.float32)
            mine = np.ascontiguousarray(table[:, side * half : (side + 1) * half])
            for t in order:
                h, step = gru_step(mine[ids[t]], h, w[f"state{side}"])
                states[t, :, side * STATE : (side + 1) * STATE] = h
                if keep:
                    past[side][t] = step
        mass = np.exp(np.clip(states @ w["attend"], -30, 30)) * (ids > 0)
        share = mass / (mass.sum(axis=0) + 1e-9)
        pooled = np.einsum("tn,tnd->nd", share, states)
        return pooled @ w["out"] + w["bias"][0], (states, past, share, pooled) if keep else None

    def window_logits(self, words: Words) -> np.ndarray:
        x, _ = self.inputs(words, np.arange(len(words.words)))
        table = x @ self.weights["project"]
        n = len(words.start)
        return np.concatenate([self.read(table, words.window_words(np.arange(a, min(n, a + WINDOWS_AT_ONCE))))[0] for a in range(0, n, WINDOWS_AT_ONCE)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The toxicity of each whole text, 0 to 1."""
        if not texts:
            return np.zeros(0)
        words = Words(texts)
        return sigmoid(np.maximum.reduceat(self.window_logits(words), words.first).astype(float))

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over labelled windows."""
        w = self.weights
        some, ids = np.unique(words.window_words(windows), return_inverse=True)
        if some[0]:  # row 0 stands for no word
            some, ids = np.r_[0, some], ids + 1
        ids = ids.reshape(WINDOW, -1)
        x, (known, fragment, owner) = self.inputs(words, some)
        logits, (states, past, share, pooled) = self.read(x @ w["project"], ids, keep=True)
        d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"out": pooled.T @ d_logit, "bias": np.array([d_logit.sum()], np.float32)}
        d_pooled = d_logit[:, None] * w["out"]
        toward = np.einsum("tnd,nd->tn", states, d_pooled)
        d_mass = share * (toward - (share * toward).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnd->d", d_mass, states)
        d_states = share[:, :, None] * d_pooled + d_mass[:, :, None] * w["attend"]
        d_inputs = np.empty((*ids.shape, 6 * STATE), np.float32)
        for side, order in enumerate((range(WINDOW - 1, -1, -1), range(WINDOW))):
            d_h, d_u = np.zeros((len(labels), STATE), np.float32), np.zeros_like(w[f"state{side}"])
            for t in order:
                d_inputs[t, :, side * 3 * STATE : (side + 1) * 3 * STATE], d_h, d = gru_back(d_h + d_states[t, :, side * STATE : (side + 1) * STATE], past[side][t], w[f"state{side}"])
                d_u += d
            grads[f"state{side}"] = d_u
        d_table = summed(d_inputs.reshape(-1, 6 * STATE), ids.ravel(), len(some))
        grads["project"] = x.T @ d_table
        d_x = d_table @ w["project"].T
        n = np.maximum(1, np.bincount(owner, minlength=len(some)))
        grads["word"] = summed(d_x[:, :WORD_SIZE], known, len(w["word"]))
        grads["fragment"] = summed((d_x[:, WORD_SIZE:] / n[:, None])[owner], fragment, len(w["fragment"]))
        return grads


def _log_odds(texts: np.ndarray, features: np.ndarray, labels: np.ndarray, n: int) -> np.ndarray:
    """How much likelier each feature makes label 1, from the texts that have it, shrunk towards 0."""
    text, feature = np.divmod(np.unique(texts * n + features), n)
    prior = min(max(labels.mean(), 0.01), 0.99)
    ones, all_ = np.bincount(feature, labels[text], n), np.bincount(feature, minlength=n)
    return np.log((ones + 5 * prior) / (all_ - ones + 5 * (1 - prior)) * (1 - prior) / prior)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """A model of labelled texts, a bounded sample.

    Vectors start from the log-odds of words and fragments.  In each round the
    network names every text's most toxic window, which takes the text's label,
    and trains on these and on random windows of clean texts;
    clean windows it mistakes count more.  Without texts of both labels, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    words = Words([b"", *texts])
    labels = np.r_[0.0, labels].astype(np.float32)
    sizes = np.diff(np.r_[words.start[words.first], len(words.flat) - WINDOW])
    text = np.repeat(np.arange(len(labels)), sizes)
    flat = words.flat[: len(text)]
    often = np.bincount(flat, minlength=len(words.words))
    own = np.flatnonzero(often >= 5)
    own = own[own > 0]
    known = {words.words[i]: k for k, i in enumerate(own.tolist(), 1)}
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    weights = {
        "word": draw(len(own) + 1, WORD_SIZE) * 0.1,
        "fragment": draw(FRAGMENT_ROWS, WORD_SIZE) * 0.1,
        "project": draw(2 * WORD_SIZE, 6 * STATE),
        "state0": draw(STATE, 3 * STATE),
        "state1": draw(STATE, 3 * STATE),
        "attend": draw(2 * STATE),
        "out": draw(2 * STATE),
        "bias": np.zeros(1, np.float32),
    }
    model = ToxicityModel(known, weights)
    if len(set(labels[1:].tolist())) < 2:
        weights["out"][:] = 0
        return model
    odds = _log_odds(text, flat, labels, len(words.words))
    weights["word"][1:, 0] = odds[own]
    pair = np.unique(text * len(words.words) + flat)
    fragment, owner = words.some_fragments(pair % len(words.words))
    weights["fragment"][:, 0] = 2 * _log_odds((pair // len(words.words))[owner], fragment, labels, FRAGMENT_ROWS)

    some, _ = model.inputs(words, np.arange(len(words.words)))
    strongest = (some[:, 0] + some[:, WORD_SIZE])[words.window_words(np.arange(len(words.start)))].max(axis=0)
    owner = np.repeat(np.arange(len(labels)), words.per_text)
    clean = np.flatnonzero(labels[owner] == 0)
    adam = Adam(weights, RATE)
    for turn in range(ROUNDS):
        top = np.lexsort((strongest, owner))[np.cumsum(words.per_text) - 1]
        toxic, calm = top[labels == 1], top[labels == 0]
        mistaken = calm[strongest[calm] > -2] if turn else calm[:0]
        picked = np.concatenate([np.repeat(toxic, max(1, len(calm) // len(toxic) // 2)), calm, np.repeat(mistaken, 8), rng.choice(clean, len(calm) // 2)])
        rng.shuffle(picked)
        size = min(BATCH, max(8, len(picked) // 40))
        for at in range(0, len(picked), size):
            windows = picked[at : at + size]
            adam.step(model.gradients(words, windows, labels[owner[windows]]))
        strongest = model.window_logits(words)
    return model


def fit(labelled: DataFrame) -> ToxicityModel:
    """A model of ``labelled`` rows ``(text as binary, label)``, a bounded sample.

    Of a sample with more than ``TRAINING_BYTES`` of text, only a share of the
    rows is taken, long and short ones alike.
    """
    rows = cut(labelled.select("text", "label").where(F.length("text") <= TRAINING_BYTES))
    share = TRAINING_BYTES / max(TRAINING_BYTES, rows.agg(F.sum(F.length("text"))).first()[0] or 0)
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).toPandas()
    return train([bytes(t) for t in rows.text], rows.label.to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text", TEXT_BYTES):
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(shared.value.score([t or b"" for t in rows["text"].to_pylist()]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(per_batch, "doc_id long, score double")
