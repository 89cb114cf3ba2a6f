"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents.  The most frequent ones are
outputs of the network, in classes: the network names a class, then a word of
it.  Classes of frequent words are small, so most words cost little.  One more
class stands for all other words, which share its chance by their smoothed
counts, so every word has a probability.  Words are numbered once; the network
then reads numbers only.

The network trains on all training documents, window after window: every
partition on its own, and after each round the weights of all partitions are
averaged.  For scoring, documents run side by side in lanes; states carry over
from each window to the next, and nothing of a long document is cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import cut
from tallyguard.llm.pieces import chunks
from tallyguard.llm.recurrent import Adam, gru_window, gru_window_back, summed_by_input

NETWORK_WORDS, CLASSES = 4096, 48
# Where each class ends; sizes grow with the rank of the words.
CLASS_ENDS = np.ceil(NETWORK_WORDS * (np.arange(1, CLASSES + 1) / CLASSES) ** 2).astype(int)
CLASS_OF = np.searchsorted(CLASS_ENDS, np.arange(NETWORK_WORDS + 1), "right").astype(np.uint8)
# Words whose counts travel to every task; the counts of all others are joined.
COMMON_WORDS = 1 << 17
ENDINGS = 512
STATE = 16
SMOOTHING = 0.1
LANES = 256
TRAINING_STEPS, TRAINING_ROUNDS, RATE = 32, 3, 0.02
LEAST_UPDATES = 64
# Steps between refills of the lanes, and words whose chances are computed at once.
STEPS, SCORED_AT_ONCE = 64, 1 << 15
# Words whose classes are told at once; their chances stay in the processor's cache.
CLASSED_AT_ONCE = 1 << 9
HIGHEST = 80
NUMBERS, ONES = np.arange(CLASSED_AT_ONCE), np.ones(NETWORK_WORDS, np.float32)
COUNTED_BYTES, TEXT_BYTES, NUMBER_BYTES = 16_000_000, 4_000_000, 2_000_000
END = b""
# The network's number for the end of a text, the most frequent word by definition.
END_INPUT = 0


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of binary ``texts`` in lower case (A-Z), the empty word last; the place there of each word and, after those of a text, of its end; words and end by text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    encoded = pc.dictionary_encode(lists.flatten())
    words, places = encoded.dictionary.view(pa.binary()), encoded.indices.to_numpy()
    # White space around a text leaves empty words, which are none.
    empty = pc.index(words, pa.scalar(END, pa.binary())).as_py()
    real = places != empty
    sizes = np.diff(np.r_[0, np.cumsum(real)][np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]]) + 1
    flat = np.full(sizes.sum(), len(words), np.int64)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum(sizes) - 1] = False
    flat[inside] = places[real]
    if empty >= 0:
        flat -= flat > empty
        words = pa.concat_arrays([words[:empty], words[empty + 1 :]])
    return pa.concat_arrays([words, pa.array([END], pa.binary())]), flat, sizes


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, words in lower case (A-Z); the empty word counts the ends of texts."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text", COUNTED_BYTES):
                words, flat, _ = split_words(rows["text"])
                yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(flat, minlength=len(words)), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(per_batch, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_input(ending: bytes) -> int:
    """The network's number for all words that it doesn't name with the same last two bytes."""
    return NETWORK_WORDS + zlib.crc32(ending) % ENDINGS


@dataclass
class Vocabulary:
    """``common`` numbers the frequent words, the end of text first; ``logs`` are the decimal logs of their smoothed counts."""

    common: dict[bytes, int]
    counts: np.ndarray
    words: int
    total: int

    def __post_init__(self):
        self.logs = np.log10(self.counts + SMOOTHING)
        self.all_mass = self.total + SMOOTHING * (self.words + 1)
        named = self.counts[:NETWORK_WORDS]
        self.rest = self.total - named.sum()
        self.rest_mass = self.rest + SMOOTHING * (self.words - len(named) + 1)

    def input_of(self, word: bytes) -> int:
        """The network's number for a word: its own, or one for all rarer words with its ending."""
        i = self.common.get(word, NETWORK_WORDS)
        return i if i < NETWORK_WORDS else ending_input(word[-2:])


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of ``counts`` ``(word, n)``; only its most frequent words reach the driver."""
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = counts.orderBy(F.col("word") != F.lit(bytearray(END)), F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    return Vocabulary({bytes(w): i for i, w in enumerate(common.word)}, common.n.to_numpy(float), words, int(total))


def _numbered(rows: pa.RecordBatch, known: Vocabulary) -> pa.RecordBatch:
    """Texts as the network's numbers, with the sums of logs as far as the common words tell, and the rarer words."""
    distinct, flat, sizes = split_words(rows["text"])
    ids = pc.fill_null(pc.index_in(distinct, value_set=pa.array(list(known.common), pa.binary())), -1).to_numpy()
    endings = pc.dictionary_encode(pc.binary_slice(distinct, -2))
    by_ending = np.array(list(map(ending_input, endings.dictionary.to_pylist())), np.uint16)[endings.indices.to_numpy()]
    inputs = np.where((ids >= 0) & (ids < NETWORK_WORDS), ids, by_ending).astype(np.uint16)[flat]
    common, doc = ids[flat], np.repeat(np.arange(len(sizes)), sizes)
    logs = np.where(common >= 0, known.logs[common] if len(known.logs) else 0, 0)
    per_doc = lambda values: np.bincount(doc, values, len(sizes))
    other = inputs >= NETWORK_WORDS
    rare, times = np.unique(doc[common < 0] * len(distinct) + flat[common < 0], return_counts=True)
    offsets = pa.array(np.searchsorted(rare, np.arange(len(sizes) + 1) * len(distinct)), pa.int32())
    ends = np.cumsum(sizes)
    columns = {
        "doc_id": rows["doc_id"],
        "numbers": pa.array([inputs[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
        "n_tokens": pa.array(sizes, pa.int64()),
        "n_known": pa.array(per_doc(common >= 0).astype(np.int64)),
        "base_score": pa.array(per_doc(logs) - sizes * np.log10(known.all_mass)),
        "other_score": pa.array(per_doc(logs * other) - per_doc(other) * np.log10(known.rest_mass)),
        "words": pa.ListArray.from_arrays(offsets, distinct.take(pa.array(rare % len(distinct)))),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def number_documents(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Every row of ``docs`` with its words as numbers, written once for training and scoring."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text", TEXT_BYTES):
                yield _numbered(rows, shared.value)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, numbers binary, n_tokens long, n_known long, base_score double, other_score double, words array<binary>, times array<long>"
    return cut(texts.mapInArrow(per_batch, schema).withColumn("row", F.monotonically_increasing_id()))


def _side_by_side(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of some documents, the number before each (the end of text before the first), and where documents start."""
    docs = rows["numbers"].to_pylist()
    flat, starts = np.frombuffer(b"".join(docs), np.uint16), np.cumsum([0, *map(len, docs[:-1])]) // 2
    before = np.r_[np.uint16(END_INPUT), flat[:-1]]
    before[starts] = END_INPUT
    return flat, before, starts


def in_lanes(sizes: np.ndarray, lanes: int = LANES) -> list[np.ndarray]:
    """Documents end to end in at most ``lanes`` lanes of similar length, longest first: the positions of their words."""
    parts: list[list[int]] = [[] for _ in range(min(lanes, len(sizes)))]
    ends = [(0, i) for i in range(len(parts))]
    for i in np.argsort(-sizes, kind="stable").tolist():
        length, lane = ends[0]
        parts[lane].append(i)
        heapreplace(ends, (length + int(sizes[i]), lane))
    start = np.cumsum(sizes) - sizes
    return sorted((np.concatenate([np.arange(start[i], start[i] + sizes[i]) for i in p]) for p in parts), key=len, reverse=True)


class LanguageModel:
    """The network: a gated recurrent layer over word numbers, and class-factored outputs."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(cls, known: Vocabulary, seed: int = 3) -> LanguageModel:
        """A network that starts out with the words' shares."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        named = np.zeros(NETWORK_WORDS)
        named[: len(known.counts)] = known.counts[:NETWORK_WORDS]
        named += SMOOTHING
        mass = np.add.reduceat(named, np.r_[0, CLASS_ENDS[:-1]])
        classes = np.r_[mass, known.rest + SMOOTHING]
        return cls({
            "input": draw(NETWORK_WORDS + ENDINGS, 3 * STATE),
            "state": draw(STATE, 3 * STATE) * 3,
            "class": draw(STATE, CLASSES + 1),
            "class_bias": np.log(classes / classes.sum()).astype(np.float32),
            "word": draw(STATE, NETWORK_WORDS),
            "word_bias": np.log(named / mass[CLASS_OF[:-1]]).astype(np.float32),
        })

    def log_chances(self, states: np.ndarray, words: np.ndarray, grads: dict[str, np.ndarray] | None = None, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word (``NETWORK_WORDS``: any other) after its state.

        With ``grads``, puts the gradients of the loss there, each word counting
        ``weight``, and returns those of the states.
        """
        group = CLASS_OF[words]
        order = np.argsort(group, kind="stable")
        words, group = words[order], group[order]
        # One more column, of ones, for the bias.
        ordered = np.ones((len(order), STATE + 1), states.dtype)
        ordered[:, :-1] = states.take(order, axis=0)
        top, named = (np.vstack([self.weights[k], self.weights[f"{k}_bias"]]) for k in ("class", "word"))
        # States lie between -1 and 1.  Larger exponents, far beyond what training reaches, would overflow.
        high = max(np.abs(w).sum(axis=0).max() for w in (top, named)) > HIGHEST
        d_top, d_named = (None, None) if grads is None else (np.zeros_like(top), np.zeros_like(named))
        chances, totals = np.zeros((2, len(order)), states.dtype), np.ones((2, len(order)), states.dtype)
        back = None if grads is None else np.zeros((len(order), STATE), states.dtype)

        def choose(of: int, a: int, b: int, w: np.ndarray, d_w: np.ndarray | None, chosen: np.ndarray) -> None:
            """Words ``a`` to ``b`` each have one ``chosen`` of the outputs ``w``."""
            columns = np.ascontiguousarray(ordered[a:b].T)
            out = w.T @ columns
            if high:
                np.minimum(out, HIGHEST, out=out)
            flat, at = out.reshape(-1), chosen * np.intp(b - a)
            at += NUMBERS[: b - a]
            chances[of, a:b] = flat[at]
            np.exp(out, out=out)
            total = np.matmul(ONES[: len(out)], out, out=totals[of, a:b])
            if grads is not None:
                out *= np.float32(weight) / total
                flat[at] -= np.float32(weight)
                d_w += columns @ out.T
                back[a:b] += out.T @ w[:-1].T

        for a in range(0, len(order), CLASSED_AT_ONCE):
            b = min(a + CLASSED_AT_ONCE, len(order))
            choose(0, a, b, top, d_top, group[a:b])
        ends = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        for first, last, start, end in zip([0, *CLASS_ENDS.tolist()], CLASS_ENDS.tolist(), ends, ends[1:]):
            for a in range(start, end, CLASSED_AT_ONCE):
                b = min(a + CLASSED_AT_ONCE, end)
                choose(1, a, b, named[:, first:last], None if grads is None else d_named[:, first:last], words[a:b] - first)
        out = np.empty_like(chances[0])
        out[order] = (chances - np.log(totals)).sum(axis=0)
        if grads is None:
            return out, None
        for k, d in (("class", d_top), ("word", d_named)):
            grads[k], grads[f"{k}_bias"] = d[:-1], d[-1]
        d_states = np.empty_like(back)
        d_states[order] = back
        return out, d_states

    def learn(self, rows: pa.RecordBatch, adam: Adam) -> int:
        """One training step per window over all words of some documents; their number.

        The documents lie end to end in lanes of equal length, so a lane may start
        within a document, with an empty state.
        """
        flat, before, starts = _side_by_side(rows)
        first = np.zeros(len(flat), bool)
        first[starts] = True
        # Fewer lanes for few words, so that they too are learnt in many steps.
        lanes = int(np.clip(len(flat) // (TRAINING_STEPS * LEAST_UPDATES), 8, LANES))
        length = -(-len(flat) // lanes)
        laid = lambda x, fill: np.ascontiguousarray(np.r_[x, np.full(length * lanes - len(x), fill, x.dtype)].reshape(lanes, length).T)
        before, words, first = laid(before, END_INPUT), laid(np.minimum(flat, NETWORK_WORDS).astype(np.int32), -1), laid(first, True)
        h = np.zeros((STATE, lanes), np.float32)
        rows_of = lambda x: x.transpose(0, 2, 1).reshape(-1, x.shape[1])
        for at in range(0, length, TRAINING_STEPS):
            inputs, expected, fresh = (x[at : at + TRAINING_STEPS] for x in (before, words, first))
            states, past = gru_window(self.weights["input"], inputs, fresh, h, self.weights["state"], learning=True)
            h, there = states[-1], np.flatnonzero(expected.ravel() >= 0)
            grads: dict[str, np.ndarray] = {}
            d_states = np.zeros((inputs.size, STATE), np.float32)
            d_states[there] = self.log_chances(rows_of(states).take(there, axis=0), expected.ravel()[there], grads, 1 / (lanes * TRAINING_STEPS))[1]
            d_states = np.ascontiguousarray(d_states.reshape(*inputs.shape, STATE).transpose(0, 2, 1))
            d_inputs, grads["state"] = gru_window_back(d_states, fresh, past, self.weights["state"])
            grads["input"] = summed_by_input(rows_of(d_inputs), inputs.ravel(), len(self.weights["input"]))
            adam.step(grads)
        return len(flat)

    def score(self, rows: pa.RecordBatch) -> np.ndarray:
        """Log probability of each document's numbers; its state is carried from its first word to its last."""
        flat, before, starts = _side_by_side(rows)
        lanes = in_lanes(np.diff(np.r_[starts, len(flat)]))
        # One more place takes what lanes write after their end.
        first, before, states = np.zeros(len(flat) + 1, bool), np.r_[before, np.uint16(END_INPUT)], np.empty((len(flat) + 1, STATE), np.float32)
        first[starts] = True
        h, lengths = np.zeros((STATE, len(lanes)), np.float32), np.array(list(map(len, lanes)))
        for at in range(0, lengths[0], STEPS):
            reached = int((lengths > at).sum())
            places = np.full((reached, STEPS), len(flat))
            for place, lane in zip(places, lanes):
                part = lane[at : at + STEPS]
                place[: len(part)] = part
            places = places.T
            out, _ = gru_window(self.weights["input"], before[places], first[places], h[:, :reached], self.weights["state"])
            states[places], h = out.transpose(0, 2, 1), out[-1]
        words = np.minimum(flat, NETWORK_WORDS)
        parts = (slice(at, at + SCORED_AT_ONCE) for at in range(0, len(flat), SCORED_AT_ONCE))
        chances = np.concatenate([self.log_chances(states[:-1][part], words[part])[0] for part in parts])
        return np.add.reduceat(chances.astype(float), starts)


def train(numbered: DataFrame, known: Vocabulary, seed: int = 3) -> LanguageModel:
    """A network trained on all rows of ``numbered``.

    In each round every partition starts from the same weights and learns from
    its own documents; the results are averaged by their numbers of words.  So the
    weights depend on how the rows are partitioned, within the noise of training.
    """
    context, model = numbered.sparkSession.sparkContext, LanguageModel.untrained(known, seed)
    for turn in range(TRAINING_ROUNDS):
        start = context.broadcast(model.weights)

        def per_partition(batches: Iterator[pa.RecordBatch], start=start, rate=RATE / (1 + turn)) -> Iterator[pa.RecordBatch]:
            mine = LanguageModel({k: w.copy() for k, w in start.value.items()})
            adam, words = Adam(mine.weights, rate), 0
            for batch in batches:
                for rows in chunks(batch, "numbers", NUMBER_BYTES):
                    words += mine.learn(rows, adam)
            if words:
                flat = np.concatenate([w.ravel() for w in mine.weights.values()])
                yield pa.RecordBatch.from_arrays([pa.array([words], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["words", "weights"])

        parts = numbered.select("numbers").mapInArrow(per_partition, "words long, weights binary").rdd
        add = lambda a, b: (a[0] + b[0], a[1] + b[1])
        words, total = parts.map(lambda r: (r.words, r.words * np.frombuffer(r.weights, np.float32).astype(float))).treeAggregate((0, 0.0), add, add)
        if not words:
            break
        ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
        model.weights = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(model.weights.items(), np.split(total / words, ends))}
    return model


def score_documents(numbered: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row: decimal logs of the probability of the whole text.

    ``numbered`` comes from :func:`number_documents`, ``counts`` are those of its
    vocabulary.  ``base_score`` is that of smoothed word counts alone.  A null
    text counts as empty and has one token, its end.
    """
    shared = numbered.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "numbers", NUMBER_BYTES):
                network = pa.array(shared.value.score(rows) / np.log(10))
                yield pa.RecordBatch.from_arrays([rows["row"], network], ["row", "network"])

    # Words beyond the common ones are rare, so no key of this join is hot.
    rare = numbered.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times")))).join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    told = rare.select("row", (F.col("times") * F.log10(n + SMOOTHING)).alias("log"), F.when(n > 0, F.col("times")).otherwise(0).alias("known"), F.lit(0.0).alias("network"))
    network = numbered.select("row", "numbers").mapInArrow(per_batch, "row long, network double").select("row", F.lit(0.0).alias("log"), F.lit(0).cast("long").alias("known"), "network")
    # One sum brings together what the network and the rarer words add to each row.
    more = told.union(network).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("log", "known", "network")))
    return numbered.drop("numbers", "words", "times").join(more.withColumnRenamed("known", "more"), "row").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), (F.col("base_score") + F.col("log")).alias("base_score"),
        (F.col("network") + F.col("other_score") + F.col("log")).alias("score"),
    )
