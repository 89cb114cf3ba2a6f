"""Trained operators and vector search: gradients, held-out accuracy, brute force, odd rows.  All rows are made up."""

from collections import Counter
from math import log10, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyguard.llm import language_model, quality, recurrent, toxicity, vectors
from tallyguard.llm.common import connected_components

WORDS = ["river", "stone", "window", "garden", "paper", "silver", "morning", "letter", "winter", "market", "bridge", "candle"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS, n))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = np.vstack([c + rng.normal(size=(9, 16)) * s for c in centres for s in (0.0, 0.05, 0.2)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [nan] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, x[0].tolist(), None), (905, [], 0), (906, [1.0, 0.0], 1), (907, [2.0, 0.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[n].min() for n in near])
    for block in (4096, 4):
        out = {r.vec_id: r for r in vectors.near_duplicate_vectors(table, block_rows=block).collect()}
        assert [(out[i].n_links, out[i].component_id) for i in range(len(x))] == [(int(n.sum()) - 1, int(g)) for n, g in zip(near, group)]
        assert [out[i].n_links for i in range(900, 908)] == [0] * 6 + [1, 1] and out[907].component_id == 906 and not out[907].kept
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_quality_separates_prose_from_repetition(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, 80) if i % 3 else "BUY NOW!! " * int(rng.integers(5, 30)), float(i % 3 > 0)) for i in range(240)]
    model = quality.fit(spark.createDataFrame(rows[:180], "doc_id long, text string, label double").withColumn("text", F.col("text").cast("binary")))
    table = spark.createDataFrame(rows[180:] + [(999, None, 0.0), (998, "", 0.0)], "doc_id long, text string, label double")
    out = table.select("doc_id", "label", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in out if r.doc_id < 900]) > 0.95 and all(0 <= r.score <= 1 for r in out)
    raw, level = quality.isotonic(np.array([1, 2, 3, 4.0]), np.array([0, 1, 0, 1]))
    assert level.tolist() == [0, 0, 0.5, 0.5, 1, 1]


def test_toxicity_gradients_and_held_out_accuracy(spark):
    rng = np.random.default_rng(5)
    texts = [prose(rng, int(rng.integers(1, 120))) for _ in range(400)]
    labels = np.arange(400) % 4 == 0
    texts = [f"{t} vile{rng.choice(WORDS)} {prose(rng, 9)}".encode() if bad else t.encode() for t, bad in zip(texts, labels)]
    model = toxicity.train(texts[:300], labels[:300].astype(float))
    assert ((model.score(texts[300:]) >= 0.5) == labels[300:]).mean() > 0.95
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "a " * 50_000), (4, texts[0].decode())], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(rows, model).collect())

    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    words, y = toxicity.Words(texts[:3]), np.array([1.0, 0.0])
    grads = model.gradients(words, np.arange(2), y)

    def loss():
        logits = model.read(model.inputs(words, np.arange(len(words.words)))[0] @ model.weights["project"], words.window_words(np.arange(2)))[0]
        return float(np.mean(np.log1p(np.exp(logits)) - y * logits))

    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        model.weights[name][at] += 1e-3
        up = loss()
        model.weights[name][at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - grad[at]) < 1e-3 + 0.02 * abs(grad[at])
        model.weights[name][at] += 1e-3


def modelled(rows, training):
    """Scores of ``rows`` under a model of ``training``, and the model."""
    counts = language_model.count_words(training)
    known = language_model.vocabulary(counts)
    model = language_model.train(language_model.number_documents(training, known), known)
    return language_model.score_documents(language_model.number_documents(rows, known), model, counts), model, known


def plain_score(model, known, words):
    """The network's decimal log probability of a text, word by word in double precision."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    sigmoid, n = lambda x: 1 / (1 + np.exp(-x)), language_model.STATE
    h, before, score = np.zeros(n), known.input_of(b""), 0.0
    for word in words:
        x, a = w["input"][before], h @ w["state"]
        keep, reset = sigmoid(x[:n] + a[:n]), sigmoid(x[n : 2 * n] + a[n : 2 * n])
        h = keep * h + (1 - keep) * np.tanh(x[2 * n :] + reset * a[2 * n :])
        before = known.input_of(word)
        named = min(before, language_model.NETWORK_WORDS)
        group = int(language_model.CLASS_OF[named])
        logits = h @ w["class"] + w["class_bias"]
        score += logits[group] - np.log(np.exp(logits).sum())
        if group < language_model.CLASSES:
            part = np.flatnonzero(language_model.CLASS_OF[:-1] == group)
            logits = h @ w["word"][:, part] + w["word_bias"][part]
            score += logits[named - part[0]] - np.log(np.exp(logits).sum())
    return score / np.log(10)


def test_language_model_scores_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    rng = np.random.default_rng(6)
    order = {w: WORDS[(i + 1) % len(WORDS)] for i, w in enumerate(WORDS)}

    def chain(n):
        out = [str(rng.choice(WORDS))]
        for _ in range(n):
            out.append(order[out[-1]])
        return " ".join(out)

    texts = [chain(int(rng.integers(3, 60))) for _ in range(300)] + [None, "", "Unseen WORDS\x0bhere", chain(9000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = rows.where("doc_id < 250")
    scores, model, known = modelled(rows, training)
    out = {r.doc_id: r for r in scores.collect()}
    split = lambda t: (t or "").lower().encode().split() + [b""]
    seen = Counter(w for t in texts[:250] for w in split(t))
    total = log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    for i, t in enumerate(texts):
        assert abs(out[i].base_score - sum(log10(seen[w] + 0.1) - total for w in split(t))) < 1e-6 * len(split(t))
        assert (out[i].n_tokens, out[i].n_known) == (len(split(t)), sum(seen[w] > 0 for w in split(t)))
        # Words that the network does not name share the chance of their class by their counts.
        other = sum(log10(seen[w] + 0.1) - log10(known.rest_mass) for w in split(t) if known.input_of(w) >= language_model.NETWORK_WORDS)
        assert abs(out[i].score - plain_score(model, known, split(t)) - other) < 1e-3 * len(split(t)) ** 0.5
    states = rng.uniform(-1, 1, (1, language_model.STATE)).repeat(language_model.NETWORK_WORDS + 1, 0).astype(np.float32)
    assert abs(np.exp(model.log_chances(states, np.arange(language_model.NETWORK_WORDS + 1))[0]).sum() - 1) < 1e-3


def test_language_model_learns_from_every_text(spark):
    """Word order that only one long text among thousands of copies shows is learnt."""
    order = " ".join(WORDS * 2500)
    rows = spark.createDataFrame([(i, "some copied line") for i in range(3000)] + [(3000, order)], "doc_id long, text string").repartition(2, "doc_id")
    found = modelled(rows.where("doc_id = 3000"), rows)[0].first()
    assert len(order) > 20_000 and found.score > 0.5 * found.base_score


def test_language_model_predicts_thousands_of_words_by_name(spark):
    rows = spark.createDataFrame([(0, " ".join(f"w{i}" for i in range(4000)))], "doc_id long, text string")
    known = language_model.vocabulary(language_model.count_words(rows))
    numbers = np.frombuffer(language_model.number_documents(rows, known).first().numbers, np.uint16)
    assert len(set(numbers)) == 4001 and numbers.max() < language_model.NETWORK_WORDS


def test_words_are_split_as_bytes():
    # Made-up texts: every byte once, white space around and within, bytes that only look like white space elsewhere.
    texts = [bytes(range(256)) + b"A\xffB \t", None, b"", b" \x0b ", b"a", b" a  A\x85b\xa0 \x1c \x00"]
    for some in (texts, texts[1:4], texts[4:5]):
        words, flat, sizes = language_model.split_words(pa.array(some, pa.binary()))
        words, ends = words.to_pylist(), np.cumsum(sizes)
        assert len(set(words)) == len(words)
        assert [[words[i] for i in flat[b - n : b]] for b, n in zip(ends, sizes)] == [(t or b"").lower().split() + [b""] for t in some]


def test_recurrent_window_gradients():
    rng = np.random.default_rng(8)
    table, u, h, pull = (rng.normal(size=s) for s in ((40, 12), (4, 12), (4, 30), (5, 4, 30)))
    inputs, starts = np.minimum(rng.zipf(1.3, (5, 30)), 39), rng.random((5, 30)) < 0.2
    loss = lambda: float((recurrent.gru_window(table, inputs, starts, h, u)[0] * pull).sum())
    states, past = recurrent.gru_window(table, inputs, starts, h, u, learning=True)
    now = h.T
    for t in range(5):
        now = recurrent.gru_step(table[inputs[t]], now * ~starts[t][:, None], u)[0]
        assert np.allclose(states[t].T, now)
    d_inputs, d_u = recurrent.gru_window_back(pull.copy(), starts, past, u)
    d_table = recurrent.summed_by_input(d_inputs.transpose(0, 2, 1).reshape(-1, 12), inputs.ravel(), 40)
    for weights, grads in ((table, d_table), (u, d_u)):
        for at in np.ndindex(weights.shape):
            weights[at] += 1e-5
            up = loss()
            weights[at] -= 2e-5
            assert abs((up - loss()) / 2e-5 - grads[at]) < 1e-5
            weights[at] += 1e-5


def test_language_model_of_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    scores = modelled(rows, rows.limit(0))[0].collect()
    assert [(r.n_tokens, r.n_known) for r in scores] == [(3, 0)]
    assert modelled(rows.limit(0), rows)[0].count() == 0
