"""Spelling variants, filter audit and top-k search against plain Python on small made-up rows."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tallyguard.llm import filter_audit, spelling, top_k


def edits(word, letters):
    """All texts one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters} - {word}


def plain_variants(counts):
    letters = sorted({c for w in counts for c in w})
    near = {w: [v for v in edits(w, letters) if v in counts and v != w] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("block_words", [40, 50_000])
def test_spelling_variants_equal_brute_force(spark, block_words):
    rng = np.random.default_rng(5)
    counts = {}
    # Few letters make many near words and long runs; all words of one kind end alike.
    for size in (7, 8, 9, 12):
        for _ in range(150):
            word = "".join(rng.choice(list("abà"), size))
            counts[word] = int(10 ** rng.uniform(0.4, 5))
            counts[word[:4] + "aaaaab"] = int(10 ** rng.uniform(0.4, 5))
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "x" * 3000: 5, "x" * 3001: 50}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(rows, block_words=block_words).collect()]
    assert len(got) == len(counts) and set(got) == plain_variants(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "short Wörterbuch WÖRTERBUCH wÖrterbuch", "abcdefg1abcdefg_Abcdefg", "x" * 100_000, "abcdefg " * 50_000]
    rows = spark.createDataFrame([(i % 3 or None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    got = spelling.count_words(spelling.letter_runs(rows), min_count=1)
    assert {(r.word, r.n) for r in got.collect()} == set(want.items())
    assert spelling.spelling_variants(spelling.count_words(spelling.letter_runs(rows.limit(0)))).count() == 0


def plain_audit(docs, labels):
    """Applies the filters one after the other, order by order."""
    good, toxic = ({i for i, *values in labels if values[k] == 1 and i is not None} for k in (0, 1))
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        fails |= {"D": bool(re.search("[#$%&*|]", text)), "E": text in first and (i is None or i > first[text])}
        rows.append((lang or "", {f for f, no in fails.items() if no}, i in good, i in toxic))
    out = {}
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                failing = [r for r in rows if r[0] == part and f in r[1]]
                left = [r for r in left if f not in r[1]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(r[1] == {f} for r in failing), sum(r[2] for r in gone), sum(r[3] for r in gone)]
    total = Counter()
    for (part, order, step), row in out.items():
        total[part, order[step - 1]] += row[1]
    return {(*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_filter_audit_equals_applying_the_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", 4)
    plenty = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", plenty, plenty, plenty + " #", "one TWO", "ONE " * 200, plenty.upper(), plenty + "\t*", "é " * 150, plenty + " é"]
    rng = np.random.default_rng(2)
    docs = [(i if i % 9 else None, texts[rng.integers(len(texts))], [None, "", "en", "de"][rng.integers(4)]) for i in range(60)] + [(5, plenty, "en")] * 2
    labels = [(i, [0, 1, None][rng.integers(3)], [0, 1, None][rng.integers(3)]) for i in range(0, 60, 2)] + [(None, 1, 1)]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, row long")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.filter_interactions(rows, known).collect()]
    want = plain_audit(docs, labels)
    assert len(got) == len(want) and set(got) == want
    assert filter_audit.filter_interactions(rows.limit(0), known.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [(32_768, 8_192), (7, 30)])
def test_top_k_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (300, 40)).astype(float)
    vectors[::7] *= 5
    vectors[100:140] = vectors[0]
    odd = [None, [], [1.0, None], [float("nan")] * 40, [float("inf")] + [0.0] * 39, [0.0] * 40, [50.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(None, vectors[1].tolist(), "x"), (5, vectors[9].tolist(), "x")]
    table = spark.createDataFrame(rows, "id long, vector array<double>, score string")
    got = top_k.largest_products(table, table.where("id % 5 = 0 and id <> 5"), 6, *blocks)
    plain = {(n, i): np.pad(v, (0, 40 - len(v))) for n, (i, v, _) in enumerate(rows) if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for (_, i), q in plain.items():
        if i % 5 == 0 and i != 5:
            best = sorted((-int(q @ v), j) for (_, j), v in plain.items() if j != i)[:6]
            want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    out = [tuple(r) for r in got.collect()]
    assert len(out) == len(want) and set(out) == want
    assert top_k.largest_products(table, table.limit(0), 3).count() == 0 == top_k.largest_products(table.limit(0), table, 3).count()
