"""Quality scores of documents: random Fourier features over text statistics, ridge regression, isotonic calibration.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of a text, so ridge regression on them is kernel regression at a fixed cost per
document.  Each partition sums its part of the normal equations; only the sums
meet.  Isotonic regression on rows kept apart turns raw scores into shares of
good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import cut

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_SHARE = 0.25
UPPER, DIGITS, SYMBOLS = ascii_uppercase.encode(), digits.encode(), punctuation.replace(".", "").replace(",", "").encode()


def statistics(text: bytes) -> list[float]:
    """Statistics of a whole UTF-8 text: size, word lengths, character classes and repetition."""
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda chars: 1 - len(text.translate(None, chars)) / size if text else 0.0
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = text.split(b"\n")
    return [
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        len(text.translate(None, b" \t\n\r\v\f")) / n / 10,
        share(UPPER),
        share(DIGITS),
        share(SYMBOLS) ** 0.5,
        share(b".,"),
        float(np.log1p(len(counts)) / np.log1p(n)),
        pairs / max(1, n - 1),
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(len, set(lines))) / size,
    ]


@dataclass
class QualityModel:
    """Fitted parameters, small enough to travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising fit of ``labels`` over ``raw`` by pooling neighbours: both ends of each block and its value."""
    blocks: list[list[float]] = []  # lowest and highest raw score, sum of labels, rows
    for x, y in sorted(zip(raw, labels), key=lambda p: (p[0], -p[1])):
        blocks.append([x, x, y, 1])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total, blocks[-1][3] + n]
    sums = np.array(blocks)
    return sums[:, :2].ravel(), np.repeat(sums[:, 2] / sums[:, 3], 2)


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """A model of ``labelled`` rows ``(doc_id, text as binary, label)``, a bounded sample.

    Without rows, every score is 0.5.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"stats": [statistics(t) for t in rows.text], "label": rows.label, "apart": rows.apart})

    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(1000)) < int(1000 * CALIBRATION_SHARE)
    rows = cut(labelled.select("text", "label", apart.alias("apart")).mapInPandas(measured, "stats array<double>, label double, apart boolean"))
    width = len(statistics(b""))
    moments = rows.agg(F.count("*"), *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m or 0.0 for m in moments[1 : width + 1]]),
        np.array([max(m or 0.0, 1e-6) for m in moments[width + 1 :]]),
        rng.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if not moments[0]:
        return model

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for part in batches:
            if len(part):
                x = model.features(np.stack(part.stats))
                total += x.T @ np.column_stack([x, part.label])
        yield pd.DataFrame({"row": range(len(total)), "part": list(total)})

    added = F.aggregate(F.collect_list("part"), F.array_repeat(F.lit(0.0), FEATURES + 2), lambda total, part: F.zip_with(total, part, lambda a, b: a + b))
    parts = rows.where("not apart").coalesce(8).mapInPandas(sums, "row int, part array<double>")
    system = np.array([r.part for r in parts.groupBy("row").agg(added.alias("part")).orderBy("row").collect()])
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * max(1.0, system[-1, -2]) / FEATURES * np.eye(FEATURES + 1), system[:, -1])
    held = rows.where("apart").toPandas()
    if len(held):
        model.raw, model.calibrated = isotonic(model.features(np.stack(held.stats)) @ model.weights, held.label.to_numpy())
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text column, 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t or b"") for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    return scored(text.cast("binary"))
