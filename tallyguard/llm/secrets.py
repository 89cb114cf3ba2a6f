"""Secrets in texts: known credential patterns, and random strings told from identifiers by Markov models.

Three patterns find assignments (``password = ...``), access keys and long
hexadecimal runs.  For other long strings, two first-order character models,
one of random strings and one of ordinary identifiers, are compared: a string
is a secret when the log-likelihood ratio of its character transitions exceeds
``MIN_RATIO``.  Everything is built from column functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?=[pstaPSTA])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_-])[A-Za-z_-]{10,}(?![A-Za-z0-9+/_-])"
KINDS = ("assign", "access", "hex", "random")

# Characters of long strings lie between "+" and "z".
FIRST, WIDTH = ord("+"), ord("z") - ord("+") + 1
SMOOTHING = 0.5
BACKOFF = 5.0
MIN_RATIO = log(1000)


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Non-overlapping matches from the left as ``(start, kind_no, end, value)``; their ``group`` has ``least`` characters or more.

    A start is the total length of what precedes it: the pieces between
    matches and the matches themselves.
    """
    p = F.lit(pattern)
    found = F.regexp_extract_all(text, p, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("all"), F.regexp_extract_all(text, p, F.lit(group)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    kept = "array<struct<start:int,kind_no:int,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("spans"))
    spans = F.filter(F.aggregate(parts, start, step, lambda done: done["spans"]), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kept))


def base_spans(text: Column) -> Column:
    """Spans of the three credential patterns, kind by kind."""
    return F.concat(_spans(text, ASSIGN, "assign", 2, 6), _spans(text, ACCESS, "access", 0, 20), _spans(text, HEX, "hex", 0, 24))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(value, random)``: matched credentials as random strings, long words of the same texts as identifiers."""
    text = F.coalesce("text", F.lit(""))
    secrets = docs.select(F.explode(F.transform(base_spans(text), lambda s: s["value"])).alias("value"), F.lit(True).alias("random"))
    return secrets.union(docs.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))), F.lit(False)))


def transition_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over identifier, of each character transition in ``samples`` ``(value, random)``.

    Counts cover all samples; only the table of transitions, whose size is
    fixed by the alphabet, reaches the driver.  Without samples all are zero.
    """
    value = F.col("value")
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substring(value, i, F.lit(2)))
    counted = (
        samples.where(F.length(value) > 1)
        .select("random", F.explode(pairs).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .where(F.col("pair").rlike(r"^[+-z]{2}\z"))
    )
    counts = {(r.random, r.pair): r["count"] for r in counted.collect()}
    letters = [chr(FIRST + i) for i in range(WIDTH)]

    single, total = {}, {}
    for random in (True, False):
        ends = {b: sum(counts.get((random, a + b), 0) for a in letters) for b in letters}
        single |= {(random, b): (n + SMOOTHING) / (sum(ends.values()) + SMOOTHING * WIDTH) for b, n in ends.items()}
        total |= {(random, a): sum(counts.get((random, a + b), 0) for b in letters) for a in letters}

    def chance(random: bool, a: str, b: str) -> float:
        """Of ``b`` after ``a``; where ``a`` is rarely seen, nearly that of ``b`` anywhere."""
        return (counts.get((random, a + b), 0) + BACKOFF * single[random, b]) / (total[random, a] + BACKOFF)

    weights = [log(chance(True, a, b) / chance(False, a, b)) for a in letters for b in letters]
    return weights


def random_spans(text: Column, weights: list[float]) -> Column:
    """Spans of long strings that the character models hold for random."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
        moves = F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1), lambda a, b: F.get(table, a * WIDTH + b))
        return F.aggregate(moves, F.lit(0.0), lambda total, w: total + w)

    return F.filter(_spans(text, LONG_STRING, "random"), lambda s: ratio(s["value"]) > MIN_RATIO)


def find_secrets(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: all spans ``(start, kind_no, end, value)`` in order of start, then kind.

    Positions count code points, ends are exclusive.  A null text has no spans.
    An existing column ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("secrets", F.array_sort(F.concat(base_spans(text), random_spans(text, weights))))


def redacted(text: Column, secrets: Column) -> Column:
    """``text`` with every stretch covered by spans of ``secrets`` replaced by ``[secret]``."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit("[secret]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], mark).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)).otherwise(text)
