"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms; the nearest
signed axis names its bucket, two rotations together for each table.  Every
vector also enters its next best buckets.  Vectors that share a bucket are
compared in double precision, many at a time, and a bucket returns no pairs:
only how many links each vector has there and enough links to keep its groups
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import connected_components, cut
from tallyguard.operators.sizing import bounded_broadcast

MIN_COSINE = 0.98
TABLES = 4
PROBES = 3
BLOCK_ROWS = 4096
COMPARED_AT_ONCE = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 11) -> np.ndarray:
    """The ``probes`` best buckets of each unit vector in each table: rows of ``tables * probes`` distinct numbers."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        sides = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : min(probes, width)]
            value = np.take_along_axis(turned, best, axis=1)
            sides.append((2 * best + (value < 0), np.abs(value)))
        (a, near_a), (b, near_b) = sides
        loss = (near_a[:, :1] - near_a)[:, :, None] + (near_b[:, :1] - near_b)[:, None, :]
        number = ((vectors.shape[1] * tables + table) * 2 * width + a)[:, :, None] * (2 * width) + b[:, None, :]
        order = np.argsort(loss.reshape(len(vectors), -1), axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(number.reshape(len(vectors), -1), order, axis=1))
    return np.hstack(out)


def _units(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, unit)``: the direction of every vector that can have links, as packed doubles."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            units = []
            for v in rows.embedding:
                v = v / np.abs(v).max()
                units.append((v / np.sqrt(v @ v)).tobytes())
            yield rows[["vec_id", "label"]].assign(unit=units)

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInPandas(per_batch, "vec_id long, label long, unit binary")


def _dealt(classes: DataFrame, block_rows: int) -> DataFrame:
    """A row per vector and task: buckets with company, large ones cut into blocks whose pairs are tasks of their own."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, same in rows.groupby(rows.unit.map(len)):
                yield same.assign(buckets=list(buckets(np.stack([np.frombuffer(u) for u in same.unit]))))

    rows = cut(classes.mapInPandas(hashed, "label long, unit binary, first_id long, copies long, buckets array<long>"))
    sizes = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("label", "bucket").count()
    shared = cut(sizes.where("count > 1").select("label", "bucket", F.ceil(F.col("count") / block_rows).cast("long").alias("blocks")))
    dealt = rows.select("*", F.explode("buckets").alias("bucket")).join(bounded_broadcast(shared), ["label", "bucket"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after joining the groups of each linked pair; a group is named by its smallest member."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group != group[group]).any():
            group = group[group]
    return group


def _compared(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector of one task, and a vector of its group; a pair counts in its smallest common bucket only."""
    n, bucket = len(rows), rows.bucket.iat[0]
    units, found = np.stack([np.frombuffer(u) for u in rows.unit]), np.stack(rows.buckets)
    copies, own = rows.copies.to_numpy(), rows.own.to_numpy()
    links, group = np.zeros(n), np.arange(n)
    for at in range(0, n, COMPARED_AT_ONCE):
        a, b = np.nonzero(units[at : at + COMPARED_AT_ONCE] @ units[at:].T >= least)
        a, b = a + at, b + at
        keep = (a < b) & ((own[a] != own[b]) | (rows.low.iat[0] == rows.high.iat[0]))
        a, b = a[keep], b[keep]
        group = _joined(group, a, b)
        for i in range(found.shape[1]):
            for j in range(i - i % PROBES, i - i % PROBES + PROBES):
                if not len(a):
                    break
                there = found[a, i]
                new = (there >= bucket) | (there != found[b, j])
                a, b = a[new], b[new]
        links += np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    ids = rows.first_id.to_numpy()
    out = pd.DataFrame({"first_id": ids, "links": links.astype(np.int64), "near": ids[group]})
    return out[(out.links > 0) | (out.near != out.first_id)]


def _links(dealt: DataFrame, least: float) -> DataFrame:
    """``(first_id, links, near)`` of all tasks; rows of a task lie next to each other in a partition."""
    task = ["label", "bucket", "low", "high"]

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            keys = rows[task].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else np.array([0])
            done = [_compared(rows.iloc[a:b], least) for a, b in zip(starts, starts[1:]) if b - a > 1]
            if done:
                yield pd.concat(done)
            rest = rows.iloc[starts[-1] :]
        if rest is not None and len(rest) > 1:
            yield _compared(rest, least)

    return dealt.repartition(*task).sortWithinPartitions(*task).mapInPandas(per_partition, "first_id long, links long, near long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` ``(vec_id, embedding, label)``.

    Vectors of equal label and length are linked when found with a cosine of at
    least ``min_cosine``.  Vectors of one direction are compared as one and
    counted as many.  A vector that is null, empty or zero or holds a null or
    non-finite number, or whose label is null, has no links.  Of rows that
    repeat an id each gets the links of all; a null id has none and no component.
    """
    units = cut(_units(vectors))
    classes = cut(units.groupBy("label", "unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    found = cut(_links(_dealt(classes, block_rows), min_cosine))
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "first_id")
    counted = classes.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left").join(groups, "first_id", "left")
    members = units.join(counted, ["label", "unit"]).select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    linked = members.where("n_links > 0").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = vectors.select(F.col("vec_id").cast("long")).join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
