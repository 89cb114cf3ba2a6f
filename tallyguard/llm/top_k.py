"""Exact search for the vectors with the largest inner products.

Both sides are dealt into blocks, and every pair of a query block and a
candidate block is a task of its own.  A task keeps its candidates as columns,
one row per dimension.  For each query it adds up products a few dimensions at a
time.  What the dimensions still to come can add is bounded by the lengths of
the remaining parts of both vectors, so candidates that can no longer be among
the best are dropped, and the next dimensions are read for the others only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.common import cut

QUERY_BLOCK, CANDIDATE_BLOCK = 32_768, 8_192
DIMENSIONS_AT_ONCE = 16


def usable(vector: Column) -> Column:
    """Whether a vector of doubles is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


class Columns:
    """Candidates as columns, with the length of what remains of each from every place where sums are tested."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.rest = remaining(vectors)

    def best(self, query: np.ndarray, rest: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that can be among the ``k`` best for ``query``, all ties included, and their products."""
        alive, sums = np.flatnonzero(~own), np.zeros(int((~own).sum()))
        whole = len(alive) == self.values.shape[1]
        for i, at in enumerate(range(0, len(query), DIMENSIONS_AT_ONCE)):
            part = slice(at, at + DIMENSIONS_AT_ONCE)
            sums += query[part] @ (self.values[part] if whole else self.values[part][:, alive])
            if len(alive) > k:
                slack = rest[i] * (self.rest[i] if whole else self.rest[i][alive])
                least = np.partition(sums - slack, -k)[-k]
                stays = np.flatnonzero(sums + slack >= least)
                if len(stays) < len(alive):
                    alive, sums, whole = alive[stays], sums[stays], False
        return alive, sums


def remaining(vectors: np.ndarray) -> np.ndarray:
    """A row per test: the lengths of the vectors from there on, a little enlarged against rounding."""
    ends = range(DIMENSIONS_AT_ONCE, vectors.shape[1] + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE)
    return np.stack([np.sqrt((vectors[:, end:] ** 2).sum(axis=1)) * (1 + 1e-9) for end in ends])


def _searched(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one task for each of its queries."""
    parts = [np.frombuffer(v) for v in rows.vector]
    vectors = np.zeros((len(parts), max(1, *map(len, parts))))
    for vector, part in zip(vectors, parts):
        vector[: len(part)] = part
    asks, ids = rows.query_row.notna().to_numpy(), rows.id.to_numpy()
    found = []
    if not asks.all():
        candidates, theirs = Columns(vectors[~asks]), ids[~asks]
        queries = vectors[asks]
        for number, own, query, rest in zip(rows.query_row[asks], ids[asks], queries, remaining(queries).T):
            at, score = candidates.best(query, rest, k, theirs == own)
            first = np.lexsort((theirs[at], -score))[:k]
            found.append(pd.DataFrame({"query_row": int(number), "query_id": own, "id": theirs[at[first]], "score": score[first]}))
    return pd.concat(found) if found else pd.DataFrame({"query_row": [], "query_id": [], "id": [], "score": []})


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the largest inner products for each of ``queries``.

    Both hold ``(id, vector)``, a vector being an array of doubles.  Ties go to
    the smaller id; rows with the query's own id are not its candidates.  Rows
    whose id or vector is null, or whose vector holds a null or non-finite
    number, take no part.  Where lengths differ, missing components count as 0.
    Each of several queries with the same id gets its own answer.  Products of
    whole numbers are exact up to 2**53.
    """
    there = F.col("id").isNotNull() & usable(F.col("vector"))
    narrow = lambda rows: rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(there)
    asked, offered = cut(_packed(narrow(queries)).withColumn("query_row", F.monotonically_increasing_id())), cut(_packed(narrow(vectors)))
    query_blocks, blocks = (max(1, -(-rows.count() // size)) for rows, size in ((asked, query_block), (offered, candidate_block)))
    dealt = lambda number, n: F.pmod(F.xxhash64(number), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sides = [
        asked.withColumn("query_block", dealt("query_row", query_blocks)).withColumn("block", every(blocks)),
        offered.withColumn("query_row", F.lit(None).cast("long")).withColumn("block", dealt("id", blocks)).withColumn("query_block", every(query_blocks)),
    ]
    tasks = sides[0].unionByName(sides[1]).groupBy("query_block", "block")
    found = tasks.applyInPandas(lambda rows: _searched(rows, k), "query_row long, query_id long, id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with each vector as the bytes of its doubles, which numpy reads without copying."""

    def per_batch(batches):
        for batch in batches:
            yield batch.assign(vector=[np.asarray(v, float).tobytes() for v in batch.vector])

    return rows.mapInPandas(per_batch, "id long, vector binary")
