"""Shared helpers of the corpus operators: tables, cut lineage, bounded label samples, graph components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators.sizing import materialize as cut


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(doc_id, text as binary, label)`` of about ``max_rows`` labelled documents at most.

    The sample is chosen by a hash of the id, so it is the same in every run.
    Its ids are few enough to broadcast, so no text is shuffled.  Rows without
    an id or a label are left out; of repeated ids in ``labels`` one row counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.join(F.broadcast(few), "doc_id")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is the smallest node reachable.  Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node around it.  Each step is a minimum by key and a
    join, so a node with very many links is pre-aggregated and its join can be
    split; the number of rows never exceeds that of the links.
    """
    stars = cut(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before or now[0] == 0:
            return stars
        before = now
        both = stars.union(stars.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        near = large.join(least, "node")
        small = near.where("near != least").select(F.col("near").alias("node"), "least").union(near.select("node", "least"))
        stars = cut(small.distinct().toDF("node", "component"))
