"""From raw documents to token sequences: quality, near duplicates, benchmark leaks, secrets, tokens.

Each stage takes ``(spark, docs, tables)``, works on all documents that the one
before it kept, and is written as Parquet before the next one reads it.  Every
row is judged by its own text, also where its ``doc_id`` is missing or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import decontaminate, pieces, secrets, simhash
from tallyguard.llm.common import cut, read_table
from tallyguard.llm.quality import quality_score
from tallyguard.llm.queries import KEEP_QUALITY, piece_model, quality_model
from tallyguard.operators.sizing import bounded_broadcast, checkpoint_root
from tallyguard.streaming.state import remove


def keyed(docs: DataFrame) -> DataFrame:
    """``(key, doc)``: every row of ``docs`` with a key that no other row has.

    The key is the doc_id.  Rows whose doc_id is missing or repeated are written once
    with numbers above all ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("doc"))
    shared = cut(rows.groupBy(F.col("key").alias("id")).agg(F.count("*").alias("rows")).where("id is null or rows > 1").select("id"))
    if shared.isEmpty():
        return rows
    shared, same = bounded_broadcast(shared), F.col("key").eqNullSafe(F.col("id"))
    above = F.lit((rows.agg(F.max("key")).first()[0] or 0) + 1)
    numbered = cut(rows.join(shared, same, "left_semi").withColumn("key", above + F.monotonically_increasing_id()))
    return rows.join(shared, same, "left_anti").union(numbered)


def texts(rows: DataFrame) -> DataFrame:
    """The texts of :func:`keyed` rows, named by their keys."""
    return rows.select(F.col("key").alias("doc_id"), "doc.text")


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of :func:`keyed` ``rows`` whose key is no doc_id of ``found``."""
    return rows.join(bounded_broadcast(cut(found.select(F.col("doc_id").alias("key")).distinct())), "key", "left_anti").select("doc.*")


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= KEEP_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, if any id in it is neither missing nor repeated."""
    rows = keyed(docs)
    return without(rows, simhash.near_duplicates(texts(rows), shingle_words=3, max_bits=3).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    return without(rows, decontaminate.contaminated(texts(rows), read_table(spark, tables, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` counted anew."""
    weights = secrets.transition_weights(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs.select(F.struct("*").alias("doc"), "text"), weights)
    found = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    new = {"text": F.col("text"), "n_chars": F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast("long")}
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The sampled pieces of every document."""
    return pieces.encode(docs, pieces.load_vocabulary(piece_model()))


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each stage's table is removed once the next one is written."""
    docs, before = read_table(spark, tables, "documents"), None
    root = f"{checkpoint_root(spark).rstrip('/')}/corpus-pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
