"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import decontaminate, filter_audit, language_model, main_text, pieces, quality, secrets, simhash, top_k, toxicity, vectors
from tallyguard.llm.common import cut, fold, labelled_sample, read_table

# Labelled documents that a classifier is fitted on, about.
QUALITY_SAMPLE = 10_000
TOXICITY_SAMPLE = 4_000
KEEP_QUALITY = 0.7


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, or where the environment variable TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from training."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit(labelled_sample(docs, labels.where(~held_out), "toxic", TOXICITY_SAMPLE))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with the same label and a cosine of 0.98 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every secret in the documents: counts by kind, all spans, and a digest of those that patterns find."""
    docs = read_table(spark, tables, "documents")
    found = secrets.find_secrets(docs, secrets.transition_weights(secrets.labelled_strings(docs)))
    names = F.array(*map(F.lit, secrets.KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind_no"] == secrets.KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind_no"] < secrets.KINDS.index("random"))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(told(base), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"),
        number("random").alias("n_random"),
    )


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of every document under a recurrent model and under word counts; a tenth is held out from both."""
    docs = read_table(spark, tables, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    counts = cut(language_model.count_words(docs.where(~held_out)))
    known = language_model.vocabulary(counts)
    numbered = language_model.number_documents(docs, known)
    scores = language_model.score_documents(numbered, language_model.train(numbered.where(~held_out), known), counts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(known.total).cast("long").alias("train_tokens"), "base_score", "score")


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gave back its text."""
    vocabulary = pieces.load_vocabulary(piece_model())
    return pieces.encode(read_table(spark, tables, "documents"), vocabulary)


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables, "pages"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model fitted on labelled documents, a quarter of which is held out."""
    return quality.fit(labelled_sample(docs, labels.where(fold(F.col("doc_id"), 4) != 2), "quality", QUALITY_SAMPLE))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables, "documents")
    model = quality_model(docs, read_table(spark, tables, "labels"))
    scores = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five text filters removes from every language of the corpus, in every order of applying them."""
    return filter_audit.filter_interactions(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings with the largest products for every twentieth one, in steps of a 64th."""
    rows = read_table(spark, tables, "embeddings").where(top_k.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    rows = rows.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_k.largest_products(rows, rows.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
