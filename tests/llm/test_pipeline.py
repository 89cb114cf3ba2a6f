"""All stages of the corpus pipeline on small made-up tables with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = ["river", "stone", "window", "garden", "paper", "silver", "morning", "letter", "winter", "market", "bridge", "candle", "the", "of", "and", "a", "was", "in"]


@pytest.fixture()
def folder(spark, scratch):
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(rng.choice(WORDS, n)).capitalize() + "."
    junk = lambda n: "".join(rng.choice(list("#$%&*|<>XQZ "), n))
    good, leak = [prose(int(n)) + " Room = '12' or K9." * (i % 2) for i, n in enumerate(np.geomspace(60, 40_000, 60))], prose(25)
    texts = [*good, *(junk(300) for _ in range(60)), good[0], good[1], f"{prose(60)} {leak} {prose(60)}", f"{prose(400)} password = 'Xk39fjQ0zz1' {prose(400)}", None, "", prose(30_000)]
    rows = [(i, t, "en", "made up", None if t is None else len(t), "x") for i, t in enumerate(texts)] + [(None, prose(100), None, None, None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{folder}/stage-{number}")
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, copies, leaks, secrets, tokens = kept
    assert len(set(range(60)) & quality) > 55 and len(set(range(60, 120)) & quality) < 5
    # 120 and 121 repeat 0 and 1; 122 holds a benchmark item; 123 a secret.
    assert {120, 121, 122, 123, 126} <= quality and quality - copies == {120, 121} and copies - leaks == {122} and leaks == secrets == tokens
    text = spark.read.parquet(f"{folder}/stage-3").where("doc_id = 123").first()
    assert "Xk39fjQ0zz1" not in text.text and "[secret]" in text.text and text.n_chars == len(text.text)
    assert docs.where("not lossless").count() == 0


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark, folder):
    a, b, c, d = (r.text for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id between 20 and 23").orderBy("doc_id").collect())
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    leaks = [f"{' '.join(text.split()[:80])} {leak}" for text in (b, c)]
    rows = [(None, a), (None, a), (None, leaks[0]), (5, c), (5, d), (6, c), (7, leaks[1]), (7, b)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(3)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    left = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    assert once.columns == docs.columns and left(once) == sorted([(0, a), (0, leaks[0]), (5, d), (6, c), (7, leaks[1]), (7, b)])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == sorted([(0, a), (0, a), (5, c), (5, d), (6, c), (7, b)])


def test_pipeline_of_no_documents(spark, folder, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
