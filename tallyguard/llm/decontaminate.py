"""Benchmark passages inside training texts, found by spaced seeds.

A spaced seed hashes the words at fixed positions of a window and ignores the
others, so a copied passage still matches when a word under a gap was replaced.
The positions are chosen so that some seed stays intact however the replaced
words lie.
Seeds of the texts are joined with those of the benchmark; every hit fixes how
the item lies on the text, and the words along that alignment are then compared.
Everything is built from column functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import cut
from tallyguard.operators.sizing import bounded_broadcast

STRETCH = 13
SHARE = 0.8
# By number of words and how many of them may be replaced: positions of a seed, "1" is hashed, "0" may differ.
MASKS = {(13, 2): "11010011", (12, 2): "11101", (11, 2): "11101", (10, 2): "1101", (9, 1): "1101101"}
# Shorter items must be equal in every word.
LEAST_WORDS = 9


def mask_of(words: int, share: float = SHARE) -> str:
    """A mask that fits intact somewhere in ``words`` words whenever at least ``share`` of them are equal.

    Where no mask with gaps is known it is a run: the equal words lie in one
    run more than there are replaced words, and the longest has this length.
    """
    equal = max(1, ceil(share * words))
    return MASKS.get((words, words - equal), "1" * ceil(equal / (words - equal + 1)))


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; an empty string stands before or after them where a text starts or ends otherwise."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _seeds(words: Column, mask: str) -> Column:
    """``(at, seed)`` at every position where the mask fits; null if there is none."""
    seed = lambda at: F.xxhash64(F.lit(int(mask, 2)), *(F.get(words, at + i) for i, c in enumerate(mask) if c == "1"))
    fits = F.size(words) - len(mask)
    return F.when(fits >= 0, F.transform(F.sequence(F.lit(0), fits), lambda at: F.struct(at.alias("at"), seed(at).alias("seed"))))


def _hits(docs: DataFrame, items: DataFrame, stretch: int, share: float) -> DataFrame:
    """Distinct ``(doc_id, item_id, shift)``: where an item's first word would lie in the text."""
    compared = F.least(F.size("item"), F.lit(stretch))
    masks = {r.n: "1" * r.n if r.n < min(LEAST_WORDS, stretch) else mask_of(r.n, share) for r in items.select(compared.alias("n")).distinct().collect()} or {stretch: mask_of(stretch, share)}
    joined = lambda seeds: F.inline(F.flatten(F.array_compact(F.array(*seeds))))
    of_items = cut(items.select("item_id", joined(F.when(compared == n, _seeds(F.col("item"), mask)) for n, mask in masks.items())).withColumnRenamed("at", "item_at"))
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    of_texts = texts.select("doc_id", joined(_seeds(F.col("words"), mask) for mask in sorted(set(masks.values()))))
    return of_texts.join(bounded_broadcast(of_items), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, stretch: int = STRETCH, share: float = SHARE) -> DataFrame:
    """``(doc_id, item_id, first_word, matched_words, item_words)`` for every benchmark item found in a text.

    An item counts as found when, along one alignment, some ``stretch``
    consecutive words of it (all of a shorter item) lie in the text with at
    least ``share`` of them equal.  Of several places the best one is returned,
    then the first.  Items of fewer than ``LEAST_WORDS`` words count only where
    all words are equal, since ordinary phrases come close to them; rows without an id are left out, of rows that repeat
    an id each is searched.
    """
    items = cut(benchmark.where("item_id is not null").select("item_id", F.array_remove(words_of(F.col("text")), "").alias("item")).distinct().where(F.size("item") > 0))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hits = cut(_hits(docs, items, stretch, share))
    found_in = docs.join(bounded_broadcast(cut(hits.select("doc_id").distinct())), "doc_id").select("doc_id", words_of(F.col("text")).alias("words"))
    both = hits.join(bounded_broadcast(items, chars=F.length(F.array_join("item", " "))), "item_id").join(found_in, "doc_id")

    size = F.size("item")
    equal = F.transform(F.col("item"), lambda word, i: F.when((i + F.col("shift") >= 0) & (word == F.get("words", i + F.greatest("shift", -i))), 1).otherwise(0))
    window = F.least(size, F.lit(stretch))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda n, x: n + x)
    found = F.exists(F.sequence(F.lit(1), size - window + 1), lambda at: total(F.slice("equal", at, window)) >= F.lit(share) * window)
    scored = both.withColumn("equal", equal).where(found).select("doc_id", "item_id", F.struct(total(F.col("equal")).alias("matched"), (F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0) - F.col("shift")).alias("back"), size.alias("size")).alias("place"))
    best = scored.groupBy("doc_id", "item_id").agg(F.max("place").alias("best"))
    return best.select("doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("first_word"), F.col("best.matched").alias("matched_words"), F.col("best.size").alias("item_words"))
