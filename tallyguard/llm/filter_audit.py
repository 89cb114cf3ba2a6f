"""How document filters interact: what each one removes, in every order of applying them.

Rows are numbered, and each filter keeps a sorted list of the rows that fail it,
per part of the corpus and range of row numbers.  What any set of filters removes
together is the union of their lists.  Unions are merged by galloping: each id
of the shorter list is looked up in the longer one, whose runs in between are
copied whole.  Sizes add up over the ranges, so no task sees more than one range,
and every order of the filters is answered from the same sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.common import cut

RANGE_ROWS = 1 << 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: too few words, too many repeated words, too many capitals, odd symbols."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def flag_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, row, A..E, good, toxic)`` for every row of ``docs``: the filters it fails and what its labels say.

    E fails a text that equals that of a row with a smaller doc_id; a row without
    an id fails it if any row with an id has the same text.  A null text counts
    as empty and a null lang as the part ``""``.  Rows without labels are neither
    good nor toxic; of repeated labels the larger counts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    flagged = cut(rows.select("doc_id", "part", digest, *(c.alias(name) for name, c in text_filters(F.col("text")).items())).withColumn("row", F.monotonically_increasing_id()))
    copied = flagged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    later = F.col("first_id").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(True))
    return flagged.join(copied, "digest", "left").withColumn("E", later).join(known, "doc_id", "left").select("part", "row", *"ABCDE", "good", "toxic")


def posting_lists(flags: DataFrame, names: list[str]) -> DataFrame:
    """``(part, range, documents, <name>...)``: per part and range of row numbers, the sorted rows for which each flag is set."""
    rows = flags.withColumn("range", F.shiftright("row", RANGE_ROWS.bit_length() - 1))
    return rows.groupBy("part", "range").agg(F.count("*").alias("documents"), *(F.sort_array(F.collect_list(F.when(F.col(n), F.col("row")))).alias(n) for n in names))


def places(ids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``ids`` stands or would stand in the sorted list ``among``, and whether it is there."""
    at = np.searchsorted(among, ids)
    return at, (among[np.minimum(at, len(among) - 1)] == ids) if len(among) else np.zeros(len(ids), bool)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All ids of two sorted lists without repeats."""
    short, long = sorted((a, b), key=len)
    at, there = places(short, long)
    return np.insert(long, at[~there], short[~there])


def union_sizes(lists: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """``(part, filters, documents, failing, <mark>...)``: how many rows fail any filter of each set, and how many of them are marked."""
    sets = ["".join(s) for n in range(len(filters) + 1) for s in combinations(filters, n)]

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, r in rows.iterrows():
                failing = {"": np.zeros(0, np.int64)}
                for s in sets[1:]:
                    failing[s] = union(failing[s[:-1]], np.asarray(r[s[-1]], np.int64))
                sizes = {m: [int(places(np.asarray(r[m], np.int64), failing[s])[1].sum()) for s in sets] for m in marks}
                yield pd.DataFrame({"part": r.part, "filters": sets, "documents": r.documents, "failing": [len(failing[s]) for s in sets], **sizes})

    columns = ["documents", "failing", *marks]
    found = lists.mapInPandas(per_batch, "part string, filters string, " + ", ".join(f"{c} long" for c in columns))
    return found.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in columns))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, would have removed, and costs.

    ``kept`` documents remain after the step, which removed ``removed``;
    ``redundant`` ones fail its filter but were gone before; ``unique_fails``
    fail no other filter; ``good_lost`` and ``toxic_lost`` are labelled ones among
    those removed; ``shapley`` sums ``removed`` of that filter over all orders.
    A corpus without rows has no parts and gives no rows.
    """
    sizes = union_sizes(posting_lists(flag_documents(docs, labels), [*filters, "good", "toxic"]), filters, ["good", "toxic"])
    of = F.map_from_entries(F.collect_list(F.struct("filters", F.struct("failing", "good", "toxic"))))
    parts = sizes.groupBy("part").agg(F.max("documents").alias("documents"), of.alias("of"))
    orders = parts.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(filters)])))
    steps = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    chosen = lambda letters: F.col("of")[F.array_join(F.array_sort(F.split(letters, "")), "")]
    name = F.substring("filter_order", F.col("step"), F.lit(1))
    upto = lambda n: F.substring("filter_order", F.lit(1), n)
    steps = steps.select(
        "*", name.alias("name"), chosen(upto(F.col("step"))).alias("now"), chosen(upto(F.col("step") - 1)).alias("before"),
        F.col("of")[name]["failing"].alias("own"), F.col("of")[filters]["failing"].alias("all"), F.col("of")[F.replace(F.lit(filters), name, F.lit(""))]["failing"].alias("others"),
    )
    removed = F.col("now.failing") - F.col("before.failing")
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.col("now.failing")).alias("kept"), removed.alias("removed"),
        (F.col("own") - removed).alias("redundant"), (F.col("all") - F.col("others")).alias("unique_fails"),
        (F.col("now.good") - F.col("before.good")).alias("good_lost"), (F.col("now.toxic") - F.col("before.toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "name")).alias("shapley"),
    )
