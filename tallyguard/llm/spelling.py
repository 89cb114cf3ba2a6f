"""Spelling variants: words of a corpus that differ by one letter, and the form that each most likely stands for.

Of two words one edit apart, one half of the first is intact in the second.  So
words are dealt by their halves to tasks, and each task indexes its words: all
suffixes of the words, set between delimiters, in alphabetical order.  The words
that end in some letters are then an interval of suffix ranks, and one more
letter to the left narrows the interval.  A search matches the right half of a
word exactly and extends it to the left, allowing one edit on the way.  The same
search over reversed words matches the left half and extends it to the right.
Together they find every edit, each once.
"""

from __future__ import annotations

import string
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import cut
from tallyguard.operators.sizing import bounded_broadcast

MIN_LETTERS, MIN_COUNT = 7, 2
FORM_RATIO = 10
BLOCK_WORDS = 50_000
SEARCHED_AT_ONCE = 8_192


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(doc_id, word)``: every run of at least ``min_letters`` letters in the whole texts, A-Z in lower case.

    A null text has no words.
    """
    run = F.explode(F.regexp_extract_all(F.col("text"), F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{min_letters},}})"), F.lit(1)))
    return docs.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the words of ``runs`` with at least so many letters and occurrences."""
    return runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def ranked_suffixes(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` in alphabetical order, by doubling the compared length."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(text) + 1)
        key[: len(text) - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        step = min(2 * step, len(text) - 1)


def letters_of(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)


class SuffixIndex:
    """Intervals of suffix ranks over distinct words between delimiters (letter 0)."""

    def __init__(self, words: list[str]):
        text = letters_of(["\0", *(w + "\0" for w in words)])
        order = ranked_suffixes(text)
        self.width = len(text) + 1
        self.before = text[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        # One sorted list answers how many suffixes follow a smaller letter, or the same letter at a smaller rank.
        self.keys = self.before[by_letter] * self.width + by_letter
        same = self.before[by_letter[1:]] == self.before[by_letter[:-1]]
        self.same_before = np.full(len(text), -1)
        self.same_before[by_letter[1:][same]] = by_letter[:-1][same]
        self.letters = np.unique(text)[1:]
        self.delimiters = len(words) + 1
        self.word = np.cumsum(text == 0)[order[: self.delimiters]] - 1

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter on the left."""
        return np.searchsorted(self.keys, letter * self.width + low), np.searchsorted(self.keys, letter * self.width + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every non-empty extension by a letter: the number of the interval, the letter and the new interval."""
        size = high - low
        few = np.flatnonzero(size < len(self.letters))
        of = np.repeat(few, size[few])
        row = np.arange(len(of)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[of]
        first = (self.same_before[row] < low[of]) & (self.before[row] > 0)
        many = np.flatnonzero(size >= len(self.letters))
        of = np.r_[of[first], np.repeat(many, len(self.letters))]
        letter = np.r_[self.before[row[first]], np.tile(self.letters, len(many))]
        new_low, new_high = self.extend(low[of], high[of], letter)
        there = new_high > new_low
        return of[there], letter[there], new_low[there], new_high[there]


def one_edit_away(index: SuffixIndex, words: list[str], mirrored: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and an indexed word that differ by one edit outside the half that is matched exactly.

    The right half is matched, of an odd number of letters without the middle one;
    ``mirrored`` words are reversed and include it.  An edit within a run of equal
    letters counts at one place of the run, the same for both directions.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    text = np.r_[letters_of(words), 0]
    start = np.cumsum(size) - size
    half = (size + mirrored) // 2
    left, word = size.copy(), np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.delimiters)
    while len(at := np.flatnonzero((left > size - half) & (high > low))):
        low[at], high[at] = index.extend(low[at], high[at], text[start[at] + left[at] - 1])
        left[at] -= 1
    found = []
    while True:
        there = high > low
        word, left, low, high = word[there], left[there], low[there], high[there]
        if not len(word):
            break
        next_letter = np.where(left > 0, text[start[word] + left - 1], -1)
        if mirrored:
            neighbour, beside = text[start[word] + left], text[start[word] + left]
        else:
            neighbour, beside = np.where(left > 1, text[start[word] + left - 2], -1), next_letter
        of, letter, new_low, new_high = index.extensions(low, high)
        other = (next_letter[of] >= 0) & (letter != next_letter[of])
        more = (letter != beside[of]) & ~(mirrored & (left[of] == (size - half)[word[of]]))
        less = (next_letter >= 0) & (next_letter != neighbour)
        edited = [
            np.r_[word[of[other]], word[of[more]], word[less]],
            np.r_[left[of[other]] - 1, left[of[more]], left[less] - 1],
            np.r_[new_low[other], new_low[more], low[less]],
            np.r_[new_high[other], new_high[more], high[less]],
        ]
        found.append(_completed(index, text, start, *edited))
        going = next_letter >= 0
        word, left, low, high, next_letter = (x[going] for x in (word, left, low, high, next_letter))
        low, high = index.extend(low, high, next_letter)
        left = left - 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, word)


def _completed(index: SuffixIndex, text: np.ndarray, start: np.ndarray, word: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches what is left of each word exactly, up to the delimiter before it: the words and the indexed words."""
    done = []
    while len(word):
        ends = left == 0
        at, upto = index.extend(low[ends], high[ends], 0)
        whole = upto > at
        done.append((word[ends][whole], index.word[at[whole]]))
        word, left, low, high = (x[~ends] for x in (word, left, low, high))
        low, high = index.extend(low, high, text[start[word] + left - 1])
        there = high > low
        word, left, low, high = word[there], left[there] - 1, low[there], high[there]
    return tuple(np.concatenate(x) for x in zip(*done)) if done else (word, word)


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _searched(rows: pa.Table) -> pa.Table:
    """For the asking words of one task: how many of its indexed words are near, and the most frequent of them."""
    rows, mirrored = rows.sort_by("word"), rows["mirrored"][0].as_py()
    turned = (lambda words: [w[::-1] for w in words]) if mirrored else list
    # A word stands here once for each of its halves that fall to this task.
    n = {w: n for w, n, listed in zip(*(rows[c].to_pylist() for c in ("word", "n", "listed"))) if listed}
    asking, names, n = sorted(set(rows.filter(rows["asks"])["word"].to_pylist())), list(n), np.array(list(n.values()), np.int64)
    index = SuffixIndex(turned(names))
    out = []
    for at in range(0, len(asking), SEARCHED_AT_ONCE):
        words = asking[at : at + SEARCHED_AT_ONCE]
        word, near = one_edit_away(index, turned(words), mirrored)
        order = np.lexsort((near, -n[near], word))
        word, near = word[order], near[order]
        asked, first, count = np.unique(word, return_index=True, return_counts=True)
        columns = [[words[i] for i in asked], count, n[near[first]], [names[i] for i in near[first]]]
        out.append(pa.table([pa.array(c, t) for c, t in zip(columns, FOUND.types)], schema=FOUND))
    return pa.concat_tables(out) if out else FOUND.empty_table()


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, n_near, near_n, near)``: the number of words one edit away and the most frequent one, for all that have any.

    ``words`` ``(word, n)`` are distinct and have four letters or more.  A half
    that more than ``block_words`` words share is indexed in several blocks, and
    its words are searched in each of them.
    """
    sides = []
    for mirrored in (False, True):
        half = lambda size: F.floor((size + int(mirrored)) / 2).cast("int")
        own, size = half(F.length("word")), F.length("word")
        part = F.explode(F.array_distinct(F.array(half(size - 1), own, half(size + 1))))
        text = F.substring("word", F.lit(1), F.col("part")) if mirrored else F.substring("word", size - F.col("part") + 1, F.col("part"))
        sides.append(words.select("word", "n", F.lit(mirrored).alias("mirrored"), part.alias("part")).select("word", "n", "mirrored", text.alias("half"), (F.col("part") == own).alias("asks")))
    rows = sides[0].union(sides[1])
    tasks = max(1, -(-4 * words.count() // block_words))
    shared = rows.groupBy("mirrored", "half").count().where(F.col("count") > block_words)
    shared = cut(shared.select("mirrored", "half", F.ceil(F.col("count") / block_words).cast("long").alias("blocks")))
    dealt = rows.join(bounded_broadcast(shared), ["mirrored", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    block = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks"))).withColumn("block", F.explode(block))
    dealt = dealt.withColumn("listed", F.col("own") == F.col("block")).withColumn("task", F.pmod(F.xxhash64("half", "block"), F.lit(tasks)))
    found = dealt.select("word", "n", "mirrored", "asks", "listed", "task").groupBy("mirrored", "task").applyInArrow(_searched, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from each word of ``forms`` ends.  Every pass doubles the way gone."""
    roots = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = cut(roots.join(onward, "root", "left"))
        if moved.where("onward is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words``, which holds distinct words and their counts ``n``.

    Two words are near if they differ by one inserted, deleted or replaced
    letter.  A word's form is its most frequent near word (of equal ones the
    first in code-point order) if that is at least ``ratio`` times as frequent,
    else null.  Its root is the last word reached by following forms, or itself.
    """
    words = cut(words.select("word", "n"))
    near = near_words(words, block_words)
    known = cut(words.join(near, "word", "left").withColumn("form", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))))
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"),
    )
