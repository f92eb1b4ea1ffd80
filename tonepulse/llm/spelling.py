"""Spelling variants: group rare spellings under the frequent word they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other:
their common beginning and common end together reach the longer word's length minus one.

Of a near pair either the first half or the rest of the longer word is untouched, so
words only meet others that share that half. Words with the same half form a group. Small
groups share a task; a large one is cut into blocks, and every pair of its blocks is one
task. There the words stand in padded matrices of code points, and beginnings and ends
are measured for thousands of pairs at once. A task returns one row per word: how many
near words it met and the most frequent one of them, never the pairs.

A word's form is its most frequent near word if that is several times as frequent as
the word itself, and its root is where the chain of forms ends.

Null texts hold no words. Repeated rows count again.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonepulse.workspace import shared_root

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent as the word its form must be.
RATIO = 10
LETTERS = "A-Za-zÀ-ÿ"
#: Code points in the matrices of a shared task, and of a block of a large group.
BUNDLE_CELLS = 1 << 19
BLOCK_CELLS = 1 << 16
PAIRS_AT_ONCE = 1 << 14


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z lower-cased, and how often they occur in all texts."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    # explode_outer, as Spark filters on the whole array before a plain explode and so computes it twice.
    found = docs.select(F.explode_outer(runs).alias("run")).where("run is not null")
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return found.groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _groups(words: DataFrame) -> DataFrame:
    """Each word (word, n) with the halves under which it meets others.

    A pair is compared once for each half it shares, under the length of its longer word.
    """
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    half = F.floor(F.col("longer") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(True).alias("by_start"), F.substr("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(False).alias("by_start"), F.right("word", F.col("longer") - half).alias("half")),
    )
    met = words.select("word", "n", longer).select("word", "n", "longer", F.explode(sides).alias("s"))
    return met.select("word", "n", "longer", "s.by_start", F.xxhash64("longer", "s.by_start", "s.half").alias("group"))


class _Matrix:
    """Words of length ``longer`` or one less as rows of code points, aligned at their start and at their end."""

    def __init__(self, words: np.ndarray, longer: int):
        self.longer = longer
        self.start = words.astype(f"U{longer}").view(np.uint32).reshape(-1, longer)
        self.full = self.start[:, -1] != 0
        self.end = self.start.copy()
        short = np.flatnonzero(~self.full)
        self.end[short, 1:], self.end[short, 0] = self.start[short, :-1], 0

    def near(self, a: np.ndarray, b: np.ndarray, by_start: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b) are near and belong to this half."""
        start = (self.start[a] != self.start[b]).argmax(axis=1)
        end = (self.end[a] != self.end[b])[:, ::-1].argmax(axis=1)
        # A pair that shares both halves counts where the beginning is shared.
        here = (start >= self.longer // 2) == by_start[a]
        return (start + end >= self.longer - 1) & here & (self.full[a] | self.full[b])


def _pairs(group: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows to compare, many at a time, no row twice on one side: within each group, or left with right."""
    if left.all():
        end = np.searchsorted(group, group, side="right")
        a, step = np.arange(len(group)), 1
        while len(a := a[a + step < end[a]]):
            yield a, a + step
            step += 1
    else:
        a, b = sorted((np.flatnonzero(left), np.flatnonzero(~left)), key=len)
        for step in range(len(b) if len(a) else 0):
            yield a, b[(np.arange(len(a)) + step) % len(b)]


def _nearest(tile: pd.DataFrame) -> pd.DataFrame:
    """Per word of a tile: its near words and the best of them."""
    found = []
    for longer, words in tile.groupby("longer"):
        words = words.sort_values("group", kind="stable")
        word, n, group = words["word"].to_numpy(object), words["n"].to_numpy(), words["group"].to_numpy()
        by_start, left = words["by_start"].to_numpy(), words["left"].to_numpy()
        matrix = _Matrix(word, int(longer))
        order = np.lexsort((word.astype(str), -n))
        rank, none = np.empty(len(n), np.int64), len(n)
        rank[order] = np.arange(len(n))
        count, best = np.zeros(len(n), np.int64), np.full(len(n), none)
        for rows, others in _pairs(group, left):
            for i in range(0, len(rows), PAIRS_AT_ONCE):
                a, b = rows[i : i + PAIRS_AT_ONCE], others[i : i + PAIRS_AT_ONCE]
                near = matrix.near(a, b, by_start)
                a, b = a[near], b[near]
                for x, y in ((a, b), (b, a)):
                    count[x] += 1
                    best[x] = np.minimum(best[x], rank[y])
        at = np.flatnonzero(count)
        top = order[best[at]]
        found.append((word[at], count[at], n[top], word[top]))
    words, counts, top_n, top_words = map(np.concatenate, zip(*found))
    return pd.DataFrame({"word": pd.Series(words, dtype=object), "n_near": counts, "near_n": top_n, "near_word": pd.Series(top_words, dtype=object)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_word, near_n) for the words (word, n) that have near words; near_word is the most frequent one.

    Words are distinct. Ties go to the smallest word in code-point order.
    """
    met = _groups(words)
    sizes = met.groupBy("group").agg(F.count("*").alias("size"), F.max("longer").alias("width")).where("size > 1").checkpoint()
    cells = F.col("size") * F.col("width")
    shared = sizes.where(cells <= BLOCK_CELLS).agg(F.sum(cells)).first()[0] or 0
    blocks = F.ceil(cells / BLOCK_CELLS)
    own, last = F.pmod(F.xxhash64("word"), blocks), blocks - 1
    tile = lambda key, i, j, left: F.struct(key.alias("key"), i.cast("long").alias("i"), j.cast("long").alias("j"), left.alias("left"))
    bundle = tile(F.pmod(F.col("group"), F.lit(-(-shared // BUNDLE_CELLS) or 1)), F.lit(-1), F.lit(-1), F.lit(True))
    block_pairs = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda other: tile(F.col("group"), F.least(own, other), F.greatest(own, other), own <= other))
    dealt = met.join(sizes, "group").select("word", "n", "longer", "by_start", "group", F.explode(F.when(blocks > 1, block_pairs).otherwise(F.array(bundle))).alias("t"))
    tiles = dealt.select("word", "n", "longer", "by_start", "group", "t.*")
    found = tiles.groupBy("key", "i", "j").applyInPandas(_nearest, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", F.col("b.word").alias("near_word"), (-F.col("b.n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form). Forms grow more frequent, so no chain is a loop."""
    ends, moving = forms.select("word", F.col("form").alias("root")), True
    while moving:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moving = not ends.where("moved").isEmpty()
        ends = ends.select("word", "root")
    return ends


def spelling_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of a table (word, n) of distinct words."""
    shared_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = words.join(near_words(words), "word", "left")
    frequent = F.col("near_n") >= ratio * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near_word")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")).checkpoint()
    return formed.join(_roots(formed.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
