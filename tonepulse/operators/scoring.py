"""Lexicon tone scoring and labelling.

Scoring rules, per text:

1. Lower-case, replace every ``n't`` with `` not`` and read tokens: maximal
   runs of Unicode letters and the single characters ``. , ; ? !``.
2. A hit is a token with a lexicon polarity p; its value is v = p / 100.
3. If the previous token is an intensifier with intensity i, v = v * i / 100,
   clamped to [-1, 1].
4. If the next token is ``!``, v = 1.25 * v, clamped again.
5. v = -0.5 * v if the previous token is no, not or never, or if the previous
   token is an intensifier or ``a`` and the one before it is no, not or never.
6. The polarity is the mean of v over hits, 0 without hits.

Values are summed as integers in units of 1/80,000 (every step above is exact
in those units) and divided once, so a label never depends on how rows were
partitioned or summed.

Physical plan: each token is looked up in the lexicon within its row, so posts are neither
exploded nor joined, and no text is shuffled. No Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonepulse.functions.text import tokens
from tonepulse.schemas import NEGATIVE, NEUTRAL, POSITIVE

# Negation words that flip and halve a following tone word.
NEGATIONS = ("no", "not", "never")
# A word allowed between a negation and the tone word it negates, besides
# intensifiers.
NEGATION_BRIDGE = "a"
# Units of 1/80,000 per polarity point; 1.0 polarity is UNIT.
UNIT = 80_000


class Lexicon:
    """A word lexicon as one value that every row can look words up in.

    ``table`` has columns word, polarity and intensity, in hundredths, with one of the two
    values set per word. Words are dealt into buckets by hash, so a lookup reads the few
    words of one bucket. The value reaches each executor once, as the result of a scalar
    subquery; a lexicon is a list of words and does not grow with the posts.
    """

    BUCKETS = 4096

    def __init__(self, table: DataFrame):
        entry = F.struct(F.col("word").cast("string").alias("word"), F.col("polarity").cast("long").alias("polarity"), F.col("intensity").cast("long").alias("intensity"))
        filled = table.groupBy(self._bucket(F.col("word")).alias("bucket")).agg(F.collect_list(entry).alias("entries"))
        every = table.sparkSession.range(self.BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
        in_order = F.sort_array(F.collect_list(F.struct("bucket", "entries")))
        self.buckets = every.agg(in_order.alias("b")).select("b.entries")

    @classmethod
    def _bucket(cls, word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(cls.BUCKETS))

    def entries(self, words: Column) -> Column:
        """Per word of an array: its entry (word, polarity, intensity), or null."""
        buckets = F.col("_lexicon")
        return F.transform(words, lambda w: F.get(F.filter(F.get(buckets, self._bucket(w)), lambda e: e["word"] == w), F.lit(0)))


def _clamp(units: Column) -> Column:
    return F.least(F.greatest(units, F.lit(-UNIT)), F.lit(UNIT))


def _hit_units(toks: Column, entries: Column) -> Column:
    """Units of every token that has a polarity, in order."""

    def units(entry: Column, i: Column) -> Column:
        before = lambda k: F.when(i >= k, F.get(toks, i - k))
        boost = F.when(i >= 1, F.get(entries, i - 1)["intensity"])
        p = entry["polarity"]
        base = F.when(boost.isNull(), p * 800).otherwise(_clamp(p * boost * 8))
        boosted = F.when(F.get(toks, i + 1) == "!", _clamp((base * 5 / 4).cast("long"))).otherwise(base)
        negated = before(1).isin(*NEGATIONS) | ((boost.isNotNull() | (before(1) == NEGATION_BRIDGE)) & before(2).isin(*NEGATIONS))
        return F.when(p.isNotNull(), F.when(negated, (-boosted / 2).cast("long")).otherwise(boosted))

    return F.filter(F.transform(entries, units), lambda u: u.isNotNull())


def polarity_from_units(units: Column, hits: Column) -> Column:
    """Exact mean polarity from summed units and hit count; 0 without hits."""
    return F.coalesce(F.try_divide(units.cast("double"), (hits * F.lit(UNIT)).cast("double")), F.lit(0.0))


def label_from_polarity(polarity: Column) -> Column:
    """POSITIF above 0, NEGATIF below 0, NEUTRE at exactly 0, NaN or null."""
    return (
        F.when(F.isnan(polarity), F.lit(NEUTRAL))
        .when(polarity > 0, F.lit(POSITIVE))
        .when(polarity < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def with_polarity(
    posts: DataFrame,
    keys: Sequence[str],
    lexicon: Lexicon,
    text: str = "text",
    polarity: str = "polarity",
    keep_parts: bool = False,
) -> DataFrame:
    """Add the lexicon polarity of ``text`` to every post.

    Null and empty texts score 0. With ``keep_parts`` the summed units
    (``_units``) and hit count (``_hits``, 0 without hits) are kept for exact
    downstream arithmetic.
    """
    columns = posts.columns
    read = posts.select("*", tokens(F.col(text)).alias("_toks"), lexicon.buckets.scalar().alias("_lexicon"))
    looked_up = read.select(*columns, "_toks", lexicon.entries(F.col("_toks")).alias("_entries"))
    hits = looked_up.select(*columns, _hit_units(F.col("_toks"), F.col("_entries")).alias("_found"))
    total = F.aggregate("_found", F.lit(0).cast("long"), lambda a, u: a + u)
    summed = hits.select(*columns, F.coalesce(total, F.lit(0)).alias("_units"), F.when(F.col("_found").isNull(), 0).otherwise(F.size("_found")).cast("long").alias("_hits"))
    scored = summed.withColumn(polarity, polarity_from_units(F.col("_units"), F.col("_hits")))
    return scored if keep_parts else scored.drop("_units", "_hits")


def label_posts(
    posts: DataFrame,
    keys: Sequence[str],
    lexicon: Lexicon,
    text: str = "text",
    polarity: str = "polarity",
    sentiment: str = "sentiment",
) -> DataFrame:
    """Add lexicon polarity and its label to every post."""
    return with_polarity(posts, keys, lexicon, text, polarity).withColumn(
        sentiment, label_from_polarity(F.col(polarity))
    )


def label_with_scorer(
    posts: DataFrame,
    scorer: Callable[[str], float],
    text: str = "text",
    polarity: str = "polarity",
    sentiment: str = "sentiment",
) -> DataFrame:
    """Label posts with a caller-supplied Python scoring function.

    The function is called once per text inside an Arrow-batched pandas UDF. A
    null text, a raised error, a non-numeric result or NaN scores NaN, which is
    labelled NEUTRE; the sign of any other score decides the label.
    """
    def safe(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return math.nan
        try:
            result = float(scorer(value))
        except Exception:
            return math.nan
        return result

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(safe, na_action=None).astype("float64")

    return posts.withColumn(polarity, score(F.col(text))).withColumn(
        sentiment, label_from_polarity(F.col(polarity))
    )
