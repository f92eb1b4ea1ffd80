"""Quality rules: keep documents whose character and word mix looks like prose.

Two histograms describe a document: its characters by class (letters, white
space, digits, punctuation, anything else) and the common words of four
languages it uses. Each is compared with the histogram of every language,
summed over the whole corpus, by Jensen-Shannon distance (0 equal, 1 disjoint);
the nearest language counts, so text in two languages is not punished. A
document too short for a histogram to mean anything skips that comparison.

Word lists, menus and gibberish use no common word at all. How far such a text is from
the nearest language follows from the references, and the limit lies a little below it:
short prose uses few common words and comes close. A language whose own documents
hardly use its common words is no measure and is left out.

Rules on length and repetition come first. Everything is built-in column
functions; the only data that reaches the driver is one histogram per language.

Null and blank texts have no words and fail the length rule. Documents in a
language without a word list are compared with the four references all the
same. Repeated rows are judged one by one; extra columns are left alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.sources.tables import table_path

#: Frequent function words of each language, lower case.
COMMON_WORDS = {
    "de": "aber als am an auch auf aus bei das dem den der des die durch ein eine einen er es für hat ich im in ist man mit nach nicht noch nur oder sich sie sind so um und von war wie wird zu zum".split(),
    "en": "a all an and are as at be but by for from had has have he his i in is it its not of on one or she that the their there they this to was we were which will with you".split(),
    "es": "a al como con de del el en entre era es esta este fue ha la las lo los más me muy no o para pero por que se ser si sin sobre su sus también un una y ya".split(),
    "fr": "a au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son sont sur un une vous".split(),
}
WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"
DIGITS = "0123456789"
OTHER_WORDS = ""
CLASSES = ("letters", "white", "digits", "punctuation", "other")
#: Share of common words from which a language's documents count as prose.
LEAST_COMMON = 0.1


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the distances lie between 0 and 1.

    ``max_word_distance`` is a share of the distance that a text without common words has.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.92
    min_chars_for_classes: int = 200
    min_words_for_common: int = 50


def _removed(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _tokens(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """id, text, words and what is left of the text without its letters."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.regexp_replace(text, "\\p{L}+", "").alias("rest"),
        *more,
    )


def _class_counts() -> list[Column]:
    rest = F.col("rest")
    white, digits, punctuation = (_removed(rest, s) for s in (WHITE, DIGITS, PUNCTUATION))
    return [F.length("text") - F.length(rest), white, digits, punctuation, F.length(rest) - white - digits - punctuation]


def _common(words: Column) -> Column:
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    return F.filter(words, lambda w: w.isin(known))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, tuple[list[float], dict[str, float]]]:
    """Per language: the share of each character class and of each common word over all its documents.

    Languages without a word list, and those whose documents hold no text, have no reference.
    """
    known = docs.where(F.col(lang_col).isin(list(COMMON_WORDS)))
    tokens = _tokens(known, text_col, text_col, F.col(lang_col).alias("lang"))
    totals = tokens.select("lang", F.size("words").alias("n"), *[n.alias(c) for c, n in zip(CLASSES, _class_counts())])
    classes = {r["lang"]: r for r in totals.groupBy("lang").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in CLASSES]).collect()}
    # explode_outer, as Spark filters on the whole array before a plain explode and so computes it twice.
    common = tokens.select("lang", F.explode_outer(_common(F.col("words"))).alias("word"))
    hits = [r for r in common.groupBy("lang", "word").count().collect() if r["word"] is not None]
    references = {}
    for lang, sums in sorted(classes.items()):
        if sums["n"]:
            shares = {r["word"]: r["count"] / sums["n"] for r in hits if r["lang"] == lang}
            shares[OTHER_WORDS] = 1 - sum(shares.values())
            n_chars = sum(sums[c] for c in CLASSES)
            references[lang] = ([sums[c] / n_chars for c in CLASSES], shares)
    return references


def _part(p: Column, q: Column) -> Column:
    """One entry's part of the Jensen-Shannon divergence in bits."""
    mean = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / mean)).otherwise(0.0)) / 2


def _word_divergence(shares: Column, language: int) -> Column:
    """Divergence of a document's word shares p from the shares q of one language."""

    def with_word(total: Column, entry: Column) -> Column:
        q = F.coalesce(F.get(entry["q"], F.lit(language)), F.lit(0.0))
        # The one half in front stands for every word of the language; those that the document has are taken off again.
        return total + _part(entry["p"], q) - q / 2

    return F.aggregate(shares, F.lit(0.5), with_word)


def wordless_distance(common: dict[str, float]) -> float:
    """Distance of a text without any common word from the word shares of one language."""
    other = common[OTHER_WORDS]
    mean = (1 + other) / 2
    return math.sqrt((other * math.log2(other / mean) if other > 0 else 0.0) / 2 - math.log2(mean) / 2 + (1 - other) / 2)


def _nearest(distances: list[Column]) -> Column:
    """Square root of the smallest divergence; null when there is no reference."""
    if not distances:
        return F.lit(None).cast("double")
    smallest = F.least(*distances) if len(distances) > 1 else distances[0]
    return F.sqrt(F.greatest(smallest, F.lit(0.0)))


def quality_report(
    docs: DataFrame,
    references: dict[str, tuple[list[float], dict[str, float]]],
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document: its counts, both distances and the verdict ``kept``.

    ``keep`` names input columns to carry along, as ``in_<name>``.
    """
    carried = [F.col(c).alias(f"in_{c}") for c in keep]
    names = [f"in_{c}" for c in keep]
    tokens = _tokens(docs, id_col, text_col, *carried)
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    words = F.col("words")
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counted = tokens.select(
        "id",
        *names,
        F.size(words).cast("long").alias("n_words"),
        F.array(*_class_counts()).alias("classes"),
        _removed(F.col("rest"), SYMBOLS).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))).alias("windows"),
        F.sort_array(_common(words)).alias("hits"),
    )
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    grouped = counted.select(
        "id", *names, "n_words", "classes", "n_symbols", "hits",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate("classes", F.lit(0), lambda a, n: a + n).alias("n_chars"),
        F.filter(F.transform("hits", lambda w, i: i), lambda i: (i == 0) | (F.get("hits", i) != F.get("hits", i - 1))).alias("runs"),
        # Only a document with a repeated window pays for sorting them.
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)).alias("sorted"),
    )
    ordered = F.col("sorted")
    repeated = F.filter(ordered, lambda e, k: F.get(ordered, k + 1)["h"].eqNullSafe(e["h"]) | F.when(k > 0, F.get(ordered, k - 1)["h"].eqNullSafe(e["h"])).otherwise(False))
    hits, runs = F.col("hits"), F.col("runs")
    n_words, n_chars = F.greatest("n_words", F.lit(1)), F.greatest("n_chars", F.lit(1))
    run_length = lambda start, k: F.coalesce(F.get(runs, k + 1), F.size(hits)) - start
    # Word by word: its share in this document and in each language.
    of_word: dict[str, list[float]] = {}
    for k, (_, common) in enumerate(references.values()):
        for w, q in common.items():
            of_word.setdefault(w, [0.0] * len(references))[k] = q
    table = F.create_map(*[x for w, qs in of_word.items() for x in (F.lit(w), F.array(*map(F.lit, qs)))])
    shares = F.concat(
        F.transform(runs, lambda i, k: F.struct((run_length(i, k) / n_words).alias("p"), F.try_element_at(table, F.get(hits, i)).alias("q"))),
        F.array(F.struct((1 - F.size(hits) / n_words).alias("p"), F.try_element_at(table, F.lit(OTHER_WORDS)).alias("q"))),
    )
    starts = grouped.select(
        "id", *names, "n_words", "classes", "n_chars", "n_symbols", "n_dup_lines",
        shares.alias("shares"),
        F.sort_array(F.transform(repeated, lambda e: e["i"])).alias("starts"),
    )
    at = F.col("starts")
    # A window covers three words, fewer when the next repeated window begins inside it.
    covered = F.aggregate(F.transform(at, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - s, F.lit(3)))), F.lit(0), lambda a, n: a + n)
    class_parts, word_parts, wordless = [], [], []
    for k, (classes, common) in enumerate(references.values()):
        class_parts.append(sum((_part(F.get("classes", F.lit(i)) / n_chars, F.lit(q)) for i, q in enumerate(classes)), F.lit(0.0)))
        if 1 - common[OTHER_WORDS] >= LEAST_COMMON:
            word_parts.append(_word_divergence(F.col("shares"), k))
            wordless.append(wordless_distance(common))
    judged = starts.select(
        F.col("id").alias(id_col),
        *names,
        "n_words",
        (F.get("classes", F.lit(0)) + F.get("classes", F.lit(2)) + F.get("classes", F.lit(3)) + F.get("classes", F.lit(4))).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.col("n_chars") >= rules.min_chars_for_classes, _nearest(class_parts)).alias("class_distance"),
        F.when(F.col("n_words") >= rules.min_words_for_common, _nearest(word_parts)).alias("word_distance"),
    )
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    close = (F.coalesce("class_distance", F.lit(0.0)) <= rules.max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance * min(wordless, default=1.0))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & close)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with their columns."""
    columns = docs.columns
    report = quality_report(docs, language_references(docs, text_col, lang_col), rules, id_col, text_col, columns)
    # Spark would move a plain filter below the report and compute every count many times; it leaves one on row numbers in place.
    numbered = report.withColumn("row_number", F.monotonically_increasing_id())
    return numbered.where("kept and row_number >= 0").select(*[F.col(f"in_{c}").alias(c) for c in columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by length, repetition and its distance from the language references."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    report = quality_report(docs, language_references(docs))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
