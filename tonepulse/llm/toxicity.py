"""Toxicity: ordinal regression that grades how severe a text is.

A cumulative-link model holds one weight per word or word stem and a rising threshold for each
grade: P(grade > k) = sigmoid(score - threshold k), where the score adds the weights of
the words a text contains. All thresholds share the weights, so a word that marks mild
texts counts towards severe ones too. The output is the probability of each grade or
more, and their sum, the expected severity.

Where labels only say toxic or not, ``severity_grades`` grades the toxic texts by how
many of the words that set them apart they hold.

The model is fitted on the driver from a bounded sample of labelled rows
(``max_rows``, distinct texts); scoring covers whole texts of all rows. Null and
empty texts hold no words, and so have the severity of the thresholds alone.
Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.sources.tables import table_path

MAX_ROWS = 6000
MIN_TEXTS = 3
MAX_WORDS = 300
PREFIX = 4
TOXIC_FROM = 0.5

_words = re.compile(r"[^\W\d_]+").findall


def word_set(text: str) -> set[str]:
    """A text's words, and their first letters with a star, which inflected forms share."""
    words = set(_words(text.lower()))
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


@dataclass(frozen=True)
class OrdinalModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, texts: Sequence[str]) -> np.ndarray:
        """P(grade >= k) for k from 1, one row per text."""
        known = self.weights
        scores = np.array([sum([known[w] for w in word_set(t) if w in known]) for t in texts], float)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds)[None, :] - scores[:, None], -500, 500)))


def _telling_words(bags: list[set[str]], marked: np.ndarray) -> list[tuple[float, str]]:
    """Words by how much more often marked texts hold them, in standard errors, either way."""
    inside, outside = Counter(), Counter()
    for bag, m in zip(bags, marked):
        (inside if m else outside).update(bag)
    n_in, n_out = max(int(marked.sum()), 1), max(int((~marked).sum()), 1)
    found = []
    for word in {w for c in (inside, outside) for w, n in c.items() if n >= MIN_TEXTS}:
        share = (inside[word] + outside[word]) / (n_in + n_out)
        error = (max(share * (1 - share), 1e-9) * (1 / n_in + 1 / n_out)) ** 0.5
        found.append(((inside[word] / n_in - outside[word] / n_out) / error, word))
    return sorted(found, key=lambda x: (-abs(x[0]), x[1]))


def severity_grades(texts: Sequence[str], toxic: Sequence[int], steps: tuple[int, ...] = (3, 5)) -> list[int]:
    """0 for texts that are not toxic; else 1, and one more for each step of marker words reached."""
    bags, marked = [word_set(t) for t in texts], np.array(toxic, bool)
    clean = set().union(*[b for b, m in zip(bags, marked) if not m])
    markers = {w for z, w in _telling_words(bags, marked)[:200] if z > 5 and w not in clean}
    return [1 + sum(len(bag & markers) >= s for s in steps) if m else 0 for bag, m in zip(bags, marked)]


def fit(texts: Sequence[str], grades: Sequence[int], penalty: float = 1e-5, rounds: int = 300, rate: float = 0.1) -> OrdinalModel:
    """Fit weights and thresholds to grades 0..K by maximum likelihood with an L2 penalty."""
    y = np.array(grades, int)
    top = int(y.max()) if len(y) else 0
    if top == 0:
        return OrdinalModel({}, (20.0,))  # nothing toxic was seen
    bags = [word_set(t) for t in texts]
    vocabulary = {w: i for i, (_, w) in enumerate(_telling_words(bags, y > 0)[:MAX_WORDS])}
    held = [[vocabulary[w] for w in sorted(bag) if w in vocabulary] for bag in bags]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    word = np.array([i for h in held for i in h], int)
    # Thresholds are the first one plus positive steps, so that they stay in order.
    parameters = np.concatenate([np.zeros(len(vocabulary)), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    n_words = len(vocabulary)
    for t in range(1, rounds + 1):
        weights, steps = parameters[:n_words], np.exp(parameters[n_words + 1 :])
        thresholds = parameters[n_words] + np.concatenate([[0.0], np.cumsum(steps)])
        score = np.bincount(row, weights[word], len(y))
        # P(y <= k) at the upper and lower bound of each row's grade.
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - bounds[y + i], -500, 500))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = (np.bincount(y, low, top + 1)[1:] - np.bincount(y, up, top + 1)[:-1]) / len(y)
        gradient = np.concatenate([np.bincount(word, (up - low)[row], n_words) / len(y) + penalty * weights, [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * steps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        parameters = parameters - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    thresholds = parameters[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(parameters[n_words + 1 :]))])
    return OrdinalModel({w: float(parameters[i]) for w, i in vocabulary.items()}, tuple(map(float, thresholds)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "toxic").collect()
    distinct = dict(sorted((r["text"], r["toxic"]) for r in rows))
    texts, toxic = list(distinct), list(distinct.values())
    return fit(texts, severity_grades(texts, toxic))


def severity(text: Column, model: OrdinalModel) -> Column:
    """struct(toxic_probability, expected_severity) of a string column."""

    @F.pandas_udf("toxic_probability double, expected_severity double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            p = model.at_least(list(texts))
            yield pd.DataFrame({"toxic_probability": p[:, 0], "expected_severity": p.sum(axis=1)})

    return graded(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: probability of being toxic at all, expected severity, and the verdict."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    graded = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return graded.select("doc_id", "s.*").withColumn("toxic", F.col("toxic_probability") >= TOXIC_FROM)
