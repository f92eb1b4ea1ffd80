"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length. Each filter keeps its
highest response in the window (max pooling), and a softmax layer turns these
responses into one probability per language. A filter is a table of weights by place
and byte, so running it means looking up and adding rows. A text is cut into windows
that overlap by the widest filter; their log-probabilities are averaged by length, so
every byte of a long text counts.

The network is trained in numpy from at most ``MAX_TEXTS`` labelled texts of each
language, one window's worth of characters from each, taken at a place that a hash
chooses. Half of the windows are shortened at random, as short texts occur as well.

Null texts and texts without a letter are ``und`` with score 0, and so is every text
where no labelled text was given. Rows are judged one by one, repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.operators.ranking import top_k_per_group
from tonepulse.sources.tables import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Filters of each width.
FILTERS = 12
STRIDE = WINDOW - max(WIDTHS) + 1
MAX_TEXTS = 1000
UNKNOWN = "und"
#: Windows that run through the network together.
BATCH = 256


def cut_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded bytes of all texts; first byte and used length of every window; windows of each text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    sizes = (counts - 1) * STRIDE + WINDOW
    flat = np.frombuffer(b"".join([t.ljust(n, b"\0") for t, n in zip(texts, sizes.tolist())]), np.uint8)
    inside = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    return flat, starts, np.clip(np.repeat(lengths, counts) - inside, 1, WINDOW), counts


@dataclass
class ByteNetwork:
    """Weights by (place in filter, byte, filter) for each width, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, languages: Sequence[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
        n = FILTERS * len(WIDTHS)
        return cls(list(languages), [draw(w, 256, FILTERS) for w in WIDTHS], draw(n, len(languages)), np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width: the filters' responses at every place of every window."""
        for table in self.filters:
            places = windows.shape[1] - len(table) + 1
            found = np.take(table[0], windows[:, :places], axis=0)
            for k in range(1, len(table)):
                found += np.take(table[k], windows[:, k : k + places], axis=0)
            yield found

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of the likeliest language and its probability."""
        flat, starts, weights, counts = cut_windows(texts)
        every, found = np.lib.stride_tricks.sliding_window_view(flat, WINDOW), []
        for i in range(0, len(starts), BATCH):
            windows = every[starts[i : i + BATCH]]
            found.append(self.log_probabilities(np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)))
        first = np.cumsum(counts) - counts
        mean = np.add.reduceat(np.concatenate(found) * weights[:, None], first) / np.add.reduceat(weights, first)[:, None]
        chance = np.exp(mean - mean.max(axis=1, keepdims=True))
        return mean.argmax(axis=1), chance.max(axis=1) / chance.sum(axis=1)


def train(texts: Sequence[str], languages: Sequence[str], epochs: int = 6, rate: float = 0.01, penalty: float = 1e-5, seed: int = 1) -> ByteNetwork | None:
    """Fit the network to one window of each text by Adam; nothing without texts."""
    known = sorted(set(languages))
    if not known:
        return None
    rng = np.random.default_rng(seed)
    net = ByteNetwork.initial(known, rng)
    raw = [t.encode()[:WINDOW] for t in texts]
    windows = np.frombuffer(b"".join([t.ljust(WINDOW, b"\0") for t in raw]), np.uint8).reshape(-1, WINDOW)
    lengths, y = np.array([len(t) for t in raw]), np.searchsorted(known, languages)
    # Rare languages weigh as much as common ones.
    weight = (1 / np.bincount(y, minlength=len(known)))[y] * len(y) / len(known)
    parameters = [*net.filters, net.output, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), 64):
            rows, step = order[i : i + 64], step + 1
            length = np.where(rng.random(len(rows)) < 0.5, lengths[rows], rng.integers(1, lengths[rows] + 1).clip(min=np.minimum(lengths[rows], 12)))
            x = np.where(np.arange(WINDOW) < length[:, None], windows[rows], 0)
            pooled, places = [], []
            for found in net.responses(x):
                places.append(found.argmax(axis=1))
                pooled.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
            hidden = np.concatenate(pooled, axis=1)
            error = np.exp(net.log_probabilities(hidden))
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = error @ net.output.T
            gradients = []
            for w, (table, at) in enumerate(zip(net.filters, places)):
                part = back[:, w * FILTERS : (w + 1) * FILTERS]
                cells = [np.take_along_axis(x, at + k, axis=1).astype(np.int64) * FILTERS + np.arange(FILTERS) for k in range(len(table))]
                gradients.append(np.stack([np.bincount(c.ravel(), part.ravel(), 256 * FILTERS).reshape(256, FILTERS) for c in cells]))
            gradients += [hidden.T @ error, error.sum(axis=0)]
            for p, g, (first, second) in zip(parameters, gradients, moments):
                g = g + penalty * p
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def fit_on_documents(docs: DataFrame, max_texts: int = MAX_TEXTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``max_texts`` texts of each language, chosen by a hash of their id."""
    text, order = F.col(text_col), F.xxhash64(F.col(id_col))
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1) + 1
    piece = F.substr(text, start.cast("int"), F.lit(WINDOW))
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), order.alias("order"), piece.alias("piece")).where(has_letter(F.col("piece")))
    rows = top_k_per_group(labelled, ["lang"], [F.col("order"), F.col("piece")], max_texts).select("lang", "piece").collect()
    rows.sort()
    return train([r["piece"] for r in rows], [r["lang"] for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def language(text: Column, net: ByteNetwork | None) -> Column:
    """struct(lang, score) of a string column; score is the probability of that language."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(net.languages, object)
        for texts in batches:
            best, score = net.predict([t.encode() for t in texts])
            yield pd.DataFrame({"lang": names[best], "score": score.astype(float)})

    return F.when(has_letter(text), identified(F.coalesce(text, F.lit("")))).otherwise(nothing)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    The quarter held out from training is marked, so that accuracy can be measured on it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    net = fit_on_documents(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), net).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
