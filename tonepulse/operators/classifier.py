"""A learned three-label tone classifier (Spark ML), trained on rater majorities.

Text is the only input. Two kinds of features are derived from it: hashed
counts of letter tokens (a word after no/not/never is marked as negated), and
the lexicon scorer's reading of the same text (polarity, its sign, and
whether any tone word occurs). A multinomial logistic regression learns how
far to trust each, which keeps the model useful with only a few hundred rated
posts. Feature extraction, training and scoring are Spark jobs over the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonepulse.functions.text import normalise_for_tokens
from tonepulse.operators.scoring import Lexicon, with_polarity
from tonepulse.schemas import LABELS

HASH_FEATURES = 1 << 16
# A word right after a negation is counted as its own, negated token.
_NEGATED_WORD = r"\b(no|not|never)\s+(\p{L}+)"
LEXICON_FEATURES = ["_polarity", "_is_pos", "_is_neg", "_has_hit"]


def _label_index(label: str):
    index = F.lit(None).cast("double")
    for i, name in enumerate(LABELS):
        index = F.when(F.col(label) == name, F.lit(float(i))).otherwise(index)
    return index


def _label_name(index: str):
    name = F.lit(None).cast("string")
    for i, label in enumerate(LABELS):
        name = F.when(F.col(index) == float(i), F.lit(label)).otherwise(name)
    return name


def text_pipeline(reg_param: float = 0.1, max_iter: int = 30) -> Pipeline:
    tokens = RegexTokenizer(inputCol="_norm", outputCol="_tokens", pattern=r"\p{L}+", gaps=False, toLowercase=False)
    counts = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_FEATURES)
    assembled = VectorAssembler(inputCols=["_tf", *LEXICON_FEATURES], outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter, labelCol="label")
    return Pipeline(stages=[tokens, counts, assembled, lr])


def text_features(posts: DataFrame, keys: Sequence[str], lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Posts plus the columns the pipeline reads: normalised text and lexicon features."""
    scored = with_polarity(posts, keys, lexicon, text=text, polarity="_polarity", keep_parts=True)
    norm = F.regexp_replace(normalise_for_tokens(F.coalesce(F.col(text), F.lit(""))), _NEGATED_WORD, "$1 neg$2")
    return scored.select(
        *posts.columns,
        norm.alias("_norm"),
        F.col("_polarity"),
        (F.col("_polarity") > 0).cast("double").alias("_is_pos"),
        (F.col("_polarity") < 0).cast("double").alias("_is_neg"),
        (F.col("_hits") > 0).cast("double").alias("_has_hit"),
    )


def train(
    posts: DataFrame,
    keys: Sequence[str],
    lexicon: Lexicon,
    text: str = "text",
    gold: str = "gold",
) -> PipelineModel:
    """Fit the classifier on posts with a gold label."""
    training = text_features(posts, keys, lexicon, text).withColumn("label", _label_index(gold))
    return text_pipeline().fit(training.where(F.col("label").isNotNull()))


def predict(
    model: PipelineModel,
    posts: DataFrame,
    keys: Sequence[str],
    lexicon: Lexicon,
    text: str = "text",
    out: str = "predicted",
) -> DataFrame:
    """Add the predicted label; the input columns are kept."""
    scored = model.transform(text_features(posts, keys, lexicon, text))
    return scored.select(*posts.columns, _label_name("prediction").alias(out))
