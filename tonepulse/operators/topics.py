"""Topics learned from text, for posts whose own topic is missing or unknown.

A naive Bayes model over the words a text holds: one pass of counts over the posts fits
it, so it scales like any aggregation. Only text goes in, so equal texts get equal topics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonepulse.functions.text import strip_white_space, words

TOPICS = ("music", "politics", "sport", "tech")
HASH_FEATURES = 1 << 16
# Small, since it counts for every hash value and most stand for no word.
SMOOTHING = 0.01


def known_topic(topic: Column) -> Column:
    """The topic without white space around it and in lower case, or null if it is none of TOPICS."""
    plain = F.lower(strip_white_space(topic))
    return F.when(plain.isin(*TOPICS), plain)


def _with_words(posts: DataFrame, text: str) -> DataFrame:
    return posts.withColumn("_words", words(F.coalesce(F.col(text), F.lit(""))))


def train_topics(posts: DataFrame, text: str = "text", topic: str = "topic") -> PipelineModel | None:
    """Fit the model on the posts with a known topic; nothing if there are none."""
    number = F.array_position(F.array(*map(F.lit, TOPICS)), known_topic(F.col(topic))) - 1
    training = _with_words(posts, text).select("_words", number.cast("double").alias("label")).where(F.col("label").isNotNull())
    if training.isEmpty():
        return None
    counts = HashingTF(inputCol="_words", outputCol="features", numFeatures=HASH_FEATURES, binary=True)
    return Pipeline(stages=[counts, NaiveBayes(modelType="multinomial", smoothing=SMOOTHING)]).fit(training)


def predict_topics(model: PipelineModel | None, posts: DataFrame, text: str = "text", out: str = "predicted") -> DataFrame:
    """Add the likeliest topic of each text. Without a model every post gets the first topic."""
    if model is None:
        return posts.withColumn(out, F.lit(TOPICS[0]))
    scored = model.transform(_with_words(posts, text))
    return scored.select(*posts.columns, F.get(F.array(*map(F.lit, TOPICS)), F.col("prediction").cast("int")).alias(out))
