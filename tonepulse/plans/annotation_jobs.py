"""Jobs over rater annotations: majorities, agreement, lexicon accuracy and a
learned classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.operators import annotations as ann
from tonepulse.operators import classifier
from tonepulse.operators.scoring import Lexicon, label_posts
from tonepulse.sources.tables import annotations, lexicon, post_archive, stored_posts

# Gold posts whose post_id is a multiple of this are held out for testing.
HOLDOUT_MODULUS = 5


def _majorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.majority_labels(ann.latest_votes(annotations(spark, data_dir)))


def annotation_majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed label per annotated post from its raters' latest votes."""
    return _majorities(spark, data_dir)


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater, how often their vote equals the post's majority."""
    votes = ann.latest_votes(annotations(spark, data_dir))
    return ann.rater_agreement(votes, ann.majority_labels(votes))


def lexicon_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of rater majorities (gold) against lexicon labels (predicted)."""
    gold = ann.gold_posts(post_archive(spark, data_dir), _majorities(spark, data_dir))
    labelled = label_posts(gold.select("post_id", "text", "gold"), ["post_id"], Lexicon(lexicon(spark, data_dir)))
    return labelled.groupBy("gold", F.col("sentiment").alias("predicted")).agg(F.count(F.lit(1)).alias("nb_posts"))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on gold posts outside the holdout; predict the held-out posts."""
    gold = ann.gold_posts(post_archive(spark, data_dir), _majorities(spark, data_dir)).select("post_id", "text", "gold")
    held_out = F.col("post_id") % HOLDOUT_MODULUS == 0
    lex = Lexicon(lexicon(spark, data_dir))
    model = classifier.train(gold.where(~held_out), ["post_id"], lex)
    test = gold.where(held_out).select("post_id", "text", "gold")
    return classifier.predict(model, test, ["post_id"], lex).select("post_id", "gold", "predicted")


def predict_sentiment_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stored posts with the classifier trained on every gold post."""
    gold = ann.gold_posts(post_archive(spark, data_dir), _majorities(spark, data_dir)).select("post_id", "text", "gold")
    lex = Lexicon(lexicon(spark, data_dir))
    model = classifier.train(gold, ["post_id"], lex)
    posts = stored_posts(spark, data_dir).select("seq", "text", F.col("sentiment").alias("stored_sentiment"))
    return classifier.predict(model, posts, ["seq"], lex).select("seq", "predicted", "stored_sentiment")
