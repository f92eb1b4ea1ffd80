"""Rater votes: latest vote per rater, majority labels, agreement.

All steps are aggregations keyed by post (and rater) with partial
aggregation; no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonepulse.functions.text import strip_white_space
from tonepulse.operators.reports import share_pct
from tonepulse.schemas import LABELS, NEGATIVE, NEUTRAL, POSITIVE


def normalised_label(label: Column) -> Column:
    """The label trimmed of white space and upper-cased, or null if not a tone label."""
    vote = F.upper(strip_white_space(label))
    return F.when(vote.isin(*LABELS), vote)


def latest_votes(annotations: DataFrame) -> DataFrame:
    """One valid vote per (post_id, rater): the rater's latest label on the post.

    The latest row is the largest (annotated_at, annotation_id); if that label
    is not a tone label the rater casts no vote on that post.
    """
    latest = annotations.groupBy("post_id", "rater").agg(
        F.max_by("label", F.struct("annotated_at", "annotation_id")).alias("label")
    )
    return latest.select("post_id", "rater", normalised_label(F.col("label")).alias("vote")).where(
        F.col("vote").isNotNull()
    )


def majority_labels(votes: DataFrame) -> DataFrame:
    """Per post with votes: nb_votes and the label with most votes (null on a tie)."""
    counts = votes.groupBy("post_id").agg(
        F.count_if(F.col("vote") == POSITIVE).alias("_pos"),
        F.count_if(F.col("vote") == NEGATIVE).alias("_neg"),
        F.count_if(F.col("vote") == NEUTRAL).alias("_neu"),
        F.count(F.lit(1)).alias("nb_votes"),
    )
    top = F.greatest("_pos", "_neg", "_neu")
    leaders = sum((F.col(c) == top).cast("int") for c in ("_pos", "_neg", "_neu"))
    winner = F.when(F.col("_pos") == top, POSITIVE).when(F.col("_neg") == top, NEGATIVE).otherwise(NEUTRAL)
    return counts.select("post_id", "nb_votes", F.when(leaders == 1, winner).alias("majority"))


def rater_agreement(votes: DataFrame, majorities: DataFrame, min_votes: int = 2) -> DataFrame:
    """Per rater: votes on posts with a majority and min_votes votes, and % agreeing."""
    decided = majorities.where(F.col("majority").isNotNull() & (F.col("nb_votes") >= min_votes)).select(
        "post_id", "majority"
    )
    joined = votes.join(decided, "post_id")
    total = F.count(F.lit(1))
    return joined.groupBy("rater").agg(
        total.alias("nb_votes"), share_pct(F.count_if(F.col("vote") == F.col("majority")), total).alias("agree_pct")
    )


def gold_posts(archive: DataFrame, majorities: DataFrame) -> DataFrame:
    """Archive posts with text and a majority label (gold), one row per post_id."""
    posts = archive.dropDuplicates(["post_id"]).where(F.col("text").isNotNull())
    gold = majorities.where(F.col("majority").isNotNull()).select("post_id", F.col("majority").alias("gold"))
    return posts.join(gold, "post_id")
