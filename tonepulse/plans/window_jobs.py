"""Dashboard jobs over the recent window of stored posts.

The window is the 2,000 stored posts with the largest ``seq``; rows without a
usable event time are dropped after that cut. Each job reads ``stored_posts``
from the data folder and returns one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.functions.timecols import coerce_timestamp as coerce_timestamp_col
from tonepulse.functions.timecols import event_time as event_time_col
from tonepulse.operators import reports
from tonepulse.operators.window import drop_invalid_time as drop_invalid_time_op
from tonepulse.operators.window import recent_window as recent_window_op
from tonepulse.operators.window import report_window
from tonepulse.schemas import POSITIVE
from tonepulse.sources.tables import stored_posts
from tonepulse.streaming.refresh import refresh_pass
from tonepulse.workspace import new_run_folder


def _window(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_window(stored_posts(spark, data_dir).drop("doc_id"))


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts under their declared types, values unchanged."""
    return stored_posts(spark, data_dir)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's timestamp as a double, NaN and null as null."""
    return stored_posts(spark, data_dir).select("seq", coerce_timestamp_col(F.col("timestamp")).alias("timestamp_num"))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's UTC instant, null where no instant can hold the value."""
    return stored_posts(spark, data_dir).select("seq", event_time_col(F.col("timestamp")).alias("datetime"))


def drop_invalid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts with a usable time, plus that time as datetime."""
    return drop_invalid_time_op(stored_posts(spark, data_dir).drop("doc_id"))


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 newest stored posts by seq, bad times still included."""
    return recent_window_op(stored_posts(spark, data_dir).drop("doc_id"))


def filter_label(spark: SparkSession, data_dir: str, label: str = POSITIVE) -> DataFrame:
    """Window posts carrying one label (case-sensitive)."""
    return _window(spark, data_dir).where(F.col("sentiment") == F.lit(label))


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in the recent window, null topics included; 0 when empty."""
    return reports.message_count(_window(spark, data_dir))


def sentiment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label percentages of the recent window and its size; zeros when empty."""
    return reports.sentiment_kpis(_window(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each label present in the recent window."""
    return reports.sentiment_share(_window(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per label in the recent window, ranked by count, ties by label."""
    return reports.sentiment_counts(_window(spark, data_dir))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per topic (compared exactly) in the recent window; null topics left out."""
    return reports.topic_counts(_window(spark, data_dir))


def topic_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per observed (topic, label) pair in the recent window."""
    return reports.topic_sentiment_counts(_window(spark, data_dir))


def topic_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-by-label post counts of the recent window, absent cells 0."""
    return reports.topic_sentiment_matrix(_window(spark, data_dir))


def topic_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's share within its topic over the recent window."""
    return reports.topic_sentiment_share(_window(spark, data_dir))


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-window posts ordered by event time, ties by seq, with their position."""
    ordered = reports.chronological(_window(spark, data_dir))
    return ordered.select("position", "seq", "datetime", "topic", "sentiment", "text")


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed: the 50 newest recent-window posts by event time, ties by seq."""
    feed = reports.latest_messages(_window(spark, data_dir))
    return feed.withColumn("position", F.col("position").cast("int"))


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per minute of the window, every minute from first to last present."""
    return reports.volume_per_bucket(_window(spark, data_dir), 60, bounded_counts=True)


def positive_share_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share of the window per five minutes, dense from first to last."""
    return reports.positive_share_per_bucket(_window(spark, data_dir), 300, bounded_counts=True)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard pass: snapshot the window once, rewrite every report table.

    Returns the headline row (label percentages and window size).
    """
    return refresh_pass(spark, stored_posts(spark, data_dir), new_run_folder(spark, "dashboard"), "0")
