"""Reports over the full store of labelled posts instead of the recent window.

Every job first drops rows without a usable event time; repeated content
counts each time. Timelines cover a fixed reporting period so their length
does not depend on stray far-off timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonepulse.functions.timecols import bucket_index, bucket_start, utc_day
from tonepulse.operators import reports
from tonepulse.operators.window import drop_invalid_time
from tonepulse.schemas import POSITIVE
from tonepulse.sources.tables import stored_posts

# Default reporting period for the full-history timelines, [start, end) in UTC.
PERIOD_START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)
# The trailing window of the rolling share, in minutes (the current minute included).
TRAILING_MINUTES = 60


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid_time(stored_posts(spark, data_dir).drop("doc_id"))


def _bucket_bounds(start: dt.datetime, end: dt.datetime, width_seconds: int) -> tuple[int, int]:
    first = int(start.timestamp()) // width_seconds
    last = -(-int(end.timestamp()) // width_seconds) - 1
    return first, last


def history_sentiment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label percentages and total over every stored post with a usable time."""
    return reports.sentiment_kpis(_usable(spark, data_dir))


def history_topic_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's percentage within its topic over the full store."""
    return reports.topic_sentiment_share(_usable(spark, data_dir))


def history_volume_per_minute(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Posts per minute over the period, every minute present."""
    bounds = _bucket_bounds(start, end, 60)
    return reports.volume_per_bucket(_usable(spark, data_dir), 60, bounds=bounds)


def history_positive_share_5min(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Positive percentage per five minutes over the period, every bucket present."""
    bounds = _bucket_bounds(start, end, 300)
    return reports.positive_share_per_bucket(_usable(spark, data_dir), 300, bounds=bounds)


def daily_topic_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC event day, topic and label; null topics left out."""
    posts = _usable(spark, data_dir).where(F.col("topic").isNotNull())
    return posts.groupBy(utc_day(F.col("datetime")).alias("day"), "topic", "sentiment").agg(
        F.count(F.lit(1)).alias("nb_messages")
    )


def minute_topic_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts by topic (null its own group) and label.

    This is the pre-aggregate that every full-history count report can be
    summed from.
    """
    posts = _usable(spark, data_dir)
    return posts.groupBy(bucket_start(F.col("datetime"), 60).alias("minute"), "topic", "sentiment").agg(
        F.count(F.lit(1)).alias("nb_messages")
    )


def topic_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (topic, label) with subtotals per topic, per label and overall.

    Posts are first counted per (topic, label), and the subtotals are rolled
    up from those few rows, so the grouping-set expansion never touches the
    raw posts. Null topics are left out of the pair and topic levels but count
    in the label and overall levels.
    """
    pairs = _usable(spark, data_dir).groupBy("topic", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    rolled = pairs.cube("topic", "sentiment").agg(F.sum("n").alias("nb_messages"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, F.lit("pair"))
        .when(F.col("_g") == 1, F.lit("topic"))
        .when(F.col("_g") == 2, F.lit("sentiment"))
        .otherwise(F.lit("all"))
    )
    keep = F.col("_g").isin(2, 3) | F.col("topic").isNotNull()
    return rolled.where(keep).select(level.alias("level"), "topic", "sentiment", F.col("nb_messages").cast("long"))


def rolling_positive_share(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """For every minute of the period, the positive share over the trailing hour.

    Posts are counted per minute once; each minute's counts are then added to
    the sixty output minutes whose trailing hour contains it. This needs no
    ordered window over the whole timeline, so it runs in parallel however
    long the period is.
    """
    first, last = _bucket_bounds(start, end, 60)
    minute = bucket_index(F.col("datetime"), 60)
    per_minute = (
        _usable(spark, data_dir)
        .where(minute.between(first - TRAILING_MINUTES + 1, last))
        .groupBy(minute.alias("_m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == POSITIVE).alias("pos"))
    )
    spread = (
        per_minute.select("_m", "n", "pos", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MINUTES - 1))).alias("_lag"))
        .select((F.col("_m") + F.col("_lag")).alias("_bucket"), "n", "pos")
        .where(F.col("_bucket").between(first, last))
    )
    trailing = spread.groupBy("_bucket").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    spine = reports.bucket_spine(spark, first, last, 60, name="minute")
    return spine.join(trailing, "_bucket", "left").select(
        "minute",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("nb_messages"),
        reports.share_pct(F.col("pos"), F.col("n")).alias("pos_pct"),
    )


def topic_volume_per_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per topic in each occupied five-minute bucket; null topics left out."""
    posts = _usable(spark, data_dir).where(F.col("topic").isNotNull())
    return posts.groupBy(bucket_start(F.col("datetime"), 300).alias("bucket"), "topic").agg(
        F.count(F.lit(1)).alias("nb_messages")
    )


def topic_daily_positive_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC event day: posts, positive share, and its change from the topic's previous day.

    The change is null on a topic's first day with posts. The ordered window
    runs over the daily aggregates (topics x days), never over raw posts.
    """
    posts = _usable(spark, data_dir).where(F.col("topic").isNotNull())
    daily = posts.groupBy("topic", utc_day(F.col("datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("nb_messages"), F.count_if(F.col("sentiment") == POSITIVE).alias("_pos")
    )
    shares = daily.withColumn("pos_pct", reports.share_pct(F.col("_pos"), F.col("nb_messages")))
    previous = F.lag("pos_pct").over(Window.partitionBy("topic").orderBy("day"))
    return shares.select("topic", "day", "nb_messages", "pos_pct", (F.col("pos_pct") - previous).alias("pos_pct_change"))
