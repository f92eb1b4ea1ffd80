"""Dashboard reports over a snapshot of labelled posts.

Each report takes a DataFrame with ``sentiment``, ``topic`` and ``datetime``
columns (usually the recent window, or the full store) and returns a small
DataFrame. Counts are computed with partial (map-side) aggregation; window
functions only run over already aggregated rows, whose number is bounded by the
number of labels, topics or buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonepulse.functions.timecols import MICROS_PER_SECOND, bucket_index
from tonepulse.schemas import FEED_ROWS, LABELS, NEGATIVE, NEUTRAL, POSITIVE

# Most buckets generated per task when filling gaps in a timeline.
BUCKETS_PER_TASK = 1_000_000


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, divided first; 0 when whole is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0))


def message_count(snapshot: DataFrame) -> DataFrame:
    """One row: the number of posts, null topics included."""
    return snapshot.agg(F.count(F.lit(1)).alias("total"))


def sentiment_kpis(snapshot: DataFrame) -> DataFrame:
    """One row of label percentages and the total; all zeros when empty."""
    total = F.count(F.lit(1))
    return snapshot.agg(
        share_pct(F.count_if(F.col("sentiment") == POSITIVE), total).alias("pos_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEGATIVE), total).alias("neg_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEUTRAL), total).alias("neu_pct"),
        total.alias("total"),
    )


def sentiment_share(snapshot: DataFrame) -> DataFrame:
    """Count and percentage of each label present."""
    counts = snapshot.groupBy("sentiment").agg(F.count(F.lit(1)).alias("nb_messages"))
    return counts.withColumn("pct", share_pct(F.col("nb_messages"), F.sum("nb_messages").over(Window.partitionBy())))


def sentiment_counts(snapshot: DataFrame) -> DataFrame:
    """Posts per label, ranked by count descending, ties by label."""
    counts = snapshot.groupBy("sentiment").agg(F.count(F.lit(1)).alias("nb_messages"))
    order = Window.orderBy(F.col("nb_messages").desc(), F.col("sentiment").asc())
    return counts.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def topic_counts(snapshot: DataFrame) -> DataFrame:
    """Posts per topic, topics compared exactly; null topics left out."""
    return snapshot.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("nb_messages"))


def topic_sentiment_counts(snapshot: DataFrame) -> DataFrame:
    """Posts per observed (topic, label) pair; null topics left out."""
    return (
        snapshot.where(F.col("topic").isNotNull())
        .groupBy("topic", "sentiment")
        .agg(F.count(F.lit(1)).alias("nb_messages"))
    )


def topic_sentiment_share(snapshot: DataFrame) -> DataFrame:
    """Each label's percentage within its topic; null topics left out."""
    counts = topic_sentiment_counts(snapshot)
    return counts.withColumn(
        "pct", share_pct(F.col("nb_messages"), F.sum("nb_messages").over(Window.partitionBy("topic")))
    )


def topic_sentiment_matrix(snapshot: DataFrame) -> DataFrame:
    """Topic rows by label columns, all three labels always present, 0 if absent."""
    pivoted = (
        snapshot.where(F.col("topic").isNotNull())
        .groupBy("topic")
        .pivot("sentiment", list(LABELS))
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select("topic", *[F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label) for label in LABELS])


def chronological(snapshot: DataFrame, tie: str = "seq") -> DataFrame:
    """Posts ordered by event time, ties by arrival, with a 1-based position.

    The position is a global row number, so it is only meant for a bounded
    snapshot such as the recent window.
    """
    order = Window.orderBy(F.col("datetime").asc(), F.col(tie).asc())
    return snapshot.withColumn("position", F.row_number().over(order).cast("long"))


def latest_messages(
    snapshot: DataFrame,
    k: int = FEED_ROWS,
    newest_first: list[Column] | None = None,
) -> DataFrame:
    """The feed: the k newest posts by event time, ties by newest arrival."""
    order = newest_first or [F.col("datetime").desc(), F.col("seq").desc()]
    top = snapshot.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "datetime", "topic", "sentiment", "text"
    )


def bucket_spine(
    spark: SparkSession,
    first: int,
    last: int,
    width_seconds: int,
    name: str = "datetime",
) -> DataFrame:
    """Every bucket index from first to last inclusive, with its start instant.

    Generated by spark.range, split so that no task makes more than
    BUCKETS_PER_TASK rows however wide the span is.
    """
    count = max(0, last - first + 1)
    parts = max(1, -(-count // BUCKETS_PER_TASK))
    width = width_seconds * MICROS_PER_SECOND
    return spark.range(first, last + 1, 1, parts).select(
        F.col("id").alias("_bucket"), F.timestamp_micros(F.col("id") * F.lit(width)).alias(name)
    )


def _dense(
    snapshot: DataFrame,
    width_seconds: int,
    measures: dict[str, Column],
    bounds: tuple[int, int] | None,
    bounded_counts: bool,
) -> DataFrame:
    spark = snapshot.sparkSession
    counts = snapshot.groupBy(bucket_index(F.col("datetime"), width_seconds).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("sentiment") == POSITIVE).alias("_pos")
    )
    if bounds is None:
        # Two numbers, the first and last occupied bucket, size the spine.
        row = counts.agg(F.min("_bucket").alias("lo"), F.max("_bucket").alias("hi")).first()
        # An empty snapshot gives an empty spine, with the same columns and types.
        first, last = (0, -1) if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))
    else:
        first, last = bounds
        counts = counts.where(F.col("_bucket").between(first, last))
    spine = bucket_spine(spark, first, last, width_seconds)
    # Callers vouch for a snapshot of bounded size, such as the recent window,
    # whose occupied buckets are no more than its rows.
    side = F.broadcast(counts) if bounded_counts else counts
    joined = spine.join(side, "_bucket", "left")
    return joined.select("datetime", *[expr.alias(name) for name, expr in measures.items()])


def volume_per_bucket(
    snapshot: DataFrame,
    width_seconds: int = 60,
    bounds: tuple[int, int] | None = None,
    bounded_counts: bool = False,
) -> DataFrame:
    """Posts per bucket, every bucket between the first and last present, 0 if empty.

    ``bounds`` fixes the first and last bucket index instead (rows outside are
    left out).
    """
    measures = {"nb_messages": F.coalesce(F.col("_n"), F.lit(0)).cast("long")}
    return _dense(snapshot, width_seconds, measures, bounds, bounded_counts)


def positive_share_per_bucket(
    snapshot: DataFrame,
    width_seconds: int = 300,
    bounds: tuple[int, int] | None = None,
    bounded_counts: bool = False,
) -> DataFrame:
    """Positive percentage of all posts per bucket, dense; 0 for empty buckets."""
    measures = {"pos_pct": share_pct(F.col("_pos"), F.col("_n"))}
    return _dense(snapshot, width_seconds, measures, bounds, bounded_counts)
