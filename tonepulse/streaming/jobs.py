"""Stream pipelines built on the ingest sink and on stateful aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tonepulse.functions.timecols import bucket_start, event_time
from tonepulse.operators.bus import parsed_posts
from tonepulse.schemas import INGESTED_POST
from tonepulse.sources.store import BatchStore
from tonepulse.streaming.ingest import LIVE_TRIGGER, start_ingest
from tonepulse.streaming.refresh import live_window_steps
from tonepulse.streaming.state import BatchSnapshots, RecentWindow, RunningCounts


# Arrival order on the bus: receive time, then position.
ARRIVAL_KEY = ("record_time", "partition", "offset")


def newest_arrival_first() -> list:
    """Arrival order on the bus, newest first."""
    return [F.col(c).desc() for c in ARRIVAL_KEY]


def recent_window_state(spark: SparkSession, root: str) -> RecentWindow:
    """The per-batch snapshots of the newest 2,000 stored posts kept under root/window."""
    return RecentWindow(BatchSnapshots(spark, f"{root}/window", INGESTED_POST), ARRIVAL_KEY)


def start_live_refresh(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    lexicon_table: DataFrame,
    trigger: str = LIVE_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Ingest continuously and, after every stored batch, rewrite all reports.

    Under ``root``: ``store`` (posts by batch), ``quarantine``, ``checkpoint``,
    ``window`` (the newest 2,000 posts, one snapshot per batch id) and
    ``reports`` (one table per report, replaced on every batch).
    """
    window = recent_window_state(spark, root)
    step = live_window_steps(window, f"{root}/reports")
    return start_ingest(
        spark, records, f"{root}/store", f"{root}/checkpoint", lexicon_table,
        quarantine=f"{root}/quarantine", after_store=[step], trigger=trigger, available_now=available_now,
    )


def start_topic_sentiment_counts(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    lexicon_table: DataFrame,
    trigger: str = LIVE_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Ingest and keep running (topic, label) counts; null topics left out.

    Totals are a per-batch snapshot under ``root/totals``; the keys a batch
    changed are emitted with their new totals to ``root/updates``.
    """
    counts = RunningCounts(topic_sentiment_totals(spark, root), ["topic", "sentiment"])
    updates = BatchStore(spark, f"{root}/updates")

    def step(labelled: DataFrame, batch_id: int) -> None:
        batch_counts = labelled.where(F.col("topic").isNotNull()).groupBy("topic", "sentiment").agg(
            F.count(F.lit(1)).alias("nb_messages")
        )
        updates.write_batch(counts.update(batch_counts, batch_id), batch_id)

    return start_ingest(
        spark, records, f"{root}/store", f"{root}/checkpoint", lexicon_table,
        after_store=[step], trigger=trigger, available_now=available_now,
    )


def count_schema(keys: Sequence[str], count: str = "nb_messages") -> T.StructType:
    """Schema of a running-count snapshot: string keys and a long count."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField(count, T.LongType())])


def topic_sentiment_totals(spark: SparkSession, root: str) -> BatchSnapshots:
    """The running (topic, label) totals kept by start_topic_sentiment_counts under root."""
    return BatchSnapshots(spark, f"{root}/totals", count_schema(("topic", "sentiment")))


def posts_stream(records: DataFrame, with_author: bool = False) -> DataFrame:
    """Parsed posts with text from a stream of bus records (stateless)."""
    return parsed_posts(records, with_author=with_author, keep=("timestamp",)).where(F.col("text").isNotNull())


def start_running_count(
    records_counted: DataFrame,
    updates_root: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging the updated rows per batch.

    The counts live in Spark's checkpointed state store; each trigger writes the
    rows it changed under its batch id (a replay replaces them). Counts never
    decrease, so the current value of a key is its largest logged count.
    """
    log = BatchStore(records_counted.sparkSession, updates_root)
    writer = (
        records_counted.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.write_batch(batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_counts(spark: SparkSession, updates_root: str, keys: list[str], count: str = "nb_messages") -> DataFrame:
    """The latest count per key from an update log of non-decreasing counts."""
    return spark.read.parquet(updates_root).groupBy(*keys).agg(F.max(count).alias(count))


def minute_volume_counts(records: DataFrame) -> DataFrame:
    """Streaming counts per event minute of posts with a usable time, no watermark."""
    posts = posts_stream(records).withColumn("event_time", event_time(F.col("timestamp")))
    return (
        posts.where(F.col("event_time").isNotNull())
        .groupBy(bucket_start(F.col("event_time"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("nb_messages"))
    )


def author_counts(records: DataFrame) -> DataFrame:
    """Streaming counts per payload author; posts without an author left out."""
    return (
        posts_stream(records, with_author=True)
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("nb_messages"))
    )
