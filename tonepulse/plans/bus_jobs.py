"""Jobs over the bus records table (post_stream): parsing, routing and audits.

All jobs read only the records of the posts topic except the partition audit,
which covers every topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.functions.timecols import bucket_start, event_time
from tonepulse.operators import bus
from tonepulse.operators.ranking import top_k
from tonepulse.operators.reports import share_pct
from tonepulse.operators.scoring import Lexicon, label_posts
from tonepulse.schemas import NEGATIVE, NEUTRAL, POSITIVE
from tonepulse.sources.tables import bus_records, lexicon
from tonepulse.workspace import new_run_folder

TOP_AUTHORS = 10


def _posts_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.on_topic(bus_records(spark, data_dir))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text, keyed by bus position."""
    return bus.decoded(_posts_topic(spark, data_dir))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload parsed into text, topic and timestamp."""
    return bus.parsed_posts(_posts_topic(spark, data_dir))


def drop_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts whose text is present (empty and blank text kept)."""
    return parse_posts(spark, data_dir).where(F.col("text").isNotNull())


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per parse outcome."""
    outcomes = bus.with_outcome(_posts_topic(spark, data_dir))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("nb_records"))


def route_records(records: DataFrame, lex: Lexicon, store_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Split records into labelled posts and quarantined records, writing both.

    Every record lands in exactly one of the two tables: posts with text are
    labelled and written to ``store_path``; the rest go to ``quarantine_path``
    with their reason and raw payload. Each table is replaced whole.

    Each table parses the records in its own pass: held between the two, parsed
    posts would take several times the space of the records.
    """
    posts = bus.parsed_posts(records, keep=("timestamp",)).where(F.col("text").isNotNull())
    label_posts(posts, ["partition", "offset"], lex).write.mode("overwrite").parquet(store_path)
    bus.quarantined(records).write.mode("overwrite").parquet(quarantine_path)
    spark = records.sparkSession
    return spark.read.parquet(store_path), spark.read.parquet(quarantine_path)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot become a stored post, routed to a quarantine table."""
    run = new_run_folder(spark, "quarantine")
    _, side = route_records(
        _posts_topic(spark, data_dir), Lexicon(lexicon(spark, data_dir)), f"{run}/posts", f"{run}/quarantine"
    )
    return side


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the bus carries more than once."""
    return bus.duplicate_payloads(_posts_topic(spark, data_dir))


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges, gaps and time ranges per bus topic and partition."""
    return bus.partition_offset_ranges(bus_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts received more than ten minutes after their sender's time."""
    return bus.late_arrivals(_posts_topic(spark, data_dir))


def ingest_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable posts and sender-time lag per minute of arrival."""
    return bus.ingest_lag_by_minute(_posts_topic(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts sent and the share of each lexicon label."""
    posts = bus.authored_posts(_posts_topic(spark, data_dir))
    labelled = label_posts(posts, ["partition", "offset"], Lexicon(lexicon(spark, data_dir)))
    total = F.count(F.lit(1))
    return labelled.groupBy("author").agg(
        total.alias("nb_messages"),
        share_pct(F.count_if(F.col("sentiment") == POSITIVE), total).alias("pos_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEGATIVE), total).alias("neg_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEUTRAL), total).alias("neu_pct"),
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active authors, ties by author name."""
    counts = bus.authored_posts(_posts_topic(spark, data_dir)).groupBy("author").agg(
        F.count(F.lit(1)).alias("nb_messages")
    )
    ranked = top_k(counts, [F.col("nb_messages").desc(), F.col("author").asc()], TOP_AUTHORS)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "author", "nb_messages")


def approx_distinct_authors_per_topic(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per post topic (HyperLogLog++)."""
    posts = bus.authored_posts(_posts_topic(spark, data_dir)).where(F.col("topic").isNotNull())
    return posts.groupBy("topic").agg(F.approx_count_distinct("author", rsd).alias("distinct_authors"))


def quarantine_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC minute of arrival: records, records quarantined, and their share."""
    outcomes = bus.with_outcome(_posts_topic(spark, data_dir))
    total = F.count(F.lit(1))
    rejected = F.count_if(F.col("text").isNull())
    return outcomes.groupBy(bucket_start(F.col("record_time"), 60).alias("minute")).agg(
        total.alias("nb_records"), rejected.alias("nb_quarantined"), share_pct(rejected, total).alias("pct")
    )


# Authors with at least this share of all posts count as heavy writers.
HEAVY_AUTHOR_SHARE = 0.05


def author_class_label_mix(spark: SparkSession, data_dir: str, heavy_share: float = HEAVY_AUTHOR_SHARE) -> DataFrame:
    """Per UTC event hour, label shares of heavy authors against everyone else.

    An author is heavy when they wrote at least ``heavy_share`` of all posts
    with an author; a single automated writer can otherwise mask the crowd's
    tone. Posts need text, an author and a usable event time. The heavy set is
    found with one aggregation and joined back as a broadcast of at most
    1 / heavy_share authors.
    """
    posts = bus.authored_posts(_posts_topic(spark, data_dir)).withColumn("datetime", event_time(F.col("timestamp")))
    usable = posts.where(F.col("datetime").isNotNull())
    labelled = label_posts(usable, ["partition", "offset"], Lexicon(lexicon(spark, data_dir)))
    per_author = labelled.groupBy("author").agg(F.count(F.lit(1)).alias("_n"))
    total = per_author.select(F.sum("_n")).scalar()
    heavy = per_author.where(F.col("_n") >= total * F.lit(heavy_share)).select("author", F.lit("heavy").alias("author_class"))
    classed = labelled.join(F.broadcast(heavy), "author", "left").withColumn(
        "author_class", F.coalesce(F.col("author_class"), F.lit("crowd"))
    )
    n = F.count(F.lit(1))
    return classed.groupBy(bucket_start(F.col("datetime"), 3600).alias("hour"), "author_class").agg(
        n.alias("nb_messages"),
        share_pct(F.count_if(F.col("sentiment") == POSITIVE), n).alias("pos_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEGATIVE), n).alias("neg_pct"),
        share_pct(F.count_if(F.col("sentiment") == NEUTRAL), n).alias("neu_pct"),
    )
