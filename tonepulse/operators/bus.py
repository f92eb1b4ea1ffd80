"""Operators on bus records: decoding, parsing, routing and payload audits.

Records carry the bus columns partition, offset, value, topic and timestamp
(the receive time). The bus position (partition, offset) identifies a record
and is kept through decoding and parsing as the arrival key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonepulse.functions.payload import decode_payload, encode_post, parse_outcome, with_parsed_payload
from tonepulse.functions.timecols import MICROS_PER_SECOND, bucket_start, event_time
from tonepulse.operators.partitioning import spread
from tonepulse.schemas import POSTS_TOPIC


def on_topic(records: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Records of one bus topic."""
    return records.where(F.col("topic") == F.lit(topic))


def _spread_batch(records: DataFrame) -> DataFrame:
    """Spread records by bus position for parsing (streams keep their source's partitioning)."""
    return spread(records, ["partition", "offset"])


def decoded(records: DataFrame) -> DataFrame:
    """Bus position and the payload decoded as UTF-8 text."""
    return records.select("partition", "offset", decode_payload(F.col("value")).alias("value"))


def parsed_posts(records: DataFrame, with_author: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: bus position, kept columns and the parsed fields.

    ``keep`` names record columns to carry along, e.g. ``timestamp`` (renamed
    ``record_time``) or ``value``. Parsing happens once per record.
    """
    carried = [F.col("timestamp").alias("record_time") if c == "timestamp" else F.col(c) for c in keep]
    needed = ["partition", "offset", "value", *[c for c in keep if c != "value"]]
    staged = _spread_batch(records.select(*needed)).select(
        "partition", "offset", *carried, decode_payload(F.col("value")).alias("_payload")
    )
    return with_parsed_payload(staged, "_payload", with_author).drop("_payload")


def with_outcome(records: DataFrame) -> DataFrame:
    """Every record with its parse outcome (ok, bad_time, no_text, not_object, null_payload)."""
    staged = _spread_batch(records.select("partition", "offset", "value", "timestamp")).select(
        "partition", "offset", "value", F.col("timestamp").alias("record_time"),
        decode_payload(F.col("value")).alias("_payload"),
    )
    parsed = with_parsed_payload(staged, "_payload")
    outcome = parse_outcome(F.col("value"), F.col("_payload"), F.col("text"), F.col("topic"), F.col("timestamp"))
    return parsed.withColumn("outcome", outcome).drop("_payload")


def quarantined(records: DataFrame) -> DataFrame:
    """Records that cannot become a stored post, with the reason."""
    outcome = with_outcome(records)
    return outcome.where(F.col("text").isNull()).select(
        "partition", "offset", F.col("outcome").alias("reason"), "value"
    )


def lag_seconds(record_time: str = "record_time", payload_time: str = "timestamp"):
    """Receive time minus sender time, in seconds (negative if the sender runs ahead)."""
    return F.unix_micros(F.col(record_time)) / F.lit(float(MICROS_PER_SECOND)) - F.col(payload_time)


def usable_posts_with_lag(records: DataFrame) -> DataFrame:
    """Posts with text and a usable sender time, with their event time and lag."""
    posts = parsed_posts(records, keep=("timestamp",)).where(F.col("text").isNotNull())
    return posts.withColumn("event_time", event_time(F.col("timestamp"))).where(
        F.col("event_time").isNotNull()
    ).withColumn("lag_seconds", lag_seconds())


def late_arrivals(records: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Records received more than threshold_seconds after their sender's time."""
    return usable_posts_with_lag(records).where(F.col("lag_seconds") > threshold_seconds).select(
        "partition", "offset", "event_time", "record_time", "lag_seconds"
    )


def ingest_lag_by_minute(records: DataFrame) -> DataFrame:
    """Per minute of arrival: usable posts, mean and max lag."""
    posts = usable_posts_with_lag(records)
    return posts.groupBy(bucket_start(F.col("record_time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("nb_records"),
        F.avg("lag_seconds").alias("mean_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads carried more than once, with their first copy and last receive time.

    Copies are grouped on the raw bytes with partial aggregation, so a payload
    re-sent very many times is reduced map-side.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "value", "copies", F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"), "last_timestamp",
        )
    )


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per bus topic and partition: offset range, record count, gaps and time range."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("nb_records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).select(
        "topic", "partition", "first_offset", "last_offset", "nb_records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("nb_records")).alias("missing"),
        "first_time", "last_time",
    )


def authored_posts(records: DataFrame) -> DataFrame:
    """Posts with text and an author key, compared exactly; re-sent copies kept."""
    return parsed_posts(records, with_author=True).where(
        F.col("text").isNotNull() & F.col("author").isNotNull()
    )


def encoded_posts(posts: DataFrame) -> DataFrame:
    """Each post's four wire fields as a JSON object string in ``value``."""
    return posts.withColumn(
        "value", encode_post(F.col("text"), F.col("author"), F.col("topic"), F.col("timestamp"))
    )
