"""Repair of known sender faults in bus payloads.

Some senders put a byte-order mark first, wrap the post in an array, spell a key in other
case, quote the timestamp or send it in milliseconds. Each fault has one obvious reading,
so such records need not be lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonepulse.functions.payload import decode_payload, is_json_object, json_fields, with_parsed_payload
from tonepulse.functions.timecols import event_time
from tonepulse.operators.partitioning import spread

BYTE_ORDER_MARK = "﻿"
MILLISECONDS = 1000
_ARRAY = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _other_spelling(fields: Column, key: str) -> Column:
    """Value of the only key that equals ``key`` but for case, if ``key`` itself is absent."""
    names = F.map_keys(fields)
    alike = F.filter(names, lambda name: F.lower(name) == key)
    return F.when(~F.array_contains(names, key) & (F.size(alike) == 1), F.try_element_at(fields, F.get(alike, F.lit(0))))


def repaired_posts(records: DataFrame) -> DataFrame:
    """Records that a repair turns into a post or changes: bus position, text, topic and timestamp.

    Records that need no repair, or stay without text, have no row. A record whose text, topic
    and time are all in order can only owe that to a skipped byte-order mark, so one parse
    settles most records and only the rest are looked at field by field.
    """
    payload = F.col("_payload")
    read = spread(records.select("partition", "offset", "value"), ["partition", "offset"]).select("partition", "offset", decode_payload(F.col("value")).alias("_payload"))
    marked = payload.startswith(BYTE_ORDER_MARK)
    first = with_parsed_payload(read.where("_payload is not null"), "_payload")
    sound = F.col("text").isNotNull() & F.col("topic").isNotNull() & event_time(F.col("timestamp")).isNotNull()
    faulty = first.where(marked | ~sound).drop("text", "topic", "timestamp")
    inner = F.regexp_extract(F.ltrim(payload, F.lit(BYTE_ORDER_MARK)), _ARRAY, 1)
    opened = faulty.withColumn("_inner", F.when(inner != "", inner))
    opened = opened.withColumn("_unwrapped", F.coalesce(is_json_object(F.col("_inner")), F.lit(False)))
    bodies = opened.select("partition", "offset", (marked | F.col("_unwrapped")).alias("_changed"), F.when(F.col("_unwrapped"), F.col("_inner")).otherwise(payload).alias("_payload"))
    parsed = with_parsed_payload(bodies, "_payload").withColumn("_fields", json_fields(payload))
    text, topic, other_time = (_other_spelling(F.col("_fields"), key) for key in ("text", "topic", "timestamp"))
    spelt = parsed.select("partition", "offset", "_changed", "text", "topic", "timestamp", text.alias("_text"), topic.alias("_topic"), F.coalesce(other_time, F.try_element_at("_fields", F.lit("timestamp"))).alias("_time"))
    number = F.when(F.col("timestamp").isNull() & F.col("_time").rlike(_JSON_NUMBER), F.col("_time").try_cast("double"))
    timed = spelt.withColumn("_number", number).withColumn("_seconds", F.coalesce("timestamp", "_number"))
    shorter = F.col("_seconds") / MILLISECONDS
    in_milliseconds = event_time(F.col("_seconds")).isNull() & event_time(shorter).isNotNull()
    changed = F.col("_changed") | F.col("_text").isNotNull() | F.col("_topic").isNotNull() | F.col("_number").isNotNull() | in_milliseconds
    return timed.where(changed).select(
        "partition", "offset", F.coalesce("text", "_text").alias("text"), F.coalesce("topic", "_topic").alias("topic"),
        F.when(in_milliseconds, shorter).otherwise(F.col("_seconds")).alias("timestamp"),
    ).where(F.col("text").isNotNull())
