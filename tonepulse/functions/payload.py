"""Decoding, parsing and encoding of bus payloads."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tonepulse.functions.timecols import event_time
from tonepulse.schemas import PAYLOAD

PAYLOAD_WITH_AUTHOR = T.StructType(PAYLOAD.fields + [T.StructField("author", T.StringType())])

# Leading byte-order mark. A payload starting with one is parsed as if the mark
# were absent; every job shares this choice through with_parsed_payload.
_BOM_PREFIX = "^﻿"
# A JSON string (quoted) value under the key "timestamp".
_QUOTED_TIMESTAMP = r'"timestamp"\s*:\s*"'


# JSON strings take double quotes only.
_STRICT = {"allowSingleQuotes": "false"}


# Closes the frame around every payload. Senders cannot know it, as each process draws its own.
_END = secrets.randbits(62)


def _framed(body: Column) -> Column:
    """The payload as the first of two array elements; the second shows that the parser got to the end.

    Spark's parser alone stops after the first object and ignores what follows.
    """
    return F.concat(F.lit("["), body, F.lit(f',{{"_end":{_END}}}]'))


def _only(held: Column) -> Column:
    """The payload's object if the frame around it is whole and holds nothing else."""
    whole = (F.size(held) == 2) & (F.get(held, F.lit(1))["_end"].cast("string") == str(_END))
    return F.when(whole, F.get(held, F.lit(0)))


def decode_payload(value: Column) -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    A null payload stays null and an empty one is the empty string. Nothing is
    trimmed or normalised, and a byte-order mark is kept as U+FEFF.
    """
    return F.make_valid_utf8(value.cast("string"))


def with_parsed_payload(df: DataFrame, text: str, with_author: bool = False) -> DataFrame:
    """Add the parsed fields text, topic and timestamp (and author) of a payload.

    ``text`` names the decoded payload column; ``df`` must not already hold
    columns named like the parsed fields. Parsing is permissive: anything that
    is not one JSON object gives null in all fields, a field of the wrong JSON
    type gives null in that field only, key names are case-sensitive and other
    keys are ignored. A JSON number in text or topic becomes its text. In
    timestamp a JSON number (also NaN or Infinity) is kept and a JSON string is
    null, even a quoted number. With ``with_author`` the author key is read
    too, as a string.

    The payload is parsed once per row: the parsed struct is expanded by a
    generator, which keeps Catalyst from splitting it into one parse per field.
    """
    body = F.regexp_replace(F.col(text), _BOM_PREFIX, "")
    schema = PAYLOAD_WITH_AUTHOR if with_author else PAYLOAD
    framed = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.LongType())]))
    held = df.select("*", F.explode(F.array(F.from_json(_framed(body), framed, _STRICT))).alias("_held"))
    only = _only(F.col("_held"))
    parsed = held.select(*df.columns, *[only[f.name].alias(f.name) for f in schema.fields])
    ts = F.col("timestamp")
    # from_json reads the strings "NaN" and "Infinity" as doubles; a JSON
    # string is never a timestamp, so those rare values are checked again.
    special = F.isnan(ts) | (F.abs(ts) == F.lit(float("inf")))
    checked = F.when(special & body.rlike(_QUOTED_TIMESTAMP), F.lit(None).cast("double")).otherwise(ts)
    return parsed.withColumn("timestamp", checked)


def json_fields(text: Column) -> Column:
    """Every field of a payload that is one JSON object, as a map of strings; null for any other payload."""
    body = F.regexp_replace(text, _BOM_PREFIX, "")
    return _only(F.from_json(_framed(body), T.ArrayType(T.MapType(T.StringType(), T.StringType())), _STRICT))


def is_json_object(text: Column) -> Column:
    """True when the decoded payload is one JSON object (by the parser's rules).

    Null for a null payload.
    """
    return F.when(text.isNotNull(), json_fields(text).isNotNull())


def parse_outcome(value: Column, text: Column, parsed_text: Column, parsed_topic: Column, parsed_timestamp: Column) -> Column:
    """Classify one record: null_payload, not_object, no_text, bad_time or ok.

    ``value`` is the raw payload, ``text`` its decoded form and the parsed_*
    columns come from with_parsed_payload. The object test runs only when all
    three parsed fields are null, since any non-null field proves the payload
    is an object.
    """
    all_null = parsed_text.isNull() & parsed_topic.isNull() & parsed_timestamp.isNull()
    return (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(all_null & ~F.coalesce(is_json_object(text), F.lit(False)), F.lit("not_object"))
        .when(parsed_text.isNull(), F.lit("no_text"))
        .when(event_time(parsed_timestamp).isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def encode_post(text: Column, author: Column, topic: Column, timestamp: Column) -> Column:
    """Serialise the four wire fields as one JSON object, writing nulls explicitly.

    The timestamp is a JSON number or null: NaN and infinities have no JSON
    number form, so they are written as null.
    """
    ts = timestamp.cast("double")
    finite = F.when(~F.isnan(ts) & (F.abs(ts) != F.lit(float("inf"))), ts)
    return F.to_json(
        F.struct(
            text.cast("string").alias("text"),
            author.cast("string").alias("author"),
            topic.cast("string").alias("topic"),
            finite.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
