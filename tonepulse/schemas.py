"""Declared schemas and fixed values shared by every job.

Payloads are parsed against a declared schema, never an inferred one, so a
malformed message cannot change the shape of the data.
"""

from pyspark.sql import types as T

# The three tone labels, with the spellings the store and reports use.
POSITIVE = "POSITIF"
NEGATIVE = "NEGATIF"
NEUTRAL = "NEUTRE"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)

# Bus topic the posts are published to.
POSTS_TOPIC = "social_posts"

# Size of the recent window the dashboard reports are computed over, and of
# the feed of latest posts.
RECENT_WINDOW_ROWS = 2000
FEED_ROWS = 50

# One record as the bus delivers it (the Kafka source's columns).
BUS_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The fields read from a post payload; any other key is ignored.
PAYLOAD = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

# A labelled post as the store keeps it.
STORED_POST = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

# The same post in a document collection, where the id alone tells the order of arrival.
STORED_DOCUMENT = T.StructType([f for f in STORED_POST.fields if f.name != "seq"])

ARCHIVED_POST = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

ANNOTATION = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("rater", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("annotated_at", T.TimestampType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("intensity", T.IntegerType()),
    ]
)

# Columns of an ingested post in the store written by the ingest stream.
INGESTED_POST = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

# A bus record that cannot become a post, with the reason.
QUARANTINED_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)
