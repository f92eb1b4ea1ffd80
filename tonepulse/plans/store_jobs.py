"""Jobs that write the post store: batch appends, replays, merges, compaction,
and the publishing of archive posts to the bus.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonepulse.functions.timecols import MICROS_PER_SECOND
from tonepulse.operators import bus
from tonepulse.operators.repair import repaired_posts
from tonepulse.operators.scoring import Lexicon, label_posts
from tonepulse.schemas import INGESTED_POST, POSTS_TOPIC, QUARANTINED_RECORD
from tonepulse.sources.bus import publish
from tonepulse.sources.store import BatchStore, KeyRangeTable, VersionedTable, bus_range
from tonepulse.sources.tables import bus_records, lexicon, post_archive, stored_posts
from tonepulse.workspace import new_run_folder

# Stored posts per micro-batch when stored_posts is replayed as appends.
APPEND_BATCH_ROWS = 1000
# Stored posts per batch folder in the fragmented store that compaction rewrites.
SMALL_BATCH_ROWS = 100
# Day 0 of the daily replay batches.
REPLAY_EPOCH = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
# Re-written after the first pass of the daily replay (with the last batch).
REPLAYED_DAY = 3
# The two overlapping loads merged by bus position: A before LOAD_A_END, B from LOAD_B_START.
LOAD_A_END = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)
LOAD_B_START = dt.datetime(2025, 6, 8, tzinfo=dt.timezone.utc)

STORED_COLUMNS = ["seq", "doc_id", "text", "topic", "timestamp", "sentiment"]
BUS_POSITION = ["partition", "offset"]
LABELLED_RECORD_COLUMNS = ["partition", "offset", "text", "topic", "timestamp", "polarity", "sentiment"]


def labelled_records(records: DataFrame, lex: Lexicon) -> DataFrame:
    """Posts-topic records with text, parsed and labelled, keyed by bus position."""
    posts = bus.parsed_posts(bus.on_topic(records), keep=("timestamp",)).where(F.col("text").isNotNull())
    return label_posts(posts, ["partition", "offset"], lex)


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stored posts as micro-batches by batch id, then append two again.

    Batches are floor(seq / 1000). All batches are written in one job, each id
    to its own folder; the two smallest ids are then appended again, which
    replaces them. The store read back equals appending each batch once.
    """
    store = BatchStore(spark, new_run_folder(spark, "append_batch"))
    posts = stored_posts(spark, data_dir)
    batches = posts.withColumn("batch_id", F.floor(F.col("seq") / APPEND_BATCH_ROWS).cast("long"))
    run = store.root
    counts = store.write_batches(batches)
    # The rows written per batch are kept as a small report table beside the store.
    counts.write.mode("overwrite").parquet(f"{run}_batch_rows")
    for row in counts.orderBy("batch_id").limit(2).collect():
        store.write_batch(batches.where(F.col("batch_id") == row["batch_id"]).drop("batch_id"), row["batch_id"])
    return store.read().select("batch_id", *STORED_COLUMNS)


def replay_batch_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled bus records as daily batches, then write two batches again.

    batch_id is whole days from the replay epoch to the receive time. Batch 3
    and the last batch are re-written under their ids; the store's content is
    unchanged by that.
    """
    store = BatchStore(spark, new_run_folder(spark, "replay_batches"))
    epoch_micros = int(REPLAY_EPOCH.timestamp()) * MICROS_PER_SECOND
    day = F.floor((F.unix_micros("record_time") - F.lit(epoch_micros)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("long")
    labelled = labelled_records(bus_records(spark, data_dir), Lexicon(lexicon(spark, data_dir))).withColumn("batch_id", day)
    batches = labelled.select("batch_id", *LABELLED_RECORD_COLUMNS)
    counts = store.write_batches(batches)
    last = counts.agg(F.max("batch_id")).first()[0]
    for batch_id in sorted({REPLAYED_DAY, last} - {None}):
        store.write_batch(batches.where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)
    return store.read().select("batch_id", *LABELLED_RECORD_COLUMNS)


def upsert_posts_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping loads of labelled records into the store by bus position.

    Load A is written to an empty store, load B is merged on (partition,
    offset), and merging B again changes nothing.
    """
    run = new_run_folder(spark, "upsert_store")
    table = labelled_store(spark, f"{run}/store")
    # Records are parsed and labelled once; both loads read the staged labels.
    labelled_records(bus_records(spark, data_dir), Lexicon(lexicon(spark, data_dir))).select(
        "record_time", *LABELLED_RECORD_COLUMNS
    ).write.parquet(f"{run}/labelled")
    labelled = spark.read.parquet(f"{run}/labelled")
    load_a = labelled.where(F.col("record_time") < F.lit(LOAD_A_END)).drop("record_time")
    load_b = labelled.where(F.col("record_time") >= F.lit(LOAD_B_START)).drop("record_time")
    for load in (load_a, load_b, load_b):
        table.merge(load)
    return table.read()


def labelled_store(spark: SparkSession, root: str) -> KeyRangeTable:
    """Labelled posts keyed by bus position."""
    schema = T.StructType([f for f in INGESTED_POST.fields if f.name in LABELLED_RECORD_COLUMNS])
    return KeyRangeTable(spark, root, schema, BUS_POSITION, bus_range())


def quarantine_store(spark: SparkSession, root: str) -> KeyRangeTable:
    """Rejected records keyed by bus position."""
    return KeyRangeTable(spark, root, QUARANTINED_RECORD, BUS_POSITION, bus_range())


def reingest_repaired(records: DataFrame, lex: Lexicon, store: KeyRangeTable, quarantine: KeyRangeTable, staged: str) -> DataFrame:
    """Repair faulty records, merge them into the store and take them out of quarantine.

    The repaired posts are written to the new folder ``staged`` first, so both tables change by
    the same rows. The store goes first: after a failure in between, a rerun finishes the move.
    """
    label_posts(repaired_posts(records), BUS_POSITION, lex).select(*LABELLED_RECORD_COLUMNS).write.parquet(staged)
    repaired = records.sparkSession.read.parquet(staged)
    store.merge(repaired)
    quarantine.remove(repaired)
    return repaired


def repair_and_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and quarantine all bus records, then repair known sender faults in them.

    Returns the repaired posts, which the store then holds and the quarantine no longer does.
    """
    run = new_run_folder(spark, "repair")
    records, lex = bus.on_topic(bus_records(spark, data_dir)), Lexicon(lexicon(spark, data_dir))
    store, quarantine = labelled_store(spark, f"{run}/store"), quarantine_store(spark, f"{run}/quarantine")
    store.merge(labelled_records(records, lex))
    quarantine.merge(bus.quarantined(records))
    return reingest_repaired(records, lex, store, quarantine, f"{run}/repaired").drop("polarity")


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store of many small per-batch folders into few large files.

    The fragmented layout (one folder per 100 posts) is version 0; compaction
    commits the same rows as version 1, which readers switch to atomically.
    """
    table = VersionedTable.create(spark, new_run_folder(spark, "compaction"))
    posts = stored_posts(spark, data_dir)
    table.commit(posts.withColumn("batch", F.floor(F.col("seq") / SMALL_BATCH_ROWS).cast("long")), partition_by=["batch"])
    table.compact(columns=STORED_COLUMNS)
    return table.read().select(*STORED_COLUMNS)


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive post's wire fields as a JSON object, nulls written out."""
    return bus.encoded_posts(post_archive(spark, data_dir)).select("post_id", "value")


def publish_archive_posts(
    archive: DataFrame,
    topic: str = POSTS_TOPIC,
    kafka_servers: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Publish archive posts to a bus topic as UTF-8 JSON without a key.

    Returns the published messages with their post id.
    """
    messages = bus.encoded_posts(archive).select("post_id", F.col("value").cast("binary").alias("value"))
    publish(messages, topic=topic, kafka_servers=kafka_servers, path=path)
    return messages


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post archive offline, as text lines in a fresh folder."""
    return publish_archive_posts(post_archive(spark, data_dir), path=new_run_folder(spark, "published"))
