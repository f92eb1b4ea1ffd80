"""Store writers: idempotent batches, merges, compaction and message encoding."""

import glob
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tonepulse.functions.payload import with_parsed_payload
from tonepulse.plans import store_jobs
from tonepulse.sources.store import BatchStore, VersionedTable
from tonepulse.sources.tables import post_archive, stored_posts
from tonepulse.workspace import new_run_folder


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_append_batch_equals_each_batch_once(spark, sf001):
    got = store_jobs.append_batch(spark, sf001)
    want = stored_posts(spark, sf001).withColumn("batch_id", F.floor(F.col("seq") / 1000).cast("long"))
    cols = ["batch_id", "seq", "doc_id", "text", "topic", "timestamp", "sentiment"]
    assert _rows(got, cols) == _rows(want, cols)


def test_batch_store_replaces_a_batch_and_skips_empty_ones(spark):
    store = BatchStore(spark, new_run_folder(spark, "test_batches"))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.write_batch(batch, 0) == 2
    assert store.write_batch(batch.limit(1), 1) == 1
    assert store.write_batch(batch, 1) == 2
    assert store.write_batch(batch.where("k < 0"), 2) == 0
    assert not os.path.exists(_local(store.batch_path(2)))
    assert sorted((r.batch_id, r.k) for r in store.read().collect()) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_replay_and_upsert_keep_each_record_once(spark, sf001):
    replayed = store_jobs.replay_batch_idempotent(spark, sf001)
    merged = store_jobs.upsert_posts_by_offset(spark, sf001)
    for df in (replayed, merged):
        assert df.count() == df.select("partition", "offset").distinct().count()
    cols = store_jobs.LABELLED_RECORD_COLUMNS
    assert _rows(replayed.select(*cols), cols) == _rows(merged, cols)


def test_versioned_merge_is_repeatable(spark):
    table = VersionedTable.create(spark, new_run_folder(spark, "test_merge"))
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    table.merge(a, ["k"])
    table.merge(b, ["k"])
    once = sorted(tuple(r) for r in table.read().collect())
    table.merge(b, ["k"])
    assert sorted(tuple(r) for r in table.read().collect()) == once == [(1, "a"), (2, "B"), (3, "c")]
    assert table.current_version() == 2


def test_compaction_keeps_rows_and_shrinks_file_count(spark, sf001):
    got = store_jobs.store_compaction(spark, sf001)
    cols = store_jobs.STORED_COLUMNS
    assert _rows(got, cols) == _rows(stored_posts(spark, sf001), cols)
    root = _local(got.inputFiles()[0]).rsplit("/v=", 1)[0]
    before = glob.glob(f"{root}/v=0/*/*.parquet")
    after = glob.glob(f"{root}/v=1/*.parquet")
    assert len(after) * 10 <= len(before)


def test_encode_then_parse_round_trips(spark, sf001):
    encoded = store_jobs.encode_posts(spark, sf001)
    back = with_parsed_payload(encoded, "value", with_author=True).drop("value")
    cols = ["post_id", "author", "topic", "text", "timestamp"]
    assert _rows(back, cols) == _rows(post_archive(spark, sf001), cols)


def test_published_lines_parse_back(spark, data_root):
    odd = os.path.join(data_root, "odd")
    run = new_run_folder(spark, "test_publish")
    store_jobs.publish_archive_posts(post_archive(spark, odd), path=run)
    lines = spark.read.text(f"{run}/social_posts").withColumnRenamed("value", "payload")
    back = with_parsed_payload(lines, "payload", with_author=True)
    cols = ["author", "topic", "text", "timestamp"]
    assert _rows(back, cols) == _rows(post_archive(spark, odd), cols)


def test_newest_batches_hold_the_recent_window(spark):
    store = BatchStore(spark, new_run_folder(spark, "test_newest"))
    rows = spark.range(0, 95).select(F.col("id").alias("seq"), (F.col("id") / 10).cast("long").alias("batch_id"))
    store.write_batches(rows)
    for n in (1, 10, 11, 25, 95, 500):
        got = store.newest_batches(n)
        kept = {r.seq for r in got.collect()}
        newest = set(range(95 - min(n, 95), 95))
        assert newest <= kept
        assert len(kept) - min(n, 95) < 10


TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
STAMP = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, STAMP), min_size=1, max_size=30))
def test_encode_parse_law_on_generated_posts(spark, rows):
    from tonepulse.operators.bus import encoded_posts

    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "post_id long, text string, author string, topic string, timestamp double"
    )
    back = with_parsed_payload(encoded_posts(df).select("post_id", F.col("value").alias("payload")), "payload", with_author=True)
    got = {r.post_id: (r.text, r.author, r.topic, r.timestamp) for r in back.collect()}
    for i, (text, author, topic, ts) in enumerate(rows):
        g = got[i]
        assert g[:3] == (text, author, topic)
        finite = ts is not None and math.isfinite(ts)
        assert g[3] == (ts if finite else None)
