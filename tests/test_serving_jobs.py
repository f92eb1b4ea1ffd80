"""Serving view, headline history, repairs, trends and learned topics against plain Python."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tonepulse.operators import topics
from tonepulse.operators.replay import headline_history
from tonepulse.operators.repair import repaired_posts
from tonepulse.operators.scoring import Lexicon
from tonepulse.plans import store_jobs, text_jobs
from tonepulse.schemas import INGESTED_POST
from tonepulse.sources.tables import bus_records, lexicon
from tonepulse.workspace import new_run_folder

MAX_EPOCH_SECONDS = 9_223_372_036
UTC = dt.timezone.utc


def usable(ts):
    return ts is not None and not math.isnan(ts) and abs(ts) <= MAX_EPOCH_SECONDS


def utc_day(ts):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)).date()


def test_headline_history_of_an_empty_store(spark):
    hour = dt.datetime(2025, 6, 1, tzinfo=UTC)
    rows = headline_history(spark.createDataFrame([], INGESTED_POST), hour, hour).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0.0, 0.0, 0.0)]


def brute_force_repair(raw):
    """(text, topic, timestamp) of a payload that a repair changes, else None."""
    if raw is None:
        return None
    body = raw.decode("utf-8", errors="replace")
    changed = body.startswith("﻿")
    try:
        post = json.loads(body.removeprefix("﻿"))
    except ValueError:
        return None
    if isinstance(post, list) and len(post) == 1 and isinstance(post[0], dict):
        post, changed = post[0], True
    if not isinstance(post, dict):
        return None
    for key in ("text", "topic", "timestamp"):
        alike = [k for k in post if k.lower() == key]
        if key not in post and len(alike) == 1 and post[alike[0]] is not None:
            post[key], changed = post[alike[0]], True
    ts = post.get("timestamp")
    if isinstance(ts, str):
        quoted = re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", ts)
        ts, changed = (float(ts), True) if quoted else (None, changed)
    ts = None if ts is None else float(ts)
    if ts is not None and not usable(ts) and usable(ts / 1000):
        ts, changed = ts / 1000, True
    text, topic = (None if post.get(k) is None else str(post[k]) for k in ("text", "topic"))
    return (text, topic, ts) if changed and text is not None else None


# Made-up payloads, each with one or several sender faults.
FAULTY = [
    b'\xef\xbb\xbf{"text":"a","topic":"t","timestamp":1}', b' [ {"text":"a","topic":"t"} ] ', b'[{"text":"a"},{"text":"b"}]', b'[[{"text":"a"}]]', b"[]", b"[1]",
    b'{"Text":"a","TEXT":"b","topic":"t","timestamp":5}', b'{"TEXT":"a","Topic":7,"TimeStamp":"1718000000123"}', b'{"text":null,"Text":"a"}', b'{"Text":null,"topic":"t"}',
    b'{"text":"a","topic":"t","timestamp":"1.5e3"}', b'{"text":"a","topic":"t","timestamp":" 15"}', b'{"text":"a","topic":"t","timestamp":"soon"}', b'{"text":"a","topic":"t","timestamp":1718000000123}',
    b'{"text":"a","topic":"t","timestamp":1e300}', b'{"text":"a","topic":"t","timestamp":NaN}', b'{"text":"a","topic":"t","timestamp":3}', b'{"text":"a"', b"", None,
]


def test_repairs_of_made_up_payloads(spark):
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(FAULTY)], "partition int, offset long, value binary")
    got = {r.offset: (r.text, r.topic, r.timestamp) for r in repaired_posts(df).collect()}
    assert got == {i: want for i, v in enumerate(FAULTY) if (want := brute_force_repair(v))}


def test_repaired_records_move_from_quarantine_to_the_store(spark, sf001):
    records = bus_records(spark, sf001).where("topic = 'social_posts'").persist()
    want = {(r.partition, r.offset): w for r in records.collect() if (w := brute_force_repair(r.value))}
    run, lex = new_run_folder(spark, "test_repair"), Lexicon(lexicon(spark, sf001))
    store, quarantine = store_jobs.labelled_store(spark, f"{run}/store"), store_jobs.quarantine_store(spark, f"{run}/quarantine")
    store.merge(store_jobs.labelled_records(records, lex))
    quarantine.merge(store_jobs.bus.quarantined(records))
    for i in range(2):
        repaired = store_jobs.reingest_repaired(records, lex, store, quarantine, f"{run}/repaired{i}")
        assert {(r.partition, r.offset): (r.text, r.topic, r.timestamp) for r in repaired.collect()} == want
        places = store.read().select("partition", "offset").unionByName(quarantine.read().select("partition", "offset"))
        assert places.count() == places.distinct().count() == records.count()
        assert store.read().join(repaired, ["partition", "offset"], "left_semi").exceptAll(repaired).isEmpty()
        # The second run finds everything in place and rewrites no range.
        before = (store.folders(), quarantine.folders()) if i == 0 else before
        assert (store.folders(), quarantine.folders()) == before


def test_trending_words_equal_plain_python(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "stored_posts.parquet")).to_pylist()
    posts = {(r["text"], r["topic"], r["timestamp"], r["sentiment"]) for r in rows if usable(r["timestamp"])}
    daily = Counter()
    for text, _, ts, _ in posts:
        plain = text.lower().replace("n't", " not")
        daily.update((utc_day(ts), w) for w in set(re.findall(r"[^\W\d_]+", plain)))
    best = defaultdict(list)
    for (day, word), n in daily.items():
        before = sum(daily[day - dt.timedelta(days=i), word] for i in range(1, 8))
        if 7 * n > before:
            best[day].append((-((7 * n - before) ** 2) / (before + 7), -n, word, before))
    want = {(day, i): (w, -n, b, pytest.approx(-s)) for day, found in best.items() for i, (s, n, w, b) in enumerate(sorted(found)[:10], 1)}
    got = {(r.day, r["rank"]): (r.word, r.nb_posts, r.nb_before, r.score) for r in text_jobs.trending_words_by_day(spark, sf001).collect()}
    assert got == want


def test_topics_are_learned_from_text_alone(spark, sf001):
    rows = text_jobs.fill_missing_topics(spark, sf001).collect()
    held_out = [r for r in rows if r.known is not None]
    assert all(r.seq % 5 == 0 for r in held_out) and {r.predicted for r in rows} <= set(topics.TOPICS)
    assert sum(r.known == r.predicted for r in held_out) >= 0.6 * len(held_out)
    none = spark.createDataFrame([(1, "", None), (2, None, " x ")], "seq long, text string, topic string")
    assert topics.train_topics(none) is None and topics.predict_topics(None, none).count() == 2
