"""Bus-record jobs against a brute-force Python reading of the same payloads."""

import datetime as dt
import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from tonepulse.operators.bus import with_outcome
from tonepulse.functions.payload import with_parsed_payload
from tonepulse.operators.scoring import Lexicon
from tonepulse.plans import bus_jobs
from tonepulse.workspace import new_run_folder

MAX_EPOCH_SECONDS = 9_223_372_036


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return None


def brute_force_parse(raw):
    """(outcome, text, topic, timestamp) of one payload, by the documented rules."""
    if raw is None:
        return "null_payload", None, None, None
    body = raw.decode("utf-8", errors="replace")
    if body.startswith("﻿"):
        body = body[1:]
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_object", None, None, None
    if not isinstance(obj, dict):
        return "not_object", None, None, None
    text, topic = _as_text(obj.get("text")), _as_text(obj.get("topic"))
    ts = obj.get("timestamp")
    ts = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    if text is None:
        return "no_text", text, topic, ts
    usable = ts is not None and not math.isnan(ts) and -MAX_EPOCH_SECONDS <= ts <= MAX_EPOCH_SECONDS
    return ("ok" if usable else "bad_time"), text, topic, ts


def _records(data_dir):
    table = pq.read_table(os.path.join(data_dir, "post_stream.parquet"), columns=["partition", "offset", "topic", "value"])
    return [r for r in table.to_pylist() if r["topic"] == "social_posts"]


def _same_ts(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_posts_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {(r["partition"], r["offset"]): brute_force_parse(r["value"]) for r in _records(data_dir)}
    got = {(r.partition, r.offset): r for r in bus_jobs.parse_posts(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (_, text, topic, ts) in want.items():
        row = got[key]
        assert (row.text, row.topic) == (text, topic), key
        assert _same_ts(row.timestamp, ts), (key, row.timestamp, ts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_error_summary_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = Counter(brute_force_parse(r["value"])[0] for r in _records(data_dir))
    got = {r.outcome: r.nb_records for r in bus_jobs.parse_error_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_quarantine_and_store_partition_the_records(spark, sf001):
    side = bus_jobs.quarantine_bad_messages(spark, sf001)
    kept = bus_jobs.drop_missing_text(spark, sf001)
    total = bus_jobs.decode_payload(spark, sf001).count()
    assert side.count() + kept.count() == total
    assert side.join(kept, ["partition", "offset"]).count() == 0
    assert {r.reason for r in side.select("reason").distinct().collect()} <= {"null_payload", "not_object", "no_text"}


PAYLOADS = [
    # Made-up payloads for the test, covering the malformed shapes the parser must survive.
    ('{"text":"good","author":"a","topic":"tech","timestamp":1704067200.5}', ("good", "tech", 1704067200.5)),
    ('{"text":"","topic":"tech","timestamp":1704067201}', ("", "tech", 1704067201.0)),
    ('{"text":null,"topic":"tech","timestamp":1}', (None, "tech", 1.0)),
    ('{"topic":"tech"}', (None, "tech", None)),
    ("not json", (None, None, None)),
    ('{"text":"cut","topic":"te', (None, None, None)),
    # These try to close whatever the parser puts around a payload.
    ('{"text":"a"}],"_end":1,"q":[{}', (None, None, None)),
    ('{"text":"a"}],"_end":1}', (None, None, None)),
    ('{"text":"a"},{"_end":1}]', (None, None, None)),
    ('{"text":"a"}]', (None, None, None)),
    ('{"text":"a","_end":1}', ("a", None, None)),
    ('{"text":"a"},{"text":"b"}', (None, None, None)),
    (None, (None, None, None)),
    ('{"text":"x"}', ("x", None, None)),
    ('{"text":"x","topic":"tech","timestamp":"soon"}', ("x", "tech", None)),
    ('{"text":"x","topic":"tech","timestamp":"1704067200"}', ("x", "tech", None)),
    ('{"text":"x","topic":"tech","timestamp":"NaN"}', ("x", "tech", None)),
    ('{"text":42,"topic":7,"timestamp":1}', ("42", "7", 1.0)),
    ('{"Text":"x","topic":"t","timestamp":1}', (None, "t", 1.0)),
    ('[{"text":"x","topic":"t","timestamp":1}]', (None, None, None)),
    ('{"text":"x","topic":"t","timestamp":NaN}', ("x", "t", float("nan"))),
    ('{"text":"café","topic":"t","timestamp":1}', ("café", "t", 1.0)),
    ('﻿{"text":"bom","topic":"t","timestamp":2}', ("bom", "t", 2.0)),
]


def test_parse_rules_on_edge_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, payload string")
    rows = {r.i: r for r in with_parsed_payload(df, "payload").collect()}
    for i, (_, (text, topic, ts)) in enumerate(PAYLOADS):
        assert (rows[i].text, rows[i].topic) == (text, topic), PAYLOADS[i]
        assert _same_ts(rows[i].timestamp, ts), PAYLOADS[i]


@pytest.mark.parametrize("name", ["partition_offset_ranges", "duplicate_payloads"])
def test_audit_matches_sql(spark, sf001, name):
    assert_same(getattr(bus_jobs, name)(spark, sf001), sf001, name)


def test_decode_keeps_bom_and_replaces_bad_bytes(spark):
    from tonepulse.operators.bus import decoded

    rows = [(0, 1, b"\xef\xbb\xbf{}"), (0, 2, b"ok\xff"), (0, 3, None), (0, 4, b"")]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r.offset: r.value for r in decoded(df).collect()}
    assert got == {1: "﻿{}", 2: "ok�", 3: None, 4: ""}


def test_top_authors_ranks_by_count_then_name(spark, sf001):
    rows = bus_jobs.top_authors(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.nb_messages, r.author) for r in rows]
    assert keys == sorted(keys)
    assert rows[0].nb_messages >= rows[-1].nb_messages
    counts = bus_jobs.author_activity(spark, sf001).where(F.col("author") == rows[0].author).first()
    assert counts.nb_messages == rows[0].nb_messages


def test_quarantine_rate_matches_brute_force(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "post_stream.parquet"), columns=["topic", "value", "timestamp"]).to_pylist()
    want = Counter()
    bad = Counter()
    for r in table:
        if r["topic"] != "social_posts":
            continue
        minute = r["timestamp"].replace(second=0, microsecond=0, tzinfo=None)
        want[minute] += 1
        bad[minute] += brute_force_parse(r["value"])[1] is None
    got = {r.minute: r for r in bus_jobs.quarantine_rate_by_minute(spark, sf001).collect()}
    assert set(got) == set(want)
    for minute, n in want.items():
        assert (got[minute].nb_records, got[minute].nb_quarantined) == (n, bad[minute])
        assert math.isclose(got[minute].pct, 100.0 * bad[minute] / n)


def _full_records(data_dir):
    table = pq.read_table(os.path.join(data_dir, "post_stream.parquet"))
    return [r for r in table.to_pylist() if r["topic"] == "social_posts"]


def _usable(ts):
    return ts is not None and not math.isnan(ts) and -MAX_EPOCH_SECONDS <= ts <= MAX_EPOCH_SECONDS


def test_decode_and_text_filter_match_brute_force(spark, sf001):
    records = _full_records(sf001)
    decoded = {(r.partition, r.offset): r.value for r in bus_jobs.decode_payload(spark, sf001).collect()}
    assert decoded == {
        (r["partition"], r["offset"]): None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        for r in records
    }
    kept = {(r.partition, r.offset) for r in bus_jobs.drop_missing_text(spark, sf001).collect()}
    assert kept == {(r["partition"], r["offset"]) for r in records if brute_force_parse(r["value"])[1] is not None}


def test_quarantine_reasons_match_brute_force(spark, sf001):
    want = {}
    for r in _full_records(sf001):
        outcome, text, _, _ = brute_force_parse(r["value"])
        if text is None:
            want[(r["partition"], r["offset"])] = outcome
    got = {(r.partition, r.offset): r.reason for r in bus_jobs.quarantine_bad_messages(spark, sf001).collect()}
    assert got == want


def test_lag_reports_match_brute_force(spark, sf001):
    lags = {}
    for r in _full_records(sf001):
        _, text, _, ts = brute_force_parse(r["value"])
        if text is not None and _usable(ts):
            received = r["timestamp"].timestamp()
            lags[(r["partition"], r["offset"])] = (r["timestamp"], received - ts)
    late = {(r.partition, r.offset): r.lag_seconds for r in bus_jobs.late_arrivals(spark, sf001).collect()}
    assert late.keys() == {k for k, (_, lag) in lags.items() if lag > 600}
    assert all(math.isclose(late[k], lags[k][1], abs_tol=1e-6) for k in late)
    per_minute = {}
    for when, lag in lags.values():
        minute = when.replace(second=0, microsecond=0, tzinfo=None)
        per_minute.setdefault(minute, []).append(lag)
    got = {r.minute: r for r in bus_jobs.ingest_lag_by_minute(spark, sf001).collect()}
    assert got.keys() == per_minute.keys()
    for minute, values in per_minute.items():
        assert got[minute].nb_records == len(values)
        assert math.isclose(got[minute].max_lag_seconds, max(values), abs_tol=1e-6)
        assert math.isclose(got[minute].mean_lag_seconds, sum(values) / len(values), abs_tol=1e-6)


def test_author_counts_match_brute_force(spark, sf001):
    counts = Counter()
    for r in _full_records(sf001):
        if r["value"] is None or brute_force_parse(r["value"])[1] is None:
            continue
        body = r["value"].decode("utf-8", errors="replace").lstrip("﻿")
        author = _as_text(json.loads(body).get("author"))
        if author is not None:
            counts[author] += 1
    activity = {r.author: r.nb_messages for r in bus_jobs.author_activity(spark, sf001).collect()}
    assert activity == dict(counts)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    top = [(r.author, r.nb_messages) for r in bus_jobs.top_authors(spark, sf001).orderBy("rank").collect()]
    assert top == ranked


def test_author_class_counts_match_brute_force(spark, sf001):
    per_author, posts = Counter(), []
    for r in _full_records(sf001):
        _, text, _, ts = brute_force_parse(r["value"])
        if text is None or not _usable(ts):
            continue
        author = _as_text(json.loads(r["value"].decode("utf-8", errors="replace").lstrip("﻿")).get("author"))
        if author is None:
            continue
        per_author[author] += 1
        hour = dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        posts.append((hour, author))
    total = sum(per_author.values())
    heavy = {a for a, n in per_author.items() if n >= 0.05 * total}
    want = Counter((hour, "heavy" if a in heavy else "crowd") for hour, a in posts)
    rows = bus_jobs.author_class_label_mix(spark, sf001).collect()
    assert {(r.hour, r.author_class): r.nb_messages for r in rows} == dict(want)
    assert all(math.isclose(r.pos_pct + r.neg_pct + r.neu_pct, 100.0) for r in rows)


def test_only_one_complete_json_object_is_a_post(spark):
    # Made-up payloads, most of them deliberately damaged.
    whole = '{"text":"x","topic":"tech","timestamp":1.5}'
    good = [whole, f"  {whole}\n", "{}", '{"text":"a ] } b","timestamp":NaN}', '{"timestamp":"later","text":"x"}']
    bad = [whole + " trailing", whole + whole, f"{whole},{whole}", whole + "]", whole + "}", f"[{whole}]", "{'text':'x'}", "7", '"x"', "null", "", whole[:-4]]
    rows = [(0, i, p.encode(), None) for i, p in enumerate(good + bad)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    got = {r["offset"]: r for r in with_outcome(records).collect()}
    assert [got[i]["outcome"] for i in range(len(good))] == ["ok", "ok", "no_text", "bad_time", "bad_time"]
    assert [got[i]["text"] for i in range(len(good))] == ["x", "x", None, "a ] } b", "x"]
    for i in range(len(good), len(rows)):
        assert (got[i]["outcome"], got[i]["text"], got[i]["topic"], got[i]["timestamp"]) == ("not_object", None, None, None), rows[i]


def test_routing_holds_no_records_in_memory(spark, monkeypatch):
    # Payloads made up for the test: a post, a message without text and none at all.
    values = [b'{"text": "fine", "topic": "tech", "timestamp": 1}', b'{"topic": "tech"}', None]
    rows = [(0, i, value, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)) for i, value in enumerate(values)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    words = Lexicon(spark.createDataFrame([("fine", 50, None)], "word string, polarity int, intensity int"))
    held = []
    monkeypatch.setattr(type(records), "persist", lambda df, *level: held.append(df) or df)
    run = new_run_folder(spark, "test_routing")
    posts, side = bus_jobs.route_records(records, words, f"{run}/posts", f"{run}/quarantine")
    assert [(r["offset"], r["text"], r["sentiment"]) for r in posts.collect()] == [(0, "fine", "POSITIF")]
    assert sorted((r["offset"], r["reason"]) for r in side.collect()) == [(1, "no_text"), (2, "null_payload")]
    assert not held
