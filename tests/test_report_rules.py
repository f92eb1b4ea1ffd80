"""Report rules on ten made-up stored posts with exact expected results."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tonepulse.operators import reports
from tonepulse.operators.window import drop_invalid_time, recent_window, report_window

# Made-up stored posts: a missing time, a millisecond timestamp, a late
# arrival, a null topic, and posts on and just before a minute boundary.
ROWS = [
    (1, "tech", "NEGATIF", 1704067210.0),
    (2, "tech", "POSITIF", 1704067510.0),
    (3, "sport", "POSITIF", 1704067559.5),
    (4, "sport", "NEUTRE", 1704067560.0),
    (5, None, "POSITIF", 1704067570.0),
    (6, "tech", "NEGATIF", None),
    (7, "music", "NEGATIF", 1704068100.0),
    (8, "tech", "POSITIF", 1704067200000.0),
    (9, "tech", "NEUTRE", 1704067220.0),
    (10, "tech", "NEGATIF", 1704068105.0),
]
MIDNIGHT = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def posts(spark):
    df = spark.createDataFrame(ROWS, "seq long, topic string, sentiment string, timestamp double")
    return df.withColumn("text", F.concat(F.lit("post "), F.col("seq").cast("string")))


@pytest.fixture(scope="module")
def window(posts):
    return report_window(posts)


def test_bad_times_dropped(posts):
    assert sorted(r.seq for r in drop_invalid_time(posts).collect()) == [1, 2, 3, 4, 5, 7, 9, 10]


def test_kpis_and_counts(window):
    k = reports.sentiment_kpis(window).first()
    assert (k.total, k.pos_pct, k.neg_pct, k.neu_pct) == (8, 37.5, 37.5, 25.0)
    ranked = [(r.sentiment, r.nb_messages, r.rank) for r in reports.sentiment_counts(window).collect()]
    assert ranked == [("NEGATIF", 3, 1), ("POSITIF", 3, 2), ("NEUTRE", 2, 3)]
    assert {r.topic: r.nb_messages for r in reports.topic_counts(window).collect()} == {"music": 1, "sport": 2, "tech": 4}


def test_topic_breakdowns(window):
    share = {(r.topic, r.sentiment): (r.nb_messages, r.pct) for r in reports.topic_sentiment_share(window).collect()}
    assert share == {
        ("music", "NEGATIF"): (1, 100.0),
        ("sport", "NEUTRE"): (1, 50.0),
        ("sport", "POSITIF"): (1, 50.0),
        ("tech", "NEGATIF"): (2, 50.0),
        ("tech", "NEUTRE"): (1, 25.0),
        ("tech", "POSITIF"): (1, 25.0),
    }
    matrix = {r.topic: (r.NEGATIF, r.NEUTRE, r.POSITIF) for r in reports.topic_sentiment_matrix(window).collect()}
    assert matrix == {"music": (1, 0, 0), "sport": (0, 1, 1), "tech": (2, 1, 1)}


def test_timelines_are_dense(window):
    volume = {r.datetime: r.nb_messages for r in reports.volume_per_bucket(window, 60).collect()}
    assert len(volume) == 16
    busy = {MIDNIGHT + dt.timedelta(minutes=m) for m in (0, 5, 6, 15)}
    assert all(volume[t] == (2 if t in busy else 0) for t in volume)
    share = {r.datetime: r.pos_pct for r in reports.positive_share_per_bucket(window, 300).collect()}
    assert share == {MIDNIGHT + dt.timedelta(minutes=m): v for m, v in ((0, 0.0), (5, 75.0), (10, 0.0), (15, 0.0))}


def test_cut_before_dropping_times(posts):
    assert sorted(r.seq for r in drop_invalid_time(recent_window(posts, 3)).collect()) == [9, 10]


def test_orderings(window):
    assert [r.seq for r in reports.chronological(window).orderBy("position").collect()] == [1, 9, 2, 3, 4, 5, 7, 10]
    feed = reports.latest_messages(window).orderBy("position").collect()
    assert [int(r.text.split()[1]) for r in feed] == [10, 7, 5, 4, 3, 2, 9, 1]


def test_empty_window_gives_zero_headline(posts):
    empty = report_window(posts.where("seq < 0"))
    k = reports.sentiment_kpis(empty).first()
    assert (k.total, k.pos_pct, k.neg_pct, k.neu_pct) == (0, 0.0, 0.0, 0.0)
    volume = reports.volume_per_bucket(empty, 60)
    assert volume.count() == 0
    assert dict(volume.dtypes) == {"datetime": "timestamp", "nb_messages": "bigint"}
    assert dict(reports.positive_share_per_bucket(empty, 300).dtypes) == {"datetime": "timestamp", "pos_pct": "double"}


POST = st.tuples(
    st.sampled_from(["tech", "Tech", " sport", "music", "", None]),
    st.sampled_from(["POSITIF", "NEGATIF", "NEUTRE"]),
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.floats(min_value=1748736000.0, max_value=1748736000.0 + 3 * 3600, allow_nan=False),
        st.just(1748736000123.0),
    ),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(POST, min_size=0, max_size=60), st.integers(min_value=1, max_value=70))
def test_report_invariants(spark, rows, n):
    df = spark.createDataFrame(
        [(i + 1, t, s, ts, f"post {i}") for i, (t, s, ts) in enumerate(rows)],
        "seq long, topic string, sentiment string, timestamp double, text string",
    )
    window = report_window(df, n).cache()
    total = window.count()
    k = reports.sentiment_kpis(window).first()
    assert k.total == total
    if total:
        assert k.pos_pct + k.neg_pct + k.neu_pct == pytest.approx(100.0)
        assert sum(r.pct for r in reports.sentiment_share(window).collect()) == pytest.approx(100.0)
    assert sum(r.nb_messages for r in reports.volume_per_bucket(window, 60).collect()) == total
    with_topic = window.where(F.col("topic").isNotNull()).count()
    matrix = reports.topic_sentiment_matrix(window).collect()
    assert sum(r.NEGATIF + r.NEUTRE + r.POSITIF for r in matrix) == with_topic
    per_topic = {}
    for r in reports.topic_sentiment_share(window).collect():
        per_topic[r.topic] = per_topic.get(r.topic, 0.0) + r.pct
    assert all(v == pytest.approx(100.0) for v in per_topic.values())
    window.unpersist()
