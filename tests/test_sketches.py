"""Approximate jobs against exact answers, within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tonepulse.functions.timecols import utc_day
from tonepulse.operators import bus
from tonepulse.operators.window import drop_invalid_time
from tonepulse.plans import bus_jobs, text_jobs
from tonepulse.sources.tables import bus_records, stored_posts


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_authors_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    posts = bus.authored_posts(bus.on_topic(bus_records(spark, data_dir))).where(F.col("topic").isNotNull())
    exact = {r.topic: r.n for r in posts.groupBy("topic").agg(F.countDistinct("author").alias("n")).collect()}
    est = {r.topic: r.distinct_authors for r in bus_jobs.approx_distinct_authors_per_topic(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - n) <= 0.05 * n for t, n in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_texts_within_three_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    posts = drop_invalid_time(stored_posts(spark, data_dir))
    exact = {r.day: r.n for r in posts.groupBy(utc_day(F.col("datetime")).alias("day")).agg(F.countDistinct("text").alias("n")).collect()}
    est = {r.day: r.est_distinct for r in text_jobs.approx_distinct_texts_per_day(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.03 * n for d, n in exact.items())


def test_heavy_hitters_cover_every_frequent_word(spark, sf001):
    from tonepulse.functions.text import words

    counts = stored_posts(spark, sf001).select(F.explode(words(F.col("text"))).alias("w")).groupBy("w").count().collect()
    total = sum(r["count"] for r in counts)
    truth = {r.w: r["count"] for r in counts}
    got = {r.word: r.est_count for r in text_jobs.approx_heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, c in truth.items() if c >= 0.005 * total} <= got.keys()
    assert all(truth[w] >= 0.004 * total and abs(got[w] - truth[w]) <= 0.001 * total for w in got)


def test_sampled_shares_within_bound(spark, sf001):
    usable = drop_invalid_time(stored_posts(spark, sf001))
    total = usable.count()
    exact = {r.sentiment: 100.0 * r["count"] / total for r in usable.groupBy("sentiment").count().collect()}
    rows = text_jobs.sampled_sentiment_share(spark, sf001).collect()
    assert {r.sentiment for r in rows} == {"POSITIF", "NEGATIF", "NEUTRE"}
    m = rows[0].m
    assert m > 0 and all(r.m == m for r in rows)
    assert sum(r.est_pct for r in rows) == pytest.approx(100.0)
    for r in rows:
        assert abs(r.est_pct - exact.get(r.sentiment, 0.0)) <= 300 * math.sqrt(0.25 / m)
