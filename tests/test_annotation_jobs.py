import pytest
from pyspark.sql import functions as F
from tonepulse.plans import annotation_jobs, window_jobs


def test_majority_rules_on_made_up_votes(spark):
    from tonepulse.operators.annotations import latest_votes, majority_labels

    # Made-up annotations: re-votes, padding, case, an invalid latest label and a tie.
    rows = [
        (1, 10, "r1", "positif ", "2025-06-01 00:00:00"),
        (2, 10, "r1", "NEGATIF", "2025-06-02 00:00:00"),
        (3, 10, "r2", "NEGATIF", "2025-06-01 00:00:00"),
        (4, 11, "r1", "POSITIF", "2025-06-01 00:00:00"),
        (5, 11, "r2", "NEGATIF", "2025-06-01 00:00:00"),
        (6, 12, "r1", "POSITIF", "2025-06-01 00:00:00"),
        (7, 12, "r1", "MIXTE", "2025-06-03 00:00:00"),
        (8, 13, "r3", None, "2025-06-01 00:00:00"),
        (9, 14, "r1", "NEUTRE", "2025-06-01 00:00:00"),
        (10, 14, "r1", "POSITIF", "2025-06-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "annotation_id long, post_id long, rater string, label string, annotated_at string")
    df = df.withColumn("annotated_at", F.to_timestamp("annotated_at"))
    got = {r.post_id: (r.nb_votes, r.majority) for r in majority_labels(latest_votes(df)).collect()}
    assert got == {10: (2, "NEGATIF"), 11: (2, None), 14: (1, "POSITIF")}


def test_classifier_beats_chance_on_held_out_posts(spark, sf001):
    rows = annotation_jobs.train_sentiment_classifier(spark, sf001).collect()
    assert rows and all(r.post_id % 5 == 0 for r in rows)
    accuracy = sum(r.gold == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.6


def test_report_refresh_headline_matches_kpis(spark, sf001):
    headline = window_jobs.report_refresh(spark, sf001).first()
    kpis = window_jobs.sentiment_kpis(spark, sf001).first()
    assert headline == kpis


def test_learned_labels_cover_every_stored_post(spark, sf001):
    rows = annotation_jobs.predict_sentiment_learned(spark, sf001).collect()
    stored = spark.read.parquet(f"{sf001}/stored_posts.parquet").count()
    assert len(rows) == stored == len({r.seq for r in rows})
    assert {r.predicted for r in rows} <= {"POSITIF", "NEGATIF", "NEUTRE"}
    # The stored labels come from an older scorer; most should still agree.
    agree = sum(r.predicted == r.stored_sentiment for r in rows) / len(rows)
    assert agree >= 0.6
