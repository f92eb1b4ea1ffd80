"""The lexicon scorer against fixed phrases and a brute-force reading of the rules."""

import math
import os
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tonepulse.operators.scoring import Lexicon, label_posts, label_with_scorer, with_polarity

TONE = {"good": 60, "great": 80, "excellent": 100, "happy": 70, "love": 90, "fine": 20,
        "bad": -60, "poor": -40, "sad": -50, "boring": -30, "hate": -90, "terrible": -100}
BOOST = {"very": 150, "really": 130, "slightly": 50}
NEGATIONS = {"no", "not", "never"}

PHRASES = [
    ("A good day.", 0.6, "POSITIF"),
    ("Very good news!", 0.9, "POSITIF"),
    ("I love it.", 0.9, "POSITIF"),
    ("Not bad at all.", 0.3, "POSITIF"),
    ("A bad day.", -0.6, "NEGATIF"),
    ("Really terrible service!", -1.0, "NEGATIF"),
    ("This is not good.", -0.3, "NEGATIF"),
    ("I don't love it.", -0.45, "NEGATIF"),
    ("The meeting is on Monday.", 0.0, "NEUTRE"),
    ("Good start, bad ending.", 0.0, "NEUTRE"),
    ("Not very happy.", -0.5, "NEGATIF"),
    ("Slightly boring but great.", 0.325, "POSITIF"),
    ("Never a sad moment.", 0.25, "POSITIF"),
    ("EXCELLENT!", 1.0, "POSITIF"),
    ("No. Fine.", 0.2, "POSITIF"),
    ("Très bon café.", 0.0, "NEUTRE"),
    ("Good!", 0.75, "POSITIF"),
    ("", 0.0, "NEUTRE"),
    (None, 0.0, "NEUTRE"),
]


def _clamp(v):
    return max(Fraction(-1), min(Fraction(1), v))


def brute_force_polarity(text, tone, boost):
    """The scoring rules read literally, in exact fractions."""
    if text is None:
        return 0.0
    toks = regex.findall(r"\p{L}+|[.,;?!]", text.lower().replace("n't", " not"))
    values = []
    for i, tok in enumerate(toks):
        if tok not in tone:
            continue
        prev = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        nxt = toks[i + 1] if i + 1 < len(toks) else None
        v = Fraction(tone[tok], 100)
        if prev in boost:
            v = _clamp(v * Fraction(boost[prev], 100))
        if nxt == "!":
            v = _clamp(v * Fraction(5, 4))
        if prev in NEGATIONS or ((prev in boost or prev == "a") and prev2 in NEGATIONS):
            v = -v / 2
        values.append(v)
    return float(sum(values) / len(values)) if values else 0.0


@pytest.fixture(scope="module")
def small_lexicon(spark):
    rows = [(w, p, None) for w, p in TONE.items()] + [(w, None, i) for w, i in BOOST.items()]
    return Lexicon(spark.createDataFrame(rows, "word string, polarity int, intensity int"))


def test_fixed_phrases(spark, small_lexicon):
    posts = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PHRASES)], "seq long, text string")
    got = {r.seq: (r.polarity, r.sentiment) for r in label_posts(posts, ["seq"], small_lexicon).collect()}
    for i, (text, polarity, label) in enumerate(PHRASES):
        assert got[i][0] == pytest.approx(polarity, abs=1e-12), text
        assert got[i][1] == label, text


WORDS = sorted(TONE) + sorted(BOOST) + ["no", "not", "never", "a", "day", "don't", "isn't", "café", "NOT", "Good"]
PUNCT = [".", ",", ";", "?", "!", " ", "  ", "-", "'", "́"]
TEXTS = st.lists(st.sampled_from(WORDS + PUNCT), max_size=12).map(lambda parts: " ".join(parts))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXTS, min_size=40, max_size=40))
def test_matches_brute_force_on_generated_texts(spark, small_lexicon, texts):
    posts = spark.createDataFrame(list(enumerate(texts)), "seq long, text string")
    got = {r.seq: r.polarity for r in with_polarity(posts, ["seq"], small_lexicon).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute_force_polarity(text, TONE, BOOST), text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_stored_texts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lex_rows = pq.read_table(os.path.join(data_dir, "lexicon.parquet")).to_pylist()
    tone = {r["word"]: r["polarity"] for r in lex_rows if r["polarity"] is not None}
    boost = {r["word"]: r["intensity"] for r in lex_rows if r["intensity"] is not None}
    posts = spark.read.parquet(os.path.join(data_dir, "stored_posts.parquet")).select("seq", "text")
    lex = Lexicon(spark.read.parquet(os.path.join(data_dir, "lexicon.parquet")))
    got = {r.seq: r.polarity for r in with_polarity(posts, ["seq"], lex).collect()}
    for row in pq.read_table(os.path.join(data_dir, "stored_posts.parquet"), columns=["seq", "text"]).to_pylist():
        assert got[row["seq"]] == brute_force_polarity(row["text"], tone, boost), row


def test_partitioning_changes_nothing(spark, sf001):
    lex = Lexicon(spark.read.parquet(os.path.join(sf001, "lexicon.parquet")))
    posts = spark.read.parquet(os.path.join(sf001, "stored_posts.parquet")).select("seq", "text")
    one = with_polarity(posts.coalesce(1), ["seq"], lex)
    many = with_polarity(posts.repartition(13), ["seq"], lex)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_custom_scorer_errors_and_nan_are_neutral(spark):
    def scorer(text):
        if text == "boom":
            raise ValueError("made-up failure for the test")
        if text == "nan":
            return math.nan
        if text == "word":
            return "not a number"
        return len(text) - 3

    posts = spark.createDataFrame([(1, "boom"), (2, "nan"), (3, "word"), (4, "long text"), (5, "ab"), (6, None), (7, "abc")], "seq long, text string")
    got = {r.seq: r.sentiment for r in label_with_scorer(posts, scorer).collect()}
    assert got == {1: "NEUTRE", 2: "NEUTRE", 3: "NEUTRE", 4: "POSITIF", 5: "NEGATIF", 6: "NEUTRE", 7: "NEUTRE"}


def test_planning_lexicon_accuracy_starts_no_job(spark, sf001):
    from tonepulse.plans import annotation_jobs

    context = spark.sparkContext
    annotation_jobs.lexicon_label_accuracy(spark, sf001)  # reading a schema may start a job of its own
    before = len(context.statusTracker().getJobIdsForGroup())
    plan = annotation_jobs.lexicon_label_accuracy(spark, sf001)
    planned = len(context.statusTracker().getJobIdsForGroup()) - before
    plan.collect()
    assert planned <= 3 < len(context.statusTracker().getJobIdsForGroup()) - before
