"""Content reports over the stored posts: words, lengths, spellings, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonepulse.functions.text import code_points, is_blank, strip_white_space, words
from tonepulse.functions.timecols import utc_day
from tonepulse.operators.partitioning import spread
from tonepulse.operators.ranking import top_k_per_group
from tonepulse.operators.reports import share_pct
from tonepulse.operators.topics import known_topic, predict_topics, train_topics
from tonepulse.operators.window import drop_invalid_time
from tonepulse.schemas import NEGATIVE, NEUTRAL, POSITIVE
from tonepulse.sources.tables import stored_posts

# Words per label in the frequency report.
TOP_WORDS = 20
# Trending words per day, and the days before that they are measured against.
TRENDING_WORDS = 10
TREND_DAYS = 7
# Every fifth post is held out from training the topic model.
TOPIC_HOLDOUT = 5
# Heavy hitters: every word with at least this share of all word occurrences.
HEAVY_HITTER_SHARE = 0.005
# Sampling rate and seed of the sampled label shares.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20250601


def _word_occurrences(posts: DataFrame) -> DataFrame:
    return spread(posts.select("sentiment", "text")).select("sentiment", F.explode(words(F.col("text"))).alias("word"))


def word_counts_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words per stored label, ties by word."""
    counts = _word_occurrences(stored_posts(spark, data_dir)).groupBy("sentiment", "word").agg(
        F.count(F.lit(1)).alias("nb")
    )
    ranked = top_k_per_group(counts, ["sentiment"], [F.col("nb").desc(), F.col("word").asc()], TOP_WORDS)
    return ranked.select("sentiment", F.col("rank").cast("int").alias("rank"), "word", "nb")


def text_length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored label: posts, mean and max length in code points, blank posts."""
    posts = stored_posts(spark, data_dir)
    length = code_points(F.col("text"))
    return posts.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("nb_posts"),
        F.avg(length).alias("mean_chars"),
        F.max(length).cast("long").alias("max_chars"),
        F.count_if(is_blank(F.col("text"))).alias("empty_posts"),
    )


def topic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topics that collide once trimmed of white space and lower-cased."""
    per_topic = (
        stored_posts(spark, data_dir)
        .where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("nb_messages"))
        .withColumn("normal", F.lower(strip_white_space(F.col("topic"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal"))
    return per_topic.withColumn("_n", spellings).where(F.col("_n") >= 2).select("normal", "topic", "nb_messages")


def dedup_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of copies (equal text, topic, timestamp and label).

    Nulls match nulls and NaN matches NaN, as in Spark's grouping. The row with
    the smallest seq is kept and ``copies`` counts the group. Both are
    computed with partial aggregation, so a huge group of copies is reduced
    map-side before the shuffle.
    """
    posts = stored_posts(spark, data_dir)
    first = F.min(F.struct("seq", "doc_id"))
    grouped = posts.groupBy("text", "topic", "timestamp", "sentiment").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.col("_first.seq").alias("seq"),
        F.col("_first.doc_id").alias("doc_id"),
        "text",
        "topic",
        "timestamp",
        "sentiment",
        "copies",
    )


def trending_words_by_day(spark: SparkSession, data_dir: str, k: int = TRENDING_WORDS, days: int = TREND_DAYS) -> DataFrame:
    """For each UTC event day, the ten words whose use rose most above the week before.

    A post counts once for each word it holds, and copies of a post count once. The score
    weighs the rise over the mean of the seven calendar days before against chance; days
    without posts count as zero. Only daily counts meet in a window, one row per word and day.
    """
    posts = stored_posts(spark, data_dir).select("text", "topic", "timestamp", "sentiment").distinct()
    dated = drop_invalid_time(posts).select(utc_day(F.col("datetime")).alias("day"), "text")
    held = spread(dated).select("day", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    daily = held.groupBy("day", "word").agg(F.count(F.lit(1)).alias("nb_posts")).withColumn("_day", F.unix_date("day"))
    before = Window.partitionBy("word").orderBy("_day").rangeBetween(-days, -1)
    risen = daily.withColumn("nb_before", F.coalesce(F.sum("nb_posts").over(before), F.lit(0)))
    rise = days * F.col("nb_posts") - F.col("nb_before")
    scored = risen.where(rise > 0).withColumn("score", (rise * rise).cast("double") / (F.col("nb_before") + days))
    ranked = top_k_per_group(scored, ["day"], [F.col("score").desc(), F.col("nb_posts").desc(), F.col("word").asc()], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "word", "nb_posts", "nb_before", "score")


def fill_missing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic learned from text for every stored post without a valid one.

    A fifth of the posts with a valid topic is held out from training and predicted as
    well, so that accuracy can be read off the result.
    """
    posts = stored_posts(spark, data_dir).select("seq", "text", known_topic(F.col("topic")).alias("known"))
    held_out = F.col("seq") % TOPIC_HOLDOUT == 0
    model = train_topics(posts.where(~held_out), topic="known")
    return predict_topics(model, posts.where(held_out | F.col("known").isNull())).select("seq", "known", "predicted")


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least half a percent of all word occurrences.

    Counts are exact (word counts aggregate map-side, so frequent words do not
    skew the shuffle), and the total comes from a scalar subquery.
    """
    occurrences = _word_occurrences(stored_posts(spark, data_dir))
    counts = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(HEAVY_HITTER_SHARE))


def approx_distinct_texts_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct texts per UTC event day (HyperLogLog++)."""
    posts = drop_invalid_time(stored_posts(spark, data_dir))
    return posts.groupBy(utc_day(F.col("datetime")).alias("day")).agg(
        F.approx_count_distinct("text", rsd).alias("est_distinct")
    )


def sampled_sentiment_share(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Label shares estimated from a Bernoulli sample of usable posts.

    Every label gets a row, with 0 when the sample holds none of it.
    """
    sample = drop_invalid_time(stored_posts(spark, data_dir)).sample(withReplacement=False, fraction=fraction, seed=seed)
    m = F.count(F.lit(1))
    wide = sample.agg(
        F.count_if(F.col("sentiment") == POSITIVE).alias("pos"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("neg"),
        F.count_if(F.col("sentiment") == NEUTRAL).alias("neu"),
        m.alias("m"),
    )
    long = wide.select(
        F.inline(
            F.array(
                F.struct(F.lit(POSITIVE).alias("sentiment"), F.col("pos").alias("n")),
                F.struct(F.lit(NEGATIVE).alias("sentiment"), F.col("neg").alias("n")),
                F.struct(F.lit(NEUTRAL).alias("sentiment"), F.col("neu").alias("n")),
            )
        ),
        "m",
    )
    return long.select("sentiment", share_pct(F.col("n"), F.col("m")).alias("est_pct"), "m")
