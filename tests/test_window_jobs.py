import pytest
from tonepulse.operators.window import recent_window

JOBS = [
    "scan_store",
    "coerce_timestamp",
    "event_time",
    "drop_invalid_time",
    "recent_window",
    "filter_label",
    "message_count",
    "sentiment_kpis",
    "sentiment_share",
    "sentiment_counts",
    "topic_counts",
    "topic_sentiment_counts",
    "topic_sentiment_matrix",
    "topic_sentiment_share",
    "chronological",
    "latest_messages",
    "volume_per_minute",
    "positive_share_over_time",
]


@pytest.mark.parametrize("keys", [[], [5], range(300), [i * i for i in range(300)], [*range(-9, 60), -(1 << 60), 1 << 61], [2**i for i in range(62)]])
@pytest.mark.parametrize("n", [1, 50])
def test_newest_keys_are_found_whatever_the_gaps(spark, keys, n):
    posts = spark.createDataFrame([(k,) for k in keys], "seq long")
    assert sorted(r.seq for r in recent_window(posts, n).collect()) == sorted(keys)[-n:]
