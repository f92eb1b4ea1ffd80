"""Physical plans keep the work on the JVM and avoid needless shuffles."""

import contextlib
import io
import re

from tonepulse.plans import bus_jobs, window_jobs


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_payload_is_parsed_once_per_record(spark, sf001):
    plan = _plan(bus_jobs.parse_posts(spark, sf001))
    assert len(re.findall(r"from_json\(", plan)) == 1


def test_recent_window_is_cut_by_a_key_threshold(spark, sf001):
    plan = _plan(window_jobs.message_count(spark, sf001))
    assert "Subquery" in plan
    main = plan.split("Subquery", 1)[0]
    assert "TakeOrderedAndProject" not in main


def test_bus_scans_push_the_topic_filter_and_prune_columns(spark, sf001):
    plan = _plan(bus_jobs.parse_error_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,social_posts)]" in plan
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary,topic:string>" in plan


def test_spread_only_reshuffles_inputs_with_few_partitions(spark):
    from tonepulse.operators.partitioning import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(narrow, ["id"]).rdd.getNumPartitions() == cores
    assert "Exchange" in _plan(spread(narrow, ["id"]))
    assert spread(wide, ["id"]) is wide
