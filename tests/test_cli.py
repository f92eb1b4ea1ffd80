import os

from pyspark.sql import functions as F

from tonepulse.cli import main
from tonepulse.sources.tables import stored_posts
from tonepulse.streaming.refresh import ReportTables, run_refresh_loop
from tonepulse.workspace import new_run_folder


def test_publish_then_ingest_from_the_command_line(spark, sf001):
    run = new_run_folder(spark, "test_cli")
    main(["publish", "--archive", os.path.join(sf001, "post_archive.parquet"), "--out", f"{run}/bus_text"])
    assert spark.read.text(f"{run}/bus_text/social_posts").count() == spark.read.parquet(os.path.join(sf001, "post_archive.parquet")).count()

    records = spark.read.parquet(os.path.join(sf001, "post_stream.parquet"))
    middle = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    records.where(F.col("timestamp") < middle).write.parquet(f"{run}/bus/part0")
    records.where(F.col("timestamp") >= middle).write.parquet(f"{run}/bus/part1")
    args = ["ingest", "--source", f"{run}/bus/*", "--store", f"{run}/store", "--checkpoint", f"{run}/ckpt",
            "--quarantine", f"{run}/quarantine", "--max-files", "1", "--once"]
    main(args)
    assert len({r.batch_id for r in spark.read.parquet(f"{run}/store").select("batch_id").distinct().collect()}) == 2
    assert spark.read.parquet(f"{run}/store").select("sentiment").distinct().count() == 3
    stored = spark.read.parquet(f"{run}/store").count()
    rejected = spark.read.parquet(f"{run}/quarantine").count()
    assert stored + rejected == records.where(F.col("topic") == "social_posts").count()

    main(["refresh", "--data", sf001, "--out", f"{run}/dash", "--every", "0", "--passes", "2"])
    assert ReportTables(spark, f"{run}/dash/reports").read("latest_messages").count() == 50

    main(["refresh", "--store", f"{run}/store", "--out", f"{run}/live", "--every", "0", "--passes", "1"])
    headline = ReportTables(spark, f"{run}/live/reports").read("sentiment_kpis").first()
    store = spark.read.parquet(f"{run}/store")
    newest = store.orderBy(F.col("record_time").desc(), F.col("partition").desc(), F.col("offset").desc()).limit(2000)
    usable = newest.where(F.col("timestamp").between(-9223372036, 9223372036))
    assert headline.total == usable.count()


def test_live_command_rewrites_reports(spark, sf001):
    run = new_run_folder(spark, "test_cli_live")
    records = spark.read.parquet(os.path.join(sf001, "post_stream.parquet"))
    records.write.parquet(f"{run}/bus/all")
    main(["live", "--source", f"{run}/bus/*", "--root", f"{run}/live", "--lexicon", os.path.join(sf001, "lexicon.parquet"), "--once"])
    kpis = ReportTables(spark, f"{run}/live/reports").read("sentiment_kpis").first()
    assert 0 < kpis.total <= 2000
    assert ReportTables(spark, f"{run}/live/reports").read("latest_messages").count() == 50


def test_refresh_loop_goes_on_after_a_failed_read(spark, sf001):
    run, reads = new_run_folder(spark, "test_retry"), []

    def read_posts(session, data_dir):
        reads.append(data_dir)
        if len(reads) == 1:
            raise ConnectionError("made up for the test: the store is away")
        return stored_posts(session, data_dir)

    run_refresh_loop(spark, sf001, run, every_seconds=0, passes=2, read_posts=read_posts)
    assert len(reads) == 2
    assert ReportTables(spark, f"{run}/reports").read("latest_messages").count() == 50
