"""Command-line entry points for the long-running jobs.

    python -m tonepulse.cli ingest  --source S --store D --checkpoint C [--lexicon L]
    python -m tonepulse.cli live    --source S --root R [--lexicon L]
    python -m tonepulse.cli refresh (--data DIR | --store S) --out R [--every 3]
    python -m tonepulse.cli publish --archive A --topic social_posts (--kafka H | --out D)

A source is a Kafka bootstrap address (``kafka://host:port``) or a folder of
bus-record parquet files. The lexicon is a parquet file or folder; without one,
a small English lexicon is used. A backlog is read in micro-batches of at most
``--max-records`` records from Kafka, or ``--max-files`` files from a folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tonepulse.operators.default_lexicon import default_lexicon
from tonepulse.plans.store_jobs import publish_archive_posts
from tonepulse.schemas import ARCHIVED_POST, LEXICON, POSTS_TOPIC
from tonepulse.sources.bus import read_stream
from tonepulse.sources.store import BatchStore
from tonepulse.sources.tables import read_declared
from tonepulse.streaming.ingest import LIVE_TRIGGER, start_ingest
from tonepulse.streaming.jobs import start_live_refresh
from tonepulse.streaming.refresh import REFRESH_SECONDS, run_refresh_loop, run_store_refresh_loop

KAFKA_PREFIX = "kafka://"
MAX_RECORDS = 5_000_000
MAX_FILES = 1_000


def _records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source.startswith(KAFKA_PREFIX):
        return read_stream(
            spark, kafka_servers=args.source[len(KAFKA_PREFIX):], topic=args.topic,
            starting_offsets=args.starting_offsets, max_offsets_per_trigger=args.max_records,
        )
    return read_stream(spark, path=args.source, topic=args.topic, starting_offsets="earliest", max_files_per_trigger=args.max_files)


def _lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    return read_declared(spark, path, LEXICON) if path else default_lexicon(spark)


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--source", required=True)
    command.add_argument("--lexicon")
    command.add_argument("--topic", default=POSTS_TOPIC)
    command.add_argument("--starting-offsets", default="latest")
    command.add_argument("--max-records", type=int, default=MAX_RECORDS, help="most Kafka records of one micro-batch")
    command.add_argument("--max-files", type=int, default=MAX_FILES, help="most files of one micro-batch")
    command.add_argument("--trigger", default=LIVE_TRIGGER)
    command.add_argument("--once", action="store_true", help="read what is available, then stop")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tonepulse")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="parse, label and store bus records continuously")
    _add_stream_options(ingest)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--quarantine")

    live = commands.add_parser("live", help="ingest and rewrite every report table after each batch")
    _add_stream_options(live)
    live.add_argument("--root", required=True)

    refresh = commands.add_parser("refresh", help="repeat the dashboard pass over stored posts")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding the stored_posts table")
    source.add_argument("--store", help="an ingest store (batch folders)")
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--every", type=float, default=REFRESH_SECONDS)
    refresh.add_argument("--passes", type=int, help="stop after this many passes")

    publish = commands.add_parser("publish", help="publish archive posts to the bus")
    publish.add_argument("--archive", required=True)
    publish.add_argument("--topic", default=POSTS_TOPIC)
    publish.add_argument("--kafka")
    publish.add_argument("--out")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tonepulse-{args.command}").getOrCreate()

    if args.command == "ingest":
        start_ingest(
            spark, _records(spark, args), args.store, args.checkpoint, _lexicon(spark, args.lexicon),
            quarantine=args.quarantine, trigger=args.trigger, available_now=args.once,
        ).awaitTermination()
    elif args.command == "live":
        lexicon = _lexicon(spark, args.lexicon)
        start_live_refresh(spark, _records(spark, args), args.root, lexicon, trigger=args.trigger, available_now=args.once).awaitTermination()
    elif args.command == "refresh":
        if args.store:
            run_store_refresh_loop(spark, BatchStore(spark, args.store), args.out, every_seconds=args.every, passes=args.passes)
        else:
            run_refresh_loop(spark, args.data, args.out, every_seconds=args.every, passes=args.passes)
    elif args.command == "publish":
        archive = read_declared(spark, args.archive, ARCHIVED_POST)
        publish_archive_posts(archive, topic=args.topic, kafka_servers=args.kafka, path=args.out)


if __name__ == "__main__":
    main()
