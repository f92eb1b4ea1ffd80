"""Dashboard refresh: every report table rewritten from one snapshot.

A pass takes the recent window once, writes it as the pass's snapshot, and
computes every report from that written snapshot, so all reports of a pass
agree. Readers see all reports of one pass: a pass that fails midway leaves those of
the last finished one in place.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.operators import reports
from tonepulse.operators.window import drop_invalid_time, recent_window
from tonepulse.schemas import RECENT_WINDOW_ROWS, STORED_DOCUMENT
from tonepulse.sources.store import BatchStore, DocumentFolder, MongoCollectionStore
from tonepulse.sources.tables import stored_posts

log = logging.getLogger(__name__)

REFRESH_SECONDS = 3.0


def report_tables(snapshot: DataFrame, newest_first: list[Column]) -> dict[str, DataFrame]:
    """Every dashboard report of a snapshot holding datetime, topic, sentiment and text."""
    return {
        "sentiment_kpis": reports.sentiment_kpis(snapshot),
        "sentiment_share": reports.sentiment_share(snapshot),
        "sentiment_counts": reports.sentiment_counts(snapshot),
        "topic_counts": reports.topic_counts(snapshot),
        "topic_sentiment_counts": reports.topic_sentiment_counts(snapshot),
        "topic_sentiment_share": reports.topic_sentiment_share(snapshot),
        "topic_sentiment_matrix": reports.topic_sentiment_matrix(snapshot),
        "volume_per_minute": reports.volume_per_bucket(snapshot, 60, bounded_counts=True),
        "positive_share_over_time": reports.positive_share_per_bucket(snapshot, 300, bounded_counts=True),
        "latest_messages": reports.latest_messages(snapshot, newest_first=newest_first),
    }


# Timelines can be long (one far-off time widens them); every other report is
# bounded by the number of labels, topics or feed rows and is written as one file.
UNBOUNDED_REPORTS = {"volume_per_minute", "positive_share_over_time"}


# Report tables are small jobs over one snapshot; they are submitted together
# so Spark runs them concurrently instead of one after another.
PARALLEL_REPORT_WRITES = 8


class ReportTables:
    """The report tables of the newest finished pass under ``root``.

    Passes write to a few slots in turn. A pass counts once its number is written, after all
    of its tables, so readers never mix two passes. A reader can go on with the tables it
    opened while the next passes write to the other slots.
    """

    SLOTS = 4

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def newest(self) -> int | None:
        """The number of the last finished pass, or None before the first."""
        try:
            return self.spark.read.schema("number long").json(f"{self.root}/passes/*").agg(F.max("number")).first()[0]
        except AnalysisException:
            return None

    def _slot(self, number: int) -> str:
        return f"{self.root}/slot={number % self.SLOTS}"

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Write all tables of a pass side by side, then show them to readers."""
        last = self.newest()
        number = 0 if last is None else last + 1

        def write(item: tuple[str, DataFrame]) -> None:
            name, table = item
            out = table if name in UNBOUNDED_REPORTS else table.coalesce(1)
            out.write.mode("overwrite").parquet(f"{self._slot(number)}/{name}")

        with ThreadPoolExecutor(max_workers=PARALLEL_REPORT_WRITES) as pool:
            for done in [pool.submit(write, item) for item in tables.items()]:
                done.result()
        self.spark.createDataFrame([(number,)], "number long").coalesce(1).write.mode("overwrite").json(f"{self.root}/passes/{number % self.SLOTS}")

    def read(self, name: str) -> DataFrame:
        """One report of the newest finished pass."""
        number = self.newest()
        if number is None:
            raise FileNotFoundError(f"no finished pass in {self.root}")
        return self.spark.read.parquet(f"{self._slot(number)}/{name}")


def write_reports(snapshot: DataFrame, reports_root: str, newest_first: list[Column]) -> DataFrame:
    """Replace every report table under reports_root at once; returns the headline KPIs."""
    tables = ReportTables(snapshot.sparkSession, reports_root)
    tables.write(report_tables(snapshot, newest_first))
    return tables.read("sentiment_kpis")


def refresh_snapshot(window: DataFrame, out_root: str, pass_id: str, newest_first: list[Column]) -> DataFrame:
    """Store a window as the snapshot of a pass and write all reports from it; returns the headline.

    A snapshot without posts leaves the reports as they are.
    """
    snapshot_path = f"{out_root.rstrip('/')}/snapshots/pass={pass_id}"
    window.write.mode("errorifexists").parquet(snapshot_path)
    snapshot = window.sparkSession.read.schema(window.schema).parquet(snapshot_path)
    if snapshot.isEmpty():
        return reports.sentiment_kpis(snapshot)
    return write_reports(snapshot, f"{out_root.rstrip('/')}/reports", newest_first)


def refresh_pass(spark: SparkSession, posts: DataFrame, out_root: str, pass_id: str, arrival: str = "seq") -> DataFrame:
    """One pass over stored posts: snapshot the window, write the reports, return the headline.

    ``arrival`` names the unique column by which posts are newer. ``pass_id`` names the pass's
    snapshot folder and must be new for each pass.
    """
    window = drop_invalid_time(recent_window(posts, key=(arrival,)))
    return refresh_snapshot(window, out_root, pass_id, [F.col("datetime").desc(), F.col(arrival).desc()])


def store_refresh_pass(spark: SparkSession, store: BatchStore | MongoCollectionStore, out_root: str, pass_id: str) -> DataFrame:
    """One pass over an ingest store: window from its newest batches, rewrite the reports.

    Of a store in batch folders, only the newest folders that hold the window are
    read; counting the rows of older ones takes their files' metadata alone.
    """
    arrival = ("record_time", "partition", "offset")
    window = recent_window(store.newest_batches(RECENT_WINDOW_ROWS), RECENT_WINDOW_ROWS, key=arrival)
    return refresh_snapshot(drop_invalid_time(window), out_root, pass_id, [F.col(c).desc() for c in ("datetime", *arrival)])


def document_refresh_pass(spark: SparkSession, documents: DocumentFolder, out_root: str, pass_id: str) -> DataFrame:
    """One pass over a document collection, whose ids grow with arrival; returns the snapshot's posts."""
    refresh_pass(spark, documents.read(STORED_DOCUMENT), out_root, pass_id, arrival="doc_id")
    snapshot = spark.read.parquet(f"{out_root.rstrip('/')}/snapshots/pass={pass_id}")
    return snapshot.select(*STORED_DOCUMENT.fieldNames())


@dataclass(frozen=True)
class PassOutcome:
    """What a refresh pass showed: ``ok``, ``waiting`` while the store holds no posts, or ``failed``."""

    pass_no: int
    status: str
    total: int | None = None
    pos_pct: float | None = None
    neg_pct: float | None = None
    neu_pct: float | None = None


def run_passes(
    refresh: Callable[[str], DataFrame],
    every_seconds: float = REFRESH_SECONDS,
    passes: int | None = None,
    report: Callable[[PassOutcome], None] | None = None,
) -> None:
    """Call ``refresh`` with a new pass id again and again, pausing after every pass.

    A pass that fails, for example because the store cannot be reached, is logged with its
    error and the next one starts anew. ``report`` receives the outcome of every pass.
    """
    run, done = uuid.uuid4().hex, 0
    while passes is None or done < passes:
        started = time.monotonic()
        try:
            shown = refresh(f"{run}-{done}").first()
            outcome = PassOutcome(done, "ok" if shown["total"] else "waiting", shown["total"], shown["pos_pct"], shown["neg_pct"], shown["neu_pct"])
            log.info("refresh in %.1fs: %s", time.monotonic() - started, outcome)
        except Exception:
            outcome = PassOutcome(done, "failed")
            log.exception("refresh pass %d failed; trying again in %s s", done, every_seconds)
        if report is not None:
            report(outcome)
        done += 1
        time.sleep(every_seconds)


def run_refresh_loop(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    every_seconds: float = REFRESH_SECONDS,
    passes: int | None = None,
    read_posts: Callable[[SparkSession, str], DataFrame] = stored_posts,
) -> None:
    """Repeat the refresh pass, pausing every_seconds between passes."""
    run_passes(lambda pass_id: refresh_pass(spark, read_posts(spark, data_dir), out_root, pass_id), every_seconds, passes)


def run_store_refresh_loop(
    spark: SparkSession,
    store: BatchStore | MongoCollectionStore,
    out_root: str,
    every_seconds: float = REFRESH_SECONDS,
    passes: int | None = None,
) -> None:
    """Repeat the refresh pass over an ingest store, pausing every_seconds between passes."""
    run_passes(lambda pass_id: store_refresh_pass(spark, store, out_root, pass_id), every_seconds, passes)


def live_window_steps(window, reports_root: str) -> Callable[[DataFrame, int], None]:
    """An ingest step that updates the recent window and rewrites all reports.

    ``window`` is a RecentWindow over stored posts ordered by arrival (record
    time, partition, offset). Rows without a usable event time are dropped
    from the snapshot before the reports, after the window cut.
    """
    newest_first = [
        F.col("datetime").desc(), F.col("record_time").desc(), F.col("partition").desc(), F.col("offset").desc()
    ]

    def step(labelled: DataFrame, batch_id: int) -> None:
        snapshot = window.update(labelled, batch_id)
        write_reports(drop_invalid_time(snapshot), reports_root, newest_first)

    return step
