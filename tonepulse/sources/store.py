"""The post store and other tables that jobs rewrite safely.

BatchStore keeps one folder per micro-batch id, so writing a batch id again
replaces that batch and never adds rows: replays are idempotent.
VersionedTable writes each new content as a new folder and commits it by
appending a small marker, so readers see the old or the new content, never a
mix; compactions go through it.
KeyRangeTable does the same for parts of a table, so a merge only rewrites the key
ranges it changes.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonepulse.schemas import INGESTED_POST

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"


class BatchStore:
    """A parquet table with one folder per batch id: ``root/batch_id=N``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={int(batch_id)}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> int:
        """Write one batch under its id, replacing an earlier write of that id.

        An empty batch writes nothing. Returns the rows written, counted from
        the written files' metadata (no data is read back).
        """
        if batch.isEmpty():
            log.info("batch %s is empty; nothing written", batch_id)
            return 0
        batch.write.mode("overwrite").parquet(self.batch_path(batch_id))
        written = self.read_batch(batch_id).count()
        log.info("batch %s: %d rows written", batch_id, written)
        return written

    def write_batches(self, batches: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
        """Write many batches in one job, each id replacing its own folder only.

        Ids without rows write nothing. Returns the rows written per batch id,
        counted from the written files' metadata.
        """
        (
            batches.withColumnRenamed(batch_column, BATCH_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.root)
        )
        return self.read().groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))

    def read(self) -> DataFrame:
        """Every stored row with its batch id."""
        df = self.spark.read.parquet(self.root)
        return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.batch_path(batch_id))

    def newest_batches(self, rows: int) -> DataFrame:
        """The rows of the newest batches that together hold at least ``rows`` rows.

        Batch ids grow with arrival, so these batches hold the newest rows.
        Every stored batch has at least one row, so the newest ``rows`` batches
        always suffice: rows per batch come from the files' metadata, a
        distributed top-k keeps those batches, and the running count runs over
        at most ``rows`` small rows. The chosen batches are then read through
        partition pruning instead of scanning the whole store.
        """
        per_batch = self.read().groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("_rows"))
        newest = per_batch.orderBy(F.col(BATCH_COLUMN).desc()).limit(rows)
        newer = Window.orderBy(F.col(BATCH_COLUMN).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = newest.withColumn("_newer_rows", F.sum("_rows").over(newer))
        # The oldest batch needed is the newest one at which the running count reaches rows.
        enough = running.where(F.col("_newer_rows") >= rows).agg(F.max(BATCH_COLUMN)).first()[0]
        store = self.read()
        return store if enough is None else store.where(F.col(BATCH_COLUMN) >= F.lit(int(enough)))


class VersionedTable:
    """A table whose content is replaced atomically by committing new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "VersionedTable":
        """Start a new table at ``root`` with an empty version log."""
        table = cls(spark, root)
        spark.createDataFrame([], "version long").coalesce(1).write.mode("errorifexists").json(table._log)
        return table

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={int(version)}"

    def current_version(self) -> int | None:
        """The last committed version, or None before the first commit."""
        try:
            row = self.spark.read.schema("version long").json(self._log).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None) -> DataFrame:
        """The content of a version, by default the last committed one."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"nothing committed in {self.root}")
        return self.spark.read.parquet(self.version_path(v))

    def commit(self, content: DataFrame, partition_by: list[str] | None = None, current: int | None = None) -> int:
        """Write content as the next version, then make it current.

        ``current`` is the version the content was derived from, when known.
        """
        if current is None:
            current = self.current_version()
        version = 0 if current is None else current + 1
        writer = content.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(self._log)
        return version

    def merge(self, updates: DataFrame, keys: list[str]) -> int:
        """Upsert by key: matching rows are replaced, new keys inserted, none deleted.

        Rows of ``updates`` with the same key must be copies of each other.
        Merging the same updates again yields the same content.
        """
        fresh = updates.dropDuplicates(keys)
        current = self.current_version()
        if current is None:
            return self.commit(fresh)
        kept = self.read(current).join(fresh.select(*keys), keys, "left_anti")
        return self.commit(kept.unionByName(fresh), current=current)

    def compact(self, columns: list[str] | None = None, files: int | None = None) -> int:
        """Rewrite the current content as a new version in few large files.

        Without ``files`` Spark packs the small input files into read splits of
        up to spark.sql.files.maxPartitionBytes and writes one file per split,
        with no shuffle; ``files`` coalesces to that many files instead.
        """
        current = self.current_version()
        content = self.read(current)
        if columns:
            content = content.select(*columns)
        if files:
            content = content.coalesce(files)
        return self.commit(content, current=current)


class MongoCollectionStore:
    """The post store as a MongoDB collection, through the MongoDB Spark connector.

    Rows are written with a deterministic ``_id`` built from ``id_columns``
    and replaced on write, so a replayed batch overwrites its own documents
    instead of adding copies. Needs the ``mongo-spark-connector`` package on
    the classpath. Offers the same write_batch, read and newest_batches as BatchStore.
    """

    def __init__(self, spark: SparkSession, uri: str, database: str, collection: str, id_columns: list[str]):
        self.spark = spark
        self.options = {"connection.uri": uri, "database": database, "collection": collection}
        self.id_columns = id_columns

    def write_batch(self, batch: DataFrame, batch_id: int) -> int:
        rows = batch.count()
        if rows == 0:
            return 0
        doc_id = F.concat_ws("-", *[F.col(c).cast("string") for c in self.id_columns])
        documents = batch.withColumn("_id", doc_id).withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        (
            documents.write.format("mongodb")
            .options(**self.options)
            .option("operationType", "replace")
            .option("idFieldList", "_id")
            .mode("append")
            .save()
        )
        return rows

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read.format("mongodb").options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load()

    def newest_batches(self, rows: int) -> DataFrame:
        """All stored posts; a collection has no folders to skip, so the caller's cut does the rest."""
        return self.read(INGESTED_POST)


class DocumentFolder:
    """A document collection kept as JSON files in a folder, one document per line.

    This is what exports of document databases look like. Fields that a document lacks read
    as null, and unknown ones are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def insert(self, documents: DataFrame) -> None:
        documents.write.mode("append").json(self.path)

    def read(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(self.path)


class KeyRangeTable:
    """A table with unique keys, cut into key ranges that are replaced one by one.

    A manifest names the folder that holds each range now. A merge writes the ranges it
    changes to a new folder and then names them in the manifest with one small file, so
    readers see all of a merge or nothing, and the other ranges keep their files.

    ``key_range`` gives a row's range as a string computed from its keys. Ranges should hold
    an even number of rows; ``bus_range`` cuts bus positions that way.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], key_range: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.key_range = key_range

    def folders(self) -> dict[str, str]:
        """The folder of every range that holds rows."""
        try:
            log = self.spark.read.schema("number long, key_range string, folder string").json(f"{self.root}/manifest")
            newest = log.groupBy("key_range").agg(F.max(F.struct("number", "folder")).alias("newest")).select("key_range", "newest.folder").collect()
        except AnalysisException:
            return {}
        return {r["key_range"]: r["folder"] for r in newest if r["folder"] is not None}

    def read(self, ranges: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some ranges."""
        folders = self.folders()
        wanted = folders if ranges is None else {r: folders[r] for r in ranges if r in folders}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}/key_range={r}" for r, folder in wanted.items()])

    def _ranges(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(self.key_range).distinct().collect()]

    def _replace(self, ranges: list[str], content: DataFrame) -> None:
        folder = uuid.uuid4().hex
        content.withColumn("key_range", self.key_range).repartition("key_range").write.partitionBy("key_range").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("key_range", T.StringType())])).parquet(f"{self.root}/{folder}")
        filled = {r[0] for r in written.select("key_range").distinct().collect()}
        number = time.time_ns()
        entries = [(number, r, folder if r in filled else None) for r in ranges]
        self.spark.createDataFrame(entries, "number long, key_range string, folder string").coalesce(1).write.mode("append").json(f"{self.root}/manifest")

    def merge(self, updates: DataFrame) -> list[str]:
        """Insert new keys and replace the rows of known ones; returns the ranges that changed.

        Rows with the same key must be copies of each other. Updates that the table holds
        already change nothing and rewrite no file.
        """
        columns = self.schema.fieldNames()
        updates = updates.select(*columns).dropDuplicates(self.keys)
        current = self.read(self._ranges(updates))
        held = current.select(*self.keys, F.struct(*columns).alias("_held"))
        new = updates.join(held, self.keys, "left").where(~F.struct(*columns).eqNullSafe(F.col("_held"))).select(*columns)
        changed = self._ranges(new)
        if changed:
            kept = self.read(changed).join(updates.select(*self.keys), self.keys, "left_anti")
            self._replace(changed, kept.select(*columns).unionByName(updates.where(self.key_range.isin(changed))))
        return changed

    def remove(self, keys: DataFrame) -> list[str]:
        """Delete the rows with these keys; returns the ranges that changed."""
        gone = keys.select(*self.keys).distinct()
        held = self.read(self._ranges(gone)).join(gone, self.keys, "left_semi")
        changed = self._ranges(held)
        if changed:
            self._replace(changed, self.read(changed).join(gone, self.keys, "left_anti").select(*self.schema.fieldNames()))
        return changed


def bus_range(rows: int = 1_000_000) -> Column:
    """Ranges of bus positions: so many offsets of one partition each."""
    return F.concat_ws("-", F.col("partition").cast("string"), F.floor(F.col("offset") / rows).cast("string"))
