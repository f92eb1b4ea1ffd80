"""Read the project's tables under their declared column types.

Tables are parquet files named ``<table>.parquet`` in one data folder. Each
reader selects and casts the declared columns, so Spark prunes the rest at the
scan and downstream code can rely on the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonepulse.schemas import ANNOTATION, ARCHIVED_POST, BUS_RECORD, LEXICON, STORED_POST


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table and cast its columns to the declared schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "stored_posts"), STORED_POST)


def bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "post_stream"), BUS_RECORD)


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "post_archive"), ARCHIVED_POST)


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "annotations"), ANNOTATION)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "lexicon"), LEXICON)
