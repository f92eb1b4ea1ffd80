"""Prepare a text corpus for training: filter, deduplicate and pack documents.

Every stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents, so a lost executor costs one
stage's tasks at most. All stages but the last return the columns of ``documents``.

Rows count one by one, also where they repeat an id: stages that compare documents
number the rows of the stored table they read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.llm.packing import pack_documents
from tonepulse.llm.passage_dedup import remove_repeated_passages
from tonepulse.llm.quality_rules import keep_good
from tonepulse.llm.simhash import near_duplicates
from tonepulse.llm.toxicity import TOXIC_FROM, fit_on_labels, severity
from tonepulse.sources.tables import table_path
from tonepulse.workspace import new_run_folder

ROW = "_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the ordinal model does not grade as toxic."""
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(severity(F.col("text"), model)["toxic_probability"] < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    copies = near_duplicates(rows, id_col=ROW).where(F.col(ROW) != F.col("component_id")).select(ROW)
    return rows.join(copies, ROW, "left_anti").drop(ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; n_chars follows the text."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    cut = remove_repeated_passages(rows, id_col=ROW)
    return cut.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
