"""Spread CPU-heavy per-row work over every core.

A table stored as one large parquet row group is scanned by a single task,
so parsing or tokenising it would run on one core. When a DataFrame has fewer
partitions than the cluster's default parallelism, rows are hash-partitioned
by their key first; a large input already split into many partitions is left
as it is, so no shuffle is added at scale. Partitioning by the key also lets a
following aggregation or join on that key reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition to the default parallelism (by ``keys``) if the input has fewer partitions.

    A streaming DataFrame is returned unchanged.
    """
    if df.isStreaming:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (PySparkNotImplementedError, AttributeError):
        # Sessions without RDD access (Spark Connect) leave the layout to Spark.
        return df
    if current >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
