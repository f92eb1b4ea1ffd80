"""Top-k rows per group, and ranks over a whole table.

``row_number() <= k`` over a window is planned by Spark with a partial group
limit before the shuffle (WindowGroupLimit), so every task sends at most k rows
per group: a group holding a third of all rows does not land whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonepulse.workspace import shared_root


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first k rows of each group by ``order`` (a total order), ranked from 1."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows overall by ``order``, ranked from 1 (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def with_rank(df: DataFrame, keys: Sequence[str], rank: str = "rank") -> DataFrame:
    """Number all rows from 0 in the order of unique ``keys``, without a single-task sort.

    Rows are sorted in ranges, numbered inside each, and every range adds the rows of
    those before it. Pass narrow rows, as the numbered ones are stored.
    """
    shared_root(df.sparkSession)
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # An id is the partition's number, then the row's place in it.
    part, inside = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    ranked = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, F.col("_before") + inside).drop("_place", "_part", "_before")
