"""Connected components of a link table, in a few rounds of joins and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonepulse.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id that can be reached.

    Each round points every id to its smallest neighbour, follows these pointers
    to their ends, and merges what meets there; only links between different ends
    go on to the next round. Every table is keyed by unique ids on one side of a
    join, so a hub with many links is split like any skewed key. Nulls link nothing.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        ends = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("end")).checkpoint()
        moving = True
        while moving:
            step = ends.select(F.col("id").alias("end"), F.col("end").alias("next"))
            ends = ends.join(step, "end").select("id", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")).checkpoint()
            moving = not ends.where("moved").isEmpty()
            ends = ends.select("id", "end")
        merged = edges.join(ends.select(F.col("id").alias("a"), F.col("end").alias("end_a")), "a").join(ends.select(F.col("id").alias("b"), F.col("end").alias("end_b")), "b")
        edges = merged.where("end_a <> end_b").select(F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")).distinct().checkpoint()
        if first:
            labels, first = ends.select("id", F.col("end").alias("component")), False
        else:
            onward = ends.select(F.col("id").alias("component"), "end")
            labels = labels.join(onward, "component", "left").select("id", F.coalesce("end", "component").alias("component")).checkpoint()
    return labels
