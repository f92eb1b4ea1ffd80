"""Embedding near-dedup by sorted projection passes.

A pass hashes every vector to the signs of random projections and sorts the
vectors by these bits. Near copies share long prefixes, so they stand close to each
other; each vector is compared with its next neighbours in the order. Several passes
with other projections find the pairs that one pass keeps apart. How many it takes
follows from the number of vectors, the width of the window and the recall asked for.

The order is cut into blocks of fixed size that overlap by one window, so no task
holds more than a block. Equal vectors are one node, whatever their number. A crowd
of near copies may be wider than a window; the passes then still chain it together,
and all links inside each component are counted exactly afterwards, block by block.

Vectors that are null, empty, zero, or hold a null or non-finite component link
with nothing; nor do vectors of different lengths.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonepulse.llm.components import connected_components
from tonepulse.sources.tables import table_path
from tonepulse.workspace import shared_root

WINDOW = 64
BLOCK = 2048
BITS = 63


def passes_needed(n: int, threshold: float, recall: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the threshold has met with the given probability."""
    same_bit = 1 - math.acos(threshold) / math.pi
    together = same_bit ** max(math.log2(max(n, 2) / window), 1)
    return max(2, math.ceil(math.log(1 - recall) / math.log(1 - together)))


@lru_cache(maxsize=8)
def _projections(length: int, passes: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((length, passes * BITS))


def _stack(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(passes: int):
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            signs = (_stack(vectors.iloc[at]) @ _projections(int(length), passes) > 0).reshape(len(at), passes, BITS)
            values = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            for i, row in zip(at, values):
                out.iat[i] = row
        return out

    return keys


def _forest(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of the pairs, those that connect something not yet connected."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[y] = x
            kept.append((a, b))
    return kept


def _compare(threshold: float, window: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("rank")
        ids, found = block["id"].to_numpy(), []
        lengths = block["embedding"].map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            x = _stack(block["embedding"].iloc[at])
            for step in range(1, min(window, len(at) - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= threshold)
                found.append(np.stack([at[near], at[near + step]], axis=1))
        pairs = _forest(np.concatenate(found), len(ids)) if found else []
        return pd.DataFrame({"a": [ids[a] for a, _ in pairs], "b": [ids[b] for _, b in pairs]}, dtype="int64")

    return links


def window_links(nodes: DataFrame, threshold: float, passes: int, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between neighbours in the sorted passes, enough to connect all that were found."""
    keyed = nodes.select("id", F.posexplode(_keys(passes)("embedding")).alias("pass", "key"))
    # Ids within a partition count up in its order; adding what earlier partitions hold gives the rank.
    ordered = keyed.repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id").select("id", F.monotonically_increasing_id().alias("place")).checkpoint()
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    ranked = ordered.withColumn("part", part).join(F.broadcast(offsets), "part").select("id", (F.col("offset") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("rank"))
    number = F.floor(F.col("rank") / block)
    inside = F.when((F.col("rank") % block < window) & (number > 0), F.array(number - 1, number)).otherwise(F.array(number))
    blocks = ranked.select("id", "rank", F.explode(inside).alias("block")).join(nodes.select("id", "embedding"), "id")
    return blocks.groupBy("block").applyInPandas(_compare(threshold, window), "a long, b long")


def _count(threshold: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        left = group if group["left"].all() else group[group["left"]]
        right = group if left is group else group[~group["left"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": []}).astype("int64")
        # Components are connected by links, so all vectors of one have the same length.
        rows = []
        for length in np.unique(left["embedding"].map(len)):
            a, b = left[left["embedding"].map(len) == length], right[right["embedding"].map(len) == length]
            if len(a) and len(b):
                near = (_stack(a["embedding"]) @ _stack(b["embedding"]).T >= threshold) & (a["component"].to_numpy()[:, None] == b["component"].to_numpy())
                if left is right:
                    np.fill_diagonal(near, False)
                    rows.append(pd.DataFrame({"id": a["id"], "links": near @ b["copies"].to_numpy()}))
                else:
                    rows += [pd.DataFrame({"id": a["id"], "links": near @ b["copies"].to_numpy()}), pd.DataFrame({"id": b["id"], "links": near.T @ a["copies"].to_numpy()})]
        return pd.concat(rows) if rows else pd.DataFrame({"id": [], "links": []}).astype("int64")

    return links


def direct_links(members: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """(id, links): for members (id, component, copies, embedding), how many vectors of the component each links with.

    Small components share a task. A large one is cut into blocks, and every pair
    of its blocks is one task's matrix product.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size")).checkpoint()
    total = sizes.where(F.col("size") <= block).agg(F.sum("size")).first()[0] or 0
    sized = members.join(sizes, "component")
    n_blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("id"), n_blocks)
    bundle = F.pmod(F.xxhash64("component"), F.lit(-(-total // block) or 1))
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), n_blocks - 1), lambda o: F.struct(F.col("component").alias("group"), F.least(own, o).alias("i"), F.greatest(own, o).alias("j"), (own <= o).alias("left"), (own == o).alias("same")))
    alone = F.array(F.struct(bundle.alias("group"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j"), F.lit(True).alias("left"), F.lit(True).alias("same")))
    dealt = sized.select("id", "component", "copies", "embedding", F.explode(F.when(n_blocks > 1, tasks).otherwise(alone)).alias("t")).select("id", "component", "copies", "embedding", "t.*")
    return dealt.groupBy("group", "i", "j").applyInPandas(_count(threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept): links at or above the cosine threshold; the smallest id of a component is kept."""
    shared_root(vectors.sparkSession)
    v = F.col(vector_col)
    usable = F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    table = vectors.select(F.col(id_col).alias("id"), F.when(usable, v).alias("embedding"))
    # Adding zero makes -0.0 and 0.0 the same key.
    valid = table.where("embedding is not null").withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    nodes = valid.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    links = window_links(nodes, threshold, passes_needed(nodes.count(), threshold, recall)).checkpoint()
    reached = connected_components(links)
    members = nodes.join(reached, "id").select("id", "component", "copies", "embedding").checkpoint()
    counted = direct_links(members, threshold)
    classes = nodes.join(reached, "id", "left").join(counted, "id", "left").select("embedding", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    linked = valid.join(classes, "embedding").select("id", "n_links", "component_id")
    alone = table.where("embedding is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: each vector's direct links, its component and whether it is kept."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding"))
