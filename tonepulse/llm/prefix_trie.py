"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. Each conversation is read once, turn by turn, and every prefix gets a
digest made of its parent's digest and its last turn, so equal prefixes meet whatever
conversation they come from.

Sums over subtrees are taken in shards. A node with more members than a shard may hold
belongs to the crown; as members are rows, the crown is small whatever the input. Below it
every subtree lies within one shard. There a minimal perfect hash gives each digest a slot,
checked against the digest itself; counts are scattered into flat arrays, and each depth,
deepest first, is added to its parents' slots. The crown is summed last, the same way.

Turns go by their number, a null number first; turns that share a number stand in a fixed
order. Null roles and texts are empty, and repeated rows are turns of their own. Rows
without a conversation id are left out. A table without rows has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonepulse.workspace import shared_root

ROOT = bytes(16)
#: Members from which on a node belongs to the crown, and nodes that share a task.
SHARD_MEMBERS = 20_000
SHARD_NODES = 100_000
#: Most nodes of the crown.
CROWN_NODES = 50_000
PATH = "conv_id long, node binary, parent binary, depth long, chars long, last boolean"
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """Minimal perfect hash of distinct 16-byte digests: slots 0 to n-1, one each.

    Digests that fall alone on a place of a level take it; the others try the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + used))
            used += int(alone.sum())
            left = left[~alone[place]]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(digests[left], level, len(alone))
            hit = alone[place]
            slots[left[hit]] = rank[place[hit]]
            left = left[~hit]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table does not hold."""
        slots = self._slots(digests)
        return np.where((slots >= 0) & (self.digests[slots] == digests).all(axis=1), slots, -1) if len(self.digests) else slots


def _digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join([bytes(d) if d is not None else b"\xff" * 16 for d in column]), np.uint64).reshape(-1, 2)


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation and prefix, the empty one included, from turns in order."""
    columns = ["conv_id", "node", "parent", "depth", "chars", "last"]
    conv, node, depth, rows = None, ROOT, 0, []
    for batch in batches:
        for c, turn, chars in zip(batch["conv_id"].tolist(), batch["turn_digest"], batch["chars"].tolist()):
            if c != conv:
                if rows:
                    rows[-1][5] = True
                conv, node, depth = c, ROOT, 0
                rows.append([c, ROOT, None, 0, 0, False])
            if turn is not None:
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                rows.append([c, node, parent, depth, int(chars), False])
        # Whether the last row ends its conversation shows with the next batch.
        yield pd.DataFrame(rows[:-1], columns=columns)
        rows = rows[-1:]
    if rows:
        rows[0][5] = True
        yield pd.DataFrame(rows, columns=columns)


def prefixes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: conv_id, node, parent, depth, chars of its last turn, and whether it is the whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select("conv_id", "turn", digest.alias("turn_digest"), F.length(text).cast("long").alias("chars"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "turn_digest")
    return ordered.select("conv_id", "turn_digest", F.coalesce("chars", F.lit(0)).alias("chars")).mapInPandas(_prefixes, PATH)


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and saved tokens of every node of a shard; its columns hold what comes from outside."""
    keys = _digests(nodes["node"])
    table = SlotTable(keys)
    slot, parent = table.slots(keys), np.empty(len(keys), np.int64)
    parent[slot] = table.slots(_digests(nodes["parent"]))

    def scattered(values: np.ndarray) -> np.ndarray:
        flat = np.empty(len(keys), np.int64)
        flat[slot] = values
        return flat

    depth, conv, children, leaves = (scattered(nodes[c].to_numpy()) for c in ("depth", "conv_id", "n_children", "n_leaves"))
    saved = scattered(nodes["saved_tokens"].to_numpy() + (nodes["n_convs"].to_numpy() - 1) * nodes["chars"].to_numpy())
    inside = np.flatnonzero(parent >= 0)
    np.add.at(children, parent[inside], 1)
    leaves[children == 0] = 1
    inside = inside[np.argsort(-depth[inside], kind="stable")]
    for at in np.split(inside, np.flatnonzero(np.diff(depth[inside])) + 1):
        for sums in (leaves, saved):
            np.add.at(sums, parent[at], sums[at])
    parent_conv = pd.Series(conv[parent[slot]]).where(parent[slot] >= 0).astype("Int64")
    out = nodes[["node", "parent", "depth", "conv_id", "n_convs"]].reset_index(drop=True)
    return out.assign(parent_conv_id=parent_conv, n_children=children[slot], n_leaves=leaves[slot], saved_tokens=saved[slot])


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby("node", sort=False)["conv_id"].agg(first="min", ids=lambda c: ",".join(map(str, c))).reset_index()


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for n, ids in zip(batch["node"], batch["ids"]):
            if n != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def ending_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the conversations that end at a node, ids in rising order.

    Ranges of the order are joined to text in parallel; one task then hashes a node's few long texts.
    """
    ends = paths.where("last").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ends.mapInPandas(_joined_ids, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInPandas(_hashed_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations (conv_id, turn, role, text).

    ``members`` (conv_id) may name further conversations, which have no turns. A node goes by its
    smallest member and its depth. ``saved_tokens`` sums over its subtree what each node's last turn
    would cost again in every member but one, in characters.
    """
    shared_root(turns.sparkSession)
    paths = prefixes(turns, members).checkpoint()
    # Members of all nodes add up to the rows, so no more than CROWN_NODES have more than this.
    most = max(SHARD_MEMBERS, paths.count() // CROWN_NODES)
    crown = paths.groupBy("node").count().where(F.col("count") > most).select("node", F.lit(True).alias("in_crown")).checkpoint()
    marked = paths.join(F.broadcast(crown), "node", "left")
    path = Window.partitionBy("conv_id").orderBy("depth")
    shard = F.when(F.col("in_crown").isNull(), F.first(F.when(F.col("in_crown").isNull(), F.col("node")), ignorenulls=True).over(path))
    sharded = marked.select("conv_id", "node", "parent", "depth", "chars", shard.alias("shard"))
    nodes = sharded.groupBy("node", "parent", "depth", "chars", "shard").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint()
    none = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    bundles = -(-nodes.count() // SHARD_NODES) or 1
    below = nodes.where("shard is not null").select("*", *none, F.pmod(F.xxhash64("shard"), F.lit(bundles)).alias("bundle"))
    light = below.groupBy("bundle").applyInPandas(_subtree_sums, NODE).checkpoint()
    given = light.where("parent_conv_id is null").groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    top = nodes.where("shard is null").join(given.withColumnRenamed("parent", "node"), "node", "left").select("node", "parent", "depth", "chars", "conv_id", "n_convs", *sums)
    heavy = top.groupBy().applyInPandas(_subtree_sums, NODE).checkpoint()
    above = F.broadcast(heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    found = light.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above").unionByName(heavy)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.join(ending_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
