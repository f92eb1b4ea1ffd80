"""SimHash near-dedup with pivot distance tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles. Fingerprints that differ in at most three bits link.

The bits are cut into blocks, and the Hamming distances of every block to a set of
reference fingerprints are tabled. Three differing bits leave all but three blocks
untouched, so two linked fingerprints have equal distances there; equal distances in
that many blocks make a candidate pair. A candidate whose distances to any whole
reference differ by more than three is discarded, as no such pair can link; the rest
is verified bit by bit. No link is lost.

Equal fingerprints are one node, whatever their number.

Null and blank texts have fingerprint zero. Rows that repeat an id keep it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tonepulse.llm.components import connected_components
from tonepulse.sources.tables import table_path
from tonepulse.workspace import shared_root

SEED = 42
MAX_BITS = 3
#: Two blocks of five are equal in any linked pair: some 25 bits to meet on.
BLOCKS = 5
REFERENCES = [random.Random(i).getrandbits(64) for i in range(8)]


def simhash(text: str, shingle: int, chunk: int = 1 << 16) -> int:
    """Signed 64-bit fingerprint of lower-cased (A-Z) white-space separated words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, chunk):
        hashes = [xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(start, min(start + chunk, n))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def linked_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``max_bits`` bits; nodes (id, fingerprint) are distinct."""
    fp = F.col("fingerprint")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    table = [[F.bit_count(fp.bitwiseXOR(_long(r)).bitwiseAND(_long(m))) for r in REFERENCES] for m in masks]
    tabled = nodes.select("id", "fingerprint", *[F.xxhash64(*row).alias(f"block{i}") for i, row in enumerate(table)], *[F.bit_count(fp.bitwiseXOR(_long(r))).alias(f"to{i}") for i, r in enumerate(REFERENCES)])
    meeting = list(combinations(range(blocks), blocks - max_bits))
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.xxhash64(*[F.col(f"block{b}") for b in way]).alias("key")) for i, way in enumerate(meeting)])
    sides = tabled.select("id", "fingerprint", *[f"to{i}" for i in range(len(REFERENCES))], F.explode(keys).alias("k")).select("*", "k.way", "k.key").drop("k").checkpoint()
    a, b = sides.alias("a"), sides.alias("b")
    far = F.greatest(*[F.abs(F.col(f"a.to{i}") - F.col(f"b.to{i}")) for i in range(len(REFERENCES))])
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    met = (F.col("a.way") == F.col("b.way")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
    return a.join(b, met & (far <= max_bits) & close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): the smallest id that links of close fingerprints reach."""
    shared_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    reached = connected_components(linked_fingerprints(nodes, max_bits))
    classes = nodes.join(reached, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near copies."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
