"""Best-fit packing: put tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. Full pieces
fill a sequence each. The others are dealt into lots of a few thousand pieces, and
a grouping genetic algorithm packs each lot. A solution is a set of bins. A child
takes over the fullest bins of one parent, drops the other parent's bins that
repeat any of their pieces, and places the pieces left over by best fit. Several
islands work on a lot with different random choices; between epochs each island's
best solution migrates to its neighbour. A lot at the lower bound of bins is done.

Every lot may leave one bin half empty, so those bins are opened and packed again
together until one lot holds them all. An opened bin stays in one lot, and a new lot
takes in two at least: the lots become fewer even where each fills a single bin, as
thousands of one-word documents do.

Null text is an empty document; with its end mark it has one token. Repeated rows
are packed as often as they come.
"""

from __future__ import annotations

import os
import random
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonepulse.sources.tables import table_path
from tonepulse.workspace import shared_root

CAPACITY = 4096
END_MARK = 1
LOT = 4000
ISLANDS = 2
EPOCHS = 2
#: Pieces of words remembered by each Python worker, twice; some 100 MB at most.
MAX_REMEMBERED = 200_000
#: Texts encoded together.
TOGETHER = 32
#: A run of letters, or a word's rest from its first other character on. The tokenizer encodes these parts apart.
PIECES = re.compile(r"[^\W\d_]+|\S+")
#: White space to Python only.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordTokens:
    """Ids of a lower-casing tokenizer that splits texts at white space and marks, remembered piece by piece."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        # The same model without the steps that change nothing in lower-case runs of letters.
        self.run_tokenizer = Tokenizer(self.tokenizer.model)
        self.run_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        last = [i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]
        self.ends_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_piece[last] = True
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        # The fast way leaves out where in the text each token stands.
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _piece_ids(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Runs of letters go through the model as one text, where every run's last token shows."""
        runs = [p for p in pieces if p.isalpha()]
        others = [p for p in pieces if not p.isalpha()]
        ids = np.array(self.run_tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_piece[ids]) + 4).tolist()
        if len(ends) != len(runs):
            runs, ends, others = [], [], pieces
        data = ids.tobytes()
        return dict(zip(runs, [data[a:b] for a, b in zip([0, *ends], ends)])) | dict(zip(others, self._ids(others)))

    def _remember(self, new: set[str]) -> None:
        known = new & self.older.keys()
        self.pieces.update([(p, self.older[p]) for p in known])
        self.pieces.update(self._piece_ids(list(new - known)))

    def _folded(self, text: str) -> str | None:
        """The text in lower case, or None if only the tokenizer itself folds it right."""
        # The tokenizer lowers each letter by itself, Python a capital sigma by its place in the word.
        folded = text.replace("Σ", "σ").lower()
        # The tokenizer joins letters and accents before it lowers them, so loose accents are left to it.
        if not unicodedata.is_normalized("NFC", folded) or any(c in text for c in SEPARATORS):
            return None
        return folded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of a few texts, whose new pieces are encoded together."""
        if len(self.pieces) > MAX_REMEMBERED:
            # Pieces in use move over from the older ones when they are needed next.
            self.older, self.pieces = self.pieces, {}
        folded = [self._folded(t) for t in texts]
        split = [PIECES.findall(t) if t is not None else [] for t in folded]
        new = set().union(*split).difference(self.pieces)
        if new:
            self._remember(new)
        return [
            self._ids([text])[0] if whole is None else b"".join(map(self.pieces.__getitem__, pieces))
            for text, whole, pieces in zip(texts, folded, split)
        ]


@lru_cache(maxsize=2)
def _loaded(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Ids as little-endian unsigned 32-bit integers, each document closed by the end mark."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens, end = _loaded(tokenizer_file), END_MARK.to_bytes(4, "little")
        for texts in batches:
            groups = (texts.iloc[i : i + TOGETHER].tolist() for i in range(0, len(texts), TOGETHER))
            yield pd.Series([found + end for group in groups for found in tokens.encode(group)], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def cut(docs: DataFrame, ids_col: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the other columns, piece, start, length and the checksum of its ids."""
    pieces = docs.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.octet_length(ids_col) / 4 - 1) / capacity).cast("int"))))
    part = F.substr(ids_col, F.col("piece") * 4 * capacity + 1, F.lit(4 * capacity))
    return pieces.select(
        *[c for c in docs.columns if c != ids_col],
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length(part) / 4).cast("long").alias("length"),
        F.crc32(part).alias("ids_crc32"),
    )


class Bins:
    """Bins under construction; a bit mask of the free space in them finds the best fit."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.by_free: dict[int, list[int]] = {}
        self.mask = 0

    def _offer(self, bin_no: int, free: int) -> None:
        self.by_free.setdefault(free, []).append(bin_no)
        self.mask |= 1 << free

    def add_bin(self, items: list[int]) -> None:
        self.bins.append(list(items))
        self._offer(len(self.bins) - 1, self.capacity - sum(self.sizes[i] for i in items))

    def place(self, items: list[int]) -> None:
        """Each item goes where it leaves the least space; a new bin opens if none has room."""
        for i in items:
            size = self.sizes[i]
            room = self.mask >> size
            if not room:
                self.add_bin([i])
                continue
            free = size + (room & -room).bit_length() - 1
            bin_no = self.by_free[free].pop()
            if not self.by_free[free]:
                self.mask ^= 1 << free
            self.bins[bin_no].append(i)
            self._offer(bin_no, free - size)


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then more uneven ones, as a nearly empty bin can be emptied next."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(giver: list[list[int]], taker: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    ranked = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))
    injected = [b for b in ranked[: max(1, len(ranked) // 2)] if rng.random() < 0.7] or ranked[:1]
    taken = {i for b in injected for i in b}
    child = Bins(sizes, capacity)
    for b in injected:
        child.add_bin(b)
    displaced = []
    for b in taker:
        if taken.isdisjoint(b):
            child.add_bin(b)
        else:
            displaced += [i for i in b if i not in taken]
    child.place(sorted(displaced, key=lambda i: -sizes[i]))
    return child.bins


def evolve(sizes: list[int], elites: list[list[list[int]]], capacity: int, seed: int, population: int = 4, generations: int = 6) -> list[list[int]]:
    """The best packing of one lot after some generations, starting from ``elites`` and best-fit solutions."""
    rng, bound = random.Random(seed), -(-sum(sizes) // capacity)
    pool = list(elites)
    while len(pool) < population and not any(len(s) <= bound for s in pool):
        start = Bins(sizes, capacity)
        blur = 0.0 if not pool else 0.1
        start.place(sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + blur * rng.random())))
        pool.append(start.bins)
    rank = lambda s: fitness(s, sizes, capacity)
    for _ in range(generations):
        pool.sort(key=rank, reverse=True)
        if len(pool[0]) <= bound:
            break
        giver, taker = pool[0], pool[rng.randrange(1, len(pool))]
        children = [crossover(a, b, sizes, capacity, rng) for a, b in ((giver, taker), (taker, giver))]
        pool = sorted([*pool, *children], key=rank, reverse=True)[:population]
    return max(pool, key=rank)


def _evolved(capacity: int) -> Column:
    """Function of (sizes, elites, seed) columns; a solution lists each item's bin."""

    @F.pandas_udf("array<int>")
    def best(sizes: pd.Series, elites: pd.Series, seeds: pd.Series) -> pd.Series:
        found = []
        for lot, solutions, seed in zip(sizes, elites, seeds):
            lot, known = [int(n) for n in lot], []
            for solution in solutions:
                bins: dict[int, list[int]] = {}
                for i, b in enumerate(solution):
                    bins.setdefault(int(b), []).append(i)
                known.append(list(bins.values()))
            where = [0] * len(lot)
            for b, items in enumerate(evolve(lot, known, capacity, int(seed))):
                for i in items:
                    where[i] = b
            found.append(where)
        return pd.Series(found, dtype=object)

    return best


def _pack_lots(items: DataFrame, capacity: int) -> DataFrame:
    """(id, length, lot, bin) for items (id, length, lot) below the capacity."""
    best = _evolved(capacity)
    lots = items.groupBy("lot").agg(F.sort_array(F.collect_list(F.struct("length", "id"))).alias("items"))
    islands = lots.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).repartition("lot", "island")
    none = F.array().cast("array<array<int>>")
    state = islands.withColumn("best", best(F.col("items.length"), none, F.col("island")))
    for epoch in range(1, EPOCHS):
        # Each island goes on with its own best solution and its neighbour's.
        ring = Window.partitionBy("lot").orderBy("island")
        neighbour = F.coalesce(F.lag("best").over(ring), F.last("best").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        migrated = state.withColumn("elites", F.array("best", neighbour))
        state = migrated.select("lot", "island", "items", best(F.col("items.length"), F.col("elites"), F.col("island") + epoch * ISLANDS).alias("best"))
    winner = state.groupBy("lot").agg(F.min_by(F.struct("items", "best"), F.struct(F.array_max("best"), "island")).alias("w"))
    entries = F.transform("w.items", lambda item, i: F.struct(item["id"].alias("id"), item["length"].alias("length"), F.get("w.best", i).alias("bin")))
    return winner.select("lot", F.explode(entries).alias("e")).select("e.id", "e.length", "lot", "e.bin")


def pack(items: DataFrame, capacity: int = CAPACITY, lot: int = LOT) -> DataFrame:
    """Give every item (id, length) a sequence and a place in it: (id, sequence_id, offset).

    Ids are unique longs and lengths lie between 1 and ``capacity``. Sequence ids
    are arbitrary numbers. ``items`` is read several times, so pass a stored table.
    """
    shared_root(items.sparkSession)
    packed = items.where(F.col("length") == capacity).select("id", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = items.where(F.col("length") < capacity).select("id", "length")
    count, round_no = rest.count(), 0
    n_lots = -(-count // lot)
    rest = rest.withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(max(n_lots, 1))))
    while count:
        lots = _pack_lots(rest, capacity).checkpoint()
        closed, count = lots, 0
        if n_lots > 1:
            # The emptiest bin of each lot is opened again.
            fills = lots.groupBy("lot", "bin").agg(F.sum("length").alias("fill"))
            opened = fills.groupBy("lot").agg(F.min_by("bin", "fill").alias("opened"))
            marked = lots.join(opened, "lot").checkpoint()
            closed, rest = marked.where("bin <> opened"), marked.where("bin = opened")
            count = rest.count()
            # As many opened bins as fill a lot with items on average.
            together = max(2, lot * n_lots // count)
            rest = rest.select("id", "length", F.floor(F.col("lot") / together).alias("lot"))
            n_lots = -(-n_lots // together)
        before = Window.partitionBy("lot", "bin").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        number = F.lit(round_no << 56) + F.shiftleft(F.col("lot").cast("long"), 16) + F.col("bin")
        packed = packed.unionByName(closed.select("id", number.alias("sequence_id"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
        round_no += 1
    return packed


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: document id, piece, start, length, ids_crc32, sequence_id and offset."""
    shared_root(docs.sparkSession)
    ids = docs.select(F.col(id_col), token_ids(F.col(text_col), tokenizer_file).alias("token_ids"))
    pieces = cut(ids, "token_ids", capacity).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    return pieces.join(pack(pieces.select("id", "length"), capacity), "id").drop("id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens: each piece's place and checksum."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
