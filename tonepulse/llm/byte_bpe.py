"""Byte-level BPE: texts to token ids and back, by a rank file in tiktoken's format.

A text is first cut by the split pattern. Within a piece, an Aho-Corasick
automaton over the vocabulary (bytes read as Latin-1 characters) finds the
longest token at every position. The encoder takes the longest one, falls back
to shorter ones, and steps back where none fits; a token fits when it can stand
next to the one before it, that is, when merging the two tokens' bytes gives
those two again. These answers are remembered, and no position is tried again
once it has failed, so the work is linear in the length of the piece. The ids
equal those of merging pairs by rank.

Ids travel as binary columns of little-endian unsigned 32-bit integers. A null
text is empty and has no ids. Whole texts are encoded, however long.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonepulse.sources.tables import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and neighbouring tokens remembered by each Python worker, some 200 MB at most.
MAX_REMEMBERED = 400_000


def read_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class Remembered(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(word) <= 40:
            self[word] = ids
        return ids


class Encoder:
    """Texts to ids of one vocabulary."""

    def __init__(self, rank_file: str):
        self.rank = read_ranks(rank_file)
        self.automaton = ahocorasick.Automaton()
        for token in self.rank:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.words = Remembered(self._word)
        self.pieces = regex.compile(PATTERN).findall

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge neighbours by lowest rank until none is left; only for the few bytes of two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(parts[i] + parts[i + 1], len(self.rank)), i) for i in range(len(parts) - 1))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) >= MAX_REMEMBERED:
                self.fits.clear()
            found = self.fits[pair] = self._merged(left + right) == [left, right]
        return found

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.rank:
            return [self.rank[data]]
        longest = [0] * len(data)
        for end, length in self.automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = max(longest[end - length + 1], length)
        chosen: list[bytes] = []
        dead = set()  # ends that lead nowhere
        at, length = 0, longest[0]
        while at < len(data):
            while length:
                token = data[at : at + length]
                if at + length not in dead and token in self.rank and (not chosen or self._fit(chosen[-1], token)):
                    break
                length -= 1
            if length:
                chosen.append(token)
                at += length
                length = longest[at] if at < len(data) else 0
            else:
                dead.add(at)
                length = len(chosen.pop())
                at -= length
        return [self.rank[token] for token in chosen]

    def _word(self, text: str) -> bytes:
        """Ids of text that the split pattern never joins to what stands around it."""
        ids = [i for piece in self.pieces(text) for i in self.encode_piece(piece.encode())]
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        # No piece continues from a non-space to a space, so single spaces cut the text into words.
        if re.search(r" \s|\s ", text):
            words = regex.findall(r"\s*\S+|\s+", text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + w for w in rest]]
        return b"".join(map(self.words.__getitem__, words))


class Decoder:
    """Ids of one vocabulary to bytes."""

    def __init__(self, rank_file: str):
        self.token = {rank: token for token, rank in read_ranks(rank_file).items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> Encoder:
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def _decoder(rank_file: str) -> Decoder:
    return Decoder(rank_file)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a string column. The rank file must be readable on every executor."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _encoder(rank_file)
        for texts in batches:
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _decoder(rank_file)
        for rows in batches:
            yield pd.Series([None if r is None else bpe.decode(r) for r in rows], dtype=object)

    return data(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """struct(ids, decoded): token ids and the bytes they stand for, by one Python worker a task instead of two."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(rank_file), _decoder(rank_file)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [decoder.decode(i) for i in ids]}, dtype=object)

    return both(F.coalesce(text, F.lit("")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", round_trip(F.col("text"), rank_file).alias("r")).select("doc_id", "r.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
