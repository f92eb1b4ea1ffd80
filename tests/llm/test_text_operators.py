"""Operators on document texts against plain Python. All texts are made up for these tests."""

import os
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tonepulse.llm import byte_bpe, packing, quality_rules, simhash, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t ", "one", "Zwei Wörter", "a\x1db \x85 c", "x" * 5000, "the  the\n\nthe 🙂 ", "of the and " * 40]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def test_quality_counts_match_plain_python(documents, empty_documents):
    texts = [*ODD, prose(1, 300), "a b c d\na b c d\n#x a b c %", "of%%% the&&& " * 60]
    docs = documents(enumerate(texts))
    report = {r["doc_id"]: r for r in quality_rules.quality_report(docs, quality_rules.language_references(docs)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = report[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.keep_good(empty_documents).count() == 0


def test_quality_keeps_prose_and_drops_symbol_noise(documents):
    noise = " ".join(w + "%%%" for w in prose(99, 200).split())
    kept = quality_rules.keep_good(documents([*((i, prose(i, 200)) for i in range(20)), (50, noise)])).collect()
    assert {r["doc_id"] for r in kept} == set(range(20))
    assert kept[0]["text"] == prose(kept[0]["doc_id"], 200)


def test_quality_drops_texts_without_common_words(documents):
    common = {"the", "of", "and", "to"}
    menus = [" ".join(w for w in prose(100 + i, 300).split() if w not in common) for i in range(3)]
    # The only document of its language uses no common word; it must not become the measure.
    odd = documents([(60, menus[0])]).withColumn("lang", F.lit("fr"))
    docs = documents([*((i, prose(i, 60 + 10 * i)) for i in range(20)), *enumerate(menus, 50)]).unionByName(odd)
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == set(range(20))


def test_bpe_equals_tiktoken_and_decodes(documents):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(5)
    parts = ["a", "the", "é", " ", "  ", "\n", "1", "\x1d", "\x85", "中", "🙂", "'s", "%%%", "ing", "aaaa", "\r\n", "<|endoftext|>"]
    texts = [*ODD, *("".join(rng.choices(parts, k=25)) for _ in range(200))]
    rows = documents(enumerate(texts)).select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"), byte_bpe.round_trip(F.col("text"), path).alias("both")).select("*", byte_bpe.decode(F.col("ids"), path).alias("back")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = reference.encode_ordinary(text)
        assert bytes(row["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row["back"]) == text.encode() == bytes(row["both"]["decoded"])
        assert row["both"]["ids"] == row["ids"]


def test_packing_places_every_token_once(documents):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, *(prose(i, 30 + 11 * i) for i in range(60))]
    rows = packing.pack_documents(documents(enumerate(texts)), path, capacity=512).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = r
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 512
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_MARK]
        assert len(pieces[i]) == -(-len(ids) // 512)
        for k, r in pieces[i].items():
            part = ids[512 * k : 512 * (k + 1)]
            assert (r["start"], r["length"], r["ids_crc32"]) == (512 * k, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 512) + 1


def test_word_tokens_equal_the_tokenizer_and_encode_each_letter_run_once():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Made-up texts of parts that fold, join or split in special ways.
    parts = ["J", "\u030c", "E\u0301", "É", "ΟΔΟΣ", "İ", "ß", "слово", "中", "²", "7", "'s", "don't", "_", "...", "%%", "The", "ing", " ", " ", "\n", "\x1d", "\x85", "\u200b", "<|endoftext|>", "</w>"]
    rng = random.Random(8)
    texts = ["", *("".join(rng.choices(parts, k=12)) for _ in range(2000))]
    tokens = packing.WordTokens(path)
    for i in range(0, len(texts), 50):
        for text, ids in zip(texts[i : i + 50], tokens.encode(texts[i : i + 50])):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids == struct.pack(f"<{len(expected)}I", *expected), ascii(text)
    # A word is encoded once, whatever its case and the marks behind it.
    fresh = packing.WordTokens(path)
    fresh.encode(["Élan élan, ÉLAN.%%% élan;", "élan... Élan"])
    assert [p for p in fresh.pieces if "lan" in p] == ["élan"]


def test_packing_repacks_the_emptiest_bins_of_many_lots(spark):
    items = spark.range(900).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length")).checkpoint()
    packed = packing.pack(items, capacity=100, lot=50).join(items, "id")
    fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= 100 for r in fills)
    assert packed.count() == 900 and len(fills) <= 1.03 * sum(r["n"] for r in fills) / 100 + 1


def test_packing_ends_when_each_lot_fills_a_single_bin(spark):
    items = spark.range(500).select("id", F.lit(1).cast("long").alias("length")).checkpoint()
    packed = packing.pack(items, capacity=100, lot=40)
    fills = [r["count"] for r in packed.groupBy("sequence_id").count().collect()]
    assert sum(fills) == 500 and max(fills) <= 100 and len(fills) <= 6


def test_genetic_step_never_loses_items():
    rng = random.Random(3)
    sizes = [rng.randint(1, 70) for _ in range(120)]
    best = packing.evolve(sizes, [], 100, seed=1)
    assert sorted(i for b in best for i in b) == list(range(120))
    assert all(sum(sizes[i] for i in b) <= 100 for b in best)


def test_simhash_links_equal_brute_force(documents):
    base = prose(7, 400).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 10)]
    texts = [*ODD, *near, *near[:3], *(prose(i, 60) for i in range(100, 140))]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(enumerate(texts))).collect()}

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == component


def test_toxicity_finds_held_out_texts(documents):
    # Made-up marker words stand for insults.
    toxic = [prose(i, 80) + " " + " ".join(random.Random(i).sample(["grolk", "vunter", "zabbo", "plimf"], 2 + i % 3)) for i in range(150)]
    clean = [prose(1000 + i, 80) for i in range(600)]
    texts, marks = toxic[:100] + clean[:400], [1] * 100 + [0] * 400
    grades = toxicity.severity_grades(texts, marks)
    model = toxicity.fit(texts, grades)
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = documents(enumerate([*toxic[100:], *clean[400:], None, ""])).select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()
    assert [r["s"]["toxic_probability"] >= 0.5 for r in sorted(rows)] == [True] * 50 + [False] * 202
    assert toxicity.fit([], []).at_least(["x"])[0, 0] < 0.5
