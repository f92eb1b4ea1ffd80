"""Spelling groups, prefix tries and language identification against plain Python. All texts are made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tonepulse.llm import language_id, prefix_trie, spelling

ODD = [None, "", " \n\t ", "x" * 200_000, "naïveté NAÏVETÉ", "1234567 ----", "中文字符中文字符"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, longer = sorted((a, b), key=len)
    return len(longer) == len(short) + 1 and any(longer[:i] + longer[i + 1 :] == short for i in range(len(longer)))


def edited(rng: random.Random, word: str) -> str:
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice("abé") + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice("abé") + word[i + 1 :]])


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return found


def test_spelling_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé", k=rng.randint(7, 10))) for _ in range(60)}
    # Words that begin alike fill one large group, and chains lead over several forms.
    words |= {"aaaaaaa" + "".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(60)}
    words |= {edited(rng, w) for w in sorted(words) for _ in range(4)}
    counts = {w: rng.choice([2, 3, 25, 300, 4000]) for w in sorted(words) if len(w) >= 7}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    for cells in (spelling.BLOCK_CELLS, 200):
        monkeypatch.setattr(spelling, "BLOCK_CELLS", cells)
        got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_groups(table).collect()}
        assert got == expected_groups(counts)


def test_words_are_counted_over_whole_texts(documents, empty_documents):
    texts = [*ODD, "Grolking, grolking; GROLKING grolk éclairs-Éclairs éclairs"]
    counts = {r["word"]: r["n"] for r in spelling.word_counts(documents(enumerate([*texts, *texts]))).collect()}
    assert counts == {"x" * 200_000: 2, "naïveté": 2, "naÏvetÉ": 2, "grolking": 6, "éclairs": 4, "Éclairs": 2}
    assert spelling.spelling_groups(spelling.word_counts(empty_documents)).count() == 0


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
            leaves[p[:d]] += not children[p]
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p)).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()}


def test_trie_equals_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "Zwei", ""])) for _ in range(rng.randint(0, 5))] for c in range(-20, 300)}
    conversations[500] = [("user", "hi")] * 300
    rows = [(c, i or None, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "clash")], "conv_id long, turn long, role string, text string, depth string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for most in (prefix_trie.SHARD_MEMBERS, 3):
        monkeypatch.setattr(prefix_trie, "SHARD_MEMBERS", most)
        monkeypatch.setattr(prefix_trie, "SHARD_NODES", 50 * most)
        rows = [tuple(r) for r in prefix_trie.prefix_trie(turns, members).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_checked():
    digests = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert set(table.slots(digests[4000:])) == {-1}


def test_languages_of_held_out_texts(documents, empty_documents):
    rng = random.Random(6)
    syllables = {"aa": ["ba", "lo", "mi", "ku"], "bb": ["sch", "ött", "ung", "pf"], "cc": ["ция", "мо", "ре", "ба"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(lang, prose(lang, rng.choice([3, 40, 900]))) for lang in syllables for _ in range(120)]
    docs = documents(enumerate([t for _, t in rows])).withColumn("lang", F.element_at(F.array(*[F.lit(lang) for lang, _ in rows]), F.col("doc_id").cast("int") + 1))
    net = language_id.fit_on_documents(docs.where("doc_id % 3 > 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", language_id.language(F.col("text"), net).alias("l")).collect()
    assert len(found) == 120 and sum(r["lang"] == r["l"]["lang"] for r in found) >= 117
    assert all(0 < r["l"]["score"] <= 1 for r in found)
    odd = [r["l"]["lang"] for r in documents(enumerate(ODD)).orderBy("doc_id").select(language_id.language(F.col("text"), net).alias("l")).collect()]
    assert [o == "und" for o in odd] == [True, True, True, False, False, True, False]
    assert language_id.fit_on_documents(empty_documents) is None
    assert {r["l"]["lang"] for r in docs.select(language_id.language(F.col("text"), None).alias("l")).collect()} == {"und"}


def test_every_byte_of_a_long_text_lies_in_a_window():
    texts = [bytes([1 + i % 250]) * n for i, n in enumerate([0, 1, 255, 256, 257, 509, 510, 5000])]
    flat, starts, used, counts = language_id.cut_windows(texts)
    owners = np.repeat(np.arange(len(texts)), counts)
    for i, text in enumerate(texts):
        covered = {int(s) + k for s, n in zip(starts[owners == i], used[owners == i]) for k in range(n)}
        assert len(covered) == max(len(text), 1) and all(flat[p] == (text[:1] or b"\0")[0] for p in covered)
