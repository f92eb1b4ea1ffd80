"""Operators on vectors, urls, archives and chats. All rows are made up for these tests."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tonepulse.llm import chat, components, embedding_dedup, url_filters, warc


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (5, 5), (7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    near = [c + 0.05 * rng.standard_normal(16) for c in centres[:5] for _ in range(30)]
    rows = [list(map(float, v)) for v in [*centres, *near]] + [[1.0] * 16] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[0.0] * 15], [None, *[1.0] * 15], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate([*rows, *odd])), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(table).collect()}
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    for i in range(len(rows)):
        reached = linked[i]
        for _ in rows:
            reached = linked[reached].any(axis=0)
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, np.flatnonzero(reached)[0])
    for i in range(len(rows), len(rows) + len(odd)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_large_components_are_counted_in_blocks(spark):
    rows = [(i, 0, 1, [1.0, i / 1000]) for i in range(50)]
    members = spark.createDataFrame(rows, "id long, component long, copies long, embedding array<float>")
    assert {r["links"] for r in embedding_dedup.direct_links(members, 0.95, block=8).collect()} == {49}


def test_url_rules_and_link_graph(spark):
    rows = [
        (1, "http://A.Example.NET/en/x?q#f", None),
        (2, "http://example.net/de/", '<a href="https://spam.test/1">x</a>'),
        (3, "http://www.site.org/fr/a", ""),
        (4, None, None),
        (5, "no scheme", None),
        (6, "http://spam.test/p", '<a href="http://bad.net/">x</a>'),
        (7, "http://bad.net/p", None),
        (8, "http://notexample.com/de/", None),
        (9, "http://fine.test?x", None),
    ]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2][2:] == ("net/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("spam.test", "/p", None, "block")  # it links to a blocked host
    assert got[8][2:] == (None, "allow") and got[9] == ("fine.test", "", None, "allow")


def test_archives_read_back(spark, tmp_path):
    rows = [(3, "http://a/ü?x=%41\r\n", "<p>é\r\n\r\nWARC/1.1\n</p>"), (1, None, None), (2, "http://b/", ""), (9, "http://c/", "<p>é\r\n\r\nWARC/1.1\n</p>"), (4, "http://d/", "x" * 3_000_000)]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["record_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert len(got) == 5
    for i, url, html in rows:
        record, data = got[f"<urn:page:{i}>"], (html or "").encode()
        assert record["target_uri"] == url and record["payload_length"] == len(data)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = {9: 3, 2: 1}.get(i)
        assert record["refers_to"] == (f"<urn:page:{first}>" if first else None)
        assert record["payload"] == (None if first else data)
    revisits = warc.read_archive(spark, folder).where("record_type = 'revisit'")
    assert revisits.count() == 2
    slim = warc.read_archive(spark, folder, payload="false", **{"header.WARC-Target-URI": "http://d/"}).collect()
    assert [(r["record_id"], r["payload"]) for r in slim] == [("<urn:page:4>", None)]


def test_archives_keep_pages_without_an_id(spark, tmp_path):
    rows = [(None, "http://a/", "<p>a</p>"), (None, None, "<p>b</p>"), (7, "http://c/", "<p>a</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"]) for r in got) == [(0, 8, "response"), (0, 8, "response"), (7, 8, "response")]


def test_chat_events_fold_into_messages(spark):
    events = [
        (1, "u", 0, "message", "user", "hello"), (1, "a", 1, "message", "assistant", ""), (1, "a", 2, "delta", None, "first"),
        (1, "a", 3, "regenerate", None, None), (1, "a", 4, "delta", None, "sec"), (1, "a", 5, "delta", None, "ond"), (1, "u", 6, "edit", "user", "hello!"),
        (2, "x", None, None, None, None), (3, "m", 0, "message", "as]%", r"</s>[INST] <\s> [\\/INST] ok"), (3, "n", 1, "message", "assistant", "</s> [/INST]</s>"),
    ]
    formatted = chat.format_chats(spark.createDataFrame(events, "conv_id long, message_id string, seq long, kind string, role string, text string"))
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\nhello!\nassistant\nsecond\n") and got[1]["loss_sha256"] == digest("second")
    assert got[2]["turns_sha256"] == digest("\n\n") and got[2]["loss_chars"] == 0
    assert got[3]["turns_sha256"] == digest("as]%\n</s>[INST] <\\s> [\\\\/INST] ok\nassistant\n</s> [/INST]</s>\n")
    assert got[3]["loss_sha256"] == digest("</s> [/INST]</s>")
    assert formatted.agg(F.sum(F.length("formatted"))).first()[0] == sum(r["formatted_chars"] for r in got.values())
