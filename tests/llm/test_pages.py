"""URL rules and web archives on rows built here, and the whole pipeline on odd documents."""

import base64
import hashlib

import pytest

import corpus_pipeline
from ledgerline.llm import url_rules, warc
from ledgerline.session import fresh_dir


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://a.EXAMPLE.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://example.com": ("example.com", "", None, "allow"),
             "//example.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
             "x://h?u=http://example.com/en/": ("h", "", None, "allow"), "http://" + "a." * 20000 + "com/" + "b" * 20000: None}
    pages = spark.createDataFrame([(k, url, "z") for k, url in enumerate([*cases, None])], "page_id long, url string, host string")
    found = {row["url"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in url_rules.judge_urls(pages, rules).collect()}
    for url, expected in cases.items():
        assert found[url][2:] == ("com/", "allow") if expected is None else found[url] == expected
    assert url_rules.judge_urls(pages, rules).count() == len(cases) + 1
    assert {row["verdict"] for row in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("least", [0, 3])
def test_archives_are_an_exact_round_trip(spark, least):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "ab", 6: "ab", 7: "x" * 300_000, 8: "WARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: 1" if k == 1 else None if k == 2 else "http://h/", text, "x") for k, text in html.items()],
                                  "page_id long, url string, html string, payload string")
    folder = fresh_dir(spark, "archives")
    manifest = warc.write_archives(pages, folder, least_bytes=least, file_bytes=200)
    found = {row["page_id"]: row for row in warc.read_archives(spark, folder).collect()}
    assert found.keys() == html.keys() and manifest.count() > 1
    for page_id, text in html.items():
        data = (text or "").encode()
        others = [k for k, other in html.items() if (other or "") == (text or "") and len(data) >= least]
        row = found[page_id]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["refers_to"] == (max(others) if others and max(others) != page_id else None)
        assert row["record_type"] == ("response" if row["refers_to"] is None else "revisit")
        assert row["payload"] == (data if row["refers_to"] is None else None)


def test_no_pages_no_files(spark):
    folder = fresh_dir(spark, "archives")
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0


def test_pipeline_stages_on_odd_documents(spark, data_root):
    """Nulls, copies and an extra column pass through every stage; clean documents stay."""
    text = " ".join(f"word{k}x some plain text" for k in range(20))
    rows = [(1, text, "en", "s", 1, "a"), (1, text, "en", "s", 1, "a"), (2, text + " end", "en", None, None, None), (3, None, None, None, None, None),
            (4, "", "en", "s", 0, "b"), (5, "ein ganz anderer Text", "de", "s", 1, "b"), (None, "no id here", None, "s", 1, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, removed_id string")
    columns, tables = docs.columns, f"{data_root}/sf0.001"
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), "odd")
        assert docs.columns == columns
        kept.append(sorted((row["doc_id"] or 0) for row in docs.collect()))
    assert kept == [[0, 1, 1, 2, 5], [0, 1, 5], [0, 1, 5], [0, 1, 5]]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == 3
