"""Outputs that are replaced in place: buckets of a document collection, and several tables at once."""

import datetime

import model
import pytest
from conftest import rows_of

from ledgerline.plans import batch
from ledgerline.session import fresh_dir
from ledgerline.sinks import documents, versions

DOCUMENT = "_id string, customer string, amount long, category string, occurred long"


def _as_dict(rows):
    return {r["_id"]: tuple(r[c] for c in documents.DOC_FIELDS) for r in rows}


def test_relabel_documents(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    labels = model.category_table(rows_of(tables, "category_log"))
    current = {f"{p}:{o}": labels.get(row[2], row[2]) for (p, o), row in clean.items()}
    stored = rows_of(tables, "document_store")
    expected = _as_dict([{**r, "category": current.get(r["_id"], r["category"])} for r in stored])
    rows = batch.relabel_documents(spark, tables).collect()
    assert len(rows) == len(stored) and _as_dict(rows) == expected


def test_upsert_writes_only_the_buckets_of_its_ids(spark):
    # Documents made up for the test.
    base = fresh_dir(spark, "collection")
    old = spark.range(5000).selectExpr("concat('0:', id) _id", "'C1' customer", "id amount", "'CG01' category", "id occurred")
    documents.create_buckets(old, base, buckets=200)
    before = versions.latest(spark, base)[1]
    new = spark.createDataFrame([(f"0:{k}", "C2", -k, None, None) for k in range(4950, 5050)], DOCUMENT)
    touched = documents.upsert_buckets(spark, base, new, spark.createDataFrame([("0:7",)], "_id string"))
    after = versions.latest(spark, base)[1]
    assert 0 < len(touched) <= 101
    assert {k for k in after if after[k] != before[k]} == {str(k) for k in touched}
    expected = {f"0:{k}": ("C1", k, "CG01", k) for k in range(4950) if k != 7} | {f"0:{k}": ("C2", -k, None, None) for k in range(4950, 5050)}
    assert _as_dict(documents.read_buckets(spark, base).collect()) == expected
    assert documents.upsert_buckets(spark, base, new.limit(0)) == []


def test_empty_collection(spark):
    base = fresh_dir(spark, "collection")
    documents.create_buckets(spark.createDataFrame([], DOCUMENT), base, buckets=4)
    assert documents.read_buckets(spark, base).count() == 0
    documents.upsert_buckets(spark, base, spark.createDataFrame([("a", "C1", 1, "", 1)], DOCUMENT))
    assert _as_dict(documents.read_buckets(spark, base).collect()) == {"a": ("C1", 1, "", 1)}


def test_rebuild_all_outputs(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    labels = model.category_table(rows_of(tables, "category_log"))
    balances, windows = model.running_totals(clean), model.running_windowed_totals(clean)
    expected = {pos: (c, a, labels.get(k, k), o, balances[pos][1], *windows[pos][1:]) for pos, (c, a, k, o, _t) in clean.items()}
    rows = batch.rebuild_all_outputs(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected


def test_a_failed_rebuild_leaves_all_earlier_outputs(spark, tmp_path):
    # A log made up for the test; the second one overflows the balance.
    schema = "partition int, offset long, key binary, value binary, log_time timestamp"

    def log(folder, *amounts):
        rows = [(0, k, b"C1", f'{{"customer": "C1", "amount": {a}, "category": "x", "occurred": 5}}'.encode(), datetime.datetime(2026, 1, 1))
                for k, a in enumerate(amounts)]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/txn_log.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/category_log.parquet")
        return str(folder)

    base = fresh_dir(spark, "outputs")
    assert [r.total for r in batch.rebuild_all_outputs(spark, log(tmp_path / "a", 1, 2), base).orderBy("offset").collect()] == [1, 3]
    placed = versions.latest(spark, base)
    assert set(placed[1]) == {"totals", "windowed_totals", "enriched_transactions", "history"}
    assert all(spark.read.parquet(folder).count() == 2 for folder in placed[1].values())
    with pytest.raises(Exception, match="outside signed 64 bits"):
        batch.rebuild_all_outputs(spark, log(tmp_path / "b", 2**63 - 1, 1), base)
    assert versions.latest(spark, base) == placed
    batch.rebuild_all_outputs(spark, log(tmp_path / "c", 7), base)
    number, parts = versions.latest(spark, base)
    assert number == 2 and not set(parts.values()) & set(placed[1].values())


def test_shape_nested_documents(spark, tables):
    expected = {}
    for r in rows_of(tables, "category_changes"):
        key, doc = r["documentKey"], r["fullDocument"]
        expected[r["offset"]] = (r["operationType"], key and {"code": key["_id"]}, doc and {"name": doc["label"]})
    rows = [r.asDict(recursive=True) for r in batch.shape_nested_documents(spark, tables).collect()]
    assert len(rows) == len(expected)
    assert {r["offset"]: (r["operationType"], r["documentKey"], r["fullDocument"]) for r in rows} == expected


def test_nested_projections(spark):
    # A document made up for the test.
    docs = spark.sql("select 1 id, struct(2 as a, struct(3 as b, null as c) as d) o, cast(null as struct<a: int>) n, 5 `x y`")
    shape = lambda *given: documents.shape_nested(docs, *given).first().asDict(recursive=True)
    assert shape() == docs.first().asDict(recursive=True)
    assert shape("allowlist", ["o.d.b", "x y"]) == {"o": {"d": {"b": 3}}, "x y": 5}
    assert shape("allowlist", ["o.d"]) == {"o": {"d": {"b": 3, "c": None}}}
    assert shape("allowlist", ["*.a"]) == {"o": {"a": 2}, "n": None}
    assert shape("blocklist", ["o.d.b", "n", "A"]) == {"id": 1, "o": {"a": 2, "d": {"c": None}}, "x y": 5}
    assert shape("blocklist", ["*.d", "x y"], {"o.a": "z", "o": "p"}) == {"id": 1, "p": {"z": 2}, "n": None}
    with pytest.raises(ValueError):
        documents.shape_nested(docs, "some")
