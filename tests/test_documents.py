"""Document collection jobs: append, upsert, delete and shape."""

import model
from conftest import rows_of

from ledgerline.plans import batch


def _enriched(tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    cats = model.category_table(rows_of(tables, "category_log"))
    return {f"{p}:{o}": (c, a, cats.get(k, k), t) for (p, o), (c, a, k, t, _lt) in clean.items()}


def _old(tables):
    return {r["_id"]: (r["customer"], r["amount"], r["category"], r["occurred"]) for r in rows_of(tables, "document_store")}


def test_write_documents(spark, tables):
    old = _old(tables)
    new = _enriched(tables)
    rows = batch.write_documents(spark, tables).collect()
    assert len(rows) == len(old) + len(new)
    ids = [r._id for r in rows]
    assert len(set(ids)) == len(ids)
    for r in rows:
        if r._id in old:
            assert (r.customer, r.amount, r.category, r.occurred) == old[r._id]
    added = sorted((r.customer, r.amount, r.category, r.occurred) for r in rows if r._id not in old)
    assert added == sorted(new.values())


def test_upsert_documents(spark, tables):
    exp = dict(_old(tables))
    exp.update(_enriched(tables))
    got = {r._id: (r.customer, r.amount, r.category, r.occurred) for r in batch.upsert_documents(spark, tables).collect()}
    assert got == exp


def test_upsert_documents_with_deletes(spark, tables):
    exp = dict(_old(tables))
    exp.update(_enriched(tables))
    for r in rows_of(tables, "txn_log"):
        if r["value"] is None:
            exp.pop(f"{r['partition']}:{r['offset']}", None)
    rows = batch.upsert_documents_with_deletes(spark, tables).collect()
    got = {r._id: (r.customer, r.amount, r.category, r.occurred) for r in rows}
    assert len(rows) == len(got)
    assert got == exp


def test_shape_documents(spark, tables):
    rows = batch.shape_documents(spark, tables).collect()
    assert rows and list(rows[0].asDict()) == ["_id", "customer", "amount", "label"]
    old = _old(tables)
    assert {r._id: (r.customer, r.amount, r.label) for r in rows} == {k: (v[0], v[1], v[2]) for k, v in old.items()}


def test_shape_allowlist_and_regex_rename(spark):
    from ledgerline.sinks.documents import shape_documents
    # Documents made up for the test, with a null field kept as it is.
    docs = spark.createDataFrame([("1", "C1", 5, None, 7)],
                                 "_id string, customer string, amount long, category string, occurred long")
    kept = shape_documents(docs, "allowlist", ["amount"])
    assert kept.columns == ["_id", "amount"]
    renamed = shape_documents(docs, "none", rename={"amount": "value"}, rename_regex=[(r"^cat", "kind_")])
    assert renamed.columns == ["_id", "customer", "value", "kind_egory", "occurred"]
    assert renamed.first().kind_egory is None
    unchanged = shape_documents(docs)
    assert unchanged.collect() == docs.collect()


def test_appending_twice_adds_nothing(spark):
    from ledgerline.sinks.documents import APPENDED_PREFIX, append_documents
    # Documents made up for the test.
    old = spark.createDataFrame([("4:17", "C1", 1, "CG01", 5), ("e:0:1", "C2", 2, "Rent", 6)],
                                "_id string, customer string, amount long, category string, occurred long")
    new = spark.createDataFrame([("e:0:1", "C2", 2, "Rent", 6), ("e:0:2", "C3", 3, "", 7)], old.schema)
    once = append_documents(old, new, id_prefix=APPENDED_PREFIX)
    assert sorted(r._id for r in once.collect()) == ["4:17", "e:0:1", "e:0:2"]
    twice = append_documents(once, new, id_prefix=APPENDED_PREFIX)
    assert sorted(r._id for r in twice.collect()) == ["4:17", "e:0:1", "e:0:2"]
