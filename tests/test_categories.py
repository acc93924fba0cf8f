"""Category lookup, history, enrichment, line loading and change feed."""

import json

import model
from conftest import rows_of

from ledgerline.plans import batch


def test_category_table(spark, tables):
    exp = model.category_table(rows_of(tables, "category_log"))
    got = {r.code: r.label for r in batch.category_table(spark, tables).collect()}
    assert got == exp


def test_category_validity(spark, tables):
    recs = model.category_records(rows_of(tables, "category_log"))
    exp = {}
    for i, (code, label, lt, p, o) in enumerate(recs):
        if label is None:
            continue
        nxt = next((r[2] for r in recs[i + 1:] if r[0] == code), None)
        exp[(code, p, o)] = (label, lt, nxt)
    got = {(r.code, r.partition, r.offset): (r.label, r.valid_from, r.valid_to)
           for r in batch.category_validity(spark, tables).collect()}
    assert got == exp


def test_enrich_categories(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    cats = model.category_table(rows_of(tables, "category_log"))
    exp = {pos: (c, a, cats.get(k, k), o) for pos, (c, a, k, o, _t) in clean.items()}
    got = {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred)
           for r in batch.enrich_categories(spark, tables).collect()}
    assert got == exp


def test_enrich_categories_asof(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    recs = model.category_records(rows_of(tables, "category_log"))
    by_code = {}
    for r in recs:
        by_code.setdefault(r[0], []).append(r)
    exp = {}
    for pos, (c, a, k, o, _t) in clean.items():
        label = model.label_at(by_code.get(k, []), k, o)
        exp[pos] = (c, a, k if label is None else label, o)
    got = {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred)
           for r in batch.enrich_categories_asof(spark, tables).collect()}
    assert got == exp


def test_label_totals_sum_to_customer_totals(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    cats = model.category_table(rows_of(tables, "category_log"))
    exp = {}
    for c, a, k, _o, _t in clean.values():
        key = (c, cats.get(k, k))
        exp[key] = exp.get(key, 0) + a
    got = {(r.customer, r.category): r.total for r in batch.label_totals(spark, tables).collect()}
    assert got == exp


def _split(line):
    if ":" not in line:
        return None
    code, _, label = line.partition(":")
    return code, label


def test_load_and_seed_category_lines(spark, tables):
    lines = rows_of(tables, "category_lines")
    exp = {r["line_no"]: _split(r["line"]) for r in lines if _split(r["line"]) is not None}
    got = {r.line_no: (r.code, r.label) for r in batch.load_category_lines(spark, tables).collect()}
    assert got == exp
    seeded = {}
    for no in sorted(exp):
        seeded[exp[no][0]] = (exp[no][1], no)
    got = {r.code: (r.label, r.line_no) for r in batch.seed_category_table(spark, tables).collect()}
    assert got == seeded


def test_change_feed_and_sync(spark, tables):
    rows = rows_of(tables, "category_changes")
    events = {}
    for r in rows:
        if r["offset"] in events or r["documentKey"] is None:
            continue
        if r["operationType"] == "delete" or r["fullDocument"] is None:
            label = None
        else:
            label = r["fullDocument"]["label"]
        events[r["offset"]] = (r["documentKey"]["_id"], label, r["operationType"])
    got = {r.offset: (r.code, r.label, r.operationType) for r in batch.read_change_feed(spark, tables).collect()}
    assert got == events
    cur = {}
    for off in sorted(events):
        code, label, _ = events[off]
        if code is not None:
            cur[code] = label
    exp = {c: v for c, v in cur.items() if v is not None}
    got = {r.code: r.label for r in batch.sync_categories_from_change_feed(spark, tables).collect()}
    assert got == exp


def test_connector_round_trip(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    rows = batch.connector_round_trip(spark, tables).collect()
    assert len(rows) == len(clean)
    assert len({r._id for r in rows}) == len(rows)
    assert sum(r.amount for r in rows) == sum(v[1] for v in clean.values())


def test_enrich_json_round_trip(spark, tables):
    """Published enriched records decode back to the enriched rows."""
    enriched = {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred)
                for r in batch.enrich_categories(spark, tables).collect()}
    out = batch.publish_enriched_transactions(spark, tables).collect()
    got = {(r.src_partition, r.src_offset): tuple(json.loads(r.value.decode()).values()) for r in out}
    assert got == enriched
    assert all(r.key == json.loads(r.value.decode())["customer"].encode() for r in out)


def test_unknown_category_codes(spark, tables):
    import datetime
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    recs = model.category_records(rows_of(tables, "category_log"))
    by_code = {}
    for r in recs:
        by_code.setdefault(r[0], []).append(r)
    exp = {}
    for c, a, k, o, _t in clean.values():
        if model.label_at(by_code.get(k, []), k, o) is None:
            day = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=o)).date()
            n, s = exp.get((day, k), (0, 0))
            exp[(day, k)] = (n + 1, s + a)
    got = {(r.day, r.code): (r.transactions, r.total) for r in batch.unknown_category_codes(spark, tables).collect()}
    assert got == exp


def test_label_edit_impact(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    cats = model.category_table(rows_of(tables, "category_log"))
    recs = model.category_records(rows_of(tables, "category_log"))
    by_code = {}
    for r in recs:
        by_code.setdefault(r[0], []).append(r)
    exp = {}
    for c, a, k, o, _t in clean.values():
        at = model.label_at(by_code.get(k, []), k, o)
        if cats.get(k, k) != (k if at is None else at):
            n, s = exp.get(k, (0, 0))
            exp[k] = (n + 1, s + a)
    got = {r.code: (r.transactions, r.total) for r in batch.label_edit_impact(spark, tables).collect()}
    assert got == exp


def test_labels_in_force_among_many_edits_of_one_code(spark):
    """100,000 edits, many of them at one moment, against a sorted search; few of them are tried per transaction."""
    from bisect import bisect_right

    from pyspark.sql import functions as F

    from ledgerline.operators import enrich
    # Edits made up for the test: two per millisecond, the first of which never holds, and a burst at the end.
    times = [k // 2 for k in range(90_000)] + [60_000] * 10_000
    edits = spark.createDataFrame([("A", f"L{k}" if k % 7 else None, t, times[k + 1] if k + 1 < len(times) else None) for k, t in enumerate(times)]
                                  + [("B", "only", 10, None)], "code string, label string, from_ms long, to_ms long")
    tx = spark.range(-50, 70_000, 7).selectExpr("id", "id as occurred", "case when id % 5 = 0 then 'B' when id % 11 = 0 then null else 'A' end as category")

    def label(code, at):
        if code == "A" and at >= 0:
            k = bisect_right(times, at) - 1
            return f"L{k}" if k % 7 else "A"
        return "only" if code == "B" and at >= 10 else code

    rows = enrich.enrich_categories_asof(tx, edits).collect()
    given = {r.id: r.category for r in tx.collect()}
    assert len(rows) == len(given)
    assert all(r.category == label(given[r.id], r.id) for r in rows)
    starts, placed = enrich._in_blocks(edits)
    assert placed.groupBy("_key", "_block").count().agg(F.max("count")).first()[0] <= enrich.PERIODS_PER_BLOCK
    assert starts.agg(F.max(F.size("_starts"))).first()[0] <= len(times) / enrich.PERIODS_PER_BLOCK + 1
