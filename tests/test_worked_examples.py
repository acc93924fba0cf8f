"""The worked examples of the transaction application, in batch, on logs built here.

Inputs are made up for the tests. T is 2019-08-30 07:09:00 UTC; records arrive one
second apart in the order listed.
"""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changelog, enrich, totals
from ledgerline.schemas import LOG, TOTAL_LOG
from ledgerline.sinks.logs import windowed_key
from ledgerline.sources import categories, transactions

T = 1567148940000
UTC = datetime.timezone.utc
BASE = datetime.datetime(2019, 8, 30, 7, 9, tzinfo=UTC)


def _log(spark, records):
    """records: (customer, amount, category, occurred) in arrival order."""
    rows = []
    for i, (c, a, k, o) in enumerate(records):
        value = json.dumps({"customer": c, "amount": a, "category": k, "occurred": o}).encode()
        rows.append((0, i, c.encode(), value, BASE + datetime.timedelta(seconds=i)))
    return spark.createDataFrame(rows, LOG)


def _cat_log(spark, records):
    """records: (code, label or None, epoch ms) in log order."""
    rows = [(0, i, code.encode(), None if label is None else label.encode(),
             datetime.datetime.fromtimestamp(ms / 1000, UTC))
            for i, (code, label, ms) in enumerate(records)]
    return spark.createDataFrame(rows, LOG)


def _tx(spark, records):
    return transactions.decode_transactions(_log(spark, records), keep=("log_time",))


def _by_offset(df, *cols):
    return [tuple(r) for r in df.orderBy("offset").select(*cols).collect()]


def test_total_per_customer(spark):
    tx = _tx(spark, [("dean", 150, "", T), ("alice", 6, "", T), ("dean", 100, "", T)])
    assert _by_offset(totals.running_totals(tx), "customer", "total") == [("dean", 150), ("alice", 6), ("dean", 250)]
    assert sorted(tuple(r) for r in totals.customer_totals(tx).collect()) == [("alice", 6), ("dean", 250)]


@pytest.mark.parametrize("gap, expected", [(0, [150, 250]), (40_000, [150, 100])])
def test_window_totals_with_a_30_second_window(spark, gap, expected):
    tx = _tx(spark, [("dean", 150, "", T), ("dean", 100, "", T + gap)])
    assert [r[0] for r in _by_offset(totals.running_windowed_totals(tx, size_ms=30_000), "total")] == expected


def test_enrichment_gives_one_row_per_transaction(spark):
    cats = categories.category_table(_cat_log(spark, [("CG01", "Groceries", T - 1000)]))
    out = enrich.enrich_categories(_tx(spark, [("dean", 100, "CG01", T)]), cats).collect()
    assert [(r.customer, r.amount, r.category, r.occurred) for r in out] == [("dean", 100, "Groceries", T)]


def test_identical_records_are_separate_events(spark):
    tx = _tx(spark, [("Bob", 64, "CG01", T), ("Bob", 64, "CG01", T), ("Alice", 64, "CG01", T)])
    assert _by_offset(totals.running_totals(tx), "customer", "total") == [("Bob", 64), ("Bob", 128), ("Alice", 64)]


def test_window_edges(spark):
    tx = _tx(spark, [("d", 1, "", T), ("d", 2, "", T + 29_999), ("d", 4, "", T + 30_000)])
    got = sorted((r.window_start, r.total) for r in totals.windowed_totals(tx, size_ms=30_000).collect())
    assert got == [(T, 3), (T + 30_000, 4)]


def test_out_of_order_record(spark):
    tx = _tx(spark, [("d", 150, "", T), ("d", 100, "", T + 40_000), ("d", 5, "", T + 1000)])
    assert [r[0] for r in _by_offset(totals.running_totals(tx), "total")] == [150, 250, 255]
    assert [r[0] for r in _by_offset(totals.running_windowed_totals(tx, size_ms=30_000), "total")] == [150, 100, 155]


def test_trailing_edge(spark):
    day = 86_400_000
    tx = _tx(spark, [("d", 1, "", T), ("d", 2, "", T + 30 * day)])
    assert [r[0] for r in _by_offset(totals.trailing_totals(tx), "total")] == [1, 2]


def test_refund_keeps_a_zero_row(spark):
    tx = _tx(spark, [("d", 100, "", T), ("d", -100, "", T)])
    assert [tuple(r) for r in totals.customer_totals(tx).collect()] == [("d", 0)]


def test_overflow_is_an_error(spark):
    tx = _tx(spark, [("d", 2**63 - 1, "", T), ("d", 1, "", T)])
    with pytest.raises(Exception):
        totals.customer_totals(tx).collect()
    with pytest.raises(Exception):
        totals.running_totals(tx).collect()


def test_lookup_miss_keeps_the_code(spark):
    cats = categories.category_table(_cat_log(spark, [("CG01", "Rent", T - 1)]))
    tx = _tx(spark, [("d", 1, "CG99", T), ("d", 2, "", T), ("d", 3, "cg01", T), ("d", 4, " CG01", T)])
    assert [r[0] for r in _by_offset(enrich.enrich_categories(tx, cats), "category")] == ["CG99", "", "cg01", " CG01"]


def test_label_history(spark):
    """Rent at 1, Groceries at 3, deleted at 5; transactions at 0, 2, 4, 6."""
    log = _cat_log(spark, [("CG01", "Rent", 1), ("CG01", "Groceries", 3), ("CG01", None, 5)])
    tx = _tx(spark, [("d", 1, "CG01", t) for t in (0, 2, 4, 6)])
    asof = enrich.enrich_categories_asof(tx, categories.label_periods(log))
    assert [r[0] for r in _by_offset(asof, "category")] == ["CG01", "Rent", "Groceries", "CG01"]
    current = enrich.enrich_categories(tx, categories.category_table(log))
    assert [r[0] for r in _by_offset(current, "category")] == ["CG01"] * 4
    validity = sorted((r.label, r.valid_to is None) for r in categories.category_validity(log).collect())
    assert validity == [("Groceries", False), ("Rent", False)]


def test_redelivery_counts_once(spark):
    log = _log(spark, [("dean", 150, "", T), ("alice", 6, "", T), ("dean", 100, "", T)])
    twice = log.unionByName(log)
    tx = transactions.decode_transactions(twice)
    assert sorted(tuple(r) for r in totals.customer_totals(tx).collect()) == [("alice", 6), ("dean", 250)]


def test_separator_inside_a_label(spark):
    lines = spark.createDataFrame([(1, "CG05:Bars:Pubs"), (2, "no separator"), (3, ""), (4, ":empty code")],
                                  "line_no long, line string")
    records, rejects = categories.split_category_lines(lines)
    assert sorted(tuple(r) for r in records.collect()) == [(1, "CG05", "Bars:Pubs"), (4, "", "empty code")]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3]


def test_compaction_tombstone_and_reread(spark):
    key = windowed_key(F.lit("dean"), F.lit(T))
    rows = [("customer-total-topic", 0, 0, b"dean", b"\x00" * 7 + b"\x01"),
            ("customer-total-topic", 0, 1, b"dean", None),
            ("customer-total-topic", 0, 2, b"alice", b"\x00" * 7 + b"\x06"),
            ("customer-total-topic", 0, 2, b"alice", b"\x00" * 7 + b"\x06")]
    df = spark.createDataFrame([(t, p, o, k, v, BASE) for t, p, o, k, v in rows], TOTAL_LOG)
    got = [(r.key, r.value, r.offset) for r in changelog.compact_by_key(df).collect()]
    assert got == [(b"alice", b"\x00" * 7 + b"\x06", 2)]
    assert len(spark.range(1).select(key.alias("k")).first().k) == len(b"dean") + 8


def test_extreme_amounts_and_times_stay_exact(spark):
    """The smallest 64-bit amount and an event time near the smallest long neither
    overflow nor wrap."""
    low = -(2**63)
    tx = _tx(spark, [("d", low, "", T), ("d", 5, "", T + 1), ("e", 1, "", low + 5)])
    assert [r.total for r in totals.trailing_totals(tx).orderBy("offset").collect()] == [low, low + 5, 1]
    late = totals.late_transactions(tx).collect()
    assert [(r.customer, r.occurred, r.lag_ms) for r in late] == [("e", low + 5, None)]
