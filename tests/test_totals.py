"""Totals and running totals against plain-Python versions of the same rules."""

import datetime
import itertools

import model
from conftest import rows_of
from pyspark.sql import functions as F

from ledgerline.operators import totals
from ledgerline.plans import batch


def _clean(tables):
    return model.clean_rows(rows_of(tables, "txn_log"))


def test_customer_totals(spark, tables):
    exp = model.customer_totals(_clean(tables))
    got = {r.customer: r.total for r in batch.customer_totals(spark, tables).collect()}
    assert got == exp


def test_windowed_totals(spark, tables):
    exp = model.windowed_totals(_clean(tables))
    rows = batch.windowed_totals(spark, tables).collect()
    assert {(r.customer, r.window_start): r.total for r in rows} == exp
    assert all(r.window_end - r.window_start == model.WINDOW_MS for r in rows)


def test_monthly_totals_sum_to_customer_totals(spark, tables):
    rows = batch.monthly_totals(spark, tables).collect()
    per = {}
    for r in rows:
        assert r.month.day == 1
        per[r.customer] = per.get(r.customer, 0) + r.total
    assert per == model.customer_totals(_clean(tables))


def test_monthly_totals_month_of_edges(spark, tables):
    import datetime
    clean = _clean(tables)
    exp = {}
    for c, a, _k, o, _t in clean.values():
        d = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=o)
        exp[(c, datetime.date(d.year, d.month, 1))] = exp.get((c, datetime.date(d.year, d.month, 1)), 0) + a
    got = {(r.customer, r.month): r.total for r in batch.monthly_totals(spark, tables).collect()}
    assert got == exp


def test_running_totals(spark, tables):
    exp = model.running_totals(_clean(tables))
    got = {(r.partition, r.offset): (r.customer, r.total) for r in batch.running_totals(spark, tables).collect()}
    assert got == exp


def test_running_windowed_totals(spark, tables):
    exp = model.running_windowed_totals(_clean(tables))
    got = {(r.partition, r.offset): (r.customer, r.window_start, r.window_end, r.total)
           for r in batch.running_windowed_totals(spark, tables).collect()}
    assert got == exp


def test_rolling_total_by_customer(spark, tables):
    clean = _clean(tables)
    running = model.running_windowed_totals(clean)
    last = {}
    for pos, v in sorted(clean.items(), key=lambda kv: (kv[1][4], kv[0][0], kv[0][1])):
        last[v[0]] = running[pos][1:]
    got = {r.customer: (r.window_start, r.window_end, r.total)
           for r in batch.rolling_total_by_customer(spark, tables).collect()}
    assert got == last


def test_trailing_totals(spark, tables):
    exp = model.trailing_totals(_clean(tables))
    got = {(r.partition, r.offset): r.total for r in batch.trailing_totals(spark, tables).collect()}
    assert got == exp


def test_late_transactions(spark, tables):
    clean = _clean(tables)
    exp = {}
    for pos, (c, _a, _k, o, t) in clean.items():
        lag = model._ms(t) - o
        if lag > 86_400_000:
            exp[pos] = (c, o, lag)
    got = {(r.partition, r.offset): (r.customer, r.occurred, r.lag_ms)
           for r in batch.late_transactions(spark, tables).collect()}
    assert got == exp


def test_customer_window_activity(spark, tables):
    clean = _clean(tables)
    exp = {}
    for c, a, _k, o, _t in clean.values():
        key = (c, o - o % model.WINDOW_MS)
        n, s, lo, hi = exp.get(key, (0, 0, o, o))
        exp[key] = (n + 1, s + a, min(lo, o), max(hi, o))
    got = {(r.customer, r.window_start): (r.transactions, r.total, r.first_occurred, r.last_occurred)
           for r in batch.customer_window_activity(spark, tables).collect()}
    assert got == exp


def test_late_share_by_partition(spark, tables):
    clean = _clean(tables)
    exp = {}
    for (p, _o), (_c, _a, _k, occ, t) in clean.items():
        key = (p, t.astimezone(datetime.timezone.utc).date())
        n, late = exp.get(key, (0, 0))
        exp[key] = (n + 1, late + (model._ms(t) - occ > 86_400_000))
    got = {(r.partition, r.day): (r.transactions, r.late) for r in batch.late_share_by_partition(spark, tables).collect()}
    assert got == exp


def test_daily_closing_balances(spark, tables):
    clean = _clean(tables)
    running = model.running_totals(clean)
    exp = {}
    for pos, v in sorted(clean.items(), key=lambda kv: (kv[1][4], kv[0][0], kv[0][1])):
        day = v[4].astimezone(datetime.timezone.utc).date()
        exp[(v[0], day)] = running[pos][1]
    got = {(r.customer, r.day): r.balance for r in batch.daily_closing_balances(spark, tables).collect()}
    assert got == exp


def test_only_crowded_keys_are_split(spark, monkeypatch):
    """Keys with few rows stay in one piece; crowded ones are split by hour, and by second where an hour is crowded."""
    monkeypatch.setattr(totals, "CROWDED_ROWS", 5)
    hour = totals.BUCKET_MS
    times = {"few": [k * hour for k in range(5)], "hours": [k * hour // 2 for k in range(9)], "burst": [*range(0, 9000, 700), hour, 3 * hour]}
    rows = [(key, t, 10**k if k % 3 else -(k + 1)) for key, at in times.items() for k, t in enumerate(at)]
    df = spark.createDataFrame(rows[::-1], "key string, t long, amount long")
    pieces = totals._in_buckets(df, ["key"], totals.time_buckets(F.col("t"))).groupBy("key").agg(F.countDistinct("_b0", "_b1").alias("n"))
    assert {r.key: r.n for r in pieces.collect()} == {"few": 1, "hours": 5, "burst": 11}
    for value, own in (("amount", lambda row: row[2]), (None, lambda row: 1)):
        found = totals.prefix_sum(df, ["key"], ["t"], totals.time_buckets(F.col("t")), value)
        assert sorted(found.columns) == ["amount", "key", "t", "total"]
        for key in times:
            mine = [row for row in rows if row[0] == key]
            expected = dict(zip((row[1] for row in mine), itertools.accumulate(map(own, mine))))
            assert {r.t: r.total for r in found.where(F.col("key") == key).collect()} == expected
