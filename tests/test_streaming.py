"""Streaming jobs: equal to the batch rules on the dirty tables, and stable across
micro-batch cuts, restarts and repeats on small logs built here."""

import datetime
import json
import os
import uuid

import model
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from ledgerline.plans import batch, streams
from ledgerline.schemas import LOG
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import file_log_stream

T = 1567148940000  # 2019-08-30 07:09:00 UTC
UTC = datetime.timezone.utc


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stream_customer_totals_equals_running_totals(spark, odd):
    exp = model.running_totals(model.clean_rows(rows_of(odd, "txn_log")))
    got = {(r.partition, r.offset): (r.customer, r.total) for r in streams.stream_customer_totals(spark, odd).collect()}
    assert got == exp


def test_stream_windowed_totals_equals_running_windowed(spark, odd):
    exp = model.running_windowed_totals(model.clean_rows(rows_of(odd, "txn_log")))
    got = {(r.partition, r.offset): (r.customer, r.window_start, r.window_end, r.total)
           for r in streams.stream_windowed_totals(spark, odd).collect()}
    assert got == exp


def test_stream_ingest_and_dedupe(spark, odd):
    clean = model.clean_rows(rows_of(odd, "txn_log"))
    got = streams.stream_ingest_transactions(spark, odd).collect()
    assert {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred) for r in got} == {
        k: v[:4] for k, v in clean.items()}
    positions = {(r["partition"], r["offset"]) for r in rows_of(odd, "txn_log")}
    dedup = streams.stream_deduplicate_deliveries(spark, odd).collect()
    assert len(dedup) == len(positions) and {(r.partition, r.offset) for r in dedup} == positions


def test_stream_enrich_equals_batch(spark, odd):
    exp = sorted(tuple(r) for r in batch.enrich_categories(spark, odd).collect())
    got = sorted(tuple(r) for r in streams.stream_enrich_categories(spark, odd).collect())
    assert got == exp


def test_stream_compact_equals_batch(spark, odd):
    exp = sorted(tuple(r) for r in batch.compact_by_key(spark, odd).collect())
    got = sorted(tuple(r) for r in streams.stream_compact_totals(spark, odd).collect())
    assert got == exp


def test_reprocess_from_start_equals_customer_totals(spark, odd):
    exp = model.customer_totals(model.clean_rows(rows_of(odd, "txn_log")))
    got = {r.customer: r.total for r in streams.reprocess_from_start(spark, odd).collect()}
    assert got == exp


# --- small logs built here, delivered file by file -----------------------------

def _record(partition, offset, customer, amount, occurred, seconds, category=""):
    """A log record made up for the test."""
    value = json.dumps({"customer": customer, "amount": amount, "category": category, "occurred": occurred})
    log_time = datetime.datetime(2026, 1, 1, tzinfo=UTC) + datetime.timedelta(seconds=seconds)
    return (partition, offset, customer.encode(), value.encode(), log_time)


def _deliver(spark, folder, records):
    spark.createDataFrame(records, LOG).coalesce(1).write.parquet(f"{folder}/part-{uuid.uuid4().hex}")


def _run_totals(spark, folder, run, windowed=False, lateness=None, ordered_partitions=None):
    stream = file_log_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    if windowed:
        q = jobs.windowed_totals_log(stream, f"{run}/out", f"{run}/ckpt", lateness=lateness, ordered_partitions=ordered_partitions)
    else:
        q = jobs.customer_totals_log(stream, f"{run}/out", f"{run}/ckpt")
    jobs.await_all([q])


def _updates(spark, run, cols=("total",)):
    rows = spark.read.parquet(f"{run}/out").orderBy("log_time", "partition", "offset").collect()
    return [tuple(getattr(r, c) for c in cols) for r in rows]


def test_total_example_across_restarts(spark, tmp_path):
    """dean 150, alice 6, dean 100: one update per record, state kept across restarts;
    a re-read of the first record in a later batch adds nothing."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    first = _record(0, 0, "dean", 150, T, 1)
    _deliver(spark, src, [first, _record(0, 1, "alice", 6, T, 2)])
    _run_totals(spark, src, run)
    _deliver(spark, src, [first, _record(0, 2, "dean", 100, T, 3)])
    _run_totals(spark, src, run)
    assert _updates(spark, run, ("customer", "total")) == [("dean", 150), ("alice", 6), ("dean", 250)]


def test_equal_payloads_at_two_positions_both_count(spark, tmp_path):
    """Two identical records at different positions are two events (64 + 64)."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _deliver(spark, src, [_record(0, 0, "Bob", 64, T, 1, "CG01"), _record(1, 0, "Bob", 64, T, 1, "CG01"),
                          _record(2, 0, "Alice", 64, T, 2, "CG01")])
    _run_totals(spark, src, run)
    assert _updates(spark, run, ("customer", "total")) == [("Bob", 64), ("Bob", 128), ("Alice", 64)]


def test_window_edges_and_out_of_order(spark, tmp_path):
    """Windows are half-open; an out-of-order record updates its own window."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    size = model.WINDOW_MS
    start = T - T % size
    _deliver(spark, src, [_record(0, 0, "dean", 1, start, 1), _record(0, 1, "dean", 2, start + size - 1, 2)])
    _deliver(spark, src, [_record(0, 2, "dean", 4, start + size, 3)])
    _deliver(spark, src, [_record(0, 3, "dean", 5, start + 1000, 4)])
    _run_totals(spark, src, run, windowed=True)
    assert _updates(spark, run, ("window_start", "total")) == [
        (start, 1), (start, 3), (start + size, 4), (start, 8)]


def _at(partition, offset, amount, occurred, log_ms):
    """A record of dean made up for the test, with its broker time in epoch milliseconds."""
    *start, _ = _record(partition, offset, "dean", amount, occurred, 0)
    return (*start, datetime.datetime.fromtimestamp(log_ms / 1000, UTC))


def test_lateness_is_judged_by_each_record_alone(spark, tmp_path):
    """A record counts until its window has ended a day before its own broker time, whatever other records say,
    in one batch or in four."""
    size, day = model.WINDOW_MS, 86_400_000
    start = T - T % size
    end = start + size
    records = [_at(0, 0, 150, start, start + 1), _at(0, 1, 7, start + 40 * size, start + 2),
               _at(0, 2, 5, start, end + day - 1), _at(0, 3, 9, start, end + day), _at(0, 4, 100, end, end + day + 1)]
    expected = [(start, 150), (start + 40 * size, 7), (start, 155), (end, 100)]
    for name, parts in (("one", [records]), ("many", [records[k : k + 1] for k in range(5)])):
        src, run = str(tmp_path / f"src-{name}"), str(tmp_path / f"run-{name}")
        for part in parts:
            _deliver(spark, src, part)
        _run_totals(spark, src, run, windowed=True, lateness="1 day")
        assert _updates(spark, run, ("window_start", "total")) == expected


def test_unseen_record_of_a_slower_partition_counts(spark, tmp_path):
    """Partitions advance at different speeds: a later batch may bring an earlier record that is no repeat."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    fast, slow = _record(0, 0, "dean", 10, T, 50), _record(1, 0, "dean", 7, T, 20)
    for part in ([fast], [slow, fast], [_record(0, 1, "dean", 1, T, 60), slow]):
        _deliver(spark, src, part)
    _run_totals(spark, src, run)
    rows = spark.read.parquet(f"{run}/out").collect()
    assert sorted((r.partition, r.offset, r.total) for r in rows) == [(0, 0, 10), (0, 1, 18), (1, 0, 17)]


def test_state_survives_snapshots(spark, tmp_path, monkeypatch):
    """With a snapshot every two batches, five batches give the same balances, and repeats stay out."""
    monkeypatch.setattr("ledgerline.streaming.progress.SNAPSHOT_EVERY", 2)
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    records = [_record(0, k, ("dean", "alice")[k % 2], 1, T, k) for k in range(5)]
    for k, record in enumerate(records):
        _deliver(spark, src, [record, records[0]][: 2 if k else 1])
    _run_totals(spark, src, run)
    assert _updates(spark, run, ("customer", "total")) == [("dean", 1), ("alice", 1), ("dean", 2), ("alice", 2), ("dean", 3)]


def test_windows_stay_for_files_out_of_time_order(spark, tmp_path, monkeypatch):
    """A file with earlier records, or with the first ones of another partition, adds to what its window had before."""
    monkeypatch.setattr("ledgerline.streaming.progress.SNAPSHOT_EVERY", 2)
    size = model.WINDOW_MS
    start = T - T % size
    later = start + 5 * size
    records = [_at(0, 0, 10, start, start + 1), _at(0, 2, 1, later, later + 1), _at(0, 3, 1, later, later + 2), _at(0, 1, 5, start, start + 2),
               _at(1, 0, 7, start, start + 3)]
    for name, partitions, expected in (("files", None, [10, 15, 22, 1, 2]), ("two", 2, [10, 15, 22, 1, 2])):
        src, run = str(tmp_path / f"src-{name}"), str(tmp_path / f"run-{name}")
        for record in records:
            _deliver(spark, src, [record])
        _run_totals(spark, src, run, windowed=True, lateness="1 day", ordered_partitions=partitions)
        assert _updates(spark, run) == [(total,) for total in expected]


def test_ended_windows_are_put_away_and_found_again(spark, tmp_path, monkeypatch):
    """The active state holds live windows only; a record of an ended one, written in time, adds to its old total, twice over."""
    monkeypatch.setattr("ledgerline.streaming.progress.SNAPSHOT_EVERY", 2)
    size = model.WINDOW_MS
    start = T - T % size
    later = start + 5 * size
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for record in [_at(0, 0, 10, start, start + 1), _at(0, 3, 1, later, later), _at(0, 4, 1, later, later + 1), _at(0, 1, 5, start, start + 2),
                   _at(0, 5, 1, later, later + 2), _at(0, 6, 1, later, later + 3), _at(0, 2, 7, start, start + 3)]:
        _deliver(spark, src, [record])
        _run_totals(spark, src, run, windowed=True, lateness="1 day")
    assert _updates(spark, run) == [(total,) for total in (10, 15, 22, 1, 2, 3, 4)]
    for batch in (2, 4):
        assert [row["window"] for row in spark.read.parquet(f"{run}/ckpt/balances/batch_id={batch}").collect()] == [later // size]


def test_ended_windows_leave_the_state_of_an_ordered_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerline.streaming.progress.SNAPSHOT_EVERY", 2)
    size = model.WINDOW_MS
    start = T - T % size
    later = start + 5 * size
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for k, at in enumerate([start, later, later]):
        _deliver(spark, src, [_at(0, k, 1, at, at + k)])
    _run_totals(spark, src, run, windowed=True, lateness="1 day", ordered_partitions=1)
    assert [row["window"] for row in spark.read.parquet(f"{run}/ckpt/balances/batch_id=2").collect()] == [later // size]


def test_table_of_part_files_is_read_like_one_file(spark, odd, tmp_path):
    tables = tmp_path / "tables"
    spark.read.parquet(f"{odd}/txn_log.parquet").repartition(3).write.parquet(f"{tables}/txn_log.parquet")
    got = {r.customer: r.total for r in streams.reprocess_from_start(spark, str(tables)).collect()}
    assert got == model.customer_totals(model.clean_rows(rows_of(odd, "txn_log")))


def test_new_streams_equal_their_batch_jobs(spark, odd):
    for stream, job in ((streams.stream_late_transactions, batch.late_transactions),
                        (streams.stream_sync_categories, batch.sync_categories_from_change_feed),
                        (streams.resume_streaming_after_stop, batch.running_totals)):
        assert sorted(map(str, stream(spark, odd).collect())) == sorted(map(str, job(spark, odd).collect()))
    columns = ["customer", "amount", "category", "occurred"]
    live, once = streams.stream_write_documents(spark, odd), batch.write_documents(spark, odd)
    assert live.select("_id").distinct().count() == live.count()
    assert sorted(map(str, live.select(*columns).collect())) == sorted(map(str, once.select(*columns).collect()))


def test_refund_keeps_zero_total(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _deliver(spark, src, [_record(0, 0, "dean", 100, T, 1), _record(0, 1, "dean", -100, T, 2)])
    _run_totals(spark, src, run)
    assert _updates(spark, run, ("customer", "total")) == [("dean", 100), ("dean", 0)]


def test_overflow_is_an_error(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _deliver(spark, src, [_record(0, 0, "dean", 2**63 - 1, T, 1), _record(0, 1, "dean", 1, T, 2)])
    with pytest.raises(Exception):
        _run_totals(spark, src, run)


def test_enrichment_sees_label_changes_between_batches(spark, tmp_path):
    """The lookup is re-read per micro-batch: a label added later applies from then on."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    labels = {"CG01": "Groceries"}

    def lookup():
        return spark.createDataFrame(sorted(labels.items()), "code string, label string")

    _deliver(spark, src, [_record(0, 0, "dean", 100, T, 1, "CG01"), _record(0, 1, "dean", 5, T, 2, "CG02")])
    jobs.await_all([jobs.enrich(file_log_stream(spark, f"{src}/*"), lookup, f"{run}/out", f"{run}/ckpt")])
    labels["CG02"] = "Rent"
    _deliver(spark, src, [_record(0, 2, "dean", 7, T, 3, "CG02")])
    jobs.await_all([jobs.enrich(file_log_stream(spark, f"{src}/*"), lookup, f"{run}/out", f"{run}/ckpt")])
    rows = spark.read.parquet(f"{run}/out").orderBy("offset").select("amount", "category").collect()
    assert [tuple(r) for r in rows] == [(100, "Groceries"), (5, "CG02"), (7, "Rent")]
    assert spark.read.parquet(f"{run}/out").where(F.col("key").isNull()).count() == 0


def test_enriched_documents_stream_is_idempotent_per_position(spark, tmp_path):
    """Documents get position ids; rerunning over the same log adds nothing new."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")

    def lookup():
        return spark.createDataFrame([("CG01", "Groceries")], "code string, label string")

    _deliver(spark, src, [_record(0, 0, "dean", 100, T, 1, "CG01"), _record(0, 0, "dean", 100, T, 1, "CG01"),
                          _record(0, 1, "dean", 5, T, 2, "CG02")])
    jobs.await_all([jobs.enriched_documents(file_log_stream(spark, f"{src}/*"), lookup, f"{run}/docs", f"{run}/ckpt",
                                            fmt="json")])
    docs = spark.read.schema("_id string, customer string, amount long, category string, occurred long").json(
        f"{run}/docs")
    assert sorted((r._id.rpartition(":")[0], r.category, r.amount) for r in docs.collect()) == [
        ("e:0:0", "Groceries", 100), ("e:0:1", "CG02", 5)]


def test_dedupe_with_lateness_bound_drops_repeats_within_it(spark, tmp_path):
    """A repeat arriving within the lateness bound, in a later micro-batch, is dropped."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    first = _record(0, 0, "dean", 1, T, 1)
    _deliver(spark, src, [first, _record(0, 1, "dean", 2, T, 2)])
    _deliver(spark, src, [first, _record(0, 2, "dean", 3, T, 3)])
    stream = file_log_stream(spark, f"{src}/*", max_files_per_trigger=1)
    jobs.await_all([jobs.deduplicated(stream, f"{run}/out", f"{run}/ckpt", lateness="1 hour")])
    assert sorted(r.offset for r in spark.read.parquet(f"{run}/out").collect()) == [0, 1, 2]


def test_rolling_totals_log_keyed_by_customer(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _deliver(spark, src, [_record(0, 0, "dean", 1, T, 1), _record(0, 1, "dean", 2, T + model.WINDOW_MS, 2)])
    stream = file_log_stream(spark, f"{src}/*")
    jobs.await_all([jobs.windowed_totals_log(stream, f"{run}/out", f"{run}/ckpt", customer_key=True)])
    assert {r.key for r in spark.read.parquet(f"{run}/out").collect()} == {b"dean"}


def test_batch_cuts_do_not_change_the_update_log(spark, odd, tmp_path):
    """The log split at random points in arrival order, one file per micro-batch,
    gives the same per-record totals as one batch over everything."""
    import random

    rows = rows_of(odd, "txn_log")
    rows.sort(key=lambda r: (r["log_time"], r["partition"], r["offset"]))
    rng = random.Random(7)
    cuts = sorted(rng.sample(range(1, len(rows)), 5))
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for lo, hi in zip([0, *cuts], [*cuts, len(rows)]):
        chunk = [(r["partition"], r["offset"], r["key"], r["value"], r["log_time"]) for r in rows[lo:hi]]
        _deliver(spark, src, chunk)
    clean = model.clean_rows(rows)
    stream = file_log_stream(spark, f"{src}/*", max_files_per_trigger=1)
    jobs.await_all([jobs.customer_totals_log(stream, f"{run}/totals", f"{run}/ckpt_totals")])
    got = {(r.partition, r.offset): (r.customer, r.total) for r in spark.read.parquet(f"{run}/totals").collect()}
    assert got == model.running_totals(clean)
    stream = file_log_stream(spark, f"{src}/*", max_files_per_trigger=1)
    jobs.await_all([jobs.windowed_totals_log(stream, f"{run}/windows", f"{run}/ckpt_windows")])
    got = {(r.partition, r.offset): (r.customer, r.window_start, r.window_end, r.total)
           for r in spark.read.parquet(f"{run}/windows").collect()}
    assert got == model.running_windowed_totals(clean)


def test_streaming_application_fans_out_to_three_logs(spark, data_root):
    import struct

    tables = os.path.join(data_root, "sf0.001")
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    out = streams.run_streaming_application(spark, tables).collect()
    by_sink = {}
    for r in out:
        by_sink.setdefault(r.sink, []).append(r)
    totals = {(r.partition, r.offset): (r.key.decode(), struct.unpack(">q", r.value)[0])
              for r in by_sink["customer-total-topic"]}
    assert totals == model.running_totals(clean)
    rolling = {(r.partition, r.offset): (r.key[:-8].decode(), struct.unpack(">q", r.key[-8:])[0],
                                         struct.unpack(">q", r.value)[0])
               for r in by_sink["customer-rolling-total-topic"]}
    assert rolling == {k: (c, s, t) for k, (c, s, _e, t) in model.running_windowed_totals(clean).items()}
    enriched = {(r.partition, r.offset): tuple(json.loads(r.value).values())
                for r in by_sink["enhanced-transaction-topic"]}
    exp = {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred)
           for r in batch.enrich_categories(spark, tables).collect()}
    assert enriched == exp


def test_streaming_application_decodes_once_and_resumes(spark, tmp_path, monkeypatch):
    """Two runs over a growing log, with a repeated record: each decodes its records once for all three logs."""
    decoded = []
    classify = jobs.transactions.classify
    monkeypatch.setattr(jobs.transactions, "classify", lambda *args, **kwargs: decoded.append(1) or classify(*args, **kwargs))
    value = lambda amount: json.dumps({"customer": "a", "amount": amount, "category": "x", "occurred": T}).encode()
    time = datetime.datetime(2019, 8, 30, 8, tzinfo=UTC)
    lookup = lambda: spark.createDataFrame([("x", "food")], "code string, label string")
    outs = [f"{tmp_path}/{name}" for name in ("totals", "windows", "enriched")]
    for offsets in ([0, 1], [1, 2]):
        rows = [(0, k, b"a", value(10 ** k), time) for k in offsets]
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        jobs.await_all([jobs.application(file_log_stream(spark, f"{tmp_path}/log"), lookup, *outs, f"{tmp_path}/checkpoint")])
    assert len(decoded) == 2
    for out in outs[:2]:
        assert {r["offset"]: r["total"] for r in spark.read.parquet(out).collect()} == {0: 1, 1: 11, 2: 111}
    assert sorted((r["offset"], r["category"]) for r in spark.read.parquet(outs[2]).collect()) == [(0, "food"), (1, "food"), (2, "food")]


def test_stream_label_totals_equal_batch(spark, odd):
    exp = sorted(tuple(r) for r in batch.label_totals(spark, odd).collect())
    got = sorted(tuple(r) for r in streams.stream_label_totals(spark, odd).collect())
    assert got == exp


def test_label_total_updates_follow_lookup_changes(spark, tmp_path):
    """A label added between batches applies from the next batch on."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    labels = {"CG01": "Rent"}

    def lookup():
        return spark.createDataFrame(sorted(labels.items()), "code string, label string")

    _deliver(spark, src, [_record(0, 0, "dean", 10, T, 1, "CG01"), _record(0, 1, "dean", 5, T, 2, "CG02")])
    jobs.await_all([jobs.label_totals(file_log_stream(spark, f"{src}/*"), lookup, f"{run}/out", f"{run}/ckpt")])
    labels["CG02"] = "Rent"
    _deliver(spark, src, [_record(0, 2, "dean", 7, T, 3, "CG02")])
    jobs.await_all([jobs.label_totals(file_log_stream(spark, f"{src}/*"), lookup, f"{run}/out", f"{run}/ckpt")])
    totals = sorted(tuple(r) for r in jobs.read_label_totals(spark, f"{run}/out").collect())
    assert totals == [("dean", "CG02", 5), ("dean", "Rent", 17)]
    updates = sorted((r.batch_id, r.category, r.total) for r in jobs.read_label_total_updates(spark, f"{run}/out").collect())
    assert updates == [(0, "CG02", 5), (0, "Rent", 10), (1, "Rent", 17)]
