"""Log replays, compaction, encoders and the keyed-log writer."""

import struct

import model
from conftest import rows_of

from ledgerline.plans import batch
from ledgerline.sinks import logs


def _positions(rows, keys=("partition", "offset")):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), r)
    return out


def test_deduplicate_deliveries(spark, tables):
    exp = _positions(rows_of(tables, "txn_log"))
    got = batch.deduplicate_deliveries(spark, tables).collect()
    assert len(got) == len(exp)
    assert {(r.partition, r.offset): (r.key, r.value) for r in got} == {
        k: (v["key"], v["value"]) for k, v in exp.items()}


def test_replay_log_as_text(spark, tables):
    exp = {k: (None if v["key"] is None else v["key"].decode("utf-8", "replace"),
               None if v["value"] is None else v["value"].decode("utf-8", "replace"))
           for k, v in _positions(rows_of(tables, "txn_log")).items()}
    got = {(r.partition, r.offset): (r.key_text, r.value_text) for r in batch.replay_log_as_text(spark, tables).collect()}
    assert got == exp


def test_replay_category_log(spark, tables):
    exp = {k: (None if v["key"] is None else v["key"].decode("utf-8", "replace"),
               None if v["value"] is None else v["value"].decode("utf-8", "replace"))
           for k, v in _positions(rows_of(tables, "category_log")).items()}
    got = {(r.partition, r.offset): (r.code, r.label) for r in batch.replay_category_log(spark, tables).collect()}
    assert got == exp


def _be8(b):
    return struct.unpack(">q", b)[0] if b is not None and len(b) == 8 else None


def test_replay_total_logs(spark, tables):
    rows = rows_of(tables, "total_log")
    plain = _positions([r for r in rows if r["topic"] == "customer-total-topic"])
    got = {(r.partition, r.offset): (r.customer, r.total, r.tombstone) for r in batch.replay_total_log(spark, tables).collect()}
    assert got == {k: (v["key"].decode("utf-8", "replace"), _be8(v["value"]), v["value"] is None) for k, v in plain.items()}
    rolling = _positions([r for r in rows if r["topic"] == "customer-rolling-total-topic"])
    got = {(r.partition, r.offset): (r.customer, r.window_start, r.window_end, r.total, r.tombstone)
           for r in batch.replay_windowed_total_log(spark, tables).collect()}
    exp = {}
    for k, v in rolling.items():
        start = _be8(v["key"][-8:])
        exp[k] = (v["key"][:-8].decode("utf-8", "replace"), start, start + model.WINDOW_MS,
                  _be8(v["value"]), v["value"] is None)
    assert got == exp


def test_compact_by_key(spark, tables):
    last = {}
    for r in rows_of(tables, "total_log"):
        k = (r["topic"], r["key"])
        if k not in last or (r["offset"], r["partition"]) > (last[k]["offset"], last[k]["partition"]):
            last[k] = r
    exp = {k: (v["value"], v["partition"], v["offset"]) for k, v in last.items() if v["value"] is not None}
    got = {(r.topic, r.key): (r.value, r.partition, r.offset) for r in batch.compact_by_key(spark, tables).collect()}
    assert got == exp


def test_publish_transactions_round_trip(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    out = batch.publish_transactions(spark, tables).collect()
    got = {(r.src_partition, r.src_offset): r for r in out}
    assert set(got) == set(clean)
    for pos, r in got.items():
        assert model.decode_value(r.value) == clean[pos][:4]
        assert r.key == clean[pos][0].encode()


def test_publish_totals_compacts_to_customer_totals(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    running = model.running_totals(clean)
    out = batch.publish_totals(spark, tables).collect()
    assert {(r.src_partition, r.src_offset): (r.key.decode(), _be8(r.value)) for r in out} == running


def test_publish_windowed_totals(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    running = model.running_windowed_totals(clean)
    out = batch.publish_windowed_totals(spark, tables).collect()
    got = {(r.src_partition, r.src_offset): (r.key[:-8].decode(), _be8(r.key[-8:]), _be8(r.value)) for r in out}
    assert got == {k: (c, s, t) for k, (c, s, _e, t) in running.items()}


def test_written_log_keeps_key_order(spark, tables):
    """All records of a key share a partition and offsets follow arrival order."""
    tx = batch.clean_transactions(spark, tables, keep=("log_time",))
    rows = logs.assign_positions(logs.transaction_records(tx)).collect()
    part_of = {}
    for r in rows:
        assert part_of.setdefault(r.key, r.partition) == r.partition
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r)
    for recs in by_part.values():
        recs.sort(key=lambda r: r.offset)
        assert [r.offset for r in recs] == list(range(len(recs)))
        arrival = [(r.log_time, r.src_partition, r.src_offset) for r in recs]
        assert arrival == sorted(arrival)


def test_encoders_extremes(spark):
    from pyspark.sql import functions as F
    from ledgerline.functions.codec import be8_to_long, long_to_be8
    vals = [0, 1, -1, 2**63 - 1, -(2**63), 255, -256]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    out = df.select("v", long_to_be8(F.col("v")).alias("b")).select("v", "b", be8_to_long(F.col("b")).alias("back")).collect()
    for r in out:
        assert r.b == struct.pack(">q", r.v)
        assert r.back == r.v
