"""The payload decode rule on made-up edge payloads and on the dirty tables."""

import model
from conftest import rows_of

from ledgerline.plans import batch
from ledgerline.sources import transactions

# Made-up payloads for the test, each with the reason it is interesting.
PAYLOADS = [
    b'{"customer":"C1","amount":64,"category":"CG01","occurred":1567148940000}',
    b'{\n  "occurred": 5,\n  "amount": -3,\n  "customer": "C1 "\n}',          # pretty, reordered, padded
    b'{}',                                                                    # all defaults
    b'{"amount":null,"customer":null}',                                       # nulls take defaults
    b'{"amount":1,"x":[1,{"y":2}],"note":"' + b"n" * 5000 + b'"}',            # unknown fields, long note
    b'{"amount":"64"}', b'{"amount":64.9}', b'{"amount":1e3}',                # not integers
    b'{"amount":9223372036854775808}', b'{"amount":-9223372036854775809}',    # beyond 64 bits
    b'{"amount":9223372036854775807}', b'{"amount":-9223372036854775808}',    # both extremes
    b'{"customer":123}', b'{"customer":true}', b'{"category":{"a":1}}',      # not strings
    b'null', b'[]', b'[{"amount":1}]', b"{'amount':1}", b'{"amount":1',       # not one object
    b'', b'ERROR could not serialise record', b'\xff\xfe{"amount":1}',        # empty, text, bad bytes
    b'{"customer":"\xe2\x82x"}',                                              # bad bytes inside a string
    b'{"amount":1} x', b'{"amount":1}{"amount":2}', b'{"amount":1} \n {"amount":2}',  # trailing content
    b'{"customer":"}{","amount":2}',                                          # braces inside a string
    b'{"customer":"a\\"}{\\"b","amount":3}',                                  # escaped quotes and braces
    b'{"a":{"b":1},"c":{"d":2},"amount":4}',                                  # nested objects
    b'  {"amount":5}  \n',                                                    # surrounding white space
    b'{"amount":01}', b'{"amount":-0}', b'{"amount":NaN}',                    # number syntax
    b'{"customer":"x\\u00e9\\u00a0","category":"cg01 "}',                     # escapes kept exactly
    None,
]


def test_decode_rule_on_edge_payloads(spark):
    rows = [(0, i, None, v) for i, v in enumerate(PAYLOADS)]
    log = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary")
    got = {r.offset: (r.customer, r.amount, r.category, r.occurred)
           for r in transactions.decode_transactions(log).collect()}
    exp = {i: model.decode_value(v) for i, v in enumerate(PAYLOADS) if model.decode_value(v) is not None}
    assert got == exp
    bad = {r.offset: r.reason for r in transactions.quarantine_malformed(log).collect()}
    assert set(bad) == set(range(len(PAYLOADS))) - set(exp)
    assert all(bad.values())


def test_decode_and_quarantine_partition_the_positions(spark, tables):
    log_rows = rows_of(tables, "txn_log")
    clean = model.clean_rows(log_rows)
    got = {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred)
           for r in batch.decode_transactions(spark, tables).collect()}
    assert got == {k: v[:4] for k, v in clean.items()}
    bad = batch.quarantine_malformed(spark, tables).collect()
    positions = {(r["partition"], r["offset"]) for r in log_rows}
    assert {(r.partition, r.offset) for r in bad} == positions - set(got)
    raw = {(r["partition"], r["offset"]): r["value"] for r in log_rows}
    assert all(r.payload == raw[(r.partition, r.offset)] and r.reason for r in bad)


def test_ingest_transactions_writes_table_and_quarantine(spark, tables):
    clean = model.clean_rows(rows_of(tables, "txn_log"))
    rows = batch.ingest_transactions(spark, tables).collect()
    assert {(r.partition, r.offset): (r.customer, r.amount, r.category, r.occurred) for r in rows} == {
        k: v[:4] for k, v in clean.items()}
    assert all(r.event_time is not None for r in rows if -10**15 < r.occurred < 10**15)


def test_ingest_payload_table(spark, tables):
    payloads = rows_of(tables, "payload_rows")
    exp = {r["id"]: model.decode_value(r["payload"]) for r in payloads}
    exp = {k: v for k, v in exp.items() if v is not None}
    got = {r.id: (r.customer, r.amount, r.category, r.occurred) for r in batch.ingest_payload_table(spark, tables).collect()}
    assert got == exp


def test_read_transactions_keeps_record_key(spark, tables):
    log_rows = rows_of(tables, "txn_log")
    clean = model.clean_rows(log_rows)
    keys = {(r["partition"], r["offset"]): r["key"] for r in log_rows}
    got = batch.read_transactions(spark, tables).collect()
    assert {(r.partition, r.offset) for r in got} == set(clean)
    for r in got:
        k = keys[(r.partition, r.offset)]
        assert r.key == (None if k is None else k.decode("utf-8", "replace"))


def test_quarantine_summary_counts_each_bad_position_once(spark, tables):
    import datetime
    log_rows = rows_of(tables, "txn_log")
    seen, per_day = set(), {}
    for r in log_rows:
        pos = (r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        if model.decode_value(r["value"]) is None:
            day = r["log_time"].astimezone(datetime.timezone.utc).date()
            per_day[day] = per_day.get(day, 0) + 1
    got = {}
    for r in batch.quarantine_summary(spark, tables).collect():
        got[r.day] = got.get(r.day, 0) + r.records
        assert r.reason and r.first_log_time <= r.last_log_time
    assert got == per_day


def _number(text):
    """The integer that a text spells, or the text itself."""
    import re
    return int(text) if isinstance(text, str) and re.fullmatch(r"-?[0-9]+", text) else text


def _recovered(raw):
    """The decoded fields of a value after its texts in amount and occurred were replaced by numbers."""
    import json
    if raw is None or model.decode_value(raw) is not None:
        return None
    try:
        value = json.loads(bytes(raw).decode("utf-8"), parse_float=lambda text: [text])
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    for name in ("amount", "occurred"):
        if name in value:
            value[name] = _number(value[name])
    return model.decode_value(json.dumps(value).encode())


def test_recover_quarantined(spark, tables):
    expected = {(r["partition"], r["offset"]): _recovered(r["value"]) for r in rows_of(tables, "txn_log")}
    rows = batch.recover_quarantined(spark, tables).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == {k: v for k, v in expected.items() if v}
    assert len(rows) == len({(r[0], r[1]) for r in rows}) > 0


def test_recovery_counts_each_record_once(spark, tmp_path):
    import datetime

    from ledgerline.sinks import versions
    # Payloads made up for the test: the first three are recoverable, the fourth is good, the others stay.
    amounts = ['"5"', '"-007"', '"-9223372036854775808"', "4", '"9223372036854775808"', '" 5"', '"5\\n"', '""', '"+5"', '"5.0"', "5.5", "1e2", "true", "[5]", '"٣"']
    rows = [(0, k, None, f'{{"customer": "c", "amount": {a}, "occurred": "1"}}'.encode() if k != 3 else b'{"amount": 4}', datetime.datetime(2026, 1, 1))
            for k, a in enumerate(amounts)]
    spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, log_time timestamp").write.parquet(str(tmp_path / "txn_log.parquet"))
    first = batch.recover_quarantined(spark, str(tmp_path))
    expected = {0: 5, 1: -7, 2: -(2**63)}
    assert {r.offset: r.amount for r in first.collect()} == expected
    base = first.inputFiles()[0].split("/recovered/")[0]
    parts = versions.latest(spark, base)
    assert {r.offset: r.amount for r in batch.recover(spark, base).collect()} == expected and versions.latest(spark, base) == parts
    table = spark.read.parquet(*parts[1]["transactions"].split("\n")).collect()
    assert {r.offset: r.amount for r in table} == expected | {3: 4} and len(table) == 4
    assert {r.offset for r in spark.read.parquet(parts[1]["quarantine"]).collect()} == set(range(4, len(amounts)))
