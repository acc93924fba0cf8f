"""Generated payloads: the Spark decode agrees with the plain-Python rule on all of them.

The payloads are made up for the test from fragments: valid objects with fields of
every JSON type in any order and spacing, numbers at and beyond the 64-bit edges,
and broken variants (cut, doubled, bad bytes, trailing text).
"""

import random

import model

from ledgerline.sources import transactions

_WS = ["", " ", "\n", "\t", "  \r\n "]
_VALUES = {
    "customer": ['"C00000000001"', '"c 1\\u00a0"', '""', "null", "12", "true", '{"a":1}', "[1]", '"}{"'],
    "category": ['"CG01"', '" cg01"', '""', "null", "3.5", "false", '["CG01"]', '"a\\"b"'],
    "amount": ["0", "-5", "64", "9223372036854775807", "-9223372036854775808", "9223372036854775808",
               "-9223372036854775809", "64.9", "1e3", '"64"', "null", "-0", "true", "{}"],
    "occurred": ["1767225600000", "0", "-1", "null", '"2026-01-01"', "1.5", "18446744073709551615"],
    "note": ['"' + "x" * 300 + '"', "[1,2,{\"k\":null}]", '{"deep":{"er":[]}}', "null"],
}


def _object(rng):
    fields = [f for f in _VALUES if rng.random() < 0.8]
    rng.shuffle(fields)
    parts = []
    for f in fields:
        ws = rng.choice(_WS)
        parts.append(f'{ws}"{f}"{rng.choice(_WS)}:{rng.choice(_WS)}{rng.choice(_VALUES[f])}{ws}')
    return "{" + ",".join(parts) + "}"


def _payload(rng):
    text = _object(rng)
    kind = rng.random()
    if kind < 0.55:
        out = rng.choice(_WS) + text + rng.choice(_WS)
    elif kind < 0.65:
        out = text[: rng.randrange(0, max(1, len(text)))]
    elif kind < 0.72:
        out = text + rng.choice(_WS) + _object(rng)
    elif kind < 0.78:
        out = text + rng.choice([" x", ",", "]", " null"])
    elif kind < 0.84:
        out = "[" + text + "]"
    elif kind < 0.88:
        out = text.replace('"', "'")
    else:
        out = text
    data = out.encode()
    if rng.random() < 0.05:
        cut = rng.randrange(0, len(data) + 1)
        data = data[:cut] + rng.choice([b"\xff", b"\xc3", b"\xe2\x82", b"\xed\xa0\x80"]) + data[cut:]
    return data


def test_generated_payloads_decode_like_the_rule(spark):
    rng = random.Random(20270109)
    payloads = [_payload(rng) for _ in range(3000)]
    log = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(payloads)],
                                "partition int, offset long, key binary, value binary")
    got = {r.offset: (r.customer, r.amount, r.category, r.occurred)
           for r in transactions.decode_transactions(log).collect()}
    exp = {i: model.decode_value(p) for i, p in enumerate(payloads)}
    exp = {i: v for i, v in exp.items() if v is not None}
    mismatched = [(i, payloads[i]) for i in set(got) ^ set(exp)] + [
        (i, payloads[i]) for i in set(got) & set(exp) if got[i] != exp[i]]
    assert not mismatched, mismatched[:5]
    assert 300 < len(exp) < 2700
