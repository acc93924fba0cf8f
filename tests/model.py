"""Plain-Python statement of the decode rule and of the totals, for checking the
Spark jobs on small inputs row by row."""

from __future__ import annotations

import datetime
import json

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_WS = " \t\n\r"


class _Float:
    """Marks a JSON number written with a fraction or exponent."""


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_float=lambda s: _Float(), parse_constant=_reject_constant)


def decode_value(raw):
    """The decoded (customer, amount, category, occurred), or None when the value does not decode."""
    if raw is None:
        return None
    if isinstance(raw, (bytes, bytearray)):
        if len(raw) == 0:
            return None
        try:
            text = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return None
    else:
        text = raw
        if text == "":
            return None
    body = text.lstrip(_WS)
    try:
        obj, end = _DECODER.raw_decode(body)
    except ValueError:
        return None
    if body[end:].strip(_WS):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for field, kind, default in (("customer", str, ""), ("amount", int, 0),
                                 ("category", str, ""), ("occurred", int, 0)):
        v = obj.get(field)
        if v is None:
            out.append(default)
        elif kind is str:
            if not isinstance(v, str):
                return None
            out.append(v)
        else:
            if isinstance(v, bool) or not isinstance(v, int) or not (LONG_MIN <= v <= LONG_MAX):
                return None
            out.append(v)
    return tuple(out)


def clean_rows(log_rows):
    """Distinct positions whose value decodes: {(partition, offset): (fields..., log_time)}."""
    out = {}
    for r in log_rows:
        pos = (r["partition"], r["offset"])
        if pos in out:
            continue
        d = decode_value(r["value"])
        if d is not None:
            out[pos] = d + (r["log_time"],)
    return out


WINDOW_MS = 30 * 86_400_000


def _arrival(item):
    (partition, offset), (_c, _a, _k, _o, log_time) = item
    return (log_time, partition, offset)


def customer_totals(clean):
    out = {}
    for c, a, _k, _o, _t in clean.values():
        out[c] = out.get(c, 0) + a
    return out


def windowed_totals(clean, size=WINDOW_MS):
    out = {}
    for c, a, _k, o, _t in clean.values():
        start = o - (o % size)
        out[(c, start)] = out.get((c, start), 0) + a
    return out


def running_totals(clean):
    run, out = {}, {}
    for pos, (c, a, _k, _o, _t) in sorted(clean.items(), key=_arrival):
        run[c] = run.get(c, 0) + a
        out[pos] = (c, run[c])
    return out


def running_windowed_totals(clean, size=WINDOW_MS):
    run, out = {}, {}
    for pos, (c, a, _k, o, _t) in sorted(clean.items(), key=_arrival):
        key = (c, o - (o % size))
        run[key] = run.get(key, 0) + a
        out[pos] = (c, key[1], key[1] + size, run[key])
    return out


def trailing_totals(clean, size=WINDOW_MS):
    by_customer = {}
    for c, a, _k, o, _t in clean.values():
        by_customer.setdefault(c, []).append((o, a))
    out = {}
    for pos, (c, _a, _k, o, _t) in clean.items():
        out[pos] = sum(a for u, a in by_customer[c] if o - size < u <= o)
    return out


def category_records(log_rows):
    """Distinct keyed records in (log_time, offset, partition) order as (code, label, log_time, p, o)."""
    seen, recs = set(), []
    for r in log_rows:
        pos = (r["partition"], r["offset"])
        if pos in seen or r["key"] is None:
            continue
        seen.add(pos)
        label = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        lt = r["log_time"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        recs.append((r["key"].decode("utf-8", "replace"), label, lt, r["partition"], r["offset"]))
    recs.sort(key=lambda x: (x[2], x[4], x[3]))
    return recs


def category_table(log_rows):
    cur = {}
    for code, label, *_ in category_records(log_rows):
        cur[code] = label
    return {c: v for c, v in cur.items() if v is not None}


def label_at(records, code, t_ms):
    """Label in force at epoch ms ``t_ms`` given :func:`category_records`, or None."""
    label = None
    for c, lab, lt, _p, _o in records:
        if c == code and _ms(lt) <= t_ms:
            label = lab
    return label


def _ms(ts):
    """Epoch milliseconds (truncated) of an aware or naive-UTC datetime."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    delta = ts - datetime.datetime(1970, 1, 1)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000
