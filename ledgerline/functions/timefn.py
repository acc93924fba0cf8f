"""Event-time expressions. Times are epoch milliseconds in UTC; results do not
depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Default window size and trailing range: 30 days.
WINDOW_MS = 30 * DAY_MS

# Range of epoch milliseconds that a Spark timestamp (microseconds) can hold.
_MAX_TS_MS = (2**63 - 1) // 1000
_MIN_TS_MS = -(2**63) // 1000 + 1
# Days around the epoch for which calendar dates are worked out: about 290,000 years, as for timestamps.
_MAX_DAYS = _MAX_TS_MS // DAY_MS


def event_time(occurred_ms: Column) -> Column:
    """The UTC instant ``occurred_ms`` after the epoch; null if a timestamp cannot hold it."""
    return F.when(
        occurred_ms.between(F.lit(_MIN_TS_MS), F.lit(_MAX_TS_MS)), F.timestamp_millis(occurred_ms)
    )


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def window_index(ms: Column, size_ms: int) -> Column:
    """Number of the epoch-aligned window of ``size_ms`` that holds ``ms``; defined for every 64-bit time."""
    size = F.lit(size_ms).cast("long")
    whole = F.call_function("div", ms, size)
    return whole - F.when(ms % size < 0, 1).otherwise(0).cast("long")


def window_start(occurred_ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` that holds ``occurred_ms``.

    Null where the start lies before the first 64-bit millisecond.
    """
    return F.try_multiply(window_index(occurred_ms, size_ms), F.lit(size_ms).cast("long"))


def utc_month(occurred_ms: Column) -> Column:
    """First day of the UTC calendar month holding the instant ``occurred_ms``; null beyond the range of dates."""
    days = window_index(occurred_ms, DAY_MS)
    return F.trunc(F.date_from_unix_date(F.when(F.abs(days) <= _MAX_DAYS, days).cast("int")), "month")


def statement_month(occurred_ms: Column) -> Column:
    """As :func:`utc_month`, but null outside years 1 to 9999, the range of calendar dates in statements."""
    month = utc_month(occurred_ms)
    return F.when(month.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-01").cast("date")), month)
