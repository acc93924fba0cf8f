"""Join helpers: a broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is copied to every executor: rows and bytes of its text columns.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def lookup_size(small: DataFrame) -> tuple[int, int]:
    """(rows, bytes of all columns as text) of a lookup, measured with one aggregate job."""
    width = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in small.columns),
        F.lit(0),
    )
    row = small.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``small`` with a broadcast hint if its measured size is within the bounds.

    Beyond them the hint is left out and the planner (with adaptive execution)
    chooses a shuffled join, so a lookup that outgrows memory still joins.
    """
    rows, size = lookup_size(small)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(small)
    return small
