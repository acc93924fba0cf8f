"""Replays of the logs from their first record, as a console consumer shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codec import be8_to_long, utf8_text
from ledgerline.functions.timefn import WINDOW_MS
from ledgerline.schemas import ROLLING_TOTALS_TOPIC, TOTALS_TOPIC
from ledgerline.sources.tables import drop_copies


def replay_as_text(log: DataFrame) -> DataFrame:
    """One row per position, key and value as UTF-8 text (invalid sequences as U+FFFD).

    No JSON parsing, trimming or normalisation. Columns: partition, offset, key_text,
    value_text, log_time.
    """
    return drop_copies(log).select(
        "partition", "offset",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        "log_time",
    )


def replay_totals(total_log: DataFrame, topic: str = TOTALS_TOPIC) -> DataFrame:
    """Customer totals log as rows: customer text and the 8-byte total.

    ``total`` is null for a tombstone (``tombstone`` true) and for a value that is
    not 8 bytes long (``tombstone`` false). Columns: partition, offset, customer,
    total, tombstone, log_time.
    """
    rows = drop_copies(total_log.where(F.col("topic") == topic))
    return rows.select(
        "partition", "offset",
        utf8_text(F.col("key")).alias("customer"),
        be8_to_long(F.col("value")).alias("total"),
        F.col("value").isNull().alias("tombstone"),
        "log_time",
    )


def replay_windowed_totals(total_log: DataFrame, topic: str = ROLLING_TOTALS_TOPIC,
                           size_ms: int = WINDOW_MS) -> DataFrame:
    """Rolling totals log with each key split into customer and window bounds.

    The key is the UTF-8 customer followed by the 8-byte window start. Columns:
    partition, offset, customer, window_start, window_end, total, tombstone.
    """
    rows = drop_copies(total_log.where(F.col("topic") == topic))
    n = F.octet_length(F.col("key"))
    customer = F.when(n >= 8, utf8_text(F.substring(F.col("key"), F.lit(1), n - 8)))
    start = F.when(n >= 8, be8_to_long(F.substring(F.col("key"), n - 7, F.lit(8))))
    return rows.select(
        "partition", "offset",
        customer.alias("customer"),
        start.alias("window_start"),
        (start + F.lit(size_ms)).alias("window_end"),
        be8_to_long(F.col("value")).alias("total"),
        F.col("value").isNull().alias("tombstone"),
    )
