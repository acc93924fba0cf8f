"""Changelog operators: compaction to the last value per key, and delivery dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codec import be8_to_long
from ledgerline.sources.tables import drop_copies


def compact_by_key(log: DataFrame, keys=("topic", "key"), order=("offset", "partition")) -> DataFrame:
    """Last record per key, as log compaction converges; a last null value removes the key.

    The last record of a key has the greatest ``order``; re-read repeats are equal
    rows, so they never change the result. One aggregate with a partial step: a
    task keeps one candidate per key before the shuffle, so a hot key costs one row
    per task. Columns: ``keys``, value, partition, offset.
    """
    keys, order = list(keys), list(order)
    last = F.max_by(F.struct("value", "partition", "offset"), F.struct(*order)).alias("_last")
    folded = log.groupBy(*keys).agg(last)
    return folded.where(F.col("_last.value").isNotNull()).select(
        *keys, "_last.value", "_last.partition", "_last.offset"
    )


def deduplicate_deliveries(log: DataFrame) -> DataFrame:
    """One row per distinct log position, columns unchanged.

    Records at different positions are never merged, even when key and value are
    identical: a producer resend is a separate event.
    """
    return drop_copies(log)


def reconcile_totals(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys on which a compacted totals log and recomputed totals disagree.

    ``published`` has topic, key and value (bytes); ``expected`` topic, key and total. A value that is not an
    8-byte total differs from every total and shows as null.
    Columns: topic, key, status (missing, unexpected or different), expected_total, published_total.
    """
    own = published.select("topic", "key", F.lit(True).alias("_published"), be8_to_long(F.col("value")).alias("published_total"))
    due = expected.select("topic", "key", F.lit(True).alias("_expected"), F.col("total").alias("expected_total"))
    status = F.when(F.col("_published").isNull(), "missing").when(F.col("_expected").isNull(), "unexpected").when(
        ~F.col("expected_total").eqNullSafe(F.col("published_total")), "different")
    both = due.join(own, ["topic", "key"], "full_outer").withColumn("status", status)
    return both.where("status is not null").select("topic", "key", "status", "expected_total", "published_total")
