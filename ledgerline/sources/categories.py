"""The category lookup: its log, its history, its bulk-load lines and its change feed.

The category log is small and grows only with the number of label edits, not
with the transaction volume; still, nothing here collects it to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codec import utf8_text
from ledgerline.functions.timefn import epoch_ms
from ledgerline.sources.tables import drop_copies

# Order of category records: broker time, then offset (partition only breaks exact ties).
CATEGORY_ORDER = ["log_time", "offset", "partition"]


def category_records(log: DataFrame) -> DataFrame:
    """Distinct category log records with a key, as text.

    Columns: code, label (null = deletion), log_time, partition, offset.
    Codes and labels are kept byte for byte (no trimming or case folding).
    """
    rows = drop_copies(log.where(F.col("key").isNotNull()))
    return rows.select(
        utf8_text(F.col("key")).alias("code"),
        utf8_text(F.col("value")).alias("label"),
        "log_time", "partition", "offset",
    )


def replay_category_log(log: DataFrame) -> DataFrame:
    """The category log from the beginning with code and label as text; one row per position.

    Columns: partition, offset, code, label, log_time.
    """
    return drop_copies(log).select(
        "partition", "offset",
        utf8_text(F.col("key")).alias("code"),
        utf8_text(F.col("value")).alias("label"),
        "log_time",
    )


def fold_latest(records: DataFrame, keys, order, value: str) -> DataFrame:
    """Last ``value`` per ``keys`` in ``order``, dropping keys whose last value is null.

    ``max_by`` over a struct keeps a null latest value, so the deletion is applied
    after the fold. Partial aggregation keeps one candidate per key per task.
    """
    last = F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("_last")
    folded = records.groupBy(*keys).agg(last)
    return folded.where(F.col("_last.v").isNotNull()).select(*keys, F.col("_last.v").alias(value))


def category_table(log: DataFrame) -> DataFrame:
    """Current label per code; a deletion removes the code. Columns: code, label."""
    return fold_latest(category_records(log), ["code"], CATEGORY_ORDER, "label")


def category_validity(log: DataFrame) -> DataFrame:
    """Label history as validity periods [valid_from, valid_to) per code.

    One row per record with a label; valid_to is the time of the code's next record
    (a change or a deletion), null for the last. Deletions start no period.
    Columns: code, label, valid_from, valid_to, partition, offset.
    """
    by_code = Window.partitionBy("code").orderBy(*CATEGORY_ORDER)
    periods = category_records(log).withColumn("valid_to", F.lead("log_time").over(by_code))
    return periods.where(F.col("label").isNotNull()).select(
        "code", "label", F.col("log_time").alias("valid_from"), "valid_to", "partition", "offset"
    )


def label_periods(log: DataFrame) -> DataFrame:
    """Every record's period in epoch ms, deletions included (label null).

    Columns: code, label, from_ms, to_ms (null = open). Periods of one code are
    disjoint and half-open, so a time falls in at most one of them.
    """
    by_code = Window.partitionBy("code").orderBy(*CATEGORY_ORDER)
    recs = category_records(log)
    return recs.select(
        "code", "label",
        epoch_ms(F.col("log_time")).alias("from_ms"),
        epoch_ms(F.lead("log_time").over(by_code)).alias("to_ms"),
    )


def split_category_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``code:label`` lines at the first colon, keeping both texts exactly.

    Returns ``(records, rejects)``: records ``line_no, code, label``; rejects
    ``line_no, line, reason`` for lines without a colon (blank lines included).
    """
    cut = F.instr(F.col("line"), ":")
    has_colon = cut > 0
    records = lines.where(has_colon).select(
        "line_no",
        F.substring(F.col("line"), F.lit(1), cut - 1).alias("code"),
        F.substring(F.col("line"), cut + 1, F.lit(2**31 - 1)).alias("label"),
    )
    rejects = lines.where(~has_colon | F.col("line").isNull()).select(
        "line_no", "line", F.lit("no ':' separator").alias("reason")
    )
    return records, rejects


def seed_category_table(lines: DataFrame) -> DataFrame:
    """Current label per code from bulk-load lines: the last accepted line of a code wins.

    Columns: code, label, line_no.
    """
    records, _ = split_category_lines(lines)
    last = F.max_by(F.struct("label", "line_no"), F.col("line_no")).alias("_last")
    return records.groupBy("code").agg(last).select("code", "_last.label", "_last.line_no")


def read_change_feed(changes: DataFrame, condition: Column | str | None = None) -> DataFrame:
    """Change events of the category collection as a keyed category log.

    Only events that meet ``condition``, on any of their fields, are passed on.

    One row per distinct offset with a document key; drop and invalidate events give
    none. Inserts, updates and replaces carry the looked-up label; deletes a null one.
    Columns: offset, cluster_time, operationType, code, label.
    """
    changes = changes if condition is None else changes.where(condition)
    events = drop_copies(changes).where(F.col("documentKey").isNotNull())
    label = F.when(F.col("operationType") == "delete", F.lit(None).cast("string")).otherwise(
        F.col("fullDocument.label")
    )
    return events.select(
        "offset", "cluster_time", "operationType",
        F.col("documentKey._id").alias("code"), label.alias("label"),
    )


def sync_categories(changes: DataFrame) -> DataFrame:
    """Current category lookup from the change feed: per code the highest offset decides;
    a null label removes the code. Columns: code, label."""
    events = read_change_feed(changes).where(F.col("code").isNotNull())
    return fold_latest(events, ["code"], ["offset"], "label")
