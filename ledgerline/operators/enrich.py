"""Category enrichment: replace each transaction's category code by its label.

The lookup side is the folded category table (one row per code), joined with a
size-checked broadcast, so the transaction side is never shuffled for it and a
hot code costs nothing extra. Codes match by exact text; a miss keeps the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codec import checked_long
from ledgerline.operators.joins import bounded_broadcast

# Successive label periods of a code that are searched together.
PERIODS_PER_BLOCK = 256


def enrich_categories(tx: DataFrame, categories: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Left join on the code: the label (even an empty one) overwrites ``category``;
    a code without label stays as it is. Output has the columns of ``tx``.

    ``categories`` holds ``code, label`` with one row per code. ``checked`` may pass
    a lookup already wrapped by :func:`bounded_broadcast`.
    """
    lookup = checked if checked is not None else bounded_broadcast(categories.select("code", "label"))
    lookup = lookup.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    joined = tx.join(lookup, tx["category"] == lookup["_code"], "left")
    label = F.when(F.col("_code").isNotNull(), F.col("_label")).otherwise(F.col("category"))
    return joined.select(*[label.alias(c) if c == "category" else F.col(c) for c in tx.columns])


def _in_blocks(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An index over label periods: runs of PERIODS_PER_BLOCK successive periods of a code, and where each run begins.

    Returns ``_code, _starts`` (sorted begins of the code's blocks) and the periods as ``_key, _block, _label, _from, _to``.
    """
    by_time = Window.partitionBy("code").orderBy("from_ms", F.col("to_ms").asc_nulls_last())
    placed = periods.where("code is not null").select(
        F.col("code").alias("_key"), F.floor((F.row_number().over(by_time) - 1) / PERIODS_PER_BLOCK).cast("int").alias("_block"),
        F.col("label").alias("_label"), F.col("from_ms").alias("_from"), F.col("to_ms").alias("_to"))
    begins = placed.groupBy("_key", "_block").agg(F.min("_from").alias("_begin"))
    starts = begins.groupBy(F.col("_key").alias("_code")).agg(F.sort_array(F.collect_list("_begin")).alias("_starts"))
    return starts, placed


def _asof_joined(tx: DataFrame, periods: DataFrame) -> DataFrame:
    """``tx`` with the period in force at ``occurred``: first its block is looked up, then the period within it.

    A transaction is compared with the begins of its code's blocks and the periods of one block, not with every edit.
    """
    starts, placed = map(bounded_broadcast, _in_blocks(periods))
    block = F.size(F.filter("_starts", lambda begin: begin <= F.col("occurred"))) - 1
    located = tx.join(starts, tx["category"] == starts["_code"], "left").withColumn("_at", block)
    cond = (
        (F.col("_code") == F.col("_key"))
        & (F.col("_at") == F.col("_block"))
        & (F.col("_from") <= F.col("occurred"))
        & (F.col("_to").isNull() | (F.col("occurred") < F.col("_to")))
    )
    return located.join(placed, cond, "left")


def unknown_codes(tx: DataFrame, periods: DataFrame) -> DataFrame:
    """Transactions whose code had no label in force at their event time, per UTC day
    of event time and code: codes missing from the lookup, deleted, or used before
    their first label. Columns: day, code, transactions, total."""
    joined = _asof_joined(tx, periods).where(F.col("_label").isNull())
    days = ((F.col("occurred") - F.pmod(F.col("occurred"), F.lit(86_400_000))) / F.lit(86_400_000)).cast("int")
    return joined.groupBy(F.date_from_unix_date(days).alias("day"), F.col("category").alias("code")).agg(
        F.count(F.lit(1)).alias("transactions"),
        checked_long(F.try_sum("amount"), "unknown-code total").alias("total"),
    )


def enrich_categories_asof(tx: DataFrame, periods: DataFrame) -> DataFrame:
    """Label in force at each transaction's event time ``occurred``.

    ``periods`` holds ``code, label, from_ms, to_ms`` with disjoint half-open periods
    per code (label null for a deletion, to_ms null when open). Periods are found
    through an index that is broadcast behind a size check, so many edits of one
    code do not multiply the work per transaction.
    A deletion or a time before the code's first record keeps the code.
    """
    joined = _asof_joined(tx, periods)
    label = F.coalesce(F.col("_label"), F.col("category"))
    return joined.select(*[label.alias(c) if c == "category" else F.col(c) for c in tx.columns])


def label_edit_impact(tx: DataFrame, categories: DataFrame, periods: DataFrame) -> DataFrame:
    """Per code, the transactions whose current label differs from the label in force at
    their event time: what a later label edit rewrote. Both lookups are broadcast
    behind size checks, so the transactions are not shuffled for them.
    Columns: code, transactions, total."""
    rows = tx.select("partition", "offset", "amount", "occurred", "category",
                     F.col("category").alias("code"))
    current = enrich_categories(rows, categories).withColumnRenamed("category", "current")
    both = enrich_categories_asof(current.withColumn("category", F.col("code")), periods)
    changed = both.where(~F.col("current").eqNullSafe(F.col("category")))
    return changed.groupBy("code").agg(
        F.count(F.lit(1)).alias("transactions"),
        checked_long(F.try_sum("amount"), "label edit total").alias("total"),
    )
