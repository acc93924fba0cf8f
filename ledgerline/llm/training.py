"""Choice of the rows that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def fold(doc_id: Column) -> Column:
    """Fold 0, 1 or 2 of a document, from the CRC-32 of its id as text; null without an id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).cast("int")


def held_out(doc_id: Column) -> Column:
    """Whether the models never learn from the document. A document without an id is not held out."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(False))


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Number of rows of each value of ``label``."""
    return {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}


def bounded_per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` at most, chosen evenly by a hash of ``key``.

    Classes with fewer rows are taken whole. ``rows`` has the key and the label only, so counting is cheap.
    """
    scale = 1 << 30
    shares = rows.groupBy(label).count().select(
        F.col(label).alias("_class"), (F.lit(float(most) * scale) / F.col("count")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(scale))
    return rows.join(F.broadcast(shares), rows[label] == shares["_class"]).where(draw < F.col("_share")).select(*rows.columns)
