"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (PushedFilters / ReadSchema), so callers select only what they use.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the scan yields fewer splits than that.

    A few large unsplittable files (or one Parquet row group) would otherwise leave the
    per-row parse to a handful of tasks. With many input files, the usual case at
    scale, the scan already has more splits than cores and nothing changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per log position, where all rows at a position are exact copies
    (a consumer re-read), so removing equal rows is removing repeated positions.

    Planned as a hash aggregate on all columns: repeats that land in one task
    collapse before the shuffle, and the shuffle spreads rows by their whole content,
    evenly whatever the key skew of the payloads. Callers project first, so only the
    columns they use are compared and shuffled. The aggregate also keeps a later
    filter from being pushed below it into an expensive projection.
    """
    return df.distinct()
