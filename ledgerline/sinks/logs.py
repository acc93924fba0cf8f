"""Keyed logs written as Parquet: encoders for transactions and totals, and the writer.

A written log has the columns of a message log (``partition, offset, key, value``)
plus the source position of each record (``src_partition, src_offset``). The log
partition is a hash of the key, so all records of a key share one partition, and
offsets rise in arrival order within a partition. Offsets are computed with the
bucketed prefix count of :mod:`ledgerline.operators.totals`, so a hot key or a hot
partition does not funnel through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codec import long_to_be8, transaction_json
from ledgerline.operators.totals import arrival_buckets, prefix_sum

# Partitions of a written log.
LOG_PARTITIONS = 12


def transaction_records(tx: DataFrame) -> DataFrame:
    """Transactions as log records keyed by the UTF-8 customer with a JSON value."""
    return tx.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "log_time",
        F.encode(F.col("customer"), "UTF-8").alias("key"),
        transaction_json(F.col("customer"), F.col("amount"), F.col("category"), F.col("occurred")).alias("value"),
    )


def total_records(totals: DataFrame) -> DataFrame:
    """Running totals as records: UTF-8 customer key, 8-byte big-endian total."""
    return totals.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "log_time",
        F.encode(F.col("customer"), "UTF-8").alias("key"),
        long_to_be8(F.col("total")).alias("value"),
    )


def windowed_key(customer: Column, start_ms: Column) -> Column:
    """UTF-8 customer followed by the 8-byte big-endian window start."""
    return F.concat(F.encode(customer, "UTF-8"), long_to_be8(start_ms))


def windowed_total_records(totals: DataFrame) -> DataFrame:
    """Running window totals as records keyed by customer plus window start."""
    return totals.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "log_time",
        windowed_key(F.col("customer"), F.col("window_start")).alias("key"),
        long_to_be8(F.col("total")).alias("value"),
    )


def assign_positions(records: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Adds ``partition`` (hash of the key) and ``offset`` (0, 1, ... in arrival order
    within the partition). ``records`` has key, value, log_time, src_partition, src_offset."""
    rows = records.withColumn("partition", F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int"))
    numbered = prefix_sum(
        rows.withColumnRenamed("partition", "_p"),
        ["_p"], ["log_time", "src_partition", "src_offset"], arrival_buckets(), None, out="_n",
    )
    return numbered.select(
        F.col("_p").alias("partition"), (F.col("_n") - 1).alias("offset"),
        "key", "value", "log_time", "src_partition", "src_offset",
    )


def write_log(records: DataFrame, path: str, partitions: int = LOG_PARTITIONS) -> str:
    """Write records as a keyed log at ``path`` (a new folder) and return the path."""
    assign_positions(records, partitions).write.mode("errorifexists").partitionBy("partition").parquet(path)
    return path


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by :func:`write_log`."""
    return spark.read.parquet(path)


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send records (``key``, ``value`` binary columns) to a Kafka topic; the producer
    partitions by key, so records of one key share a partition in the order sent.
    Needs the Spark Kafka connector on the class path."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
