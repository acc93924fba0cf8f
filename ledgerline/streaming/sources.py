"""Streaming sources: a message log as a stream of log records.

A log is either a folder of Parquet files with the log schema (new files are new
records, picked up in modification-time order) or a Kafka topic read from its
earliest offset. Both give ``partition, offset, key, value, log_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import LOG

# Default micro-batch caps, so a first run over a long history is cut into batches whose
# state and output are committed one by one (available-now triggers honour these limits).
FILES_PER_TRIGGER = 1000
OFFSETS_PER_TRIGGER = 10_000_000


def file_log_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = LOG,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream of the Parquet files in ``folder``; ``max_files_per_trigger`` caps a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType = LOG,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream of one ``<name>.parquet`` table, a single file or a folder of part files, from its first record."""
    # As a pattern that fits this name only, the path may be a file as well as a folder.
    return file_log_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger)


def kafka_log_stream(spark: SparkSession, servers: str, topic: str,
                     max_offsets_per_trigger: int | None = OFFSETS_PER_TRIGGER,
                     min_partitions: int | None = None) -> DataFrame:
    """Stream of a Kafka topic from its earliest offset with the log columns.

    ``min_partitions`` splits the offset ranges of a micro-batch over at least that many
    tasks (no shuffle), so a topic with few partitions still spreads the payload parse.
    Needs the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        "partition", "offset", "key", "value", F.col("timestamp").alias("log_time")
    )
