"""What a stream has passed on so far, kept as tables beside its output.

Every micro-batch writes a folder of its own, named by its batch id. A batch that runs again after a failure reads
only the folders of earlier batches and replaces its own, so its result doesn't change. Every SNAPSHOT_EVERY batches
the folder holds the whole state instead of the changes, and later batches read from there on only.

Totals of windows that have ended are put away at a snapshot, in a folder of their own. Later batches read from there
only the buckets of windows that their records fall into, so a late record still finds its total.

Log positions already passed on are bitmaps: one bit per offset, 4 KB for 32,768 offsets of a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20
# Ended windows are spread over so many folders by their number.
ENDED_BUCKETS = 64
SEEN = "partition int, block long, bitmap binary, last_log_time timestamp, batch_id long"


def is_snapshot(batch_id: int) -> bool:
    return batch_id % SNAPSHOT_EVERY == 0


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def earlier_state(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that earlier batches left, from the latest snapshot on; ``schema`` ends in ``batch_id long``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    first = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    folders = [batch_folder(path, k) for k in range(first, batch_id)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _bit(bitmap: Column, offset: Column) -> Column:
    """Whether an offset's bit is set."""
    at = F.bitmap_bit_position(offset)
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(F.lit(1)) == 1


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bitmap"), F.max("log_time").alias("last_log_time"))


def unseen(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch whose position no earlier batch has had, each once.

    ``batch`` has ``partition``, ``offset`` and ``log_time``. A record counts as seen by its own position only,
    however far other partitions of the log have come. Writes the positions of this batch to ``path``.
    """
    spark = batch.sparkSession
    seen = earlier_state(spark, path, SEEN, batch_id)
    own = _blocks(batch.select("partition", "offset", "log_time"))
    if is_snapshot(batch_id):
        own = own.union(seen.select("partition", "block", "bitmap", "last_log_time")).groupBy("partition", "block").agg(
            F.bitmap_or_agg("bitmap").alias("bitmap"), F.max("last_log_time").alias("last_log_time"))
    own.write.mode("overwrite").parquet(batch_folder(path, batch_id))
    known = seen.groupBy(F.col("partition").alias("_partition"), F.col("block").alias("_block")).agg(F.bitmap_or_agg("bitmap").alias("_bitmap"))
    met = batch.distinct().join(
        known, (F.col("partition") == F.col("_partition")) & (F.bitmap_bucket_number("offset") == F.col("_block")), "left")
    new = met.where(F.col("_bitmap").isNull() | ~_bit(F.col("_bitmap"), F.col("offset")))
    return new.select(*batch.columns)


def horizon(spark: SparkSession, path: str, batch_id: int, partitions: int) -> int | None:
    """Broker time in epoch milliseconds that all ``partitions`` of the log had reached before a batch.

    None while a partition has not been seen. Holds only for a log that brings each partition in order of broker time.
    """
    last = earlier_state(spark, path, SEEN, batch_id).groupBy("partition").agg(F.max("last_log_time").alias("t"))
    seen, reached = last.agg(F.count("t"), F.unix_millis(F.min("t"))).first()
    return reached if seen >= partitions else None


def carried(spark: SparkSession, path: str, schema: str, keys: list[str], batch_id: int) -> DataFrame:
    """The latest ``total`` per key that earlier batches left in ``path``."""
    return earlier_state(spark, path, schema, batch_id).groupBy(*keys).agg(F.max_by("total", "batch_id").alias("total"))


def ended_bucket(window: Column) -> Column:
    return F.pmod(window, F.lit(ENDED_BUCKETS)).cast("int")


def _put_away(rows: DataFrame, path: str, batch_id: int) -> None:
    bucketed = rows.withColumn("bucket", ended_bucket(F.col("window"))).hint("rebalance", "bucket")
    bucketed.write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(f"{path}_ended", batch_id))


def ended_state(rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """Totals put away before a batch, from the buckets that the windows of its ``rows`` are in."""
    spark = rows.sparkSession
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    buckets = [row[0] for row in rows.select(ended_bucket(F.col("window"))).distinct().collect()]
    folders = [batch_folder(f"{path}_ended", k) for k in range(0, batch_id, SNAPSHOT_EVERY)]
    table = spark.read.schema(f"{schema}, bucket int").option("basePath", f"{path}_ended").parquet(*folders)
    return table.where(F.col("bucket").isin(buckets)).select(*spark.createDataFrame([], schema).columns)


def write_totals(latest: DataFrame, before: DataFrame, path: str, keys: list[str], batch_id: int,
                 ended: Column | None = None, put_away: bool = False) -> None:
    """Write the totals that a batch has changed; in a snapshot also the others.

    Totals that have ``ended`` leave the state at a snapshot, for good or, with ``put_away``, to where
    :func:`ended_state` finds them.
    """
    if is_snapshot(batch_id):
        latest = latest.select(*keys, "total").union(before.join(latest, keys, "left_anti").select(*keys, "total"))
        if put_away:
            _put_away(latest.where(F.lit(False) if ended is None else ended), path, batch_id)
        if ended is not None:
            latest = latest.where(~ended)
    latest.select(*keys, "total").write.mode("overwrite").parquet(batch_folder(path, batch_id))
