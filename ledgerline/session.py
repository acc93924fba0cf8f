"""Session helpers: the shared working folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting naming the shared folder for the tables a job writes.
OUTPUT_DIR_CONF = "ledgerline.output.dir"
# Spark's limit on the rows that are sent to Python at a time, by default 64 MB, and the one for whole texts.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def local_session(app: str = "ledgerline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, adaptive execution)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write tables and checkpoints under.

    Taken from ``ledgerline.output.dir``, else from the cluster's
    ``spark.checkpoint.dir``. Only a local session without either gets a fresh
    temporary folder (set as its checkpoint folder too); a cluster session must name one.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or ledgerline.output.dir) to a shared folder for written tables"
        )
    path = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(OUTPUT_DIR_CONF, path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder in the shared folder if it has none,
    so ``DataFrame.checkpoint()`` can cut long lineages."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")


def bound_batches(spark: SparkSession) -> None:
    """Let Python tasks take at most BATCH_BYTES of rows at a time, so that long texts don't fill an executor's memory."""
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run of a job (so a run never overwrites what it reads)."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
