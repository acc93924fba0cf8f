"""Ready-to-run streaming jobs over a folder of input tables.

Each job reads its input table as a stream from the first record, runs its
queries with an available-now trigger into fresh output and checkpoint folders
under the session's shared folder, and returns what the sinks hold at the end.
Started without ``available_now`` (see :mod:`ledgerline.streaming.jobs`) the same
queries run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefn import DAY_MS
from ledgerline.schemas import ENHANCED_TRANSACTIONS_TOPIC, ROLLING_TOTALS_TOPIC, TABLES, TOTAL_LOG, TOTALS_TOPIC
from ledgerline.session import fresh_dir
from ledgerline.sources import categories
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import file_log_stream, table_stream

TX_COLUMNS = ["partition", "offset", "customer", "amount", "category", "occurred"]


def _txn_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "txn_log")


def stream_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live balance per customer after every transaction, as a totals log."""
    run = fresh_dir(spark, "stream_customer_totals")
    jobs.await_all([jobs.customer_totals_log(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "customer", "total")


def stream_windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live 30-day window total after every transaction; late records update their window."""
    run = fresh_dir(spark, "stream_windowed_totals")
    jobs.await_all([jobs.windowed_totals_log(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out").select(
        "partition", "offset", "customer", "window_start", "window_end", "total"
    )


def stream_windowed_totals_with_lateness(spark: SparkSession, tables_dir: str, lateness: str = "1 day") -> DataFrame:
    """Live window totals with a lateness bound: too-late records are dropped, and ended
    windows leave the active state."""
    run = fresh_dir(spark, "stream_windowed_totals_with_lateness")
    jobs.await_all([jobs.windowed_totals_log(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint",
                                             lateness=lateness)])
    return spark.read.parquet(f"{run}/out").select(
        "partition", "offset", "customer", "window_start", "window_end", "total"
    )


def stream_deduplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log stream with re-read positions passed on once."""
    run = fresh_dir(spark, "stream_deduplicate_deliveries")
    jobs.await_all([jobs.deduplicated(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "key", "value", "log_time")


def stream_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous ingest into the typed transaction table and the quarantine."""
    run = fresh_dir(spark, "stream_ingest_transactions")
    jobs.await_all(jobs.ingest(_txn_stream(spark, tables_dir), f"{run}/transactions", f"{run}/quarantine",
                               f"{run}/checkpoints"))
    return spark.read.parquet(f"{run}/transactions")


def stream_enrich_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live enrichment, re-reading the category table for every micro-batch."""
    run = fresh_dir(spark, "stream_enrich_categories")

    def lookup() -> DataFrame:
        return categories.category_table(read_table(spark, tables_dir, "category_log"))

    jobs.await_all([jobs.enrich(_txn_stream(spark, tables_dir), lookup, f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out").select(*TX_COLUMNS)


def stream_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live spend per customer and label, the lookup re-read for every micro-batch.
    Returns the current totals (customer, category, total)."""
    run = fresh_dir(spark, "stream_label_totals")

    def lookup() -> DataFrame:
        return categories.category_table(read_table(spark, tables_dir, "category_log"))

    jobs.await_all([jobs.label_totals(_txn_stream(spark, tables_dir), lookup, f"{run}/out", f"{run}/checkpoint")])
    return jobs.read_label_totals(spark, f"{run}/out")


def stream_compact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live compacted view of the totals changelogs."""
    run = fresh_dir(spark, "stream_compact_totals")
    stream = table_stream(spark, tables_dir, "total_log", schema=TOTAL_LOG)
    jobs.await_all([jobs.compacted(stream, f"{run}/out", f"{run}/checkpoint")])
    return jobs.read_compacted(spark, f"{run}/out")


def reprocess_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all totals from the first record with fresh state and fresh outputs,
    then add up the changes of all batches to the current balance per customer."""
    run = fresh_dir(spark, "reprocess_from_start")
    jobs.await_all([jobs.balances(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")])
    return jobs.read_balances(spark, f"{run}/out")


def stream_late_transactions(spark: SparkSession, tables_dir: str, lateness_ms: int = DAY_MS) -> DataFrame:
    """Late transactions live: one row per record that trails its own broker time by more than the bound."""
    run = fresh_dir(spark, "stream_late_transactions")
    jobs.await_all([jobs.late_transactions(_txn_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", lateness_ms)])
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "customer", "occurred", "log_time", "lag_ms")


def stream_sync_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category lookup as it follows the collection's change feed, after the feed's last event."""
    run = fresh_dir(spark, "stream_sync_categories")
    changes = table_stream(spark, tables_dir, "category_changes", schema=TABLES["category_changes"])
    jobs.await_all([jobs.category_changes(changes, f"{run}/out", f"{run}/checkpoint")])
    return jobs.read_categories(spark, f"{run}/out")


def stream_write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document collection with every enriched transaction appended as it arrived."""
    run = fresh_dir(spark, "stream_write_documents")

    def lookup() -> DataFrame:
        return categories.category_table(read_table(spark, tables_dir, "category_log"))

    jobs.await_all([jobs.enriched_documents(_txn_stream(spark, tables_dir), lookup, f"{run}/out", f"{run}/checkpoint")])
    columns = ["_id", "customer", "amount", "category", "occurred"]
    return read_table(spark, tables_dir, "document_store").select(*columns).union(spark.read.parquet(f"{run}/out").select(*columns))


def resume_streaming_after_stop(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """The running totals stream, stopped and restarted from its checkpoint between the parts of the log.

    The log is delivered in ``parts`` of equal broker-time shares; the result is the update log over all runs.
    """
    run = fresh_dir(spark, "resume_streaming_after_stop")
    log = read_table(spark, tables_dir, "txn_log")
    time = F.unix_micros("log_time")
    cuts = log.agg(F.percentile_approx(time, [k / parts for k in range(1, parts)], 10000).alias("cuts")).first()["cuts"] or []
    part = sum((F.when(time >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for k in range(parts):
        log.where(part == k).write.parquet(f"{run}/source/part-{k:03d}")
        stream = file_log_stream(spark, f"{run}/source/*")
        jobs.await_all([jobs.customer_totals_log(stream, f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "customer", "total")


def run_streaming_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application: one transaction stream fanned out to the customer
    totals log, the rolling (windowed) totals log and the enriched transactions log.
    Returns the three logs' records with a ``sink`` column."""
    run = fresh_dir(spark, "streaming_application")

    def lookup() -> DataFrame:
        return categories.category_table(read_table(spark, tables_dir, "category_log"))

    jobs.await_all([jobs.application(_txn_stream(spark, tables_dir), lookup, f"{run}/customer_totals", f"{run}/rolling_totals",
                                     f"{run}/enriched", f"{run}/checkpoint")])
    cols = ["partition", "offset", "key", "value"]
    return (
        spark.read.parquet(f"{run}/customer_totals").select(F.lit(TOTALS_TOPIC).alias("sink"), *cols)
        .unionByName(spark.read.parquet(f"{run}/rolling_totals").select(
            F.lit(ROLLING_TOTALS_TOPIC).alias("sink"), *cols))
        .unionByName(spark.read.parquet(f"{run}/enriched").select(
            F.lit(ENHANCED_TRANSACTIONS_TOPIC).alias("sink"), *cols))
    )
