"""Streaming jobs: each starts one or more Structured Streaming queries.

Every query has its own checkpoint (state and progress), so a stopped job resumes
where it left off. Outputs are written with the file sink, whose commit log makes
each micro-batch land exactly once, or with ``foreachBatch`` writing its own folder
per batch id in overwrite mode: a batch replayed after a failure carries the same
input, and replaces the output its earlier attempt left in that folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.codec import checked_long, long_to_be8, transaction_json
from ledgerline.functions.timefn import DAY_MS
from ledgerline.operators import totals
from ledgerline.operators.enrich import enrich_categories
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sinks.documents import appended_id, as_documents
from ledgerline.sinks.logs import windowed_key
from ledgerline.sources import categories, transactions
from ledgerline.streaming import progress
from ledgerline.streaming import totals as stream_totals

POSITION = ["partition", "offset"]
# Further attempts at a failed write of documents.
RETRIES = 3
TX_COLUMNS = ["partition", "offset", "customer", "amount", "category", "occurred"]


def _unique(name: str) -> str:
    """A query name that cannot clash with another active query of the same job."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def _start(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True,
           mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet").outputMode(mode)
        .option("path", path).option("checkpointLocation", checkpoint).queryName(_unique(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                   available_now: bool = True, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.foreachBatch(fn).outputMode(mode)
        .option("checkpointLocation", checkpoint).queryName(_unique(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def to_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str, name: str,
             available_now: bool = True) -> StreamingQuery:
    """Stream records (``key``, ``value``) to a Kafka topic instead of a file log; the
    Kafka sink is at-least-once, so readers deduplicate by source position.
    Needs the Spark Kafka connector on the class path."""
    writer = (
        records.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint).queryName(_unique(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _start_new(log_stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str,
               available_now: bool = True) -> StreamingQuery:
    """Start a job that gets each micro-batch's records whose log position was not passed on before."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fn(progress.unseen(batch, f"{checkpoint}/passed_on", batch_id), batch_id)

    return _start_batches(log_stream, run, checkpoint, name, available_now)


def _decoded(records: DataFrame) -> DataFrame:
    """Decoded transactions of a micro-batch with their broker time, each position once."""
    rows = transactions.classify(records, keep=("log_time",)).select(*POSITION, "log_time", "_ok", *transactions.FIELDS)
    return transactions.first_per_key(rows).where(F.col("_ok")).drop("_ok")


def customer_totals_log(log_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Balance after every record, written as the customer totals log
    (key = UTF-8 customer, value = 8-byte total) with the source position."""
    return _start_new(log_stream, lambda records, batch_id: _write_totals(_decoded(records), out, checkpoint, batch_id), checkpoint,
                      "customer_totals_log", available_now)


def _write_totals(tx: DataFrame, out: str, checkpoint: str, batch_id: int) -> None:
    state = f"{checkpoint}/balances"
    updates = stream_totals.batch_totals(tx, state, batch_id).select(*POSITION, "log_time", "customer", "total")
    log = updates.withColumn("key", F.encode("customer", "UTF-8")).withColumn("value", long_to_be8(F.col("total")))
    stream_totals.keep_totals(_written(log, out, batch_id), state, batch_id)


def _written(rows: DataFrame, out: str, batch_id: int) -> DataFrame:
    """A batch's rows, written to the batch's own folder of ``out`` and read back."""
    folder = progress.batch_folder(out, batch_id)
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def windowed_totals_log(log_stream: DataFrame, out: str, checkpoint: str, lateness: str | None = None,
                        available_now: bool = True, customer_key: bool = False, ordered_partitions: int | None = None) -> StreamingQuery:
    """Window total after every record, written as the rolling totals log
    (key = customer + 8-byte window start, value = 8-byte total).

    With ``lateness`` (e.g. "1 day"), records whose window ended that long before their
    own broker time are dropped. With ``customer_key`` the key is the customer alone, so
    compacting the log keeps only each customer's most recently updated window.

    Windows that ended longer ago then leave the active state. Files may come in any order, so their totals are put
    away, and only batches with records of such windows read them. ``ordered_partitions`` is the number of partitions
    of a log that brings each of them in order of broker time; there, windows that no record can reach are dropped.
    """
    state = f"{checkpoint}/balances"
    late_ms = None if lateness is None else stream_totals.lateness_ms(log_stream.sparkSession, lateness)
    puts_away = late_ms is not None and ordered_partitions is None

    def write_batch(records: DataFrame, batch_id: int) -> None:
        # The records are read twice, for their windows and for their amounts.
        decoded = _decoded(records).persist() if puts_away else _decoded(records)
        updates = stream_totals.batch_window_totals(decoded, state, batch_id, late_ms=late_ms, put_away=puts_away)
        written = _written(_window_records(updates, customer_key), out, batch_id)
        decoded.unpersist()
        snapshot = late_ms is not None and progress.is_snapshot(batch_id)
        reached = progress.horizon(records.sparkSession, f"{checkpoint}/passed_on", batch_id, ordered_partitions or 1) if snapshot else None
        stream_totals.keep_window_totals(written, state, batch_id, late_ms=late_ms, reached_ms=reached, put_away=puts_away)

    return _start_new(log_stream, write_batch, checkpoint, "windowed_totals_log", available_now)


def _window_records(updates: DataFrame, customer_key: bool = False) -> DataFrame:
    key = F.encode(F.col("customer"), "UTF-8") if customer_key else windowed_key(F.col("customer"), F.col("window_start"))
    return updates.select(*POSITION, "log_time", "customer", "window", "window_start", "window_end", "total", key.alias("key"),
                          long_to_be8(F.col("total")).alias("value"))


def balances(log_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each customer's balance, rebuilt batch by batch without an update per record; see :func:`read_balances`."""

    def write_batch(records: DataFrame, batch_id: int) -> None:
        changes = _decoded(records).groupBy("customer").agg(F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("change"))
        _written(changes, out, batch_id)

    return _start_new(log_stream, write_batch, checkpoint, "balances", available_now)


def read_balances(spark, out: str) -> DataFrame:
    """Current balance per customer: the sum of all batches' changes."""
    return spark.read.parquet(out).groupBy("customer").agg(checked_long(F.sum("change"), "customer total").alias("total"))


def late_transactions(log_stream: DataFrame, out: str, checkpoint: str, lateness_ms: int = DAY_MS,
                      available_now: bool = True) -> StreamingQuery:
    """One row per transaction whose event time trails its own broker time by more than ``lateness_ms``."""

    def write_batch(records: DataFrame, batch_id: int) -> None:
        _written(totals.late_transactions(_decoded(records), lateness_ms), out, batch_id)

    return _start_new(log_stream, write_batch, checkpoint, "late_transactions", available_now)


def deduplicated(log_stream: DataFrame, out: str, checkpoint: str, lateness: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Pass each log position on once across batches and restarts.

    Without ``lateness`` a repeat is dropped however late it comes; the positions seen take one bit each. With it,
    positions older than the watermark on ``log_time`` are forgotten.
    """
    if lateness is None:
        return _start_new(log_stream, lambda records, batch_id: _written(records.distinct(), out, batch_id), checkpoint,
                          "deduplicated_log", available_now)
    unique = log_stream.withWatermark("log_time", lateness).dropDuplicatesWithinWatermark(POSITION)
    return _start(unique, out, checkpoint, "deduplicated_log", available_now)


def ingest(log_stream: DataFrame, table: str, quarantine: str, checkpoints: str,
           available_now: bool = True) -> list[StreamingQuery]:
    """Typed transaction table and quarantine from a log stream, one query and
    checkpoint per output; a position repeated later is written once."""

    def write_good(records: DataFrame, batch_id: int) -> None:
        _written(transactions.with_event_time(_decoded(records)).select(*TX_COLUMNS, "event_time", "log_time"), table, batch_id)

    def write_bad(records: DataFrame, batch_id: int) -> None:
        _written(transactions.rejected(records), quarantine, batch_id)

    return [
        _start_new(log_stream, write_good, f"{checkpoints}/transactions", "ingest_transactions", available_now),
        _start_new(log_stream, write_bad, f"{checkpoints}/quarantine", "ingest_quarantine", available_now),
    ]


def category_changes(change_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each event of the category change feed once to the keyed category log in ``out``, deletions as null
    labels. :func:`read_categories` gives the lookup at any time."""
    positioned = change_stream.withColumns({"partition": F.lit(0), "log_time": F.col("cluster_time")})

    def write_batch(events: DataFrame, batch_id: int) -> None:
        _written(categories.read_change_feed(events.drop("partition", "log_time")), out, batch_id)

    return _start_new(positioned, write_batch, checkpoint, "category_changes", available_now)


def read_categories(spark, out: str) -> DataFrame:
    """The current lookup: per code the event with the highest offset decides; a null label removes the code."""
    return categories.fold_latest(spark.read.parquet(out).where("code is not null"), ["code"], ["offset"], "label")


def enrich(log_stream: DataFrame, lookup: Callable[[], DataFrame], out: str, checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    """Enriched transactions log: each micro-batch re-reads the category table
    through ``lookup()`` so label changes apply from the next batch on; one folder per
    batch id, overwritten if the batch is replayed."""
    return _start_new(log_stream, lambda records, batch_id: _write_enriched(_decoded(records), lookup, out, batch_id), checkpoint,
                      "enriched_transactions_log", available_now)


def _write_enriched(tx: DataFrame, lookup: Callable[[], DataFrame], out: str, batch_id: int) -> None:
    labels = bounded_broadcast(lookup())
    rows = enrich_categories(tx.select(*TX_COLUMNS, "log_time"), labels, checked=labels)
    rows = rows.withColumn("key", F.encode("customer", "UTF-8")).withColumn(
        "value", transaction_json(F.col("customer"), F.col("amount"), F.col("category"), F.col("occurred"))
    )
    rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def application(log_stream: DataFrame, lookup: Callable[[], DataFrame], totals_out: str, windows_out: str, enriched_out: str,
                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The customer totals log, the rolling totals log and the enriched transactions log from one stream.

    Repeats are dropped and payloads parsed once per micro-batch; all three logs are written from the batch's decoded
    transactions. A batch replayed after a failure replaces what it wrote to each of them.
    """
    totals_state, windows = f"{checkpoint}/customer_totals", f"{checkpoint}/rolling_totals/balances"

    def write_batch(records: DataFrame, batch_id: int) -> None:
        tx = _written(_decoded(records), f"{checkpoint}/transactions", batch_id)
        _write_totals(tx, totals_out, totals_state, batch_id)
        updates = _written(_window_records(stream_totals.batch_window_totals(tx, windows, batch_id)), windows_out, batch_id)
        stream_totals.keep_window_totals(updates, windows, batch_id)
        _write_enriched(tx, lookup, enriched_out, batch_id)

    return _start_new(log_stream, write_batch, checkpoint, "streaming_application", available_now)


def enriched_documents(log_stream: DataFrame, lookup: Callable[[], DataFrame], out: str, checkpoint: str,
                       fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Append every enriched transaction as a document: one folder per batch id, written
    in overwrite mode, so a batch replayed after a failure replaces its own documents.
    Ids come from the log position and the stream's checkpoint, so a retry or a restart never
    adds a second document; ``fmt`` picks the file format (or a connector's format name).
    A failed write is tried up to three times more."""
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labels = bounded_broadcast(lookup())
        rows = enrich_categories(_decoded(batch).select(*TX_COLUMNS), labels, checked=labels)
        docs = as_documents(rows, appended_id(F.col("partition"), F.col("offset"), run))
        for attempt in range(RETRIES + 1):
            try:
                docs.write.mode("overwrite").format(fmt).save(f"{out}/batch_id={batch_id}")
                return
            except Py4JError:
                if attempt == RETRIES:
                    raise

    return _start_new(log_stream, write_batch, checkpoint, "enriched_documents", available_now)


def label_totals(log_stream: DataFrame, lookup: Callable[[], DataFrame], out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Live spend per customer and label. Each micro-batch is enriched with the lookup
    as it is when the batch runs, summed per (customer, label) and written as that
    batch's changes to its own folder; :func:`read_label_totals` and
    :func:`read_label_total_updates` fold them. Only Spark operators, no Python state."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labels = bounded_broadcast(lookup())
        rows = enrich_categories(_decoded(batch).select(*TX_COLUMNS), labels, checked=labels)
        changes = rows.groupBy("customer", "category").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("change"),
        )
        changes.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start_new(log_stream, write_batch, checkpoint, "label_totals", available_now)


def read_label_totals(spark, out: str) -> DataFrame:
    """Current spend per customer and label: the sum of all batches' changes."""
    changes = spark.read.parquet(out)
    return changes.groupBy("customer", "category").agg(
        checked_long(F.sum("change"), "label total").alias("total")
    )


def read_label_total_updates(spark, out: str) -> DataFrame:
    """The update log: after each batch, the new total of every (customer, label) it touched."""
    changes = spark.read.parquet(out)
    upto = Window.partitionBy("customer", "category").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "batch_id", "customer", "category",
        checked_long(F.sum("change").over(upto), "label total").alias("total"),
    )


def compacted(total_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Live compacted view of a changelog: the state store keeps the last record per
    (topic, key) by (offset, partition); each micro-batch writes the keys it changed
    (tombstones included) to its own batch folder. :func:`read_compacted` folds them."""
    last = F.max_by(F.struct("value", "partition", "offset"), F.struct("offset", "partition")).alias("_last")
    view = total_stream.groupBy("topic", "key").agg(last).select("topic", "key", "_last.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start_batches(view, write_batch, checkpoint, "compacted_totals", available_now, mode="update")


def read_compacted(spark, out: str) -> DataFrame:
    """The compacted view: per key the change of the latest batch; tombstoned keys are absent."""
    changes = spark.read.parquet(out)
    last = F.max_by(F.struct("value", "partition", "offset"), F.col("batch_id")).alias("_last")
    folded = changes.groupBy("topic", "key").agg(last)
    return folded.where(F.col("_last.value").isNotNull()).select("topic", "key", "_last.*")
