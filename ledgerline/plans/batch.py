"""Ready-to-run batch jobs over a folder of input tables.

Each job is ``job(spark, tables_dir) -> DataFrame``: it reads the tables it needs
from ``tables_dir`` (``<name>.parquet``), and jobs that write (logs, quarantines,
document snapshots) write to fresh folders under the session's shared folder
(``ledgerline.output.dir`` or ``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changelog, enrich, totals
from ledgerline.schemas import ROLLING_TOTALS_TOPIC, TOTALS_TOPIC
from ledgerline.session import ensure_checkpoint_dir, fresh_dir
from ledgerline.sinks import documents, logs, versions
from ledgerline.sources import categories, transactions
from ledgerline.sources import logs as replays
from ledgerline.sources.tables import drop_copies, read_table

TX_COLUMNS = ["partition", "offset", "customer", "amount", "category", "occurred"]


def _log(spark: SparkSession, tables_dir: str, name: str = "txn_log") -> DataFrame:
    return read_table(spark, tables_dir, name)


def clean_transactions(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Distinct decodable positions of the transaction log with their four fields."""
    return transactions.decode_transactions(_log(spark, tables_dir), keep=keep)


# --- ingest -----------------------------------------------------------------

def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions of the log: one row per distinct decodable position."""
    return clean_transactions(spark, tables_dir)


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable log records with position, raw payload and reason."""
    return transactions.quarantine_malformed(_log(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined log records per day of broker time and reason."""
    return transactions.quarantine_summary(_log(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transactions with event time from the payload and broker time beside it."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    return transactions.with_event_time(tx).select("partition", "offset", "occurred", "event_time", "log_time")


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log from its first record as typed rows with key text and times."""
    return transactions.read_transactions(_log(spark, tables_dir))


def deduplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log with consumer re-reads removed (one row per position)."""
    return changelog.deduplicate_deliveries(_log(spark, tables_dir))


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest: write the typed transaction table and the quarantine; return the table.

    Both are written to new folders, so a rerun gives equal tables and never
    overwrites what an earlier run wrote. The log is parsed once, into a staging table
    in the shared folder that is split by whether a record decodes.
    """
    out = fresh_dir(spark, "ingest_transactions")
    decoded = _staged(transactions.decode_once(_log(spark, tables_dir), keep=("log_time",)), f"{out}/staged")
    typed = transactions.with_event_time(decoded.where(F.col("_ok"))).select(*TX_COLUMNS, "event_time", "log_time")
    typed.write.parquet(f"{out}/transactions")
    decoded.where(~F.col("_ok")).select("partition", "offset", "payload", "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/transactions")


def recover_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the log, then bring back the quarantined records whose numbers were sent as text; return these."""
    base = fresh_dir(spark, "recover_quarantined")
    decoded = _staged(transactions.decode_once(_log(spark, tables_dir)), f"{base}/staged")
    decoded.where(F.col("_ok")).select(*TX_COLUMNS).write.parquet(f"{base}/transactions")
    decoded.where(~F.col("_ok")).select("partition", "offset", "payload", "reason").write.parquet(f"{base}/quarantine")
    versions.commit(spark, base, {"transactions": f"{base}/transactions", "quarantine": f"{base}/quarantine", "recovered": ""})
    return recover(spark, base)


def recover(spark: SparkSession, base: str) -> DataFrame:
    """Move recoverable records of the parts ``quarantine`` to ``transactions`` under ``base``; return all recovered so far.

    Recovered records are written to a folder of their own beside the earlier transactions. They enter the table and
    leave the quarantine with one commit, so a record counts once however often this runs or fails.
    """
    parts, out = versions.latest(spark, base)[1], f"{base}/recovered/{uuid.uuid4().hex}"
    quarantine = spark.read.parquet(parts["quarantine"])
    transactions.recoverable(quarantine).write.parquet(f"{out}/new")
    new = spark.read.parquet(f"{out}/new")
    if not new.isEmpty():
        quarantine.join(new, ["partition", "offset"], "left_anti").write.parquet(f"{out}/quarantine")
        folders = {name: f"{parts[name]}\n{out}/new".strip() for name in ("transactions", "recovered")}
        versions.commit(spark, base, folders | {"quarantine": f"{out}/quarantine"})
    recovered = versions.latest(spark, base)[1]["recovered"]
    return spark.read.parquet(*recovered.split("\n")) if recovered else new


def _staged(decoded: DataFrame, path: str) -> DataFrame:
    """Decoded records written once, split by ``_ok``, so that each later read opens its own half only."""
    decoded.write.partitionBy("_ok").parquet(path)
    return decoded.sparkSession.read.schema(decoded.schema).parquet(path)


def ingest_payload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the relational payload table: write typed rows and rejects; return the rows.

    The table is read split into id ranges (``repartitionByRange`` here; a database
    source would use ``spark.read.jdbc(column="id", lowerBound, upperBound,
    numPartitions)``), and the id is kept as the arrival order.
    """
    out = fresh_dir(spark, "ingest_payload_table")
    decoded = _staged(transactions.decode_payload_rows(read_table(spark, tables_dir, "payload_rows")), f"{out}/staged")
    decoded.where(F.col("_ok")).select("id", *transactions.FIELDS).write.parquet(f"{out}/transactions")
    decoded.where(~F.col("_ok")).select("id", "payload", "reason").write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/transactions")


def late_transactions(spark: SparkSession, tables_dir: str, lateness_ms: int = 86_400_000) -> DataFrame:
    """Transactions whose event time trails broker time by more than a day."""
    return totals.late_transactions(clean_transactions(spark, tables_dir, keep=("log_time",)), lateness_ms)


def replay_log_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log with key and value shown as text."""
    return replays.replay_as_text(_log(spark, tables_dir))


# --- categories -------------------------------------------------------------

def category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current label per category code."""
    return categories.category_table(_log(spark, tables_dir, "category_log"))


def category_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label history per code as validity periods."""
    return categories.category_validity(_log(spark, tables_dir, "category_log"))


def replay_category_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category log with code and label as text."""
    return categories.replay_category_log(_log(spark, tables_dir, "category_log"))


def load_category_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split code:label lines; write the accepted records as a category log and the rejects."""
    lines = read_table(spark, tables_dir, "category_lines")
    records, rejects = categories.split_category_lines(lines)
    out = fresh_dir(spark, "load_category_lines")
    log = records.select(
        F.lit(0).alias("partition"), (F.col("line_no") - 1).alias("offset"),
        F.encode(F.col("code"), "UTF-8").alias("key"), F.encode(F.col("label"), "UTF-8").alias("value"),
        F.current_timestamp().alias("log_time"), "line_no",
    )
    log.write.parquet(f"{out}/category_log")
    rejects.write.parquet(f"{out}/rejects")
    written = spark.read.parquet(f"{out}/category_log")
    return written.select(
        "line_no", F.col("key").cast("string").alias("code"), F.col("value").cast("string").alias("label")
    )


def seed_category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current label per code from the bulk-load lines."""
    return categories.seed_category_table(read_table(spark, tables_dir, "category_lines"))


def read_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events of the category collection as a keyed category log."""
    return categories.read_change_feed(read_table(spark, tables_dir, "category_changes"))


def filter_change_feed(spark: SparkSession, tables_dir: str,
                       condition: str = "operationType in ('insert', 'update', 'replace')") -> DataFrame:
    """Change events that meet a condition, as category log rows; by default all that set a label."""
    return categories.read_change_feed(read_table(spark, tables_dir, "category_changes"), condition)


def sync_categories_from_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current category lookup maintained from the change feed."""
    return categories.sync_categories(read_table(spark, tables_dir, "category_changes"))


# --- enrichment -------------------------------------------------------------

def enriched_transactions(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    tx = clean_transactions(spark, tables_dir, keep=keep)
    cats = categories.category_table(_log(spark, tables_dir, "category_log"))
    return enrich.enrich_categories(tx, cats)


def enrich_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the current label in place of a known category code."""
    return enriched_transactions(spark, tables_dir).select(*TX_COLUMNS)


def enrich_categories_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the label in force at their event time."""
    tx = clean_transactions(spark, tables_dir)
    periods = categories.label_periods(_log(spark, tables_dir, "category_log"))
    return enrich.enrich_categories_asof(tx, periods).select(*TX_COLUMNS)


def unknown_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and code, transactions whose code had no label in force then."""
    tx = clean_transactions(spark, tables_dir)
    periods = categories.label_periods(_log(spark, tables_dir, "category_log"))
    return enrich.unknown_codes(tx, periods)


def label_edit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, transactions whose current label differs from the one at their event time."""
    tx = clean_transactions(spark, tables_dir)
    log = _log(spark, tables_dir, "category_log")
    return enrich.label_edit_impact(tx, categories.category_table(log), categories.label_periods(log))


def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer and category after enrichment."""
    return totals.category_totals(enriched_transactions(spark, tables_dir))


# --- totals -----------------------------------------------------------------

def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current balance of each customer."""
    return totals.customer_totals(clean_transactions(spark, tables_dir))


def windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer per 30-day tumbling window."""
    return totals.windowed_totals(clean_transactions(spark, tables_dir))


def customer_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and 30-day window: count, spend, first and last event time."""
    return totals.window_activity(clean_transactions(spark, tables_dir))


def late_share_by_partition(spark: SparkSession, tables_dir: str, lateness_ms: int = 86_400_000) -> DataFrame:
    """Per log partition and day: share of transactions more than a day late."""
    return totals.late_share(clean_transactions(spark, tables_dir, keep=("log_time",)), lateness_ms)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer per UTC calendar month."""
    return totals.monthly_totals(clean_transactions(spark, tables_dir))


def monthly_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each customer's spend in a month divides among the current labels."""
    return totals.label_mix(enriched_transactions(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals that late transactions changed after their month had ended."""
    return totals.restated_months(clean_transactions(spark, tables_dir, keep=("log_time",)))


def repeated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions recorded at several log positions with equal content, and the amount at stake."""
    return totals.repeated_transactions(clean_transactions(spark, tables_dir, keep=("log_time",)))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance after every transaction in arrival order."""
    return totals.running_totals(clean_transactions(spark, tables_dir, keep=("log_time",)))


def daily_closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's balance at the end of every day with activity."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    return totals.daily_closing_balances(totals.running_totals(tx, keep=("log_time",)))


def running_windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window total after every transaction in arrival order."""
    return totals.running_windowed_totals(clean_transactions(spark, tables_dir, keep=("log_time",)))


def trailing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend in the 30 days up to each transaction's event time."""
    return totals.trailing_totals(clean_transactions(spark, tables_dir))


def rolling_total_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, its most recently updated window and that window's total."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    return totals.latest_window_per_customer(totals.running_windowed_totals(tx, keep=("log_time",)))


# --- logs -------------------------------------------------------------------

def _published(spark: SparkSession, records: DataFrame, name: str, materialize: bool = False) -> DataFrame:
    """Write records as a keyed log. With ``materialize`` the records are checkpointed
    first: numbering them reads them in two branches, and a computed update log would
    otherwise be computed twice."""
    if materialize:
        ensure_checkpoint_dir(spark)
        records = records.checkpoint()
    path = logs.write_log(records, fresh_dir(spark, name))
    return logs.read_log(spark, path).select("src_partition", "src_offset", "key", "value")


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write decoded transactions as a JSON log keyed by customer."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    return _published(spark, logs.transaction_records(tx), "transaction_log")


def publish_enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write enriched transactions to the enhanced transactions log."""
    tx = enriched_transactions(spark, tables_dir, keep=("log_time",))
    return _published(spark, logs.transaction_records(tx), "enhanced_transaction_log")


def publish_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the balance after every transaction to the compacted customer totals log."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    running = totals.running_totals(tx, keep=("log_time",))
    return _published(spark, logs.total_records(running), "customer_total_log", materialize=True)


def publish_windowed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write window totals after every transaction to the compacted rolling totals log."""
    tx = clean_transactions(spark, tables_dir, keep=("log_time",))
    running = totals.running_windowed_totals(tx, keep=("log_time",))
    return _published(spark, logs.windowed_total_records(running), "customer_rolling_total_log", materialize=True)


def replay_total_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer totals log as readable rows."""
    return replays.replay_totals(read_table(spark, tables_dir, "total_log"))


def replay_windowed_total_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling totals log with keys split into customer and window."""
    return replays.replay_windowed_totals(read_table(spark, tables_dir, "total_log"))


def compact_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both totals changelogs compacted to the last value per key."""
    return changelog.compact_by_key(read_table(spark, tables_dir, "total_log"))


def reconcile_total_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of both published totals logs that are missing, unexpected or wrong against the transaction log."""
    tx = clean_transactions(spark, tables_dir)
    customer = F.encode(F.col("customer"), "UTF-8")
    balances = totals.customer_totals(tx).select(F.lit(TOTALS_TOPIC).alias("topic"), customer.alias("key"), "total")
    windows = totals.windowed_totals(tx).where("window_start is not null").select(
        F.lit(ROLLING_TOTALS_TOPIC).alias("topic"), logs.windowed_key(F.col("customer"), F.col("window_start")).alias("key"), "total")
    published = compact_by_key(spark, tables_dir).where(F.col("topic").isin(TOTALS_TOPIC, ROLLING_TOTALS_TOPIC))
    return changelog.reconcile_totals(published, balances.union(windows))


def rebuild_all_outputs(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Recompute both totals logs and the enriched transactions over the whole history and replace all three together.

    ``base`` holds the outputs of earlier runs, which stay in place until the new ones are complete; by default it is
    a new folder. The log is parsed once. Returns what is published for each transaction, in one row.
    """
    base = base or fresh_dir(spark, "outputs")
    out = f"{base}/runs/{uuid.uuid4().hex}"
    clean_transactions(spark, tables_dir, keep=("log_time",)).write.parquet(f"{out}/transactions")
    tx = spark.read.parquet(f"{out}/transactions")
    balances = totals.running_totals(tx, keep=("amount", "category", "occurred", "log_time"))
    # Window totals read their rows several times, so the balances are worked out once before.
    balances.withColumnRenamed("total", "balance").write.parquet(f"{out}/balances")
    both = totals.running_windowed_totals(
        spark.read.parquet(f"{out}/balances"), keep=("amount", "category", "occurred", "log_time", "balance"))
    enriched = enrich.enrich_categories(both, categories.category_table(_log(spark, tables_dir, "category_log")))
    enriched.select(*TX_COLUMNS, F.col("balance").alias("total"), "window_start", "window_end",
                    F.col("total").alias("window_total"), "log_time").write.parquet(f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    records = {
        "totals": logs.total_records(history),
        "windowed_totals": logs.windowed_total_records(history.withColumn("total", F.col("window_total"))),
        "enriched_transactions": logs.transaction_records(history),
    }
    parts = {name: logs.write_log(rows, f"{out}/{name}") for name, rows in records.items()}
    versions.commit(spark, base, parts | {"history": f"{out}/history"})
    return spark.read.parquet(versions.latest(spark, base)[1]["history"]).drop("log_time")


# --- documents --------------------------------------------------------------

def _snapshot(spark: SparkSession, collection: DataFrame, name: str) -> DataFrame:
    path = documents.write_collection(collection, fresh_dir(spark, name))
    return documents.read_collection(spark, path)


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every enriched transaction to the document collection."""
    docs = enriched_transactions(spark, tables_dir)
    new = documents.as_documents(docs, documents.appended_id(F.col("partition"), F.col("offset"), uuid.uuid4().hex))
    old = read_table(spark, tables_dir, "document_store")
    appended = documents.append_documents(old, new, id_prefix=documents.APPENDED_PREFIX)
    return _snapshot(spark, appended, "documents")


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert enriched transactions by log-position id."""
    docs = enriched_transactions(spark, tables_dir)
    new = documents.as_documents(docs, documents.position_id(F.col("partition"), F.col("offset")))
    old = read_table(spark, tables_dir, "document_store")
    return _snapshot(spark, documents.upsert_documents(old, new), "documents")


def upsert_documents_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert by log-position id and delete documents whose log record has a null value."""
    docs = enriched_transactions(spark, tables_dir)
    new = documents.as_documents(docs, documents.position_id(F.col("partition"), F.col("offset")))
    log = _log(spark, tables_dir)
    gone = log.where(F.col("value").isNull()).select(
        documents.position_id(F.col("partition"), F.col("offset")).alias("_id")
    ).distinct()
    old = read_table(spark, tables_dir, "document_store")
    return _snapshot(spark, documents.upsert_documents(old, new, gone), "documents")


def shape_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the ``occurred`` field blocked and ``category`` renamed to ``label``."""
    docs = read_table(spark, tables_dir, "document_store")
    return documents.shape_documents(docs, "blocklist", ["occurred"], {"category": "label"})


def shape_nested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events, each once, without their time and inner ids; codes and labels get the names of the lookup."""
    events = drop_copies(read_table(spark, tables_dir, "category_changes"))
    return documents.shape_nested(events, "blocklist", ["cluster_time", "fullDocument._id"], {"*._id": "code", "*.label": "name"})


def relabel_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the category of stored documents after label edits, writing only the buckets that hold a changed one."""
    base = fresh_dir(spark, "relabelled_documents")
    documents.create_buckets(read_table(spark, tables_dir, "document_store"), base)
    changed = documents.relabelled(documents.read_buckets(spark, base), enriched_transactions(spark, tables_dir))
    changed.write.parquet(f"{base}/changes")
    documents.upsert_buckets(spark, base, spark.read.parquet(f"{base}/changes"))
    return documents.read_buckets(spark, base)


def connector_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed -> category lookup -> enriched transactions -> new document collection."""
    lookup = categories.sync_categories(read_table(spark, tables_dir, "category_changes"))
    tx = clean_transactions(spark, tables_dir)
    docs = enrich.enrich_categories(tx, lookup)
    new = documents.as_documents(docs, documents.appended_id(F.col("partition"), F.col("offset"), uuid.uuid4().hex))
    return _snapshot(spark, new, "enriched_documents")
