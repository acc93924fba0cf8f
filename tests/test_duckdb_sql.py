"""The batch jobs against DuckDB SQL stating the same results over the same tables."""

import datetime
import os

import duckdb
import pytest

from ledgerline.plans import batch
from ledgerline.plans import duckdb_sql as sql

TABLES = ["txn_log", "category_log", "category_lines", "category_changes", "payload_rows",
          "total_log", "document_store"]

CASES = {
    "decode_transactions": sql.DECODED_TRANSACTIONS,
    "customer_totals": sql.CUSTOMER_TOTALS,
    "windowed_totals": sql.WINDOWED_TOTALS,
    "monthly_totals": sql.MONTHLY_TOTALS,
    "customer_window_activity": sql.CUSTOMER_WINDOW_ACTIVITY,
    "late_share_by_partition": sql.LATE_SHARE_BY_PARTITION,
    "running_totals": sql.RUNNING_TOTALS,
    "daily_closing_balances": sql.DAILY_CLOSING_BALANCES,
    "running_windowed_totals": sql.RUNNING_WINDOWED_TOTALS,
    "rolling_total_by_customer": sql.ROLLING_TOTAL_BY_CUSTOMER,
    "trailing_totals": sql.TRAILING_TOTALS,
    "late_transactions": sql.LATE_TRANSACTIONS,
    "with_event_time": sql.WITH_EVENT_TIME,
    "deduplicate_deliveries": sql.DISTINCT_DELIVERIES,
    "category_table": sql.CATEGORY_TABLE,
    "category_validity": sql.CATEGORY_VALIDITY,
    "enrich_categories": sql.ENRICHED_TRANSACTIONS,
    "enrich_categories_asof": sql.ENRICHED_TRANSACTIONS_ASOF,
    "label_totals": sql.LABEL_TOTALS,
    "unknown_category_codes": sql.UNKNOWN_CATEGORY_CODES,
    "compact_by_key": sql.COMPACTED_TOTAL_LOGS,
    "load_category_lines": sql.CATEGORY_LINE_RECORDS,
    "seed_category_table": sql.SEEDED_CATEGORY_TABLE,
    "read_change_feed": sql.CHANGE_FEED_LOG,
    "sync_categories_from_change_feed": sql.SYNCED_CATEGORY_TABLE,
    "shape_documents": sql.SHAPED_DOCUMENTS,
    "upsert_documents": sql.UPSERTED_DOCUMENTS,
    "upsert_documents_with_deletes": sql.UPSERTED_DOCUMENTS_WITH_DELETES,
}


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, tables, duck, name):
    got = getattr(batch, name)(spark, tables)
    exp = duck.execute(CASES[name])
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in exp.description]
    assert _rows(got.collect()) == _rows(exp.fetchall())
