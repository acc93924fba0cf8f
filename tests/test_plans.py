"""Physical-plan properties that the jobs rely on for speed at scale."""

import pytest

from ledgerline.plans import batch

BATCH_JOBS = ["decode_transactions", "quarantine_malformed", "customer_totals", "windowed_totals",
              "monthly_totals", "running_totals", "running_windowed_totals", "trailing_totals",
              "enrich_categories", "enrich_categories_asof", "label_totals", "compact_by_key",
              "category_table", "late_transactions"]


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in plan:
        plan = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    return plan


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, sf, name):
    plan = getattr(batch, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    for op in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_enrichment_broadcasts_the_lookup(spark, sf):
    plan = _final_plan(batch.enrich_categories(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_payload_is_parsed_once(spark, sf):
    from ledgerline.sources import transactions
    from ledgerline.sources.tables import read_table
    log = read_table(spark, sf, "txn_log")
    for df in (transactions.decode_transactions(log), transactions.quarantine_malformed(log)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


@pytest.mark.parametrize("name", ["running_totals", "trailing_totals", "rolling_total_by_customer"])
def test_running_totals_scan_the_log_once(spark, sf, name):
    plan = _final_plan(getattr(batch, name)(spark, sf))
    assert plan.count("FileScan parquet") == 1


def test_quarantine_shuffles_rejected_payloads_only(spark, tmp_path):
    """Long payloads of good records stay where they were read."""
    import datetime

    from ledgerline.sources import transactions
    note = "n" * 1000
    good = f'{{"customer": "a", "amount": 1, "category": "", "occurred": 1, "note": "{note}"}}'.encode()
    rows = [(0, k, b"a", good if k else b"broken", datetime.datetime(2026, 1, 1)) for k in range(50)]
    log = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, log_time timestamp")
    found = transactions.quarantine_malformed(log)
    assert [(r["offset"], bytes(r["payload"])) for r in found.collect()] == [(0, b"broken")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN NOT _ok" in plan
