"""Results do not depend on the session time zone or on ANSI mode."""

import os

import pytest

from ledgerline.plans import batch

JOBS = ["monthly_totals", "late_share_by_partition", "quarantine_summary", "unknown_category_codes",
        "customer_window_activity", "late_transactions"]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    from pyspark.sql import functions as F
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_another_time_zone_without_ansi(spark, odd, name):
    base = _rows(getattr(batch, name)(spark, odd))
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _rows(getattr(batch, name)(spark, odd)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
