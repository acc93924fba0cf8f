"""The command-line runner."""

import os

from ledgerline.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"customer_totals", "running_totals", "stream_customer_totals"} <= set(names)
    assert set(names) == set(jobs())


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["customer_totals", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["customer", "total"]
