"""The command line lists the jobs of the library and runs one of them."""

from __future__ import annotations

from shearline.__main__ import job_names, main


def test_jobs_are_listed():
    names = job_names()
    assert "customer_metrics" in names and "report_snapshot" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_into_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "vip")
    main(["vip_customers", small_dir, "--as-of", "2026-01-14", "--out", out])
    assert spark.read.parquet(out).count() == 5
