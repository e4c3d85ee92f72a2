"""The command-line runner lists the jobs and writes a job's rows."""

from __future__ import annotations

import os

from careatlas.__main__ import main, published_jobs


def test_lists_every_published_job():
    names = set(published_jobs())
    assert {"county_preparedness", "all_states_preparedness", "full_refresh", "hha_registry_stream_ingest"} <= names
    assert main(["--list"]) == 0


def test_runs_a_job_to_csv(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert main(["preparedness_counts", "--data", odd, "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == 1 and int(rows[0].counties_total) == 254


def test_runs_a_job_to_parquet(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "spine")
    assert main(["county_spine", "--data", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 254
