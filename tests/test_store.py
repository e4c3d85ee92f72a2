"""Stored stages, snapshots, the lookup-cache log and CSV round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from careatlas.plans import jobs, refresh
from careatlas.plans.pipeline import TEXAS, CountyPipeline, Settings
from careatlas.sources.csv import read_csv_inferred, read_csv_strings, write_csv
from careatlas.sources.store import StageStore, snapshot
from tests.frames import same_rows, spark_rows


def test_stage_written_once_and_partial_copy_rebuilt(spark, scratch_dir):
    store = StageStore(spark, os.path.join(scratch_dir, "stages"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    assert store.stage("t", build).count() == 5
    assert store.stage("t", build).count() == 5
    assert len(calls) == 1
    # A copy without Spark's commit marker (a stopped write) is rebuilt.
    os.remove(os.path.join(store.path("t"), "_SUCCESS"))
    assert store.stage("t", build).count() == 5
    assert len(calls) == 2


def test_snapshot_loads_source_only_on_a_miss(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    loads = []

    def load():
        loads.append(1)
        return spark.range(3)

    assert snapshot(spark, path, load).count() == 3
    assert snapshot(spark, path, load).count() == 3
    assert len(loads) == 1


def test_pipeline_resumes_from_stored_stages(spark, odd, scratch_dir):
    p = CountyPipeline(spark, odd, TEXAS, store_root=scratch_dir)
    first = spark_rows(p.materialize("county_supply"))
    again = CountyPipeline(spark, odd, TEXAS, store_root=scratch_dir)
    assert again.stored("county_supply") and not again.stored("acs_snapshot")
    assert same_rows(first, spark_rows(again.stage("county_supply")))[0]


def test_cache_append_then_rerun_resolves_from_cache(spark, odd, scratch_dir):
    log = os.path.join(scratch_dir, "cache_log")
    appended = refresh.hud_cache_refresh(spark, odd, as_of="2025-01-01", cache_log=log).collect()
    assert appended, "the odd tables resolve some ZIPs from replies"
    assert {r.match_source for r in appended} == {"hud_usps_api"}
    assert {r.retrieval_date for r in appended} == {"2025-01-01"}
    assert len({r.zip5 for r in appended}) == len(appended)
    second = refresh.hud_cache_refresh(spark, odd, as_of="2025-01-02", cache_log=log).collect()
    assert second == []
    p = CountyPipeline(spark, odd, TEXAS, Settings(), store_root=None, cache_log=log)
    geo = p.stage("hha_geocoded")
    methods = {r.zip5: r.match_method for r in geo.select("zip5", "match_method").distinct().collect()}
    assert all(methods[r.zip5] == "hud_usps_cached" for r in appended)
    # The earlier batch is still there, unchanged.
    assert spark.read.parquet(log).count() == len(appended)


def test_csv_round_trip_tokens_quotes_and_nulls(spark, scratch_dir):
    # Made-up registry text with quotes and missing-value tokens.
    df = spark.createDataFrame(
        [("a \"q\" b", "NA"), ("x, y", None), ("N/A", "NULL"), ("null", "")], "a string, b string"
    )
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path, single_file=True)
    back = {tuple(r) for r in read_csv_strings(spark, path).collect()}
    assert back == {('a "q" b', None), ("x, y", None), (None, None), ("null", None)}


def test_stage_table_roundtrip_keeps_types(spark, odd):
    merged = jobs.county_demographics_merge(spark, odd)
    back = refresh.stage_table_roundtrip(spark, odd)
    assert back.dtypes == merged.dtypes
    assert same_rows(spark_rows(back), spark_rows(merged))[0]


def test_report_readback_infers_types(spark, odd):
    back = refresh.report_readback(spark, odd)
    types = dict(back.dtypes)
    assert types["pop_65p"] == "double" and types["hha_n"] in ("int", "bigint")
    assert types["county_geoid"] == "string"
    assert {len(r.county_geoid) for r in back.select("county_geoid").collect()} == {5}
    assert back.count() == jobs.county_preparedness(spark, odd).count()


def test_full_refresh_writes_every_output_and_reruns(spark, odd):
    first = {(r.kind, r.name): r.rows for r in refresh.full_refresh(spark, odd).collect()}
    assert first[("stage", "county_metrics")] == 254
    assert ("report", "qc_preparedness_counts") in first
    again = {(r.kind, r.name): r.rows for r in refresh.full_refresh(spark, odd).collect()}
    assert again == first


def test_report_csv_export_counts(spark, odd):
    out = {(r.kind, r.name): r.rows for r in refresh.report_csv_export(spark, odd).collect()}
    assert out[("stage", "county_metrics")] == 254
    assert out[("report", "qc_preparedness_thresholds")] == 1


def test_read_csv_inferred(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    path = os.path.join(scratch_dir, "inf")
    write_csv(df, path, single_file=True)
    assert dict(read_csv_inferred(spark, path).dtypes) == {"a": "int", "b": "double", "c": "string"}


def test_store_root_is_the_configured_folder(spark):
    from careatlas.sources.store import checkpoint_base, default_store_root

    base = checkpoint_base(spark)
    assert base
    # No per-context folder in the path: a restarted run finds the same stages.
    assert default_store_root(spark).startswith(base + "/careatlas")


def test_demographics_layout_must_be_complete(spark):
    import pytest

    from careatlas.operators import demographics

    partial = spark.createDataFrame([("48001", 2023, 10.0, 5.0)], "GEOID string, acs_year int, DP05_0001E double, pop_65pE double")
    with pytest.raises(ValueError):
        demographics.acs_snapshot(partial, 2023)
    alt = spark.createDataFrame([("48001", 2023, 10.0, 5.0)], "GEOID string, acs_year int, total_popE double, pop_65pE double")
    assert [tuple(r) for r in demographics.acs_snapshot(alt, 2023).collect()] == [("48001", 10.0, 5.0)]


def test_reports_export_as_single_files(spark, odd):
    out = refresh.report_csv_export(spark, odd).collect()
    for r in out:
        local = r.path.replace("file:", "")
        parts = [f for f in os.listdir(local) if f.startswith("part-")]
        if r.kind == "report":
            assert len(parts) == 1, r.name


def test_csv_strings_with_embedded_newlines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "multi.csv")
    with open(path, "w") as f:
        # Made-up registry export: a quoted name spans two lines.
        f.write('ccn,provider_name\n"45001","Acme\nHome Care"\n"45002",NA\n')
    rows = sorted((r.ccn, r.provider_name) for r in read_csv_strings(spark, path, multiline=True).collect())
    assert rows == [("45001", "Acme\nHome Care"), ("45002", None)]


def test_cache_log_keeps_every_run(spark, odd, sf0001, scratch_dir):
    log = os.path.join(scratch_dir, "shared_log")
    first = refresh.hud_cache_refresh(spark, odd, as_of="2025-01-01", cache_log=log).collect()
    second = refresh.hud_cache_refresh(spark, sf0001, as_of="2025-02-01", cache_log=log).collect()
    kept = spark.read.parquet(log).collect()
    assert len(kept) == len(first) + len(second)
    assert {r.retrieval_date for r in kept} <= {"2025-01-01", "2025-02-01"}
