"""Invariants: results do not depend on how the landed files are split, row
counts are kept by lookups, and match counts add up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from careatlas.plans import jobs
from tests.frames import TABLES, same_rows, spark_rows

CHECKED = ("county_preparedness", "hha_county_assign", "snf_county_assign", "county_supply_rollup",
           "hud_primary_county", "hud_cache_latest", "zcta_primary_crosswalk")


@pytest.fixture(scope="module")
def resplit(spark, odd, tmp_path_factory):
    """The odd tables rewritten as many small files in shuffled row order."""
    folder = str(tmp_path_factory.mktemp("resplit"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
        df.repartition(7, F.rand(seed=3)).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", CHECKED)
def test_results_do_not_depend_on_file_layout(spark, odd, resplit, name):
    job = getattr(jobs, name)
    ok, why = same_rows(spark_rows(job(spark, resplit)), spark_rows(job(spark, odd)))
    assert ok, why


def test_lookups_keep_row_counts_and_counts_add_up(spark, sf001):
    agencies = jobs.hha_ingest(spark, sf001)
    geo = jobs.hha_county_assign(spark, sf001)
    assert geo.count() == agencies.count()
    s = jobs.hha_zip_match_summary(spark, sf001).collect()[0]
    assert s.matched_to_county_geoid + s.unmatched_zip_rows + s.missing_or_invalid_zip5_rows == s.total_rows
    methods = jobs.hha_match_method_breakdown(spark, sf001).collect()
    assert sum(r.n for r in methods) == s.total_rows


def test_merge_keeps_the_spine(spark, sf001):
    assert jobs.county_demographics_merge(spark, sf001).count() == jobs.county_spine(spark, sf001).count()


def test_reconciliation_matches_supply(spark, sf001):
    r = jobs.supply_rollup_reconciliation(spark, sf001).collect()[0]
    sup = jobs.county_supply_rollup(spark, sf001).agg(F.sum("providers_total")).collect()[0][0]
    assert r.total_providers_counted == sup == r.total_hha_counted + r.total_snf_counted


@pytest.fixture(scope="module")
def csv_landed(spark, odd, tmp_path_factory):
    """The odd tables with both registries landed as CSV exports instead of Parquet."""
    from careatlas.sources.csv import write_csv

    folder = str(tmp_path_factory.mktemp("csv_landed"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
        if t in ("hha_registry", "snf_registry"):
            write_csv(df.repartition(3), os.path.join(folder, f"{t}.csv"))
        else:
            df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["hha_ingest", "snf_ingest", "county_supply_rollup", "county_preparedness"])
def test_csv_landed_registries_give_the_same_results(spark, odd, csv_landed, name):
    job = getattr(jobs, name)
    ok, why = same_rows(spark_rows(job(spark, csv_landed)), spark_rows(job(spark, odd)))
    assert ok, why
