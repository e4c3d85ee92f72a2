"""Physical plan checks: no Python in the hot path, top-1 limits before the
shuffle, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from careatlas.plans.pipeline import ALL_STATES, TEXAS, CountyPipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def texas_pipeline(spark, sf001):
    return CountyPipeline(spark, sf001, TEXAS, store_root=None)


@pytest.mark.parametrize(
    "stage", ["snf_clean", "hha_geocoded", "county_supply", "county_metrics", "reply_primary"]
)
def test_no_python_udf(texas_pipeline, stage):
    text = plan_text(texas_pipeline.stage(stage))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("stage", ["snf_clean", "hha_clean", "reply_primary", "cache_latest"])
def test_top1_limit_runs_before_the_shuffle(texas_pipeline, stage):
    text = plan_text(texas_pipeline.stage(stage))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_pruning_reach_the_scan(texas_pipeline):
    rel = plan_text(texas_pipeline.stage("zcta_relationship"))
    assert "StartsWith(GEOID_COUNTY_20,48)" in rel.replace(" ", "")
    assert "NAMELSAD_ZCTA5_20" not in rel
    replies = plan_text(texas_pipeline.stage("reply_candidates"))
    assert "EqualTo(http_status,200)" in replies.replace(" ", "")
    assert "query_zip" not in replies


def test_lookups_are_broadcast(texas_pipeline):
    text = plan_text(texas_pipeline.stage("hha_geocoded"))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_no_unpartitioned_window_over_providers(spark, sf001):
    p = CountyPipeline(spark, sf001, ALL_STATES, store_root=None)
    for stage in ("snf_clean", "hha_clean", "county_supply", "county_metrics"):
        assert "SinglePartition" not in plan_text(p.stage(stage))


def test_supply_aggregates_map_side(texas_pipeline):
    text = plan_text(texas_pipeline.stage("county_supply"))
    assert "partial_count" in text
