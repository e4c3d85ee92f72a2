"""Supply, merge and scoring operators on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careatlas.operators import quality, reports, scoring, supply
from careatlas.plans.pipeline import score


def merged_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "state_code string, county_geoid string, county_name string, total_pop double, pop_65p double, "
        "hha_n long, snf_n long, providers_total long, providers_per_10k_65p double",
    )


def test_supply_counts_distinct_ids_and_null_only_counties(spark):
    snf = spark.createDataFrame(
        [("1", "48001"), ("1", "48001"), ("2", "48001"), (None, "48003"), ("3", None), ("4", "")],
        "ccn string, geoid string",
    )
    hha = spark.createDataFrame([("9", "48001"), ("8", "48005")], "ccn string, county_geoid string")
    out = {r.county_geoid: (r.hha_n, r.snf_n, r.providers_total) for r in supply.county_supply(snf, hha).collect()}
    assert out == {"48001": (1, 2, 3), "48003": (0, 0, 0), "48005": (1, 0, 1)}


def test_supply_requires_county_columns(spark):
    snf = spark.createDataFrame([("1",)], "ccn string")
    hha = spark.createDataFrame([("1", "48001")], "ccn string, county_geoid string")
    with pytest.raises(ValueError):
        supply.county_supply(snf, hha)


def test_merge_on_spine_zero_fill_and_rates(spark):
    spine = spark.createDataFrame(
        [("48", "48001", "A"), ("48", "48003", "B"), ("48", "48005", "C")],
        "state_code string, county_geoid string, county_name string",
    )
    acs = spark.createDataFrame(
        [("48001", 5000.0, 1000.0), ("48003", 10.0, 0.0)], "county_geoid string, total_pop double, pop_65p double"
    )
    sup = spark.createDataFrame(
        [("48", "48001", 1, 2, 3), ("48", "40001", 5, 5, 10)],
        "state_code string, county_geoid string, hha_n long, snf_n long, providers_total long",
    )
    out = {r.county_geoid: r for r in supply.merge_on_spine(spine, acs, sup).collect()}
    assert len(out) == 3
    assert out["48001"].providers_per_10k_65p == 3 / 1000.0 * 10000
    assert out["48003"].providers_per_10k_65p is None and out["48003"].providers_total == 0
    assert out["48005"].total_pop is None and out["48005"].hha_n == 0


def test_quartiles_interpolate_and_ties_go_low(spark):
    rows = [("48", f"4800{i}", f"C{i}", 10000.0, 1000.0, 0, 0, i, float(i)) for i in range(1, 6)]
    m = score(merged_rows(spark, rows), ["state_code"])
    got = {r.county_geoid: r.provider_density_quartile for r in m.collect()}
    assert got == {"48001": "Q1 (Lowest)", "48002": "Q1 (Lowest)", "48003": "Q2", "48004": "Q3", "48005": "Q4 (Highest)"}
    cuts = scoring.quartile_cuts(m, ()).collect()[0]
    assert (cuts.q1_cut, cuts.q2_cut, cuts.q3_cut) == (2.0, 3.0, 4.0)


def test_all_equal_rates_are_q1(spark):
    rows = [("48", f"4800{i}", f"C{i}", 10000.0, 2000.0, 1, 1, 2, 10.0) for i in range(1, 4)]
    m = score(merged_rows(spark, rows), ["state_code"])
    assert {r.provider_density_quartile for r in m.collect()} == {"Q1 (Lowest)"}


def test_eligibility_thresholds_and_tiers(spark):
    rows = [
        ("48", "48001", "A", 1000.0, 0.0, 0, 0, 0, None),
        ("48", "48002", "B", 5000.0, 999.0, 0, 0, 0, 0.0),
        ("48", "48003", "C", 5000.0, 1000.0, 0, 0, 0, 0.0),
        ("48", "48004", "D", None, None, 0, 1, 1, None),
        ("48", "48005", "E", 5000.0, 2000.0, 1, 1, 2, 10.0),
        ("48", "48006", "F", 5000.0, 5000.0, 1, 0, 1, 2.0),
        ("48", "48007", "G", 5000.0, 5000.0, 1, 0, 1, 2.0),
        ("48", "48008", "H", 5000.0, 2500.0, 2, 1, 3, 12.0),
    ]
    m = {r.county_geoid: r for r in score(merged_rows(spark, rows), ["state_code"]).collect()}
    assert [m[k].eligible_for_rate for k in ("48001", "48002", "48003", "48004")] == [False, False, True, False]
    assert m["48003"].preparedness_4cat.startswith("Zero providers (≥1,000")
    assert m["48002"].preparedness_4cat == "Not ranked (<1,000 residents age 65+)"
    assert m["48002"].preparedness_gap_q1 is None and m["48002"].provider_density_quartile is None
    assert m["48005"].preparedness_4cat == "Higher capacity (upper 75%)"
    assert m["48006"].preparedness_4cat == "Low density (lowest quartile, >0 providers)"
    assert m["48001"].aging_share == 0.0 and m["48004"].aging_share is None
    counts = quality.preparedness_counts(score(merged_rows(spark, rows), ["state_code"])).collect()[0]
    assert tuple(counts) == (8, 5, 3, 1, 3, 2)


def test_tiers_partition_counties(spark, sf001):
    from careatlas.plans.pipeline import CountyPipeline

    m = CountyPipeline(spark, sf001, store_root=None).stage("county_metrics")
    by_tier = m.groupBy("preparedness_4cat").count().collect()
    assert sum(r["count"] for r in by_tier) == m.count()
    assert len(by_tier) <= 4


def test_top_bottom_keeps_both_groups(spark):
    rows = [("48", f"4800{i}", f"C{i}", 10000.0, 1000.0 + i, 0, 0, i, i * 1.005) for i in range(1, 4)]
    m = score(merged_rows(spark, rows), ["state_code"])
    out = reports.top_bottom_counties(m, 5).collect()
    assert len(out) == 6
    assert {r.rank_group for r in out} == {reports.BOTTOM_GROUP, reports.TOP_GROUP}


def test_trend_fit_and_degenerate_x(spark):
    pts = spark.createDataFrame(
        [(0.1, 1.0), (0.2, 3.0), (0.3, 5.0)], "aging_share double, providers_per_10k_65p double"
    )
    r = scoring.trend_fit(pts).collect()[0]
    assert r.n == 3 and r.slope == pytest.approx(20.0) and r.intercept == pytest.approx(-1.0)
    assert r.r2 == pytest.approx(1.0)
    flat = pts.withColumn("aging_share", F.lit(0.2))
    r = scoring.trend_fit(flat).collect()[0]
    assert r.slope is None and r.intercept is None and r.r2 is None


def test_scatter_filters_non_finite(spark):
    m = spark.createDataFrame(
        [
            ("1", 0.2, 1.0, True, False, False), ("2", float("nan"), 1.0, True, False, True),
            ("3", 0.2, float("inf"), False, False, None), ("4", None, 1.0, False, False, None),
        ],
        "county_geoid string, aging_share double, providers_per_10k_65p double, eligible_for_rate boolean, "
        "zero_provider_eligible boolean, preparedness_gap_q1 boolean",
    )
    out = scoring.scatter_points(m).collect()
    assert [(r.county_geoid, r.point_group, r.group_order) for r in out] == [("1", "Higher capacity (Q2–Q4)", 3)]


def test_summaries_on_empty_input(spark):
    empty = spark.createDataFrame([], "ccn string, geoid string")
    r = quality.name_match_summary(empty).collect()[0]
    assert (r.rows, r.matched_geoid_rows, r.matched_geoid_pct) == (0, 0, None)
    empty_h = spark.createDataFrame([], "ccn string, zip5 string, county_geoid string")
    r = quality.zip_match_summary(empty_h).collect()[0]
    assert (r.total_rows, r.match_rate_among_rows_with_zip5) == (0, None)


def test_union_labelled_keeps_duplicates(spark):
    a = spark.createDataFrame([("1", 1.0)], "k string, v double")
    b = spark.createDataFrame([("1", 1.0), ("2", None)], "k string, v double")
    out = sorted(tuple(r) for r in reports.union_labelled({"A": a, "B": b}, "g").collect())
    assert out == [("A", "1", 1.0), ("B", "1", 1.0), ("B", "2", None)]


def test_valid_and_invalid_keys_partition_rows(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "k string")
    assert [r.k for r in supply.valid_keys(df, "k").collect()] == ["a"]
    assert supply.invalid_keys(df, "k").count() == 2
