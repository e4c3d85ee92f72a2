"""Report operators on small hand-built tables, with values and order stated by hand."""

from __future__ import annotations

from careatlas.operators import quality, reports, scoring


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_profile_counts_null_and_empty(spark):
    raw = spark.createDataFrame(
        [("1", "75001"), ("1", ""), ("2", None), (None, "75002"), ("", "75002")], "ccn string, zip5 string")
    profile = quality.ingest_profile(raw, "agencies", [("missing_zip", "zip5")])
    assert profile.columns == ["rows", "agencies", "missing_ccn", "missing_zip"]
    assert rows(profile) == [(5, 3, 2, 2)]
    assert rows(quality.ingest_profile(raw.limit(0), "agencies", [("missing_zip", "zip5")])) == [(0, 0, 0, 0)]


def test_top_values_order_and_ties(spark):
    raw = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, ""]], "county string")
    assert rows(quality.top_values(raw, "county")) == [("a", 2), ("b", 2), (None, 2), ("c", 1)]
    assert rows(quality.top_values(raw, "county", k=1)) == [("a", 2)]


def test_name_match_summary(spark):
    matched = spark.createDataFrame([("1", "48001"), ("1", "48001"), ("2", ""), ("3", None)] + [(None, "48003")] * 2,
                                    "ccn string, geoid string")
    assert rows(quality.name_match_summary(matched)) == [(6, 3, 4, 66.67, 2)]


def test_match_methods_and_unmatched_values(spark):
    placed = spark.createDataFrame(
        [("75001", "48001", "area"), ("75002", None, None), ("75002", "", None), ("75003", None, None), (None, None, None),
         ("75004", "48001", "cache")], "zip5 string, county string, match_method string")
    assert rows(quality.match_method_breakdown(placed)) == [("unmatched", 4), ("area", 1), ("cache", 1)]
    assert rows(quality.unmatched_values(placed, "zip5", "county", keep_null=True)) == [("75002", 2), ("75003", 1), (None, 1)]
    assert rows(quality.unmatched_values(placed, "zip5", "county", keep_null=False)) == [("75002", 2), ("75003", 1)]


def test_merge_coverage_and_missing_demographics(spark):
    merged = spark.createDataFrame(
        [("48001", "A", 10.0, 5.0, 1, 0, 1), ("48003", "B", None, 5.0, 0, 0, 0), ("48005", "C", 10.0, None, 0, 2, 2)],
        "county_geoid string, county_name string, total_pop double, pop_65p double, hha_n long, snf_n long, providers_total long")
    assert rows(quality.merge_coverage(merged, expected=4)) == [(3, 4, 2, 1, 2)]
    assert rows(quality.missing_demographics(merged)) == [("48003", "B", None, 5.0, 0, 0, 0), ("48005", "C", 10.0, None, 0, 2, 2)]


def test_top_supply_order(spark):
    supply = spark.createDataFrame([("48005", 1, 1, 2), ("48001", 2, 0, 2), ("48003", 3, 4, 7), ("48007", 0, 1, 1)],
                                   "county_geoid string, hha_n long, snf_n long, providers_total long")
    assert rows(reports.top_supply(supply, k=3)) == [("48003", 3, 4, 7), ("48001", 2, 0, 2), ("48005", 1, 1, 2)]


def test_zero_provider_lists(spark):
    metrics = spark.createDataFrame(
        [("48009", "Beta", 1500.0, True), ("48001", "Gamma", 1500.0, True), ("48003", "Alpha", 1200.0, True), ("48005", "Delta", 9000.0, False)],
        "county_geoid string, county_name string, pop_65p double, zero_provider_eligible boolean",
    ).selectExpr("*", "pop_65p * 4 AS total_pop", "0L AS providers_total", "0D AS providers_per_10k_65p")
    zero = reports.zero_provider_counties(metrics)
    assert rows(zero) == [("48003", "Alpha", 4800.0, 1200.0, 0, 0.0), ("48009", "Beta", 6000.0, 1500.0, 0, 0.0),
                          ("48001", "Gamma", 6000.0, 1500.0, 0, 0.0)]
    assert [r.county_name for r in reports.top_zero_provider(zero, k=2).collect()] == ["Beta", "Gamma"]


def test_quartile_distribution_leaves_out_unranked_counties(spark):
    metrics = spark.createDataFrame(
        [("Q2", True), ("Q1 (Lowest)", True), ("Q2", True), (None, False)], "provider_density_quartile string, eligible_for_rate boolean")
    assert rows(reports.quartile_distribution(metrics)) == [("Q1 (Lowest)", 1, 33.3), ("Q2", 2, 66.7)]


def test_eligibility_overview(spark):
    counts = spark.createDataFrame([(10, 7, 2)], "counties_total long, counties_eligible long, zero_provider_eligible_counties long")
    assert sorted(rows(reports.eligibility_overview(counts)), key=lambda r: r[2]) == [
        ("All Texas counties", "Eligible (ranked)", 1, 7, 2), ("All Texas counties", "Not eligible / not ranked", 2, 3, 2)]


def test_map_layer_keeps_every_boundary_of_the_state(spark):
    boundaries = spark.createDataFrame(
        [("48001", "48", b"a"), ("48003", "48", b"b"), ("48005", "48", b"c"), ("40001", "40", b"d")], "GEOID string, STATEFP string, geometry binary")
    zero, _, higher, _ = scoring.tier_labels()
    metrics = spark.createDataFrame([("48001", zero, True, "A"), ("48003", higher, False, "B")],
                                    "county_geoid string, preparedness_4cat string, zero_provider_eligible boolean, county_name string")
    got = [(*r[:4], bytes(r.geometry)) for r in reports.map_layer(boundaries, metrics).orderBy("county_geoid").collect()]
    assert got == [("48001", zero, 1, "A", b"a"), ("48003", higher, 3, None, b"b"), ("48005", None, None, None, b"c")]


def test_trimming_is_inclusive_and_per_group(spark):
    # In group a, shares are 0.00 to 1.00 and rates 0 to 100; group b has one point, which is its own bound.
    points = spark.createDataFrame([("a", i / 100, float(i)) for i in range(101)] + [("b", 0.5, 900.0)],
                                   "point_group string, aging_share double, providers_per_10k_65p double")
    bounds = scoring.trim_bounds(points, ["point_group"])
    got = {r.point_group: tuple(round(v, 9) for v in r[1:]) for r in bounds.collect()}
    assert got == {"a": (0.02, 0.98, 95.0), "b": (0.5, 0.5, 900.0)}
    kept = scoring.trimmed_points(points, bounds, ["point_group"])
    assert kept.columns == points.columns
    assert sorted(r.providers_per_10k_65p for r in kept.collect()) == [*map(float, range(2, 96)), 900.0]
