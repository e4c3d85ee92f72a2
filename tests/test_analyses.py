"""Analyses on small tables with results stated by hand, and their laws on the odd tables."""

from __future__ import annotations

import pytest

from careatlas.operators import demographics, distance, geography, reports, scoring, supply, upkeep
from careatlas.plans import analyses, jobs

SPINE = "state_code string, county_geoid string, county_name string"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_agencies_shared_by_land(spark):
    agencies = spark.createDataFrame([
        ("1", "A", "00001", "census_zcta"), ("2", "A", "00001", "census_zcta"),  # three quarters of the land in A, a quarter in B
        ("3", "C", "00002", "census_zcta"),  # an area without land
        ("4", "D", "00001", "hud_usps"), (None, "A", "00001", "census_zcta"), ("5", None, "00001", None), ("6", "E", None, "hud_usps"),
    ], "ccn string, county_geoid string, zip5 string, match_method string")
    areas = spark.createDataFrame(
        [("00001", "A", 3.0), ("00001", "B", 1.0), ("00001", "F", 0.0), ("00001", "G", None), ("00002", "C", 0.0), (None, "A", 9.0)],
        "zcta5 string, county_geoid string, arealand_part double")
    got = supply.supply_by_land_share(agencies, areas, "census_zcta")
    assert rows(got, "county_geoid") == [("A", 2, 1.5), ("B", 0, 0.5), ("C", 1, 1.0), ("D", 1, 1.0), ("E", 1, 1.0)]


def test_every_outcome_of_the_zip_cross_check(spark):
    facilities = spark.createDataFrame([
        ("1", "48", "00009", "A"), ("2", "48", None, "A"), ("3", "48", "00001", None), ("4", "48", "00001", "A"),
        ("5", "48", "00001", "B"), ("6", "48", "00001", "C"),
    ], "ccn string, state_code string, zip string, geoid string")
    areas = spark.createDataFrame([("48", "00001", "A"), ("49", "00009", "Z")], "state_code string, zcta5 string, county_geoid string")
    pairs = spark.createDataFrame([("00001", "A"), ("00001", "B"), ("00001", "B"), ("00002", "C")], "zcta5 string, county_geoid string")
    got = geography.zip_cross_check(facilities, areas, pairs)
    assert [r.outcome for r in got.orderBy("ccn").collect()] == [
        "no ZIP area", "no ZIP area", "placed by ZIP", "same county", "other county of ZIP", "conflict"]


def test_beds_of_facilities(spark):
    raw = spark.createDataFrame(
        [("1", " 80 "), ("1", "120"), ("1", "120"), ("2", "12.5"), ("2", "NA"), ("3", None), ("4", "7")], "ccn string, number_of_certified_beds string")
    placed = spark.createDataFrame(
        [("1", "A"), ("1", "A"), ("2", "A"), ("3", "B"), ("4", None), (None, "A"), ("5", "Z")], "ccn string, geoid string")
    spine = spark.createDataFrame([("48", c, f"{c} County") for c in "ABC"], SPINE)
    people = spark.createDataFrame([("A", 6000.0), ("B", 0.0)], "county_geoid string, pop_65p double")
    got = supply.bed_capacity(spine, people, placed, supply.certified_beds(raw, ["ccn"]))
    assert rows(got, "county_geoid") == [
        ("A", "A County", 6000.0, 2, 1, 120, 200.0), ("B", "B County", 0.0, 1, 1, 0, None), ("C", "C County", None, 0, 0, 0, None)]


def test_trend_between_first_and_last_release(spark):
    spine = spark.createDataFrame([("48", c, c) for c in "ABC"], SPINE)
    people = spark.createDataFrame([("A", 10000.0), ("B", 5000.0)], "county_geoid string, pop_65p double")
    counts = spark.createDataFrame(
        [("48", "2023-01", "A", 4), ("48", "2023-02", "A", 99), ("48", "2023-03", "A", 1), ("48", "2023-03", "B", 2), ("48", "2023-01", "Z", 5)],
        "state_code string, processing_date string, county_geoid string, providers_total long")
    ends = ("2023-01", "2023-03")
    assert rows(supply.supply_trend(spine, people, counts), "county_geoid") == [
        ("A", "A", 10000.0, *ends, 4, 1, 4.0, 1.0, -3.0), ("B", "B", 5000.0, *ends, 0, 2, 0.0, 4.0, 4.0), ("C", "C", None, *ends, 0, 0, None, None, None)]
    one = rows(supply.supply_trend(spine, people, counts.filter("processing_date = '2023-03'")), "county_geoid")
    assert [r[-1] for r in one] == [0.0, 0.0, None]
    none = rows(supply.supply_trend(spine, people, counts.limit(0)), "county_geoid")
    assert none[0] == ("A", "A", 10000.0, None, None, 0, 0, 0.0, 0.0, 0.0)


def test_providers_that_open_and_close(spark):
    providers = spark.createDataFrame(
        [("snf", "A", "01", "03"), ("snf", "A", "01", "01"), ("snf", "A", "02", "02"), ("snf", "B", "02", "03"), ("hha", "A", "03", "03")],
        "provider_type string, county_geoid string, first string, last string")
    releases = spark.createDataFrame([("snf", r) for r in ("01", "02", "02", "03")] + [("hha", "03"), ("hha", "05")], "provider_type string, processing_date string")
    assert rows(supply.provider_turnover(providers, releases), "provider_type", "county_geoid", "processing_date") == [
        ("03", "A", "hha", 1, None, None), ("05", "A", "hha", 0, 0, 1),
        ("01", "A", "snf", 2, None, None), ("02", "A", "snf", 2, 1, 1), ("03", "A", "snf", 1, 0, 1),
        ("02", "B", "snf", 1, 1, 0), ("03", "B", "snf", 1, 0, 0)]


def test_tiers_at_both_ends_of_the_margin(spark):
    merged = spark.createDataFrame(
        [("48", "A", 9000.0, 1050.0, 0), ("48", "B", 9000.0, 2000.0, 1), ("48", "C", 9000.0, 4000.0, 20), ("48", "D", 9000.0, 2000.0, 8),
         ("48", "E", 9000.0, 500.0, 3), ("48", "F", 9000.0, None, 3), ("48", "G", 9000.0, 3000.0, 20)],
        "state_code string, county_geoid string, total_pop double, pop_65p double, providers_total long")
    merged = merged.selectExpr("*", "providers_total / pop_65p * 10000 AS providers_per_10k_65p")
    flagged = scoring.eligibility_flags(merged)
    metrics = scoring.preparedness_tiers(scoring.label_quartiles(flagged, scoring.quartile_cuts(flagged, ["state_code"]), ["state_code"]))
    margins = spark.createDataFrame([("A", 100.0), ("B", 0.0), ("C", 5000.0), ("D", None), ("E", 600.0), ("F", 5.0)], "county_geoid string, margin double")
    got = {r.county_geoid: r for r in scoring.margin_check(metrics, margins, ["state_code"]).collect()}
    zero, low, higher, not_ranked = scoring.tier_labels()
    ends = {c: (r.pop_low, r.pop_high, r.tier_low, r.tier_high, r.tier_certain) for c, r in got.items()}
    assert ends == {
        "A": (950.0, 1150.0, not_ranked, zero, False), "B": (2000.0, 2000.0, low, low, True), "C": (0.0, 9000.0, not_ranked, higher, False),
        "D": (None,) * 5, "E": (0.0, 1100.0, not_ranked, higher, False), "F": (None,) * 5, "G": (None,) * 5}


def test_margins_of_one_year(spark):
    survey = spark.createDataFrame(
        [("A", 2023, 1.0, 2.0, 30.0), ("A", 2022, 1.0, 2.0, 99.0), ("B", 2023, 1.0, 2.0, -555.0), ("C", 2023, 1.0, 2.0, None)],
        "GEOID string, acs_year int, DP05_0001E double, DP05_0024E double, DP05_0024M double")
    assert rows(demographics.older_margin(survey, 2023), "county_geoid") == [("A", 30.0), ("B", None), ("C", None)]


def test_two_bars_for_every_state(spark):
    metrics = spark.createDataFrame(
        [("TX", True, True), ("TX", True, False), ("TX", False, False), ("UT", False, False)], "state string, eligible_for_rate boolean, zero_provider_eligible boolean")
    assert rows(reports.eligibility_by_state(metrics), "state", "status_order") == [
        ("TX", "Eligible (ranked)", 1, 2, 1), ("TX", "Not eligible / not ranked", 2, 1, 1),
        ("UT", "Eligible (ranked)", 1, 0, 0), ("UT", "Not eligible / not ranked", 2, 1, 0)]


def test_beds_shared_within_reach(spark):
    """At the equator, one degree is 111.2 km."""
    centres = spark.createDataFrame(
        [("A", "A", 0.0, 0.0), ("B", "B", 0.0, 1.0), ("C", "C", 0.0, 9.0), ("D", "D", None, None)],
        "county_geoid string, county_name string, latitude double, longitude double")
    people = spark.createDataFrame([("A", 100.0), ("B", 300.0), ("C", -5.0)], "county_geoid string, pop_65p double")
    beds = spark.createDataFrame(
        [(0.0, 0.5, 40), (0.0, 0.5, 10), (0.0, -0.5, 20), (0.0, 9.1, 70)], "latitude double, longitude double, beds long")
    assert rows(distance.access_within(centres, people, beds, 100), "county_geoid") == [
        ("A", "A", 100.0, 2, pytest.approx(3000.0)), ("B", "B", 300.0, 1, pytest.approx(1000.0)), ("C", "C", -5.0, 1, 0.0), ("D", "D", None, 0, 0.0)]


def test_nearest_county_to_each_misspelt_name(spark):
    """The misspelt names are made up for the test."""
    facilities = spark.createDataFrame([
        ("TX", "48", "Haris", None), ("TX", "48", "Haris", None), ("TX", "48", "Harris", "48201"), ("TX", "48", None, None),
        ("TX", "48", "Dona Añá", None), ("TX", "48", "Bex", None), ("PR", "72", "Ponce", None),
    ], "state string, state_code string, county_name string, geoid string")
    crosswalk = spark.createDataFrame([
        ("48", "48201", "Harris", "Harris"), ("48", "48009", "Bee", "Bee"), ("48", "48007", "Ben", "BEN"), ("48", "48013", "Doña Ana", "Doña Ana"),
        ("48", "48001", None, None), ("35", "35001", "Haris", "Haris"),
    ], "state_code string, geoid string, county_name_official string, county_name string")
    assert rows(upkeep.alias_suggestions(facilities, crosswalk), "state", "county_name") == [
        ("PR", "Ponce", 1, None, None, None, 0), ("TX", "Bex", 1, 1, "48007", "Ben", 2),
        ("TX", "Dona Añá", 1, 3, "48013", "Doña Ana", 1), ("TX", "Haris", 2, 1, "48201", "Harris", 1)]


def test_cached_lookups_that_a_later_reply_contradicts(spark):
    cache = spark.createDataFrame(
        [(z, "A", "1.0", "2024-01-10") for z in ("1", "2", "3", "4", "5", "6")], "zip5 string, county_geoid string, hud_tot_ratio string, retrieval_date string")
    replies = spark.createDataFrame([
        (1, "1", "A", "2024-01-11 08:00:00", 0.9, 0.9), (2, "1", "B", "2024-01-12 08:00:00", 0.2, None), (2, "1", "C", "2024-01-12 08:00:00", 0.7, 0.1),
        (3, "2", "B", "2024-01-10 23:59:59", 0.9, 0.9),                                                     # the same day isn't later
        (4, "3", "B", "2024-02-01 00:00:00", 0.9, 0.9), (5, "3", "A", "2024-02-01 00:00:00", 0.1, 0.1),     # the higher id decides, and agrees
        (6, "4", "D", "2024-02-01 00:00:00", None, 0.5), (6, "4", "C", "2024-02-01 00:00:00", None, 0.5),
        (7, "9", "B", "2024-02-01 00:00:00", 0.9, 0.9),
    ], "response_id long, zip5 string, county_geoid string, requested_at string, tot_ratio double, res_ratio double")
    got = upkeep.contradicted_lookups(cache, replies.withColumn("requested_at", replies.requested_at.cast("timestamp")))
    assert rows(got, "zip5") == [("1", "A", "2024-01-10", "C", 2), ("4", "A", "2024-01-10", "C", 6)]


def test_newest_rating_of_each_agency(spark):
    registry = spark.createDataFrame([
        ("1", "2024-01", "3.5"), ("1", " 2024-02 ", " 4 "), ("1", "2024-02", "2.5"), ("1", "2024-03", "-"), ("1", "2024-03", "Not Available"),
        ("2", "2024-01", "5.0"), ("2", "2024-01", "5.0"), ("3", "2024-01", "4 stars"), ("3", "2024-01", None), (None, "2024-01", "1"), ("4", "2024-01", "1e3"),
    ], "ccn string, processing_date string, stars string")
    ratings = supply.latest_ratings(registry, "stars")
    assert rows(ratings, "ccn") == [("1", 4.0), ("2", 5.0)]
    counties = spark.createDataFrame([("A", "low"), ("B", "high"), ("C", None)], "county_geoid string, tier string")
    agencies = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "A"), ("3", "A"), ("4", "B"), (None, "B"), ("5", None)], "ccn string, county_geoid string")
    assert rows(supply.care_quality(counties, agencies, ratings), "county_geoid") == [("A", "low", 3, 2, 4.5), ("B", "high", 1, 0, None), ("C", None, 0, 0, None)]


def test_population_on_the_line_through_all_years(spark):
    survey = spark.createDataFrame(
        [("A", 2020, 1.0, 100.0), ("A", 2022, 1.0, 120.0), ("A", 2021, 1.0, None), ("B", 2020, 1.0, 100.0), ("B", 2021, 1.0, 50.0), ("C", 2020, 1.0, 9.0), ("C", 2021, 1.0, None)],
        "GEOID string, acs_year int, DP05_0001E double, DP05_0024E double")
    assert rows(demographics.projected_older(survey, 2030), "county_geoid") == [("A", pytest.approx(200.0)), ("B", 0.0), ("C", None)]


def test_fewest_providers_above_the_cut(spark):
    """Counting up from 0 gives the same number, also where a rate meets the cut exactly."""
    cases = [(p, n, k / q * 10000) for p in (0.5, 1000.0, 1234.0, 7001.5, 90000.0) for n in (0, 1, 7, 40) for k, q in ((0, 1.0), (1, 1000.0), (7, 7001.5), (3, 1234.0), (40, 90000.0))]
    found = spark.createDataFrame(cases, "p double, providers_total long, cut double").select("*", scoring.providers_needed("p", "cut").alias("k")).collect()
    for r in found:
        k = 0
        while not (r.providers_total + k) / r.p * 10000 > r.cut:
            k += 1
        assert r.k == k, r
    none = spark.createDataFrame([(0.0, 1, 5.0), (None, 1, 5.0)], "p double, providers_total long, cut double")
    assert [r.k for r in none.select(scoring.providers_needed("p", "cut").alias("k")).collect()] == [0, None]


def test_laws_on_the_odd_tables(spark, odd):
    shares = analyses.hha_supply_by_land_share(spark, odd).collect()
    assert sum(r.hha_assigned for r in shares) == pytest.approx(sum(r.hha_shared for r in shares))
    assert any(abs(r.hha_assigned - r.hha_shared) > 0.1 for r in shares)

    checked = analyses.snf_zip_cross_check(spark, odd)
    assert sorted(map(repr, checked.select("ccn", "geoid").collect())) == sorted(
        map(repr, jobs.snf_county_assign(spark, odd).select("ccn", "geoid").collect()))

    texas = analyses.all_states_eligibility_overview(spark, odd).filter("state = 'TX'").drop("state")
    assert rows(texas, "status_order") == rows(jobs.eligibility_overview(spark, odd).drop("group"), "status_order")

    listed = {(r.provider_type, r.county_geoid, r.processing_date): r for r in analyses.county_provider_turnover(spark, odd).collect()}
    for kind in ("snf", "hha"):
        releases = sorted({k[2] for k in listed if k[0] == kind})
        for (_, county, release), r in [x for x in listed.items() if x[0][0] == kind and x[0][2] != releases[0]]:
            before = listed.get((kind, county, releases[releases.index(release) - 1]))
            assert r.listed == (before.listed if before else 0) + r.opened - r.closed

    margins = analyses.preparedness_margin_check(spark, odd).filter("margin = 0 AND pop_65p IS NOT NULL")
    assert all(r.tier_certain for r in margins.collect())

    outlook = analyses.provider_shortfall_outlook(spark, odd).join(jobs.county_preparedness(spark, odd).select("county_geoid", "preparedness_gap_q1"), "county_geoid")
    assert all((r.needed_now == 0) == (not r.preparedness_gap_q1) for r in outlook.collect())
