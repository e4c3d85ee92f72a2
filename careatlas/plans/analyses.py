"""Analyses beside the county tiers: how far care is, how much of it there is, and how sure its placing and rating are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import trim_space
from careatlas.operators import demographics, distance, geography, reports, scoring, standardize, supply, upkeep
from careatlas.plans import scopes
from careatlas.plans.jobs import texas
from careatlas.plans.pipeline import ALL_STATES, SNF_ORDER, TEXAS, CountyPipeline, Settings

REACH_KM = 100.0
OUTLOOK_YEAR = 2030
STARS = "quality_of_patient_care_star_rating"


# --------------------------------------------------------------- distances
def nearest_nursing_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each county's centre to the nearest nursing facility of any state.

    It tells isolated counties from those that a neighbour can serve.
    """
    p = texas(spark, data_dir)
    centres = p.materialize("county_centres")
    near = distance.nearest_km(centres, "county_geoid", p.materialize("snf_points"))
    tiers = p.stage("county_metrics").select("county_geoid", "preparedness_4cat")
    return centres.join(tiers, "county_geoid", "left").join(near, "county_geoid", "left").select(
        "county_geoid", "county_name", "preparedness_4cat", "nearest_km")


def newest_release(registry: DataFrame) -> DataFrame:
    """The rows of the highest release in a whole registry."""
    release = trim_space("processing_date")
    newest = registry.agg(F.max(release)).first()[0]
    return registry.filter(release == F.lit(newest))


def nursing_bed_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nursing-home beds within 100 km of each county's centre, shared with all older residents in reach.

    Covers every county of every state; facilities across a county or state line count.
    """
    p = CountyPipeline(spark, data_dir, ALL_STATES)
    rows = distance.with_coordinates(newest_release(p.tables.as_text("snf_registry")))
    beds = supply.certified_beds(rows, ["latitude", "longitude"]).filter(F.col("beds").isNotNull())
    return distance.access_within(p.materialize("county_centres"), p.stage("acs_snapshot"), beds, REACH_KM)


# ------------------------------------------------------------------ supply
def county_bed_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certified nursing-home beds per county in the newest release, since facilities differ in size."""
    p = texas(spark, data_dir)
    raw = newest_release(p.tables.as_text("snf_registry"))
    rows = standardize.standardize_snf(raw, carry=("number_of_certified_beds",))
    rows = standardize.filter_state(rows, p.scope.state, p.scope.state_code)
    clean = standardize.dedup_first(rows.drop("number_of_certified_beds"), ["state_code", "ccn"], SNF_ORDER)
    placed = geography.assign_county_by_name(clean, p.stage("county_crosswalk"), p.stage("alias_names"))
    return supply.bed_capacity(p.stage("county_spine"), p.stage("acs_snapshot"), placed, supply.certified_beds(rows, ["ccn"]))


def hha_supply_by_land_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies per county, once by the one-county rule and once shared out by land.

    The difference shows how far that rule shifts supply where ZIP areas span counties.
    """
    p = texas(spark, data_dir)
    return supply.supply_by_land_share(p.stage("hha_geocoded"), p.stage("zcta_relationship"), geography.CENSUS_ZCTA)


def county_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each county's provider rate changed between the first and the last release."""
    p = CountyPipeline(spark, data_dir, TEXAS, Settings(by_release=True))
    return supply.supply_trend(p.stage("county_spine"), p.stage("acs_snapshot"), p.materialize("county_supply"))


def county_provider_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that open and close per county and release.

    It shows counties that lose care while their totals still look stable. A provider keeps the county
    that the whole registry gives it.
    """
    p, dated = texas(spark, data_dir), CountyPipeline(spark, data_dir, TEXAS, Settings(by_release=True))
    providers, releases = [], []
    for kind, county in (("snf", "geoid"), ("hha", "county_geoid")):
        spans = dated.stage(f"{kind}_rows").groupBy("ccn").agg(F.min("processing_date").alias("first"), F.max("processing_date").alias("last"))
        placed = p.materialize(f"{kind}_geocoded").select("ccn", F.col(county).alias("county_geoid")).distinct()
        providers.append(supply.valid_keys(placed, "county_geoid").join(spans, "ccn").withColumn("provider_type", F.lit(kind)))
        releases.append(p.tables[f"{kind}_registry"].select(
            F.lit(kind).alias("provider_type"), trim_space("processing_date").alias("processing_date")).filter("processing_date IS NOT NULL"))
    return supply.provider_turnover(providers[0].unionByName(providers[1]), releases[0].unionByName(releases[1]))


def provider_shortfall_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more providers each county needs to leave the lowest quartile, today and with its older population of 2030."""
    p = texas(spark, data_dir)
    projected = demographics.projected_older(p.tables["acs_county"], OUTLOOK_YEAR)
    return scoring.shortfall_outlook(p.materialize("county_metrics"), projected, ["state_code"]).select(
        "county_geoid", "county_name", "pop_65p", "providers_total", F.col("projected").alias("pop_65p_2030"),
        "needed_now", F.col("needed_projected").alias("needed_2030"))


def county_care_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating of each county's home-health agencies beside its tier.

    Supply counts treat poorly rated agencies like good ones.
    """
    p = texas(spark, data_dir)
    rows = standardize.standardize_hha(p.tables.as_text("hha_registry"), carry=("processing_date", STARS))
    rows = standardize.filter_state(rows, p.scope.state, p.scope.state_code)
    tiers = p.stage("county_metrics").select("county_geoid", "county_name", "preparedness_4cat")
    return supply.care_quality(tiers, p.materialize("hha_geocoded"), supply.latest_ratings(rows, STARS))


# ------------------------------------------------------------------ checks
def county_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest official county for every misspelt county name, in every state, as a start for new aliases."""
    p = CountyPipeline(spark, data_dir, ALL_STATES)
    return upkeep.alias_suggestions(p.stage("snf_geocoded"), p.stage("county_crosswalk"))


def lookup_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached ZIP lookups that a later reply contradicts; a cached ZIP is never looked up again."""
    p = texas(spark, data_dir)
    replies = geography.flatten_replies(p.tables["hud_responses"], None, carry=["requested_at"])
    return upkeep.contradicted_lookups(p.stage("cache_latest"), replies)


def snf_zip_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's typed county against the counties of its ZIP area.

    This finds wrong names, and a county for facilities whose name matched none.
    """
    p = texas(spark, data_dir)
    checked = geography.zip_cross_check(p.stage("snf_geocoded"), p.stage("zcta_areas"), p.stage("zcta_relationship"))
    return checked.select("ccn", "provider_name", "county_raw", "zip", "geoid", "zip_county_geoid", "outcome")


def preparedness_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which counties would change tier if their older population were off by the survey's margin of error."""
    p = texas(spark, data_dir)
    margins = demographics.older_margin(p.tables["acs_county"], p.settings.acs_year)
    return scoring.margin_check(p.materialize("county_metrics"), margins, ["state_code"], p.settings.min_65p).select(
        "county_geoid", "county_name", "pop_65p", "preparedness_4cat", "margin", "pop_low", "pop_high", "tier_low", "tier_high", "tier_certain")


def all_states_eligibility_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible counties against the rest for every state at once."""
    return reports.eligibility_by_state(scopes.all_states_preparedness(spark, data_dir))


def tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two runs of the county tiers side by side, per county: agency counts, tiers, and whether the tier changed."""
    old = before.select("county_geoid", F.col("hha_n").alias("hha_before"), F.col("preparedness_4cat").alias("tier_before"))
    return after.join(old, "county_geoid", "left").select(
        "county_geoid", "county_name", "hha_before", F.col("hha_n").alias("hha_after"), "tier_before", F.col("preparedness_4cat").alias("tier_after"),
        (~F.col("tier_before").eqNullSafe(F.col("preparedness_4cat"))).alias("tier_changed"))
