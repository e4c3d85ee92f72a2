"""Jobs over wider scopes: every state at once, every survey year, every release.

They reuse the single-state stages with one more grouping key (state code,
survey year or release date), so all states or releases run as one Spark
plan instead of a loop of small jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.operators import demographics, quality, scoring, supply
from careatlas.plans.pipeline import ALL_STATES, TEXAS, CountyPipeline, Settings, score


def all_states(spark: SparkSession, data_dir: str) -> CountyPipeline:
    """The pipeline over every state of the code list, each with its own keys.

    Both registries with their counties are stored: the all-states jobs share them,
    so each registry is read once, and a late failure doesn't start from raw rows.
    """
    p = CountyPipeline(spark, data_dir, ALL_STATES)
    p.materialize("snf_geocoded")
    p.materialize("hha_geocoded")
    return p


def all_states_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider supply per (state, county), each state matched with its own crosswalks."""
    p = all_states(spark, data_dir)
    s = p.with_state(p.materialize("county_supply"))
    return s.select("state", "county_geoid", "hha_n", "snf_n", "providers_total")


def all_states_preparedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """County preparedness for every state, each ranked against its own counties."""
    p = all_states(spark, data_dir)
    p.materialize("county_supply")
    m = p.with_state(p.stage("county_metrics"))
    return m.select(
        "state", "county_geoid", "county_name", "total_pop", "pop_65p", "providers_total",
        "providers_per_10k_65p", "aging_share", "eligible_for_rate", "zero_provider_eligible",
        "provider_density_quartile", "preparedness_gap_q1", "preparedness_4cat",
    )


def all_states_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile cuts of provider density per state."""
    p = all_states(spark, data_dir)
    p.materialize("county_supply")
    cuts = scoring.quartile_cuts(p.stage("county_metrics"), ["state_code"])
    return p.with_state(cuts).select(
        "state",
        F.lit(p.settings.min_65p).cast("bigint").alias("denom_threshold_min_pop_65p"),
        "q1_cut", "q2_cut", "q3_cut",
    )


def all_states_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """County match quality of both registries per state; states without rows get zeros."""
    p = all_states(spark, data_dir)
    s = quality.name_match_summary(p.stage("snf_geocoded"), ["state_code"]).select(
        "state_code",
        F.col("rows").alias("snf_rows"),
        F.col("matched_geoid_rows").alias("snf_matched_rows"),
        F.col("matched_geoid_pct").alias("snf_matched_pct"),
    )
    h = quality.zip_match_summary(p.stage("hha_geocoded"), ["state_code"]).select(
        "state_code",
        F.col("total_rows").alias("hha_rows"),
        F.col("rows_with_zip5").alias("hha_rows_with_zip5"),
        F.col("matched_to_county_geoid").alias("hha_matched_rows"),
        F.col("match_rate_among_rows_with_zip5").alias("hha_match_rate"),
    )
    states = p.stage("states").select("state", "state_code").distinct()
    j = states.join(s, "state_code", "left").join(h, "state_code", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "state",
        F.coalesce("snf_rows", zero).alias("snf_rows"),
        F.coalesce("snf_matched_rows", zero).alias("snf_matched_rows"),
        "snf_matched_pct",
        F.coalesce("hha_rows", zero).alias("hha_rows"),
        F.coalesce("hha_rows_with_zip5", zero).alias("hha_rows_with_zip5"),
        F.coalesce("hha_matched_rows", zero).alias("hha_matched_rows"),
        "hha_match_rate",
    )


def preparedness_by_acs_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """County tiers for every survey year of the demographics extract.

    Provider counts are the same for every year; cuts are computed within
    each year. Each spine county gets one row per survey year present in the
    extract. The year list is a handful of values, read once, and each
    spine row is expanded over it in place (no join).
    """
    p = CountyPipeline(spark, data_dir, TEXAS)
    acs = demographics.acs_snapshot(p.tables["acs_county"], None)
    years = sorted(r.acs_year for r in acs.select("acs_year").distinct().collect() if r.acs_year is not None)
    spine = p.stage("county_spine").select(
        "*", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")).alias("acs_year")
    )
    merged = supply.merge_on_spine(
        spine, acs, p.stage("county_supply"), by=["state_code"], demographic_keys=["acs_year"]
    )
    metrics = score(merged, ["state_code", "acs_year"], p.settings.min_65p)
    return metrics.select(
        "acs_year", "county_geoid", "total_pop", "pop_65p", "providers_total",
        "providers_per_10k_65p", "eligible_for_rate", "provider_density_quartile",
        "preparedness_4cat",
    )


def supply_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """County supply of each monthly release, each release treated as its own file."""
    p = CountyPipeline(spark, data_dir, TEXAS, Settings(by_release=True))
    return p.materialize("county_supply").select(
        "processing_date", "county_geoid", "hha_n", "snf_n", "providers_total"
    )


__all__ = [
    "all_states_match_summary",
    "all_states_preparedness",
    "all_states_quartile_thresholds",
    "all_states_supply_rollup",
    "preparedness_by_acs_year",
    "supply_by_release",
]


def release_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry and monthly release: rows, rows loaded a month or more late,
    their percentage and the longest delay in whole months (all states).

    Late landings shift a release's supply after it was first reported, so
    this report shows how much each release kept changing.
    """
    p = CountyPipeline(spark, data_dir, TEXAS, store_root=None)
    snf = quality.release_lateness(p.tables["snf_registry"], "snf")
    hha = quality.release_lateness(p.tables["hha_registry"], "hha")
    return snf.unionByName(hha)


def provider_county_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose assigned county differs from the previous release they appear in.

    Each release is cleaned, deduplicated and matched on its own (as in the
    per-release supply); then, per provider type and id, a window ordered by
    release compares each release's county with the one before. Rows without
    an id cannot be followed and are left out; each window holds one row per
    release of one provider, so no key can grow large.
    """
    p = CountyPipeline(spark, data_dir, TEXAS, Settings(by_release=True))
    s = p.stage("snf_geocoded").select(
        F.lit("snf").alias("provider_type"), "ccn", "processing_date", F.col("geoid").alias("county_geoid")
    )
    h = p.stage("hha_geocoded").select(
        F.lit("hha").alias("provider_type"), "ccn", "processing_date", "county_geoid"
    )
    rows = s.unionByName(h).filter(F.col("ccn").isNotNull())
    per_release = rows.groupBy("provider_type", "ccn", "processing_date").agg(
        F.min("county_geoid").alias("county_geoid")
    )
    w = Window.partitionBy("provider_type", "ccn").orderBy("processing_date")
    lagged = per_release.select(
        "*",
        F.lag("processing_date").over(w).alias("previous_release"),
        F.lag("county_geoid").over(w).alias("previous_county_geoid"),
    )
    changed = lagged.filter(
        F.col("previous_release").isNotNull()
        & ~F.col("county_geoid").eqNullSafe(F.col("previous_county_geoid"))
    )
    return changed.select(
        "provider_type", "ccn", "previous_release", "processing_date",
        "previous_county_geoid", "county_geoid",
    )
