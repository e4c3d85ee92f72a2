"""Published jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that a
pipeline run writes (cleaned tables, geocoded tables, supply, metrics)
store their stage under the session's checkpoint folder and return the
stored rows, so a later job or a restarted run reads them back instead of
recomputing. Report jobs return lazy plans over those stages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators import geography, quality, reports, scoring, standardize, supply
from careatlas.operators.approximate import approx_county_supply, approx_top_values
from careatlas.plans import outputs
from careatlas.plans.lookup_cache import append_cache_rows
from careatlas.plans.outputs import SCATTER_COLUMNS
from careatlas.plans.pipeline import METRICS_COLUMNS, TEXAS, CountyPipeline, Settings

SNF_COLUMNS = standardize.SNF_CLEAN_COLUMNS
HHA_COLUMNS = standardize.HHA_CLEAN_COLUMNS
SNF_GEOCODED_COLUMNS = (*SNF_COLUMNS, "geoid", "county_name_official")
HHA_GEOCODED_COLUMNS = (
    *HHA_COLUMNS, "zip_raw", "zip5", "county_geoid", "land_share_tx", "n_counties_tx",
    "is_multicounty_tx", "match_method",
)
SUPPLY_COLUMNS = ("county_geoid", "hha_n", "snf_n", "providers_total")


def texas(spark: SparkSession, data_dir: str, **kw) -> CountyPipeline:
    """The single-state pipeline (Texas) with the default parameters."""
    return CountyPipeline(spark, data_dir, TEXAS, **kw)


# ------------------------------------------------------------------ ingest
def snf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned nursing facilities of the state, one row per provider id.

    Also writes the ingest profile and the 25 most frequent county names.
    """
    p = texas(spark, data_dir)
    p.materialize("snf_rows")
    clean = p.materialize("snf_clean").select(*SNF_COLUMNS)
    outputs.write_reports(p, ("qc_snf_ingest_summary", "qc_snf_top_counties"))
    return clean


def hha_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned home health agencies of the state, one row per provider id.

    Also writes the ingest profile and the 25 most frequent ZIPs.
    """
    p = texas(spark, data_dir)
    p.materialize("hha_rows")
    clean = p.materialize("hha_clean").select(*HHA_COLUMNS)
    outputs.write_reports(p, ("qc_hha_ingest_summary", "qc_hha_top_zips"))
    return clean


def snf_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility rows of the state before dedup: rows, distinct and missing ids."""
    rows = texas(spark, data_dir).stage("snf_rows")
    return quality.ingest_profile(
        rows, "facilities_distinct_ccn", [("missing_county", "county_name"), ("missing_zip", "zip")]
    )


def hha_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency rows of the state before dedup: rows, distinct and missing ids."""
    rows = texas(spark, data_dir).stage("hha_rows")
    return quality.ingest_profile(
        rows, "agencies_distinct_ccn", [("missing_zip", "zip"), ("missing_city", "city")]
    )


def snf_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent raw county names among the state's facility rows."""
    return quality.top_values(texas(spark, data_dir).stage("snf_rows"), "county_name", 25)


def hha_top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent ZIPs among the state's raw agency rows."""
    return quality.top_values(texas(spark, data_dir).stage("hha_rows"), "zip", 25)


def registry_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw agency registry with the missing-value tokens as NULL."""
    p = texas(spark, data_dir)
    return standardize.registry_null_tokens(p.tables["hha_registry"])


# -------------------------------------------------------------- geography
def county_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state's counties with official and normalised matching names."""
    return (
        texas(spark, data_dir)
        .materialize("county_crosswalk")
        .select("geoid", "county_name_official", "county_name")
    )


def snf_county_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facilities with the county their repaired name matches.

    Also writes the match summary and the names without a match.
    """
    p = texas(spark, data_dir)
    p.materialize("county_crosswalk")
    placed = p.materialize("snf_geocoded").select(*SNF_GEOCODED_COLUMNS)
    outputs.write_reports(p, ("qc_snf_geoid_match_summary", "qc_snf_unmatched_county_names"))
    return placed


def zcta_relationship_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state's ZIP-area by county relationship rows, four typed columns."""
    return texas(spark, data_dir).stage("zcta_relationship")


def zcta_primary_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One in-state primary county per census ZIP area, with its land share."""
    return (
        texas(spark, data_dir)
        .materialize("zcta_areas")
        .select("zcta5", "county_geoid", "land_share_tx")
    )


def zcta_multicounty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship rows per census ZIP area and whether it spans counties."""
    return texas(spark, data_dir).stage("zcta_areas").select(
        "zcta5", "n_counties_tx", "is_multicounty_tx"
    )


def hud_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state county candidates of every successful postal lookup reply."""
    return texas(spark, data_dir).stage("reply_candidates").select(
        "response_id", "zip5", "county_geoid", *geography.RATIO_KEYS
    )


def hud_primary_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county per ZIP from all lookup replies."""
    return texas(spark, data_dir).stage("reply_primary").select(
        "zip5", "county_geoid", "tot_ratio", "res_ratio"
    )


def hud_cache_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup cache as one current county per ZIP."""
    return texas(spark, data_dir).stage("cache_latest")


def hha_county_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned agencies with their county by ZIP and the matching method.

    Also appends ZIPs that replies resolved to the lookup cache, and writes the match
    summary, the methods and the ZIPs without a match.
    """
    p = texas(spark, data_dir)
    for name in ("zcta_areas", "reply_primary"):
        p.materialize(name)
    placed = p.materialize("hha_geocoded").select(*HHA_GEOCODED_COLUMNS)
    append_cache_rows(p)
    outputs.write_reports(
        p, ("qc_hha_geoid_match_summary", "qc_hha_match_method_breakdown", "qc_hha_unmatched_zips"))
    return placed


def pending_lookup_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ZIPs that neither census areas nor the cache resolve."""
    p = CountyPipeline(spark, data_dir, TEXAS, Settings(use_replies=False))
    return geography.pending_zips(p.stage("hha_geocoded"))


# ------------------------------------------------------------ match reports
def snf_name_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities matched to a county by name: counts and matched percent."""
    return quality.name_match_summary(texas(spark, data_dir).stage("snf_geocoded"))


def snf_unmatched_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of repaired county names that matched no county."""
    return quality.unmatched_values(
        texas(spark, data_dir).stage("snf_geocoded"), "county_name", "geoid", keep_null=True
    )


def hha_zip_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies matched to a county by ZIP: counts and match rate."""
    return quality.zip_match_summary(texas(spark, data_dir).stage("hha_geocoded"))


def hha_match_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies per county-matching method."""
    return quality.match_method_breakdown(texas(spark, data_dir).stage("hha_geocoded"))


def hha_unmatched_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of usable ZIPs whose agencies found no county."""
    return quality.unmatched_values(
        texas(spark, data_dir).stage("hha_geocoded"),
        "zip5", "county_geoid", keep_null=False, count_name="n_agencies", output="zip",
    )


# ----------------------------------------------------------------- supply
def county_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facilities and agencies per county.

    Also writes the reconciliation and the ten counties with the most providers.
    """
    p = texas(spark, data_dir)
    for name in ("snf_geocoded", "hha_geocoded"):
        p.materialize(name)
    counts = p.materialize("county_supply").select(*SUPPLY_COLUMNS)
    outputs.write_reports(p, ("qc_county_supply_rollup_summary", "qc_county_supply_top10"))
    return counts


def supply_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows into the rollup per type against the totals counted."""
    p = texas(spark, data_dir)
    return quality.rollup_reconciliation(
        p.stage("snf_geocoded"), p.stage("hha_geocoded"), p.stage("county_supply")
    )


def county_supply_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten counties with the most providers."""
    return reports.top_supply(texas(spark, data_dir).stage("county_supply"), 10)


def county_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county of the state from the published code list."""
    return texas(spark, data_dir).stage("county_spine").select("county_geoid", "county_name")


def county_demographics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county with demographics, provider counts and rates.

    Also writes the counties without demographics and the coverage.
    """
    p = texas(spark, data_dir)
    merged = p.materialize("county_merged").select(*supply.MERGED_COLUMNS)
    outputs.write_reports(p, ("qc_counties_missing_acs", "qc_merge_coverage_summary"))
    return merged


def counties_missing_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine counties lacking a population figure."""
    return quality.missing_demographics(texas(spark, data_dir).stage("county_merged"))


def merge_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the county merge."""
    p = texas(spark, data_dir)
    return quality.merge_coverage(p.stage("county_merged"), p.settings.expected_counties)


# ---------------------------------------------------------------- scoring
def county_metrics(p: CountyPipeline) -> DataFrame:
    return p.stage("county_metrics").select(*METRICS_COLUMNS)


def quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quartile cuts of provider density over eligible counties."""
    p = texas(spark, data_dir)
    cuts = scoring.quartile_cuts(p.stage("county_metrics"), ())
    return cuts.select(
        F.lit(p.settings.min_65p).cast("bigint").alias("denom_threshold_min_pop_65p"),
        "q1_cut", "q2_cut", "q3_cut",
    )


def approx_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile cuts from a mergeable quantile sketch."""
    p = texas(spark, data_dir)
    cuts = scoring.approx_quartile_cuts(p.stage("county_metrics"), ())
    return cuts.select(
        F.lit(p.settings.min_65p).cast("bigint").alias("denom_threshold_min_pop_65p"),
        "q1_cut", "q2_cut", "q3_cut",
    )


def preparedness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the tiering."""
    return quality.preparedness_counts(texas(spark, data_dir).stage("county_metrics"))


def quartile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible counties per quartile and their percentage."""
    return reports.quartile_distribution(texas(spark, data_dir).stage("county_metrics"))


def zero_provider_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible counties without any provider."""
    return reports.zero_provider_counties(texas(spark, data_dir).stage("county_metrics"))


def top_zero_provider_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most populous (aged 65+) eligible counties without a provider."""
    zero = reports.zero_provider_counties(texas(spark, data_dir).stage("county_metrics"))
    return reports.top_zero_provider(zero, 15)


def top_bottom_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five lowest- and five highest-density eligible counties."""
    return reports.top_bottom_counties(texas(spark, data_dir).stage("county_metrics"), 5)


def eligibility_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible counties against the rest, for the eligibility bar."""
    p = texas(spark, data_dir)
    counts = quality.preparedness_counts(p.stage("county_metrics"))
    return reports.eligibility_overview(counts, f"All {p.scope.state_name} counties")


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with finite aging share and rate, with plotting group."""
    pts = scoring.scatter_points(texas(spark, data_dir).stage("county_metrics"))
    return pts.select(*SCATTER_COLUMNS)


def trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis trimming bounds of the scatter."""
    pts = scoring.scatter_points(texas(spark, data_dir).stage("county_metrics"))
    return scoring.trim_bounds(pts)


def _trimmed(p: CountyPipeline) -> DataFrame:
    pts = scoring.scatter_points(p.stage("county_metrics"))
    bounds = scoring.trim_bounds(pts, ["state_code"])
    return scoring.trimmed_points(pts, bounds, ["state_code"])


def trimmed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points inside the trimming bounds."""
    return _trimmed(texas(spark, data_dir)).select(*SCATTER_COLUMNS)


def density_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of density on aging share over trimmed eligible counties."""
    pts = _trimmed(texas(spark, data_dir)).filter(F.col("eligible_for_rate"))
    return scoring.trend_fit(pts)


def county_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county boundary of the state with its tier and label."""
    p = texas(spark, data_dir)
    return reports.map_layer(
        p.tables["county_boundaries"], p.stage("county_metrics"), p.scope.state_code,
        p.settings.min_65p,
    )


# ------------------------------------------------------------ flagship
FLAGSHIP_STAGES = (
    "snf_clean", "hha_clean", "snf_geocoded", "hha_geocoded", "county_supply",
    "acs_snapshot", "county_merged", "county_metrics",
)


def acs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survey year's county populations, stored once and reused after."""
    return texas(spark, data_dir).stage("acs_snapshot")


def county_preparedness(spark: SparkSession, data_dir: str, elsewhere: Mapping[str, str] | None = None) -> DataFrame:
    """Every county's supply against its older population, with quartiles and tiers.

    Runs from the raw tables and stores each stage in order, so a stopped run
    resumes after the last stored stage; writes the county metrics table and
    the threshold, count, quartile and zero-provider reports.

    ``elsewhere`` takes some tables from other files or folders, such as source files just as
    their publishers deliver them: ``{"snf_registry": "/downloads/snf.csv"}``.
    """
    p = texas(spark, data_dir, elsewhere=elsewhere)
    for name in FLAGSHIP_STAGES:
        p.materialize(name)
    outputs.write_reports(p, outputs.PREPAREDNESS_REPORTS)
    return county_metrics(p)


# ------------------------------------------------------------ approximate
def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct provider counts per county from HyperLogLog sketches."""
    p = texas(spark, data_dir)
    est = approx_county_supply(p.stage("snf_geocoded"), p.stage("hha_geocoded"), by=["state_code"])
    return est.select(*SUPPLY_COLUMNS)


def approx_hha_top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent ZIPs of every raw agency row (all states, before dedup), from a sketch."""
    p = texas(spark, data_dir)
    rows = standardize.standardize_hha(p.tables.as_text("hha_registry"))
    return approx_top_values(rows, "zip", 25)
