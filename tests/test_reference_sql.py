"""Every job with a reference SQL statement returns the same rows as DuckDB.

Runs on the regular sf0.01 tables and on the small "odd" tables, which hold
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from careatlas.plans import analyses, jobs, reference_sql, refresh, scopes
from tests.frames import duck, duck_rows, same_rows, spark_rows

CASES = {
    "snf_ingest": (jobs.snf_ingest, reference_sql.SNF_INGEST_SQL),
    "hha_ingest": (jobs.hha_ingest, reference_sql.HHA_INGEST_SQL),
    "snf_ingest_profile": (jobs.snf_ingest_profile, reference_sql.SNF_INGEST_PROFILE_SQL),
    "hha_ingest_profile": (jobs.hha_ingest_profile, reference_sql.HHA_INGEST_PROFILE_SQL),
    "snf_top_counties": (jobs.snf_top_counties, reference_sql.SNF_TOP_COUNTIES_SQL),
    "hha_top_zips": (jobs.hha_top_zips, reference_sql.HHA_TOP_ZIPS_SQL),
    "county_crosswalk": (jobs.county_crosswalk, reference_sql.COUNTY_CROSSWALK_SQL),
    "snf_county_assign": (jobs.snf_county_assign, reference_sql.SNF_COUNTY_ASSIGN_SQL),
    "snf_name_match_summary": (jobs.snf_name_match_summary, reference_sql.SNF_NAME_MATCH_SUMMARY_SQL),
    "snf_unmatched_county_names": (jobs.snf_unmatched_county_names, reference_sql.SNF_UNMATCHED_COUNTY_NAMES_SQL),
    "zcta_relationship_scan": (jobs.zcta_relationship_scan, reference_sql.ZCTA_RELATIONSHIP_SCAN_SQL),
    "zcta_primary_crosswalk": (jobs.zcta_primary_crosswalk, reference_sql.ZCTA_PRIMARY_CROSSWALK_SQL),
    "zcta_multicounty": (jobs.zcta_multicounty, reference_sql.ZCTA_MULTICOUNTY_SQL),
    "hud_response_flatten": (jobs.hud_response_flatten, reference_sql.HUD_RESPONSE_FLATTEN_SQL),
    "hud_primary_county": (jobs.hud_primary_county, reference_sql.HUD_PRIMARY_COUNTY_SQL),
    "hud_cache_latest": (jobs.hud_cache_latest, reference_sql.HUD_CACHE_LATEST_SQL),
    "hha_county_assign": (jobs.hha_county_assign, reference_sql.HHA_COUNTY_ASSIGN_SQL),
    "hha_zip_match_summary": (jobs.hha_zip_match_summary, reference_sql.HHA_ZIP_MATCH_SUMMARY_SQL),
    "hha_match_method_breakdown": (jobs.hha_match_method_breakdown, reference_sql.HHA_MATCH_METHOD_BREAKDOWN_SQL),
    "hha_unmatched_zips": (jobs.hha_unmatched_zips, reference_sql.HHA_UNMATCHED_ZIPS_SQL),
    "pending_lookup_zips": (jobs.pending_lookup_zips, reference_sql.PENDING_LOOKUP_ZIPS_SQL),
    "county_supply_rollup": (jobs.county_supply_rollup, reference_sql.COUNTY_SUPPLY_ROLLUP_SQL),
    "supply_rollup_reconciliation": (jobs.supply_rollup_reconciliation, reference_sql.SUPPLY_ROLLUP_RECONCILIATION_SQL),
    "county_supply_top10": (jobs.county_supply_top10, reference_sql.COUNTY_SUPPLY_TOP10_SQL),
    "county_spine": (jobs.county_spine, reference_sql.COUNTY_SPINE_SQL),
    "acs_snapshot": (jobs.acs_snapshot, reference_sql.ACS_SNAPSHOT_SQL),
    "county_demographics_merge": (jobs.county_demographics_merge, reference_sql.COUNTY_DEMOGRAPHICS_MERGE_SQL),
    "counties_missing_demographics": (jobs.counties_missing_demographics, reference_sql.COUNTIES_MISSING_DEMOGRAPHICS_SQL),
    "merge_coverage_summary": (jobs.merge_coverage_summary, reference_sql.MERGE_COVERAGE_SUMMARY_SQL),
    "county_preparedness": (jobs.county_preparedness, reference_sql.COUNTY_PREPAREDNESS_SQL),
    "quartile_thresholds": (jobs.quartile_thresholds, reference_sql.QUARTILE_THRESHOLDS_SQL),
    "preparedness_counts": (jobs.preparedness_counts, reference_sql.PREPAREDNESS_COUNTS_SQL),
    "quartile_distribution": (jobs.quartile_distribution, reference_sql.QUARTILE_DISTRIBUTION_SQL),
    "zero_provider_counties": (jobs.zero_provider_counties, reference_sql.ZERO_PROVIDER_COUNTIES_SQL),
    "top_zero_provider_counties": (jobs.top_zero_provider_counties, reference_sql.TOP_ZERO_PROVIDER_COUNTIES_SQL),
    "top_bottom_counties": (jobs.top_bottom_counties, reference_sql.TOP_BOTTOM_COUNTIES_SQL),
    "eligibility_overview": (jobs.eligibility_overview, reference_sql.ELIGIBILITY_OVERVIEW_SQL),
    "scatter_points": (jobs.scatter_points, reference_sql.SCATTER_POINTS_SQL),
    "trim_bounds": (jobs.trim_bounds, reference_sql.TRIM_BOUNDS_SQL),
    "trimmed_points": (jobs.trimmed_points, reference_sql.TRIMMED_POINTS_SQL),
    "density_trend_fit": (jobs.density_trend_fit, reference_sql.DENSITY_TREND_FIT_SQL),
    "county_map_layer": (jobs.county_map_layer, reference_sql.COUNTY_MAP_LAYER_SQL),
    "all_states_supply_rollup": (scopes.all_states_supply_rollup, reference_sql.ALL_STATES_SUPPLY_ROLLUP_SQL),
    "all_states_preparedness": (scopes.all_states_preparedness, reference_sql.ALL_STATES_PREPAREDNESS_SQL),
    "all_states_quartile_thresholds": (scopes.all_states_quartile_thresholds, reference_sql.ALL_STATES_QUARTILE_THRESHOLDS_SQL),
    "all_states_match_summary": (scopes.all_states_match_summary, reference_sql.ALL_STATES_MATCH_SUMMARY_SQL),
    "preparedness_by_acs_year": (scopes.preparedness_by_acs_year, reference_sql.PREPAREDNESS_BY_ACS_YEAR_SQL),
    "supply_by_release": (scopes.supply_by_release, reference_sql.SUPPLY_BY_RELEASE_SQL),
    "release_lateness_profile": (scopes.release_lateness_profile, reference_sql.RELEASE_LATENESS_PROFILE_SQL),
    "provider_county_changes": (scopes.provider_county_changes, reference_sql.PROVIDER_COUNTY_CHANGES_SQL),
    "provider_shortfall_outlook": (analyses.provider_shortfall_outlook, reference_sql.PROVIDER_SHORTFALL_OUTLOOK_SQL),
    "county_care_quality": (analyses.county_care_quality, reference_sql.COUNTY_CARE_QUALITY_SQL),
    "county_alias_suggestions": (analyses.county_alias_suggestions, reference_sql.COUNTY_ALIAS_SUGGESTIONS_SQL),
    "lookup_cache_audit": (analyses.lookup_cache_audit, reference_sql.LOOKUP_CACHE_AUDIT_SQL),
    "registry_null_tokens": (jobs.registry_null_tokens, reference_sql.REGISTRY_NULL_TOKENS_SQL),
    "hud_cache_refresh": (refresh.hud_cache_refresh, reference_sql.HUD_CACHE_REFRESH_SQL),
    "stage_table_roundtrip": (refresh.stage_table_roundtrip, reference_sql.COUNTY_DEMOGRAPHICS_MERGE_SQL),
    "acs_snapshot_stored": (jobs.acs_snapshot, reference_sql.ACS_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset, odd, sf001):
    folder = odd if dataset == "odd" else sf001
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {dataset}: {why}"
