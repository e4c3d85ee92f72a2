"""Report tables of a pipeline run, and writing them as headed CSV files.

Reports are small (bounded by the number of counties), so each is written
as one CSV file under the run's report folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators import quality, reports, scoring
from careatlas.plans.pipeline import CountyPipeline
from careatlas.sources.csv import write_csv
from careatlas.sources.store import path_complete

SCATTER_COLUMNS = (
    "county_geoid", "county_name", "aging_share", "providers_per_10k_65p",
    "eligible_for_rate", "point_group", "group_order",
)

Report = Callable[[CountyPipeline], DataFrame]


def _thresholds(p: CountyPipeline) -> DataFrame:
    cuts = scoring.quartile_cuts(p.stage("county_metrics"), ())
    return cuts.select(
        F.lit(p.settings.min_65p).cast("bigint").alias("denom_threshold_min_pop_65p"),
        "q1_cut", "q2_cut", "q3_cut",
    )


PREPAREDNESS_REPORTS: dict[str, Report] = {
    "qc_preparedness_thresholds": _thresholds,
    "qc_preparedness_counts": lambda p: quality.preparedness_counts(p.stage("county_metrics")),
    "table_preparedness_quartiles": lambda p: reports.quartile_distribution(p.stage("county_metrics")),
    "table_zero_provider_eligible_counties": lambda p: reports.zero_provider_counties(
        p.stage("county_metrics")
    ),
}

INGEST_REPORTS: dict[str, Report] = {
    "qc_snf_ingest_summary": lambda p: quality.ingest_profile(
        p.stage("snf_rows"), "facilities_distinct_ccn",
        [("missing_county", "county_name"), ("missing_zip", "zip")],
    ),
    "qc_snf_top_counties": lambda p: quality.top_values(p.stage("snf_rows"), "county_name", 25),
    "qc_hha_ingest_summary": lambda p: quality.ingest_profile(
        p.stage("hha_rows"), "agencies_distinct_ccn", [("missing_zip", "zip"), ("missing_city", "city")],
    ),
    "qc_hha_top_zips": lambda p: quality.top_values(p.stage("hha_rows"), "zip", 25),
}

MATCH_REPORTS: dict[str, Report] = {
    "qc_snf_geoid_match_summary": lambda p: quality.name_match_summary(p.stage("snf_geocoded")),
    "qc_snf_unmatched_county_names": lambda p: quality.unmatched_values(
        p.stage("snf_geocoded"), "county_name", "geoid", keep_null=True
    ),
    "qc_hha_geoid_match_summary": lambda p: quality.zip_match_summary(p.stage("hha_geocoded")),
    "qc_hha_match_method_breakdown": lambda p: quality.match_method_breakdown(p.stage("hha_geocoded")),
    "qc_hha_unmatched_zips": lambda p: quality.unmatched_values(
        p.stage("hha_geocoded"), "zip5", "county_geoid", keep_null=False,
        count_name="n_agencies", output="zip",
    ),
}

SUPPLY_REPORTS: dict[str, Report] = {
    "qc_county_supply_rollup_summary": lambda p: quality.rollup_reconciliation(
        p.stage("snf_geocoded"), p.stage("hha_geocoded"), p.stage("county_supply")
    ),
    "qc_county_supply_top10": lambda p: reports.top_supply(p.stage("county_supply"), 10),
    "qc_counties_missing_acs": lambda p: quality.missing_demographics(p.stage("county_merged")),
    "qc_merge_coverage_summary": lambda p: quality.merge_coverage(
        p.stage("county_merged"), p.settings.expected_counties
    ),
}

FIGURE_REPORTS: dict[str, Report] = {
    "table_top_bottom_counties": lambda p: reports.top_bottom_counties(p.stage("county_metrics"), 5),
    "fig_eligibility_overview": lambda p: reports.eligibility_overview(
        quality.preparedness_counts(p.stage("county_metrics")), f"All {p.scope.state_name} counties"
    ),
    "fig_top_zero_provider_counties": lambda p: reports.top_zero_provider(
        reports.zero_provider_counties(p.stage("county_metrics")), 15
    ),
    "fig_scatter_points": lambda p: scoring.scatter_points(p.stage("county_metrics")).select(
        *SCATTER_COLUMNS
    ),
}

ALL_REPORTS: dict[str, Report] = {
    **INGEST_REPORTS, **MATCH_REPORTS, **SUPPLY_REPORTS, **PREPAREDNESS_REPORTS, **FIGURE_REPORTS,
}

# The state's registry rows and the county chosen per replied ZIP: stored first, so that
# the tables and reports made from them read the raw tables once.
ROW_STAGES = ("snf_rows", "hha_rows", "reply_primary")

STAGE_TABLES = (
    "snf_clean", "hha_clean", "county_crosswalk", "snf_geocoded", "zcta_areas", "hha_geocoded",
    "county_supply", "acs_snapshot", "county_merged", "county_metrics",
)


def report_dir(p: CountyPipeline) -> str | None:
    return f"{p.run_store.root}/reports" if p.store_root else None


def write_reports(p: CountyPipeline, which: Iterable[str]) -> list[tuple[str, str]]:
    """Write the named reports, each as one headed CSV, under the run's report folder.

    The folder belongs to the state of the input, so reports already there are kept.
    """
    root = report_dir(p)
    if root is None:
        return []
    written = []
    for name in which:
        path = f"{root}/{name}"
        if not path_complete(p.spark, path):
            write_csv(ALL_REPORTS[name](p), path, single_file=True)
        written.append((name, path))
    return written
