"""Quality-control summaries of ingest, county matching, rollup and merge.

Each summary is one grouped aggregation of conditional counts, so a report
costs one pass over its input however many figures it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.numbers import round_half_even
from careatlas.functions.text import trim_space


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _n(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _summary(df: DataFrame, by: Sequence[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def ingest_profile(
    rows: DataFrame,
    id_alias: str,
    missing: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Row count, distinct non-NULL ids and NULL-or-empty counts, before dedup.

    ``missing`` lists (output name, column). Empty input gives zeros.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ccn").alias(id_alias),
        _n(_blank("ccn")).alias("missing_ccn"),
        *[_n(_blank(c)).alias(name) for name, c in missing],
    ]
    return _summary(rows, by, aggs)


def top_values(
    rows: DataFrame, column: str, k: int = 25, count_name: str = "n"
) -> DataFrame:
    """The ``k`` most frequent values of ``column`` (empty joins NULL).

    Ties go by value ascending, NULL last. The grouped count combines map-side,
    so a dominant value costs no more than any other.
    """
    key = F.nullif(F.col(column), F.lit("")).alias(column)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last()).limit(k)


def name_match_summary(geocoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct ids, matched, matched percent of all rows, unmatched."""
    g = _summary(
        geocoded,
        by,
        [
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ccn").alias("facilities_distinct_ccn"),
            _n(~_blank("geoid")).alias("matched_geoid_rows"),
        ],
    )
    pct = F.when(F.col("rows") > 0, round_half_even(100 * F.col("matched_geoid_rows") / F.col("rows"), 2))
    return g.select(
        *by,
        "rows",
        "facilities_distinct_ccn",
        "matched_geoid_rows",
        pct.alias("matched_geoid_pct"),
        (F.col("rows") - F.col("matched_geoid_rows")).alias("unmatched_rows"),
    )


def unmatched_values(
    geocoded: DataFrame,
    column: str,
    matched: str,
    keep_null: bool,
    count_name: str = "n",
    output: str | None = None,
) -> DataFrame:
    """Frequency of ``column`` among rows whose ``matched`` is NULL or empty.

    With ``keep_null`` the NULL value is a group of its own; otherwise it is
    left out. Ordered by count descending, then value ascending, NULL last.
    """
    rows = geocoded.filter(_blank(matched))
    if not keep_null:
        rows = rows.filter(F.col(column).isNotNull())
    out = output or column
    counts = rows.groupBy(F.col(column).alias(out)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(out).asc_nulls_last())


def zip_match_summary(geocoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows with and without a usable ZIP, matched, unmatched and the match rate."""
    has_zip, has_county = F.col("zip5").isNotNull(), F.col("county_geoid").isNotNull()
    g = _summary(
        geocoded,
        by,
        [
            F.count(F.lit(1)).alias("total_rows"),
            _n(has_zip).alias("rows_with_zip5"),
            _n(has_county).alias("matched_to_county_geoid"),
            _n(has_zip & ~has_county).alias("unmatched_zip_rows"),
            _n(~has_zip).alias("missing_or_invalid_zip5_rows"),
        ],
    )
    rate = F.when(
        F.col("rows_with_zip5") > 0,
        round_half_even(100 * F.col("matched_to_county_geoid") / F.col("rows_with_zip5"), 2),
    )
    return g.withColumn("match_rate_among_rows_with_zip5", rate)


def match_method_breakdown(geocoded: DataFrame) -> DataFrame:
    """Rows per match method, NULL shown as ``unmatched``, largest first."""
    m = F.coalesce(F.col("match_method"), F.lit("unmatched")).alias("match_method")
    counts = geocoded.groupBy(m).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("match_method").asc())


def rollup_reconciliation(
    facilities: DataFrame, agencies: DataFrame, supply: DataFrame
) -> DataFrame:
    """Rows going into the rollup per type against the totals it counted.

    The three inputs are stacked with a part tag and reduced by a single
    aggregation, so the one-row result needs no join.
    """
    none = F.lit(None).cast("bigint")
    h = agencies.select(
        F.lit("hha").alias("part"), F.col("county_geoid").alias("county"),
        none.alias("hha_n"), none.alias("snf_n"), none.alias("providers_total"),
    )
    s = facilities.select(
        F.lit("snf").alias("part"), F.col("geoid").alias("county"),
        none.alias("hha_n"), none.alias("snf_n"), none.alias("providers_total"),
    )
    t = supply.select(
        F.lit("supply").alias("part"), F.col("county_geoid").alias("county"),
        "hha_n", "snf_n", "providers_total",
    )
    part = F.col("part")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return h.unionByName(s).unionByName(t).agg(
        _n(part == "hha").alias("hha_rows_in"),
        _n(part == "snf").alias("snf_rows_in"),
        _n((part == "hha") & _blank("county")).alias("hha_missing_county_geoid_rows"),
        _n((part == "snf") & _blank("county")).alias("snf_missing_county_geoid_rows"),
        _n(part == "supply").alias("counties_with_any_provider"),
        total("hha_n").alias("total_hha_counted"),
        total("snf_n").alias("total_snf_counted"),
        total("providers_total").alias("total_providers_counted"),
    )


def missing_demographics(merged: DataFrame) -> DataFrame:
    """Spine counties lacking a population figure, with their supply."""
    return merged.filter(F.col("total_pop").isNull() | F.col("pop_65p").isNull()).select(
        "county_geoid", "county_name", "total_pop", "pop_65p", "hha_n", "snf_n", "providers_total"
    )


def merge_coverage(merged: DataFrame, expected: int = 254) -> DataFrame:
    """Rows, expected rows, counties with and without providers, without demographics."""
    return merged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(expected).cast("bigint").alias("expected_rows_tx_counties"),
        _n(F.col("providers_total") > 0).alias("counties_with_any_providers"),
        _n(F.col("providers_total") == 0).alias("counties_with_zero_providers"),
        _n(F.col("total_pop").isNull() | F.col("pop_65p").isNull()).alias("counties_missing_acs"),
    )


def preparedness_counts(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counties, eligible, not ranked, zero-provider, lowest quartile, upper 75%."""
    return _summary(
        metrics,
        by,
        [
            F.count(F.lit(1)).alias("counties_total"),
            _n(F.col("eligible_for_rate")).alias("counties_eligible"),
            _n(~F.col("eligible_for_rate")).alias("counties_not_ranked"),
            _n(F.col("zero_provider_eligible")).alias("zero_provider_eligible_counties"),
            _n(F.col("preparedness_gap_q1")).alias("lowest_quartile_counties"),
            _n(~F.col("preparedness_gap_q1")).alias("upper_75pct_counties"),
        ],
    )


def release_lateness(rows: DataFrame, provider_type: str) -> DataFrame:
    """Rows per release and how many landed a month or more after it.

    ``rows`` carries ``processing_date`` (the release, yyyy-MM-01 text) and
    ``loaded_at``. A row is late when it loaded at least one calendar month
    after its release; ``max_months_late`` counts whole months. Releases
    whose date does not parse form no group.
    """
    release = F.try_to_date(trim_space("processing_date"), "yyyy-MM-dd")
    r = rows.select(release.alias("release"), F.col("loaded_at")).filter(F.col("release").isNotNull())
    late = F.col("loaded_at") >= F.add_months(F.col("release"), 1).cast("timestamp")
    months = F.floor(F.months_between(F.col("loaded_at"), F.col("release").cast("timestamp"), False))
    g = r.groupBy("release").agg(
        F.count(F.lit(1)).alias("rows"),
        _n(late).alias("late_rows"),
        F.max(F.when(late, months)).cast("int").alias("max_months_late"),
    )
    return g.select(
        F.lit(provider_type).alias("provider_type"),
        F.date_format("release", "yyyy-MM-dd").alias("processing_date"),
        "rows",
        "late_rows",
        round_half_even(100 * F.col("late_rows") / F.col("rows"), 2).alias("late_pct"),
        "max_months_late",
    )
