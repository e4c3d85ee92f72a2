"""Report tables: top lists, extremes, distributions and map/figure data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions.numbers import round_half_even
from careatlas.operators.scoring import MIN_65P, tier_order

BOTTOM_GROUP = "Bottom 5 (eligible, lowest density)"
TOP_GROUP = "Top 5 (eligible, highest density)"
ELIGIBLE_STATUS = "Eligible (ranked)"
OTHER_STATUS = "Not eligible / not ranked"


def union_labelled(parts: dict[str, DataFrame], label: str = "rank_group") -> DataFrame:
    """Stack tables by column name, keeping duplicates, each tagged with its label."""
    tagged = [df.select(F.lit(name).alias(label), *df.columns) for name, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def top_supply(supply: DataFrame, k: int = 10) -> DataFrame:
    """Counties by total providers descending, then code; the first ``k``."""
    return (
        supply.orderBy(F.col("providers_total").desc(), F.col("county_geoid").asc())
        .limit(k)
        .select("county_geoid", "hha_n", "snf_n", "providers_total")
    )


def top_bottom_counties(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest and ``k`` highest density eligible counties, stacked.

    Both orderings end with the county code, so the result is deterministic;
    the rate is rounded only after ranking.
    """
    e = metrics.filter(F.col("eligible_for_rate"))
    keys = ["providers_per_10k_65p", "providers_total", "pop_65p", "county_geoid"]
    bottom = e.orderBy(*[F.col(c).asc() for c in keys]).limit(k)
    top = e.orderBy(*[F.col(c).desc() for c in keys]).limit(k)
    return union_labelled({BOTTOM_GROUP: bottom, TOP_GROUP: top}).select(
        "rank_group",
        "county_name",
        "county_geoid",
        "pop_65p",
        "providers_total",
        round_half_even("providers_per_10k_65p", 2).alias("providers_per_10k_65p"),
    )


ZERO_COLUMNS = (
    "county_geoid", "county_name", "total_pop", "pop_65p", "providers_total",
    "providers_per_10k_65p",
)


def zero_provider_counties(metrics: DataFrame) -> DataFrame:
    """Eligible counties with no provider, by name then code."""
    return (
        metrics.filter(F.col("zero_provider_eligible"))
        .select(*ZERO_COLUMNS)
        .orderBy(F.col("county_name").asc_nulls_last(), F.col("county_geoid").asc())
    )


def top_zero_provider(zero: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` zero-provider counties with the most residents aged 65+."""
    return zero.orderBy(
        F.col("pop_65p").desc(), F.col("county_name").asc_nulls_last(), F.col("county_geoid").asc()
    ).limit(k)


def quartile_distribution(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Eligible counties per quartile and their percent of all eligible (1 dp).

    The percentage divides by a window sum over at most four rows per group.
    """
    e = metrics.filter(F.col("eligible_for_rate"))
    g = e.groupBy(*by, "provider_density_quartile").agg(F.count(F.lit(1)).alias("n_counties"))
    total = F.sum("n_counties").over(Window.partitionBy(*by))
    return g.withColumn(
        "pct", round_half_even(100 * F.col("n_counties") / total, 1)
    ).orderBy(*by, "provider_density_quartile")


def eligibility_overview(counts: DataFrame, group_label: str = "All Texas counties") -> DataFrame:
    """The two-row table behind the eligibility bar, from the headline counts."""
    wide = counts.select(
        F.col("counties_eligible").alias("eligible"),
        (F.col("counties_total") - F.col("counties_eligible")).alias("other"),
        "zero_provider_eligible_counties",
    )
    long = wide.unpivot(
        ["zero_provider_eligible_counties"], ["eligible", "other"], "which", "n"
    )
    return long.select(
        F.lit(group_label).alias("group"),
        F.when(F.col("which") == "eligible", ELIGIBLE_STATUS).otherwise(OTHER_STATUS).alias("status"),
        F.when(F.col("which") == "eligible", 1).otherwise(2).cast("int").alias("status_order"),
        F.col("n").cast("bigint").alias("n"),
        "zero_provider_eligible_counties",
    )


def eligibility_by_state(metrics: DataFrame) -> DataFrame:
    """The two rows behind the eligibility bar for every ``state``, both present even where one counts 0."""
    count = lambda condition: F.count(F.when(condition, 1))
    counts = metrics.groupBy("state").agg(
        count(F.col("eligible_for_rate")).alias("eligible"), count(~F.col("eligible_for_rate")).alias("other"),
        count(F.col("zero_provider_eligible")).alias("zero_provider_eligible_counties"))
    bars = F.array(
        F.struct(F.lit(ELIGIBLE_STATUS).alias("status"), F.lit(1).alias("status_order"), F.col("eligible").alias("n")),
        F.struct(F.lit(OTHER_STATUS).alias("status"), F.lit(2).alias("status_order"), F.col("other").alias("n")))
    return counts.select("state", F.inline(bars), "zero_provider_eligible_counties")


def map_layer(
    boundaries: DataFrame, metrics: DataFrame, state_code: str = "48", min_65p: int = MIN_65P
) -> DataFrame:
    """Each county boundary of the state with its tier, tier order and label.

    The label is the county name where an eligible county has no provider.
    Geometry passes through untouched.
    """
    b = boundaries.filter(F.col("STATEFP") == state_code).select(
        F.col("GEOID").alias("county_geoid"), "geometry"
    )
    m = metrics.select(
        "county_geoid", "preparedness_4cat", "zero_provider_eligible", "county_name"
    )
    j = b.join(m, "county_geoid", "left")
    return j.select(
        "county_geoid",
        "preparedness_4cat",
        tier_order("preparedness_4cat", min_65p).alias("tier_order"),
        F.when(F.col("zero_provider_eligible"), F.col("county_name")).alias("label"),
        "geometry",
    )
