"""Preparedness scoring: eligibility, quartile cuts and tiers, scatter trend.

Quartile cuts are exact, linearly interpolated order statistics (position
(n-1)p), computed per group of ``by`` columns. Each group is one state (or
one state and year), so the values an exact percentile gathers are bounded
by the counties of one state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.numbers import guarded_ratio, is_finite
from careatlas.operators.supply import PER_RESIDENTS

MIN_65P = 1000
QUARTILE_PROBS = (0.25, 0.5, 0.75)

Q1, Q2, Q3, Q4 = "Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)"


def tier_labels(min_65p: int = MIN_65P) -> tuple[str, str, str, str]:
    """The four preparedness tiers in level order; ``≥`` is U+2265."""
    n = f"{min_65p:,}"
    return (
        f"Zero providers (≥{n} residents age 65+)",
        "Low density (lowest quartile, >0 providers)",
        "Higher capacity (upper 75%)",
        f"Not ranked (<{n} residents age 65+)",
    )


# Plotting groups of the scatter, in level order; the dash is U+2013.
POINT_GROUPS = (
    "Zero providers (eligible)",
    "Low density (Q1)",
    "Higher capacity (Q2–Q4)",
    "Not ranked",
)


def eligibility_flags(df: DataFrame, min_65p: int = MIN_65P) -> DataFrame:
    """Add ``aging_share``, ``eligible_for_rate`` and ``zero_provider_eligible``."""
    if min_65p <= 0:
        raise ValueError("min_65p must be positive")
    eligible = F.coalesce(F.col("pop_65p") >= F.lit(float(min_65p)), F.lit(False))
    return df.select(
        "*",
        guarded_ratio("pop_65p", "total_pop").alias("aging_share"),
        eligible.alias("eligible_for_rate"),
        (eligible & (F.col("providers_total") == 0)).alias("zero_provider_eligible"),
    )


def _eligible_rate() -> Column:
    return F.when(F.col("eligible_for_rate"), F.col("providers_per_10k_65p"))


def quartile_cuts(df: DataFrame, by: Sequence[str], probs=QUARTILE_PROBS) -> DataFrame:
    """``by, q1_cut, q2_cut, q3_cut``: exact quantiles of the rate over eligible rows.

    NULL rates are ignored; a group with no eligible county gets NULL cuts.
    With ``by=()`` the result is exactly one row.
    """
    agg = F.percentile(_eligible_rate(), list(probs)).alias("_cuts")
    g = df.groupBy(*by).agg(agg) if by else df.agg(agg)
    return g.select(
        *by,
        *[F.col("_cuts").getItem(i).alias(f"q{i + 1}_cut") for i in range(len(probs))],
    )


def approx_quartile_cuts(
    df: DataFrame, by: Sequence[str], probs=QUARTILE_PROBS, accuracy: int = 10000
) -> DataFrame:
    """Like ``quartile_cuts`` with a mergeable sketch (rank error about 1/accuracy).

    The sketch keeps a bounded summary per group, so many states' worth of
    counties never gather in one task.
    """
    agg = F.percentile_approx(_eligible_rate(), list(probs), accuracy).alias("_cuts")
    g = df.groupBy(*by).agg(agg) if by else df.agg(agg)
    return g.select(
        *by,
        *[F.col("_cuts").getItem(i).alias(f"q{i + 1}_cut") for i in range(len(probs))],
    )


def label_quartiles(df: DataFrame, cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``provider_density_quartile`` and ``preparedness_gap_q1``.

    A rate belongs to the first quartile whose upper cut it does not exceed
    (unrounded comparison), so ties on a cut go to the lower quartile.
    Counties that are not eligible get NULL. ``cuts`` has one row per
    ``by`` group and is joined on those keys.
    """
    j = df.join(cuts, list(by), "left")
    rate = F.col("providers_per_10k_65p")
    eligible = F.col("eligible_for_rate")
    quartile = (
        F.when(~eligible, F.lit(None).cast("string"))
        .when(rate <= F.col("q1_cut"), F.lit(Q1))
        .when(rate <= F.col("q2_cut"), F.lit(Q2))
        .when(rate <= F.col("q3_cut"), F.lit(Q3))
        .otherwise(F.lit(Q4))
    )
    # Eligible rows always get a quartile, so the gap flag is NULL exactly
    # for rows that are not eligible, and true exactly for Q1.
    gap = F.when(eligible, F.coalesce(rate <= F.col("q1_cut"), F.lit(False)))
    return j.select(
        *[j[c] for c in df.columns],
        quartile.alias("provider_density_quartile"),
        gap.alias("preparedness_gap_q1"),
    )


def preparedness_tiers(df: DataFrame, min_65p: int = MIN_65P) -> DataFrame:
    """Add ``preparedness_4cat``: the first matching of the four tiers."""
    zero, low, higher, not_ranked = tier_labels(min_65p)
    e, gap = F.col("eligible_for_rate"), F.col("preparedness_gap_q1")
    tier = (
        F.when(F.col("zero_provider_eligible"), F.lit(zero))
        .when(e & gap & (F.col("providers_total") > 0), F.lit(low))
        .when(e & ~gap, F.lit(higher))
        .otherwise(F.lit(not_ranked))
    )
    return df.withColumn("preparedness_4cat", tier)


def margin_check(metrics: DataFrame, margins: DataFrame, by: Sequence[str], min_65p: int = MIN_65P) -> DataFrame:
    """Scored counties with the tiers they would have at either end of the survey's margin of error.

    ``margins`` has ``county_geoid, margin``. The population aged 65+ moves by the margin, for
    eligibility and rate alike; provider counts and the quartile cuts of ``metrics`` stay. Without a population or
    a margin, all that follows from them is NULL.
    """
    known = metrics.join(margins, "county_geoid", "left")
    ends = F.array(
        F.struct(F.lit("low").alias("end"), F.greatest(F.col("pop_65p") - F.col("margin"), F.lit(0.0)).alias("pop")),
        F.struct(F.lit("high").alias("end"), (F.col("pop_65p") + F.col("margin")).alias("pop")))
    moved = known.filter(F.col("pop_65p").isNotNull() & F.col("margin").isNotNull()).select(
        *by, "county_geoid", "total_pop", "providers_total", F.explode(ends).alias("at"))
    moved = moved.select("*", "at.end", F.col("at.pop").alias("pop_65p")).drop("at").withColumn(
        "providers_per_10k_65p", guarded_ratio("providers_total", "pop_65p", 10000.0))
    tiers = preparedness_tiers(label_quartiles(eligibility_flags(moved, min_65p), quartile_cuts(metrics, by), by), min_65p)
    at = lambda end, column: F.max(F.when(F.col("end") == end, F.col(column)))
    both = tiers.groupBy("county_geoid").agg(
        at("low", "pop_65p").alias("pop_low"), at("high", "pop_65p").alias("pop_high"),
        at("low", "preparedness_4cat").alias("tier_low"), at("high", "preparedness_4cat").alias("tier_high"))
    certain = (F.col("tier_low") == F.col("preparedness_4cat")) & (F.col("tier_high") == F.col("preparedness_4cat"))
    return known.join(both, "county_geoid", "left").select(
        *metrics.columns, "margin", "pop_low", "pop_high", "tier_low", "tier_high", certain.alias("tier_certain"))


def tier_order(tier_col: str = "preparedness_4cat", min_65p: int = MIN_65P) -> Column:
    """1 to 4 in the tier level order; NULL with the tier."""
    labels = tier_labels(min_65p)
    expr = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(labels, start=1))):
        expr = F.when(F.col(tier_col) == label, F.lit(i)).otherwise(expr)
    return expr


def scatter_points(metrics: DataFrame) -> DataFrame:
    """Rows with a finite aging share and rate, with plotting group and order."""
    e, gap = F.col("eligible_for_rate"), F.col("preparedness_gap_q1")
    zero, low, higher, other = POINT_GROUPS
    group = (
        F.when(F.col("zero_provider_eligible"), F.lit(zero))
        .when(e & gap, F.lit(low))
        .when(e & ~gap, F.lit(higher))
        .otherwise(F.lit(other))
    )
    order = (
        F.when(F.col("point_group") == zero, 1)
        .when(F.col("point_group") == low, 2)
        .when(F.col("point_group") == higher, 3)
        .otherwise(4)
    )
    pts = metrics.filter(is_finite("aging_share") & is_finite("providers_per_10k_65p"))
    return pts.withColumn("point_group", group).withColumn("group_order", order.cast("int"))


def trim_bounds(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """2nd/98th percentiles of the aging share and 95th of the rate, per group."""
    aggs = [
        F.percentile("aging_share", [0.02, 0.98]).alias("_s"),
        F.percentile("providers_per_10k_65p", 0.95).alias("rate_p95"),
    ]
    g = points.groupBy(*by).agg(*aggs) if by else points.agg(*aggs)
    return g.select(
        *by,
        F.col("_s").getItem(0).alias("aging_share_p02"),
        F.col("_s").getItem(1).alias("aging_share_p98"),
        "rate_p95",
    )


def trimmed_points(points: DataFrame, bounds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Points inside the trimming bounds of their group, all bounds inclusive."""
    j = points.join(bounds, list(by), "inner")
    s, r = F.col("aging_share"), F.col("providers_per_10k_65p")
    keep = (
        (s >= F.greatest(F.lit(0.0), F.col("aging_share_p02")))
        & (s <= F.least(F.lit(1.0), F.col("aging_share_p98")))
        & (r >= F.lit(0.0))
        & (r <= F.col("rate_p95"))
    )
    return j.filter(keep).drop("aging_share_p02", "aging_share_p98", "rate_p95")


def trend_fit(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of rate on aging share: ``n, slope, intercept, r2``.

    Spark's regression aggregates return NULL slope, intercept and R² when
    the aging share is constant, which covers fewer than two distinct x.
    """
    y, x = F.col("providers_per_10k_65p"), F.col("aging_share")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    ]
    return points.groupBy(*by).agg(*aggs) if by else points.agg(*aggs)


def providers_needed(population: Column | str, cut: Column | str, providers: Column | str = "providers_total") -> Column:
    """The fewest further providers that lift a county's rate above ``cut``.

    The quotient gives that number up to rounding, so the rates of the numbers around it are compared as
    rates are elsewhere. 0 for a population of 0, NULL for none.
    """
    population, cut, providers = (F.col(c) if isinstance(c, str) else c for c in (population, cut, providers))
    about = F.floor(cut * population / PER_RESIDENTS) - providers
    numbers = F.array(*[F.greatest(about + i, F.lit(0)) for i in (-1, 0, 1, 2)])
    enough = F.filter(numbers, lambda k: (providers + k) / population * PER_RESIDENTS > cut)
    return F.when(population > 0, F.array_min(enough)).when(population == 0, F.lit(0)).cast("bigint")


def shortfall_outlook(metrics: DataFrame, projected: DataFrame, by: Sequence[str]) -> DataFrame:
    """Eligible counties with the providers they lack to leave the lowest quartile, now and with a projected population.

    ``projected`` has ``county_geoid, projected``. The lowest cut stays as it is today.
    """
    found = metrics.filter("eligible_for_rate").join(quartile_cuts(metrics, by), list(by)).join(projected, "county_geoid", "left")
    return found.select(
        *by, "county_geoid", "county_name", "pop_65p", "providers_total", "projected",
        providers_needed("pop_65p", "q1_cut").alias("needed_now"), providers_needed("projected", "q1_cut").alias("needed_projected"))
