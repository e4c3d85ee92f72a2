"""Demographics: one survey year's county population and population aged 65+."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.numbers import lenient_double

# Column layouts of the county demographics extract, tried in order:
# (total population, population aged 65+).
ACS_LAYOUTS = (("DP05_0001E", "DP05_0024E"), ("total_popE", "pop_65pE"))

# The margin of error of each layout's population aged 65+.
MARGINS = {"DP05_0024E": "DP05_0024M", "pop_65pE": "pop_65pM"}


def resolve_layout(df: DataFrame, layouts=ACS_LAYOUTS) -> tuple[str, str]:
    """The first layout whose columns are all present; fails when none is."""
    present = set(df.columns)
    for layout in layouts:
        if all(c in present for c in layout):
            return layout
    raise ValueError(f"no complete demographics layout among {layouts}; columns {df.columns}")


def acs_snapshot(acs: DataFrame, year: int | None = 2023) -> DataFrame:
    """``county_geoid, total_pop, pop_65p`` of one survey year.

    With ``year=None`` every year is kept and ``acs_year`` is added as a
    column. Values that are absent or not numeric become NULL.
    """
    total, older = resolve_layout(acs)
    df = acs if year is None else acs.filter(F.col("acs_year") == year)
    cols = [
        F.col("GEOID").cast("string").alias("county_geoid"),
        lenient_double(F.col(total)).alias("total_pop"),
        lenient_double(F.col(older)).alias("pop_65p"),
    ]
    if year is None:
        cols.insert(0, F.col("acs_year").cast("int").alias("acs_year"))
    return df.select(*cols)


def older_margin(acs: DataFrame, year: int) -> DataFrame:
    """``county_geoid, margin``: the survey's margin of error for the population aged 65+.

    A margin that is absent, negative or not numeric is NULL.
    """
    _, older = resolve_layout(acs)
    margin = lenient_double(F.col(MARGINS[older]))
    rows = acs.filter(F.col("acs_year") == year).select(F.col("GEOID").cast("string").alias("county_geoid"), F.when(margin >= 0, margin).alias("margin"))
    return rows.groupBy("county_geoid").agg(F.max("margin").alias("margin"))


def projected_older(acs: DataFrame, year: int) -> DataFrame:
    """``county_geoid, projected``: the population aged 65+ on each county's straight line through all survey years.

    It is at least 0, and NULL for a county with fewer than two years of estimates.
    """
    _, older = resolve_layout(acs)
    points = acs.select(F.col("GEOID").cast("string").alias("county_geoid"), F.col("acs_year").cast("int").alias("x"), lenient_double(F.col(older)).alias("y"))
    lines = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("county_geoid").agg(
        F.regr_slope("y", "x").alias("slope"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    value = F.col("y") + F.col("slope") * (F.lit(year) - F.col("x"))
    return lines.select("county_geoid", F.when(value.isNotNull(), F.greatest(value, F.lit(0.0))).alias("projected"))
