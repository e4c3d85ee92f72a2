"""County supply: distinct providers per county, merged onto the county spine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions.numbers import guarded_ratio
from careatlas.functions.text import trim_space

PER_RESIDENTS = 10000.0


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Fail early, while the plan is built, when ``df`` lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; has {df.columns}")


def valid_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is neither NULL nor empty."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """The complement of ``valid_keys``: rows a quality report should list."""
    return df.filter(F.col(key).isNull() | (F.col(key) == ""))


def provider_rows(
    facilities: DataFrame, agencies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Both geocoded provider tables as ``by, county_geoid, ptype, ccn`` rows."""
    require_columns(facilities, ["geoid", "ccn"], "the geocoded facility table")
    require_columns(agencies, ["county_geoid", "ccn"], "the geocoded agency table")
    s = facilities.select(
        *by, F.col("geoid").alias("county_geoid"), F.lit("snf").alias("ptype"), "ccn"
    )
    h = agencies.select(*by, "county_geoid", F.lit("hha").alias("ptype"), "ccn")
    return s.unionByName(h)


def county_supply(
    facilities: DataFrame, agencies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """``by, county_geoid, hha_n, snf_n, providers_total`` per county with a provider row.

    Rows without a county are left out; each type counts distinct non-NULL
    CCNs, so a county whose only rows lack a CCN still appears with 0.
    The distinct step groups by (county, type, ccn) and the count step by
    county; both aggregate map-side first, so a county holding a large
    share of all rows never reaches one task whole.
    """
    rows = valid_keys(provider_rows(facilities, agencies, by), "county_geoid")
    distinct = rows.select(*by, "county_geoid", "ptype", "ccn").distinct()
    g = distinct.groupBy(*by, "county_geoid").agg(
        F.count(F.when(F.col("ptype") == "hha", F.col("ccn"))).alias("hha_n"),
        F.count(F.when(F.col("ptype") == "snf", F.col("ccn"))).alias("snf_n"),
    )
    return g.withColumn("providers_total", F.col("hha_n") + F.col("snf_n"))


def merge_on_spine(
    spine: DataFrame,
    demographics: DataFrame,
    supply: DataFrame,
    by: Sequence[str] = ("state_code",),
    demographic_keys: Sequence[str] = (),
) -> DataFrame:
    """Every spine county with its demographics, supply counts and rates.

    Missing counts become 0; missing demographics stay NULL; supply of
    counties outside the spine is dropped. Rates are providers per 10,000
    residents aged 65+, NULL unless that population is positive.
    ``demographic_keys`` (for example a survey year) are columns that both
    the spine and the demographics carry; they join with the county code.
    """
    require_columns(supply, ["county_geoid"], "the supply table")
    m = spine.join(demographics, [*demographic_keys, "county_geoid"], "left")
    m = m.join(supply, [*by, "county_geoid"], "left")
    zero = F.lit(0).cast("bigint")
    hha, snf, total = (F.coalesce(F.col(c), zero) for c in ("hha_n", "snf_n", "providers_total"))
    return m.select(
        *by,
        *[k for k in demographic_keys if k not in by],
        "county_geoid",
        "county_name",
        "total_pop",
        "pop_65p",
        hha.alias("hha_n"),
        snf.alias("snf_n"),
        total.alias("providers_total"),
        guarded_ratio(total, "pop_65p", PER_RESIDENTS).alias("providers_per_10k_65p"),
        guarded_ratio(hha, "pop_65p", PER_RESIDENTS).alias("hha_per_10k_65p"),
        guarded_ratio(snf, "pop_65p", PER_RESIDENTS).alias("snf_per_10k_65p"),
    )


MERGED_COLUMNS = (
    "county_geoid", "county_name", "total_pop", "pop_65p", "hha_n", "snf_n",
    "providers_total", "providers_per_10k_65p", "hha_per_10k_65p", "snf_per_10k_65p",
)


def supply_by_land_share(agencies: DataFrame, relationship: DataFrame, shared_method: str) -> DataFrame:
    """``county_geoid, hha_assigned, hha_shared``: agencies counted in one county each, and shared out.

    An agency placed by ``shared_method`` is divided among the counties of its ZIP area in
    proportion to the area's land in each (``relationship``); one placed otherwise, or in an area
    without land, goes whole to its county. Rows without an id or a county are left out.
    Agencies are counted per ZIP and county before they meet the areas, so a busy ZIP is one row.
    """
    placed = agencies.filter(F.col("ccn").isNotNull() & F.col("county_geoid").isNotNull())
    zip5 = F.when(F.col("match_method") == shared_method, F.col("zip5")).alias("zip5")
    counts = placed.groupBy(zip5, "county_geoid").agg(F.count(F.lit(1)).alias("n"))

    land = relationship.groupBy(F.col("zcta5").alias("zip5"), F.col("county_geoid").alias("part_geoid")).agg(
        F.sum("arealand_part").alias("land")).filter(F.col("land") > 0)
    shares = land.withColumn("share", F.col("land") / F.sum("land").over(Window.partitionBy("zip5"))).drop("land")
    parts = counts.join(shares, "zip5", "left").select(
        F.coalesce("part_geoid", "county_geoid").alias("county_geoid"), F.lit(0).alias("assigned"),
        (F.col("n") * F.coalesce("share", F.lit(1.0))).alias("shared"))
    whole = counts.select("county_geoid", F.col("n").alias("assigned"), F.lit(0.0).alias("shared"))
    return whole.unionByName(parts).groupBy("county_geoid").agg(
        F.sum("assigned").alias("hha_assigned"), F.sum("shared").alias("hha_shared"))


def certified_beds(rows: DataFrame, keys: Sequence[str], column: str = "number_of_certified_beds") -> DataFrame:
    """``keys, beds``: the largest bed count among all rows of a facility.

    Only whole numbers count; ``beds`` is NULL if a facility has none.
    """
    text = trim_space(column)
    return rows.groupBy(*keys).agg(F.max(F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))).alias("beds"))


def bed_capacity(spine: DataFrame, demographics: DataFrame, facilities: DataFrame, beds: DataFrame) -> DataFrame:
    """Every spine county with its facilities, their certified beds, and beds per 10,000 residents aged 65+.

    ``facilities`` are placed in counties (``geoid``), ``beds`` has one row per ``ccn``. Facilities without an id
    or a county are left out.
    """
    placed = valid_keys(facilities, "geoid").filter(F.col("ccn").isNotNull())
    counts = placed.select(F.col("geoid").alias("county_geoid"), "ccn").distinct().join(beds, "ccn", "left").groupBy("county_geoid").agg(
        F.count("ccn").alias("facilities"), F.count(F.when(F.col("beds").isNull(), 1)).alias("without"), F.sum("beds").alias("beds"))
    found = spine.join(demographics, "county_geoid", "left").join(counts, "county_geoid", "left")
    known = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return found.select(
        "county_geoid", "county_name", "pop_65p", known("facilities").alias("facilities"), known("without").alias("facilities_without_beds"),
        known("beds").alias("beds"), guarded_ratio(known("beds"), "pop_65p", PER_RESIDENTS).alias("beds_per_10k_65p"))


def supply_trend(spine: DataFrame, demographics: DataFrame, supply: DataFrame) -> DataFrame:
    """Every spine county's providers in the first and the last release of its state, and the change of their rate.

    ``supply`` counts providers per ``state_code``, ``processing_date`` and county. Without any release both
    names are NULL and the counts 0.
    """
    ends = supply.groupBy("state_code").agg(F.min("processing_date").alias("first_release"), F.max("processing_date").alias("last_release"))
    in_release = lambda end: F.sum(F.when(F.col("processing_date") == F.col(end), F.col("providers_total")))
    counts = supply.join(ends, "state_code").groupBy("state_code", "county_geoid").agg(
        in_release("first_release").alias("first"), in_release("last_release").alias("last"))
    found = spine.join(ends, "state_code", "left").join(demographics, "county_geoid", "left").join(counts, ["state_code", "county_geoid"], "left")
    n = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    rate = lambda c: guarded_ratio(n(c), "pop_65p", PER_RESIDENTS)
    return found.select(
        "county_geoid", "county_name", "pop_65p", "first_release", "last_release", n("first").alias("providers_first"), n("last").alias("providers_last"),
        rate("first").alias("rate_first"), rate("last").alias("rate_last"), (rate("last") - rate("first")).alias("rate_change"))


def provider_turnover(providers: DataFrame, releases: DataFrame) -> DataFrame:
    """``processing_date, county_geoid, provider_type, listed, opened, closed`` per release and county.

    ``providers`` has ``provider_type, county_geoid, first, last``: a provider is listed from its first to its last
    release, gaps included, and closed in the release after. ``releases`` has every ``processing_date`` of each
    type's registry. In a registry's first release nobody can be told to have opened or closed, so both are NULL.

    Providers are counted by county, first and last release before they meet the releases, so the
    work after that depends on counties and releases alone.
    """
    order = Window.partitionBy("provider_type").orderBy("processing_date")
    dated = releases.select("provider_type", "processing_date").distinct().withColumn("previous", F.lag("processing_date").over(order))
    groups = providers.groupBy("provider_type", "county_geoid", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    release, previous = F.col("processing_date"), F.col("previous")
    touched = groups.join(dated, "provider_type").filter((release >= F.col("first")) & (previous.isNull() | (previous <= F.col("last"))))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    changes = lambda condition: F.when(F.first("previous").isNotNull(), count(condition))
    return touched.groupBy("processing_date", "county_geoid", "provider_type").agg(
        count(release <= F.col("last")).alias("listed"), changes(release == F.col("first")).alias("opened"),
        changes(previous == F.col("last")).alias("closed"))


def latest_ratings(rows: DataFrame, column: str) -> DataFrame:
    """``ccn, rating``: each provider's rating in the newest release that has one.

    Only plain numbers such as 4 or 3.5 are ratings. Of several in one release, the largest counts.
    """
    text = trim_space(column)
    rated = rows.select("ccn", trim_space("processing_date").alias("release"), F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double")).alias("rating"))
    return rated.filter(F.col("ccn").isNotNull() & F.col("rating").isNotNull()).groupBy("ccn").agg(
        F.max(F.struct("release", "rating")).getField("rating").alias("rating"))


def care_quality(counties: DataFrame, agencies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``counties`` with their agencies, how many of them are rated, and the mean rating.

    ``agencies`` are placed in counties (``ccn, county_geoid``); each counts once in its county.
    """
    placed = valid_keys(agencies, "county_geoid").filter(F.col("ccn").isNotNull()).select("county_geoid", "ccn").distinct()
    counts = placed.join(ratings, "ccn", "left").groupBy("county_geoid").agg(
        F.count("ccn").alias("agencies"), F.count("rating").alias("rated_agencies"), F.avg("rating").alias("mean_rating"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return counties.join(counts, "county_geoid", "left").select(*counties.columns, known("agencies"), known("rated_agencies"), "mean_rating")
