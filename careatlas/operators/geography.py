"""County assignment: name crosswalk, census ZIP areas, postal lookups.

Nursing facilities are placed in a county by the county name they report;
home health agencies by ZIP, first through the census ZIP-area relationship
file, then through cached postal lookups, then through freshly landed
lookup replies. Every lookup table here has one row per ZIP or per county,
so it is bounded by the code space (10^5 ZIPs, a few thousand counties)
rather than by the registries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.numbers import lenient_double
from careatlas.functions.ordering import first_per_group
from careatlas.functions.text import format_zip5, normalize_county

# Match-method tags, in cascade order.
CENSUS_ZCTA = "census_zcta"
HUD_CACHED = "hud_usps_cached"
HUD_FRESH = "hud_usps"

# Field names a lookup reply may use for the ZIP and the county, in preference order.
ZIP_KEYS = ("zip", "ZIP", "zipcode", "zip_code")
COUNTY_KEYS = ("geoid", "GEOID")
RATIO_KEYS = ("res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")

_REPLY_SCHEMA = "struct<data:struct<results:array<map<string,string>>>>"


def _state_of(geoid_col) -> Column:
    return F.substring(geoid_col, 1, 2)


def county_crosswalk(boundaries: DataFrame, state_code: str | None = "48") -> DataFrame:
    """``state_code, geoid, county_name_official, county_name`` per county.

    ``county_name`` is the normalised matching name (NULL when empty);
    geometry is not read. ``state_code=None`` keeps every state.
    """
    b = boundaries.select("GEOID", "STATEFP", "NAME")
    if state_code is not None:
        b = b.filter(F.col("STATEFP") == state_code)
    return b.select(
        F.col("STATEFP").alias("state_code"),
        F.col("GEOID").alias("geoid"),
        F.col("NAME").alias("county_name_official"),
        normalize_county(F.col("NAME")).alias("county_name"),
    )


def normalized_aliases(aliases: DataFrame) -> DataFrame:
    """Known misspellings as ``alias_from -> alias_to``, both sides normalised.

    Pairs with a side that normalises to nothing are dropped; if two
    spellings normalise to the same ``alias_from`` the smallest target wins,
    so the repair never multiplies rows.
    """
    a = aliases.select(
        normalize_county(F.col("from_name")).alias("alias_from"),
        normalize_county(F.col("to_name")).alias("alias_to"),
    ).filter(F.col("alias_from").isNotNull() & F.col("alias_to").isNotNull())
    return a.groupBy("alias_from").agg(F.min("alias_to").alias("alias_to"))


def repair_aliases(df: DataFrame, aliases: DataFrame, column: str = "county_name") -> DataFrame:
    """Replace known misspellings in ``column`` with their repaired form.

    The alias list has one row per known misspelling; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    j = df.join(aliases, df[column] == aliases.alias_from, "left")
    repaired = F.coalesce(F.col("alias_to"), df[column]).alias(column)
    return j.select(*[repaired if c == column else df[c] for c in df.columns])


def assign_county_by_name(
    facilities: DataFrame, crosswalk: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``geoid`` and ``county_name_official`` by normalised county name.

    The name is normalised again (empty becomes NULL) and repaired through
    the aliases; it then matches a crosswalk county of the same state code
    exactly. Unmatched rows keep NULLs; a row matching two crosswalk rows
    appears twice.
    """
    # Two projections: the emptiness test reads the stored result, so the
    # normalisation runs once per row (Spark keeps the projections apart
    # rather than copy an expensive expression).
    cols = facilities.columns
    f = facilities.select(
        *[
            normalize_county(F.col(c), empty_to_null=False).alias(c) if c == "county_name" else c
            for c in cols
        ]
    )
    f = f.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c == "county_name" else c for c in cols])
    f = repair_aliases(f, aliases)
    xw = crosswalk.select(
        F.col("state_code").alias("_xw_state"),
        F.col("county_name").alias("_xw_name"),
        "geoid",
        "county_name_official",
    )
    cond = (f.state_code == xw._xw_state) & (f.county_name == xw._xw_name)
    return f.join(xw, cond, "left").drop("_xw_state", "_xw_name")


def zcta_relationship(rel: DataFrame, prefix: str | None = "48") -> DataFrame:
    """The four used relationship columns, by name, typed and renamed.

    Keeps rows whose county code starts with ``prefix`` (every row when
    None), including rows without a ZIP area.
    """
    r = rel.select(
        F.col("GEOID_ZCTA5_20").cast("string").alias("zcta5"),
        F.col("GEOID_COUNTY_20").cast("string").alias("county_geoid"),
        F.col("AREALAND_PART").cast("double").alias("arealand_part"),
        F.col("AREAWATER_PART").cast("double").alias("areawater_part"),
    )
    if prefix is not None:
        r = r.filter(F.col("county_geoid").startswith(prefix))
    return r


def zcta_areas(rel_rows: DataFrame) -> DataFrame:
    """Per (state_code, zcta5): the primary county and how many counties share it.

    The primary county has the most overlapping land, then the most water,
    then the lowest code, NULL areas last; ``land_share_tx`` is its share of
    the area's in-state land (NULL unless that land is positive);
    ``n_counties_tx`` counts relationship rows. Areas crossing a state line
    are split by state before the choice, so each state gets its own
    primary county. One grouped aggregation with map-side partial results
    computes all of it.
    """
    r = rel_rows.filter(F.col("zcta5").isNotNull()).withColumn(
        "state_code", _state_of(F.col("county_geoid"))
    )
    winner = F.min(
        F.struct(
            F.col("arealand_part").isNull(),
            -F.col("arealand_part"),
            F.col("areawater_part").isNull(),
            -F.col("areawater_part"),
            F.col("county_geoid"),
            F.col("arealand_part").alias("land"),
        )
    )
    g = r.groupBy("state_code", "zcta5").agg(
        winner.alias("w"),
        F.sum("arealand_part").alias("land_total"),
        F.count(F.lit(1)).alias("n_counties_tx"),
    )
    return g.select(
        "state_code",
        "zcta5",
        F.col("w.county_geoid").alias("county_geoid"),
        F.when(F.col("land_total") > 0, F.col("w.land") / F.col("land_total")).alias(
            "land_share_tx"
        ),
        "n_counties_tx",
        (F.col("n_counties_tx") > 1).alias("is_multicounty_tx"),
    )


def flatten_replies(replies: DataFrame, prefix: str | None = "48", carry: Sequence[str] = ()) -> DataFrame:
    """One row per county candidate of each successful lookup reply.

    Only HTTP 200 replies whose body parses with an array at
    ``data.results`` contribute. Per reply, the ZIP field is the first of
    ``ZIP_KEYS`` present in any result and the county field the first of
    ``COUNTY_KEYS``; ratios read leniently as numbers. Rows without a ZIP
    or county, or whose county lies outside ``prefix`` (any state when
    None), are dropped. Bodies parse as maps of text, so differently
    spelled keys never clash and numbers arrive as their JSON text. Columns
    of the reply named in ``carry`` are added.
    """
    parsed = replies.filter(F.col("http_status") == 200).select(
        "response_id",
        *carry,
        F.from_json(F.col("body"), _REPLY_SCHEMA, {"mode": "PERMISSIVE"})
        .getField("data")
        .getField("results")
        .alias("results"),
    )

    def has_key(k: str):
        return lambda m: F.map_contains_key(m, F.lit(k))

    def first_key(keys: Sequence[str]) -> Column:
        pick = F.lit(None).cast("string")
        for k in reversed(keys):
            pick = F.when(F.exists("results", has_key(k)), F.lit(k)).otherwise(pick)
        return pick

    keyed = parsed.filter(F.col("results").isNotNull()).select(
        "response_id",
        *carry,
        "results",
        first_key(ZIP_KEYS).alias("zip_key"),
        first_key(COUNTY_KEYS).alias("county_key"),
    )
    rows = keyed.select(
        "response_id", *carry, "zip_key", "county_key", F.explode("results").alias("r")
    )
    out = rows.select(
        "response_id",
        format_zip5(F.try_element_at("r", F.col("zip_key"))).alias("zip5"),
        F.try_element_at("r", F.col("county_key")).alias("county_geoid"),
        *[lenient_double(F.col("r").getItem(k)).alias(k) for k in RATIO_KEYS],
        *carry,
    ).filter(F.col("zip5").isNotNull() & F.col("county_geoid").isNotNull())
    if prefix is not None:
        out = out.filter(F.col("county_geoid").startswith(prefix))
    return out


def reply_primary_county(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One county per ZIP (within ``by``) from all reply candidates.

    Largest ``tot_ratio``, then largest ``res_ratio`` (NULL last), then the
    lowest county code; repeated replies for a ZIP all compete.
    """
    order = [
        F.col("tot_ratio").desc_nulls_last(),
        F.col("res_ratio").desc_nulls_last(),
        F.col("county_geoid").asc(),
    ]
    best = first_per_group(candidates, [*by, "zip5"], order)
    return best.select(*by, "zip5", "county_geoid", "tot_ratio", "res_ratio")


def cache_latest(cache: DataFrame) -> DataFrame:
    """The append-only lookup cache as one current row per normalised ZIP.

    Newest ``retrieval_date`` first, then the lowest county code, then the
    lowest ratio text (NULL last). Exact repeats change nothing.
    """
    c = cache.select(
        format_zip5(F.col("zip5")).alias("zip5"),
        F.col("county_geoid").cast("string").alias("county_geoid"),
        F.col("hud_tot_ratio").cast("string").alias("hud_tot_ratio"),
        F.col("retrieval_date").cast("string").alias("retrieval_date"),
    ).filter(F.col("zip5").isNotNull() & F.col("county_geoid").isNotNull())
    order = [
        F.col("retrieval_date").desc_nulls_last(),
        F.col("county_geoid").asc(),
        F.col("hud_tot_ratio").asc_nulls_last(),
    ]
    return first_per_group(c, ["zip5"], order)


def zip5_with_overrides(agencies: DataFrame) -> DataFrame:
    """Keep the ingest ZIP as ``zip_raw`` and derive ``zip5`` with known fixes.

    The one known bad record: a Texarkana, TX agency at 3505 Summerhill is
    listed under ZIP 75502 but lies in 75503. Fails when there is no ``zip``.
    """
    if "zip" not in agencies.columns:
        raise ValueError(f"the agency table has no zip column; has {agencies.columns}")
    zip5 = format_zip5(F.col("zip"))
    fix = (
        (F.col("state") == "TX")
        & (F.upper(F.col("city")) == "TEXARKANA")
        & F.upper(F.col("address")).rlike(r"3505\s+SUMMERHILL")
        & (zip5 == "75502")
    )
    return agencies.select(
        "*", F.col("zip").alias("zip_raw"), F.when(fix, F.lit("75503")).otherwise(zip5).alias("zip5")
    )


def assign_county_by_zip(
    agencies: DataFrame,
    areas: DataFrame,
    cached: DataFrame | None,
    fresh: DataFrame | None,
) -> DataFrame:
    """Cascade ZIP -> county: census area, then cached lookup, then fresh reply.

    ``agencies`` carries ``state_code`` and ``zip5``; ``areas`` and ``fresh``
    are keyed by (state_code, zip5), ``cached`` by zip5 alone. Each tier is
    one left join on its key; a tier only fills rows the earlier tiers left
    without a county, and the first hit names the match method. NULL ZIPs
    never match. Lookup tables are one row per ZIP, so Spark broadcasts
    them when their measured size is below the broadcast threshold and
    falls back to a shuffle join (with skew splitting) otherwise.
    """
    a = areas.select(
        F.col("state_code").alias("_a_state"),
        F.col("zcta5").alias("_a_zip"),
        F.col("county_geoid").alias("_a_county"),
        F.col("land_share_tx").alias("_a_share"),
        F.col("n_counties_tx").alias("_a_n"),
        F.col("is_multicounty_tx").alias("_a_multi"),
    )
    j = agencies.join(
        a, (agencies.state_code == a._a_state) & (agencies.zip5 == a._a_zip), "left"
    )
    county = F.col("_a_county")
    method = F.when(county.isNotNull(), F.lit(CENSUS_ZCTA))
    if cached is not None:
        c = cached.select(F.col("zip5").alias("_c_zip"), F.col("county_geoid").alias("_c_county"))
        j = j.join(c, j.zip5 == c._c_zip, "left")
        method = F.when(county.isNotNull(), method).when(
            F.col("_c_county").isNotNull(), F.lit(HUD_CACHED)
        )
        county = F.coalesce(county, F.col("_c_county"))
    if fresh is not None:
        h = fresh.select(
            F.col("state_code").alias("_h_state"),
            F.col("zip5").alias("_h_zip"),
            F.col("county_geoid").alias("_h_county"),
        )
        j = j.join(h, (j.state_code == h._h_state) & (j.zip5 == h._h_zip), "left")
        method = F.when(county.isNotNull(), method).when(
            F.col("_h_county").isNotNull(), F.lit(HUD_FRESH)
        )
        county = F.coalesce(county, F.col("_h_county"))
    return j.select(
        *[agencies[c] for c in agencies.columns],
        county.alias("county_geoid"),
        F.col("_a_share").alias("land_share_tx"),
        F.col("_a_n").alias("n_counties_tx"),
        F.coalesce(F.col("_a_multi"), F.lit(False)).alias("is_multicounty_tx"),
        method.alias("match_method"),
    )


def pending_zips(geocoded: DataFrame) -> DataFrame:
    """Distinct usable ZIPs still without a county: the next lookup worklist."""
    return (
        geocoded.filter(F.col("zip5").isNotNull() & F.col("county_geoid").isNull())
        .select("zip5")
        .distinct()
    )


# Outcomes of the ZIP cross-check, in the order in which they are tested.
NO_AREA, BY_ZIP, SAME_COUNTY, OTHER_COUNTY, CONFLICT = "no ZIP area", "placed by ZIP", "same county", "other county of ZIP", "conflict"


def zip_cross_check(facilities: DataFrame, areas: DataFrame, relationship: DataFrame) -> DataFrame:
    """Facilities placed by county name, held against the counties of their ZIP area.

    Adds ``zip_county_geoid``, the area's primary county, and ``outcome``. A ZIP area can lie in many
    counties and a county has many areas, so each pair counts once and no facility is repeated or dropped.
    """
    primary = areas.select("state_code", F.col("zcta5").alias("zip"), F.col("county_geoid").alias("zip_county_geoid"))
    pairs = relationship.select(F.col("zcta5").alias("zip"), F.col("county_geoid").alias("geoid")).distinct().withColumn("_in_area", F.lit(True))
    found = facilities.join(primary, ["state_code", "zip"], "left").join(pairs, ["zip", "geoid"], "left")
    outcome = (
        F.when(F.col("zip_county_geoid").isNull(), NO_AREA)
        .when(F.col("geoid").isNull(), BY_ZIP)
        .when(F.col("geoid") == F.col("zip_county_geoid"), SAME_COUNTY)
        .when(F.col("_in_area"), OTHER_COUNTY)
        .otherwise(CONFLICT)
    )
    return found.select(*facilities.columns, "zip_county_geoid", outcome.alias("outcome"))


def county_spine(fips: DataFrame, state_code: str | None = "48") -> DataFrame:
    """Every county of a state (all states when None) from the published code list.

    ``county_geoid`` = state code followed by county code, as text; repeated
    code-list rows give one row.
    """
    f = fips.select("state", "state_code", "county_code", "county")
    if state_code is not None:
        f = f.filter(F.col("state_code") == state_code)
    return f.select(
        "state_code",
        F.concat(F.col("state_code"), F.col("county_code")).alias("county_geoid"),
        F.col("county").alias("county_name"),
    ).distinct()


def state_list(fips: DataFrame) -> DataFrame:
    """Distinct (state, state_code, state_name) of the published code list."""
    return fips.select("state", "state_code", "state_name").distinct()
