"""Upkeep of the lists that placing providers relies on: county aliases and cached ZIP lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.ordering import first_per_group


def alias_suggestions(facilities: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The official county nearest to each typed county name that matched none.

    ``facilities`` are placed by name (``state, state_code, county_name, geoid``). Distance is the number of
    characters to insert, delete or replace, whatever their case. Of several counties at the same distance the
    lowest code is suggested, and ``n_nearest`` tells how many there are. A name in a state without counties
    keeps its row, with 0 and NULLs.

    Facilities are counted per name before they meet the counties, so a common misspelling is one row.
    """
    keys = ["state", "state_code", "county_name"]
    names = facilities.filter(F.col("geoid").isNull() & F.col("county_name").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    official = crosswalk.filter(F.col("county_name").isNotNull()).select(
        "state_code", F.lower("county_name").alias("_official"), F.struct("geoid", "county_name_official").alias("county"))
    compared = names.join(official, "state_code", "left").withColumn("distance", F.levenshtein(F.lower("county_name"), F.col("_official")))
    by_distance = compared.groupBy(*keys, "n", "distance").agg(F.count("county").alias("n_nearest"), F.min("county").alias("county"))
    nearest = by_distance.groupBy(*keys, "n").agg(F.min(F.struct("distance", "county", "n_nearest")).alias("best"))
    return nearest.select(
        "state", "county_name", "n", "best.distance", F.col("best.county.geoid").alias("suggested_geoid"),
        F.col("best.county.county_name_official").alias("suggested_name"), "best.n_nearest")


def contradicted_lookups(cache: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cached ZIPs that the newest reply since their retrieval puts in another county.

    ``candidates`` has the counties of every reply with its ``requested_at``. The newest reply for a ZIP
    decides (of several, the one with the highest id), with the county that holds most of the ZIP's addresses.
    If that reply isn't newer than the cached row, none is, so one candidate per ZIP is enough for the join.
    """
    newest = first_per_group(candidates, ["zip5"], [
        F.col("requested_at").desc_nulls_last(), F.col("response_id").desc_nulls_last(),
        F.col("tot_ratio").desc_nulls_last(), F.col("res_ratio").desc_nulls_last(), F.col("county_geoid").asc(),
    ]).select("zip5", F.col("county_geoid").alias("reply_county_geoid"), "response_id", F.date_format("requested_at", "yyyy-MM-dd").alias("_day"))
    later = (F.col("_day") > F.col("retrieval_date")) & (F.col("reply_county_geoid") != F.col("county_geoid"))
    return cache.join(newest, "zip5").filter(later).select(
        "zip5", F.col("county_geoid").alias("cached_county_geoid"), "retrieval_date", "reply_county_geoid", "response_id")
