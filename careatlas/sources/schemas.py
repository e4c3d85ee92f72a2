"""Declared schemas of the landed tables, for readers that must not infer them."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


HHA_REGISTRY = StructType(
    _text(
        "cms_certification_number_ccn", "provider_name", "state", "address", "city_town", "zip",
        "telephone_number", "type_of_ownership", "certification_date",
        "quality_of_patient_care_star_rating", "processing_date", "source_file",
    )
    + [StructField("loaded_at", TimestampType(), True)]
)

SNF_REGISTRY = StructType(
    _text(
        "cms_certification_number_ccn", "provider_name", "provider_address", "city_town", "state",
        "zip_code", "telephone_number", "county_parish", "ownership_type",
        "number_of_certified_beds", "latitude", "longitude", "processing_date",
    )
    + [StructField("loaded_at", TimestampType(), True)]
)

HUD_RESPONSES = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("query_zip", StringType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

HUD_CACHE = StructType(_text("zip5", "county_geoid", "hud_tot_ratio", "match_source", "retrieval_date"))

COUNTY_BOUNDARIES = StructType(
    _text("GEOID", "STATEFP", "COUNTYFP", "NAME", "NAMELSAD")
    + [
        StructField("ALAND", LongType(), True),
        StructField("AWATER", LongType(), True),
        StructField("geometry", BinaryType(), True),
    ]
)

FIPS_CODES = StructType(_text("state", "state_code", "state_name", "county_code", "county"))

ZCTA_COUNTY_REL = StructType(
    [
        StructField("OID_ZCTA5_20", LongType(), True),
        StructField("GEOID_ZCTA5_20", StringType(), True),
        StructField("NAMELSAD_ZCTA5_20", StringType(), True),
        StructField("AREALAND_ZCTA5_20", LongType(), True),
        StructField("AREAWATER_ZCTA5_20", LongType(), True),
        StructField("OID_COUNTY_20", LongType(), True),
        StructField("GEOID_COUNTY_20", StringType(), True),
        StructField("NAMELSAD_COUNTY_20", StringType(), True),
        StructField("AREALAND_COUNTY_20", LongType(), True),
        StructField("AREAWATER_COUNTY_20", LongType(), True),
        StructField("AREALAND_PART", DoubleType(), True),
        StructField("AREAWATER_PART", DoubleType(), True),
    ]
)

ACS_COUNTY = StructType(
    _text("GEOID", "NAME")
    + [StructField("acs_year", IntegerType(), True)]
    + [StructField(c, DoubleType(), True) for c in ("DP05_0001E", "DP05_0001M", "DP05_0024E", "DP05_0024M")]
)

COUNTY_ALIASES = StructType(_text("from_name", "to_name"))

# Declared layout of every input table, by table name.
TABLES = {
    "hha_registry": HHA_REGISTRY,
    "snf_registry": SNF_REGISTRY,
    "hud_responses": HUD_RESPONSES,
    "hud_cache": HUD_CACHE,
    "county_boundaries": COUNTY_BOUNDARIES,
    "fips_codes": FIPS_CODES,
    "zcta_county_rel": ZCTA_COUNTY_REL,
    "acs_county": ACS_COUNTY,
    "county_aliases": COUNTY_ALIASES,
}
