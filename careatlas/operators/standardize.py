"""Registry standardisation: header cleanup, alias resolution, cleaning, dedup.

The raw registries arrive with headers that vary between releases, values
with stray white space and several spellings of "missing". These operators
map them onto one canonical text schema per provider type.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.ordering import first_per_group
from careatlas.functions.text import (
    clean_text,
    digits_only,
    digits_or_null,
    extract_zip5,
    normalize_county,
    null_tokens,
    trim_blanks,
)

# Header aliases of each canonical column, in preference order (after
# header cleanup). The first alias present in a file's schema is used.
SNF_COLUMNS: dict[str, tuple[str, ...]] = {
    "ccn": (
        "cms_certification_number_ccn",
        "cms_certification_number",
        "provider_ccn",
        "provider_id",
        "ccn",
    ),
    "provider_name": ("provider_name", "facility_name", "name"),
    "state": ("state", "provider_state", "state_code"),
    "county_raw": ("county_parish", "county", "county_name"),
    "city": ("city", "city_town", "provider_city"),
    "zip": ("zip_code", "zip", "provider_zip_code"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon", "lng"),
}

HHA_COLUMNS: dict[str, tuple[str, ...]] = {
    "ccn": SNF_COLUMNS["ccn"],
    "provider_name": ("provider_name", "facility_name", "name"),
    "state": ("state", "provider_state", "state_code"),
    "address": ("address", "street_address", "provider_address", "address_line_1"),
    "city": ("city", "city_town", "provider_city", "city_name"),
    "zip": ("zip_code", "zip", "provider_zip_code", "zip5"),
    "phone": ("phone_number", "phone", "provider_phone", "telephone_number"),
}

SNF_CLEAN_COLUMNS = (
    "ccn", "provider_name", "state", "county_raw", "city", "zip",
    "latitude", "longitude", "county_name",
)
HHA_CLEAN_COLUMNS = ("ccn", "provider_name", "state", "address", "city", "zip", "phone")


def snake_case(name: str) -> str:
    """``City/Town`` -> ``city_town``; ``CMS Certification Number (CCN)`` ->
    ``cms_certification_number_ccn``; ``providerName`` -> ``provider_name``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake_case; repeats get ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c)
        n = seen.get(base, 0) + 1
        seen[base] = n
        names.append(base if n == 1 else f"{base}_{n}")
    return df.toDF(*names)


def resolve_columns(
    df: DataFrame,
    mapping: Mapping[str, Sequence[str]],
    required: Sequence[str] = (),
) -> list[Column]:
    """One text column per canonical name, from the first alias in the schema.

    The choice is made on the schema while the plan is built, not per row:
    a NULL in the chosen column stays NULL even when a later alias has a
    value. With no alias present the column is all NULL, unless the name is
    in ``required``, which raises.
    """
    present = set(df.columns)
    out = []
    for name, aliases in mapping.items():
        hit = next((a for a in aliases if a in present), None)
        if hit is None:
            if name in required:
                raise ValueError(f"no column for {name!r}; looked for {list(aliases)}")
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append(df[hit].cast("string").alias(name))
    return out


def _canonical(raw: DataFrame, mapping, carry: Sequence[str]) -> DataFrame:
    df = clean_column_names(raw)
    cols = resolve_columns(df, mapping)
    extra = [df[c] for c in carry if c in df.columns]
    picked = df.select(*cols, *extra)
    return picked.select(
        *[clean_text(picked[n]).alias(n) for n in mapping], *[picked[c] for c in carry if c in df.columns]
    )


def standardize_snf(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Canonical nursing-facility rows: ``SNF_CLEAN_COLUMNS`` plus ``carry``."""
    df = _canonical(raw, SNF_COLUMNS, carry)
    return df.select(
        digits_or_null(df.ccn).alias("ccn"),
        "provider_name",
        F.upper(df.state).alias("state"),
        "county_raw",
        "city",
        extract_zip5(df.zip).alias("zip"),
        "latitude",
        "longitude",
        normalize_county(df.county_raw, empty_to_null=False).alias("county_name"),
        *carry,
    )


def standardize_hha(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Canonical home-health rows: ``HHA_CLEAN_COLUMNS`` plus ``carry``."""
    df = _canonical(raw, HHA_COLUMNS, carry)
    return df.select(
        digits_or_null(df.ccn).alias("ccn"),
        "provider_name",
        F.upper(df.state).alias("state"),
        "address",
        "city",
        extract_zip5(df.zip).alias("zip"),
        digits_only(df.phone).alias("phone"),
        *carry,
    )


def filter_state(df: DataFrame, state: str, state_code: str) -> DataFrame:
    """Keep one state's rows (a NULL state never matches) and tag its code."""
    return df.filter(F.col("state") == state).select("*", F.lit(state_code).alias("state_code"))


def attach_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows of any listed state and tag each with its code.

    ``states`` may list a state with several names; each (state, state_code) counts once.
    """
    return df.join(states.select("state", "state_code").distinct(), "state", "inner")


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest ``order`` tuple, each column ascending
    with NULL last. NULL keys form one group of their own."""
    return first_per_group(df, keys, [F.col(c).asc_nulls_last() for c in order])


def registry_null_tokens(raw: DataFrame) -> DataFrame:
    """The raw registry with spaces and tabs trimmed from each text value and
    the missing-value tokens as NULL; other columns are unchanged."""
    string_cols = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    return raw.select(
        *[
            null_tokens(trim_blanks(raw[c])).alias(c) if c in string_cols else raw[c]
            for c in raw.columns
        ]
    )
