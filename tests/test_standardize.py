"""Registry standardisation: header cleanup, aliases, cleaning and dedup."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from careatlas.operators import standardize


def test_snake_case_headers():
    assert standardize.snake_case("CMS Certification Number (CCN)") == "cms_certification_number_ccn"
    assert standardize.snake_case("County/Parish") == "county_parish"
    assert standardize.snake_case("City/Town") == "city_town"


def test_clean_column_names_makes_unique(spark):
    df = spark.createDataFrame([("a", "b")], "`Zip Code` string, `ZIP code` string")
    assert standardize.clean_column_names(df).columns == ["zip_code", "zip_code_2"]


def test_resolve_columns_takes_first_alias_in_schema(spark):
    df = spark.createDataFrame([(None, "75001")], "zip_code string, zip string")
    cols = standardize.resolve_columns(df, {"zip": ("zip_code", "zip"), "city": ("city",)})
    row = df.select(*cols).collect()[0]
    # The first alias present wins even when its value is NULL; a missing column is all NULL.
    assert row.zip is None and row.city is None


def test_resolve_columns_required_missing_fails(spark):
    df = spark.createDataFrame([("x",)], "other string")
    with pytest.raises(ValueError):
        standardize.resolve_columns(df, {"zip": ("zip",)}, required=("zip",))


def registry(spark, rows):
    cols = "cms_certification_number_ccn string, provider_name string, state string, address string, city_town string, zip string, telephone_number string"
    return spark.createDataFrame(rows, cols)


def test_standardize_hha_and_state_filter(spark):
    # Made-up registry rows with the kinds of dirt the exports carry.
    raw = registry(spark, [
        ("'45-7001", " Acme\u00a0Home  Care ", " tx ", "1 Main St", "Austin", "TX 78701-1234", "--"),
        ("457002", "Beta", "Texas", "2 Main", "Austin", "7870", "NA"),
        ("--", "Gamma", "TX", None, "NULL", "78702.0", "(555) 010-0000"),
        ("457003", "Delta", None, "3 Main", "Austin", "78703", ""),
    ])
    std = standardize.standardize_hha(raw)
    out = standardize.filter_state(std, "TX", "48").orderBy("provider_name").collect()
    assert [(r.ccn, r.provider_name, r.zip, r.phone, r.city) for r in out] == [
        ("457001", "Acme Home Care", "78701", "", "Austin"),
        (None, "Gamma", "78702", "5550100000", None),
    ]


def test_dedup_lowest_name_null_last_and_null_ids_collapse(spark):
    # Made-up provider rows: one id listed three times, and three rows without an id.
    rows = spark.createDataFrame(
        [
            Row(ccn="1", provider_name="B", state="TX", zip="1"),
            Row(ccn="1", provider_name="A", state="TX", zip="2"),
            Row(ccn="1", provider_name=None, state="TX", zip="0"),
            Row(ccn=None, provider_name="Z", state="TX", zip="1"),
            Row(ccn=None, provider_name="Y", state="TX", zip="1"),
            Row(ccn=None, provider_name="Y", state="TX", zip=None),
        ],
        "ccn string, provider_name string, state string, zip string",
    )
    out = standardize.dedup_first(rows, ["ccn"], ["provider_name", "state", "zip"]).collect()
    got = sorted((r.ccn or "", r.provider_name, r.zip) for r in out)
    assert got == [("", "Y", "1"), ("1", "A", "2")]


def test_registry_null_tokens_trims_only_spaces_and_tabs(spark):
    raw = spark.createDataFrame([(" NA\t", " a  b ", "null", None)], "a string, b string, c string, d string")
    r = standardize.registry_null_tokens(raw).collect()[0]
    assert (r.a, r.b, r.c, r.d) == (None, "a  b", "null", None)
