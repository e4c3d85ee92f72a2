"""Column functions on small hand-built values, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careatlas.functions import (
    clean_text,
    digits_only,
    digits_or_null,
    extract_zip5,
    format_geoid,
    format_zip5,
    normalize_county,
    plain_double_text,
    round_half_even,
    squish,
    title_words,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_tokens_and_whitespace(spark):
    values = ["NA", "N/A", "NULL", "", "  NA\t", "null", "n/a", " a\u00a0\u00a0b\tc ", None, "N A"]
    assert one_col(spark, values, clean_text) == [
        None, None, None, None, None, "null", "n/a", "a b c", None, "N A",
    ]


def test_squish_unicode_spaces(spark):
    assert one_col(spark, ["\u2003x\u3000 y\n"], squish) == ["x y"]


def test_digits(spark):
    assert one_col(spark, ["045-E12", "--", "'12 3"], digits_only) == ["04512", "", "123"]
    assert one_col(spark, ["045-E12", "--", None], digits_or_null) == ["04512", None, None]


def test_extract_zip5(spark):
    values = ["75001-1234", "750011234", "7501", "TX 75002", "75003.0", None]
    assert one_col(spark, values, extract_zip5) == ["75001", "75001", None, "75002", "75003", None]


def test_format_zip5(spark):
    values = ["501", "75001-1234", "abc", "", None, "1234"]
    assert one_col(spark, values, format_zip5) == ["00501", "75001", None, None, None, "01234"]


def test_format_geoid_pads_never_cuts(spark):
    assert one_col(spark, ["1001", "48001", "480011"], format_geoid) == ["01001", "48001", "480011"]


def test_title_words_split_at_spaces_and_hyphens(spark):
    values = ["miami-dade", "MCLENNAN", "st xxx", "o'brien", "élan vital", ""]
    assert one_col(spark, values, title_words) == [
        "Miami-Dade", "Mclennan", "St Xxx", "O'brien", "Élan Vital", "",
    ]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("EL  PASO COUNTY", "El Paso"),
        ("Harris Cnty.", "Harris"),
        ("County", None),
        ("St. Xxx", "St Xxx"),
        ("xxx-yyy county", "Xxx-Yyy"),
        ("McXxx", "Mcxxx"),
        ("countyline", "Countyline"),
        (None, None),
    ],
)
def test_normalize_county(spark, raw, expected):
    assert one_col(spark, [raw], normalize_county) == [expected]


def test_normalize_county_keeps_empty_in_ingest_form(spark):
    assert one_col(spark, ["County."], lambda c: normalize_county(c, empty_to_null=False)) == [""]


def test_round_half_even_on_binary_value(spark):
    # 0.125 is exact in binary, so it rounds to even; 1.005 is stored below the half.
    got = one_col(spark, [0.125, 0.375, 1.005, -0.125, None], lambda c: round_half_even(c, 2), "double")
    assert got == [0.12, 0.38, 1.0, -0.12, None]


def test_plain_double_text(spark):
    got = one_col(spark, [1.0, 0.594195, 0.000675, 1e-05, None], plain_double_text, "double")
    assert got == ["1.0", "0.594195", "0.000675", "0.00001", None]
    for text in got[:4]:
        assert float(text) in (1.0, 0.594195, 0.000675, 1e-05)
