"""Property tests: the Spark column functions agree with plain-Python versions
on generated text full of odd characters (no-break and other Unicode spaces,
tabs, dots, hyphens, digits, accents and the missing-value tokens)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careatlas.functions import (
    clean_text,
    digits_or_null,
    extract_zip5,
    format_zip5,
    normalize_county,
    squish,
)

SPACES = " \t\n\u00a0\u2003\u3000"
PIECES = st.sampled_from(
    ["a", "B", "é", "Ñ", "x", "County", "CNTY", "county", "cnty.", ".", "-", "'", "0", "7", "12345",
     "NA", "N/A", "NULL", "null", "Mc", "St.", *SPACES]
)
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=20, max_size=60)

_WS = re.compile("[ \t\n\r\f\v\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def py_squish(s):
    return None if s is None else _WS.sub(" ", s).strip(" ")


def py_clean(s):
    t = py_squish(s)
    return None if t in ("", "NA", "N/A", "NULL") else t


def py_title(s):
    return "-".join(" ".join(w[:1].upper() + w[1:].lower() for w in part.split(" ")) for part in s.split("-"))


def py_normalize(s):
    if s is None:
        return None
    t = s.lower().replace(".", "")
    t = re.sub(r"\b(county|cnty)\b", "", t)
    t = py_title(py_squish(t))
    return t or None


def py_digits_or_null(s):
    d = re.sub(r"[^0-9]", "", s)
    return d or None


def py_zip5(s):
    d = py_digits_or_null(s)
    return None if d is None else d[:5].rjust(5, "0")


def py_first_run(s):
    m = re.search(r"[0-9]{5}", s)
    return m.group(0) if m else None


FUNCTIONS = {
    "squish": (squish, py_squish),
    "clean_text": (clean_text, py_clean),
    "normalize_county": (normalize_county, py_normalize),
    "digits_or_null": (digits_or_null, py_digits_or_null),
    "format_zip5": (format_zip5, py_zip5),
    "extract_zip5": (extract_zip5, py_first_run),
}


@settings(max_examples=6, deadline=None)
@given(texts=TEXTS)
def test_text_functions_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    cols = [fn(F.col("v")).alias(name) for name, (fn, _) in FUNCTIONS.items()]
    for text, row in zip(texts, df.select("v", *cols).collect()):
        assert row.v == text
        for name, (_, py) in FUNCTIONS.items():
            assert row[name] == py(text), (name, repr(text))


@settings(max_examples=4, deadline=None)
@given(texts=TEXTS)
def test_normalize_is_idempotent_and_clean_has_no_stray_space(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    once = df.select(normalize_county(F.col("v")).alias("n"), clean_text(F.col("v")).alias("c"))
    rows = once.select("n", normalize_county(F.col("n")).alias("n2"), "c").collect()
    for r in rows:
        assert r.n == r.n2
        if r.c is not None:
            assert r.c == r.c.strip() and "  " not in r.c
