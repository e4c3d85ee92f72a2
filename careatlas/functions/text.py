"""Text cleaning and key formatting as native Spark column expressions.

All functions take and return ``Column`` objects, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that registry exports use for a missing value (exact case).
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# One run of white space, Unicode-aware (no-break spaces, tabs, line breaks).
_WHITESPACE_RUN = r"(?U)\s+"

# Words dropped from county names before matching: "county" and its abbreviation.
_COUNTY_WORDS = r"(?U)\b(county|cnty)\b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), _WHITESPACE_RUN, " "))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Turn the missing-value tokens into NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


# A raw value that squishes to a missing-value token: the token (or nothing)
# between runs of white space. Squishing only changes white space, so this
# test on the raw value is exact.
_BLANK_OR_TOKEN = r"(?U)^\s*(NA|N/A|NULL)?\s*$"


def clean_text(c: Column | str) -> Column:
    """Squish white space, then map the missing-value tokens to NULL.

    The token test runs on the raw value, so the squish itself is evaluated
    once per value (Spark does not share work between a condition and a
    branch of ``CASE``).
    """
    c = _col(c)
    return F.when(c.rlike(_BLANK_OR_TOKEN), F.lit(None).cast("string")).otherwise(squish(c))


def trim_space(c: Column | str) -> Column:
    """Trim white space (any Unicode space, tab or line break) from both ends only."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def trim_blanks(c: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs only; inner text is kept."""
    return F.trim(_col(c), F.lit(" \t"))


def digits_only(c: Column | str) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def extract_zip5(c: Column | str) -> Column:
    """The first run of five consecutive digits, else NULL."""
    return F.regexp_substr(_col(c), F.lit(r"[0-9]{5}"))


def digits_or_null(c: Column | str) -> Column:
    """Digits only; NULL when the value holds no digit at all."""
    c = _col(c)
    return F.when(c.rlike("[0-9]"), digits_only(c))


def format_zip5(c: Column | str) -> Column:
    """Digits only, empty to NULL, cut to five characters, left-padded with zeros."""
    return F.lpad(digits_or_null(c), 5, "0")


def format_geoid(c: Column | str, width: int = 5) -> Column:
    """Left-pad a county code with zeros to ``width``; a longer code is never cut."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def title_words(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words are split at spaces and at hyphens, so ``miami-dade`` gives
    ``Miami-Dade``. Casing follows Unicode rules. ``initcap`` starts words
    only after spaces, so a space is put after every hyphen first and taken
    out again afterwards; all three steps stay inside generated code.
    """
    spaced = F.replace(_col(c), F.lit("-"), F.lit("- "))
    return F.replace(F.initcap(spaced), F.lit("- "), F.lit("-"))


def normalize_county(c: Column | str, empty_to_null: bool = True) -> Column:
    """Matching form of a county name.

    Lower-case, drop dots, drop the whole words ``county`` and ``cnty``,
    squish white space, title-case each word. With ``empty_to_null`` an
    empty result becomes NULL; the ingest form keeps it as ``''``.
    """
    s = F.lower(_col(c))
    s = F.regexp_replace(s, r"\.", "")
    s = F.regexp_replace(s, _COUNTY_WORDS, "")
    s = title_words(squish(s))
    if empty_to_null:
        s = F.nullif(s, F.lit(""))
    return s
