"""Numeric helpers: lenient parsing, guarded ratios, rounding, finite tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Read a value as a double; NULL when it does not parse (never an error)."""
    return _col(c).try_cast("double")


def guarded_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` when ``den > 0``, else NULL.

    The division happens before the scaling, which keeps rates bit-for-bit
    equal to the usual ``count / population * 10000`` formula.
    """
    num, den = _col(num), _col(den)
    ratio = num / den
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(den > 0, ratio)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even on the binary value."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def is_finite(c: Column | str) -> Column:
    """True for a value that is not NULL, not NaN and not infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def plain_double_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double, written without an exponent.

    Spark prints doubles below 1e-3 in scientific form (``6.75E-4``); such
    values are rewritten as plain decimals (``0.000675``). NULL stays NULL.
    """
    s = _col(c).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]*)E-([0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), r"0+$", "")
    exp = F.regexp_extract(s, sci, 4).cast("int")
    plain = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), exp - 1), lead, frac)
    return F.when(s.rlike(sci), plain).otherwise(s)
