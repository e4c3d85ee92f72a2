"""Column expressions: text cleaning, key formatting, numbers and orderings."""

from careatlas.functions.numbers import (
    guarded_ratio,
    is_finite,
    lenient_double,
    plain_double_text,
    round_half_even,
)
from careatlas.functions.ordering import first_per_group, min_by_order
from careatlas.functions.text import (
    NULL_TOKENS,
    clean_text,
    digits_only,
    digits_or_null,
    extract_zip5,
    format_geoid,
    format_zip5,
    normalize_county,
    null_tokens,
    squish,
    title_words,
    trim_blanks,
    trim_space,
)

__all__ = [
    "NULL_TOKENS",
    "clean_text",
    "digits_only",
    "digits_or_null",
    "extract_zip5",
    "first_per_group",
    "format_geoid",
    "format_zip5",
    "guarded_ratio",
    "is_finite",
    "lenient_double",
    "min_by_order",
    "normalize_county",
    "null_tokens",
    "plain_double_text",
    "round_half_even",
    "squish",
    "title_words",
    "trim_blanks",
    "trim_space",
]
