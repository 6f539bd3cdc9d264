"""Column-level helpers built only from Spark's built-in expressions."""

from reelhouse.functions.text import (
    MISSING_TOKEN,
    decimal_text,
    is_missing,
    null_if_missing,
    parse_decimal,
    parse_int,
    strict_int_text,
    strip_list_markup,
    trim_spaces,
    two_letter_code,
)
from reelhouse.functions.hashing import record_hash

__all__ = [
    "MISSING_TOKEN",
    "decimal_text",
    "is_missing",
    "null_if_missing",
    "parse_decimal",
    "parse_int",
    "record_hash",
    "strict_int_text",
    "strip_list_markup",
    "trim_spaces",
    "two_letter_code",
]
