"""Text cleansing expressions for raw feed cells.

Feeds are read as text. A cell equal to the two characters backslash and
``N`` means "missing". Numbers are parsed strictly: after removing outer space
characters a cell must be an optional minus sign followed by ASCII digits
(integers) or digits with an optional fractional part (decimals). Spark's own
casts are more lenient (they accept ``+5`` and trim tabs), so the shape is
checked with a regular expression first and only then cast with ``try_cast``,
which also turns out-of-range values into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character token the feeds use for a missing value: backslash, N.
MISSING_TOKEN = "\\N"

# Java regular expressions; \z anchors at the very end, unlike $ which also
# accepts a trailing newline.
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TWO_LETTERS_PATTERN = r"^[A-Za-z]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only (tabs are kept)."""
    return F.btrim(_col(c), F.lit(" "))


def is_missing(c: str | Column) -> Column:
    """True when the cell is NULL or exactly the missing token."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TOKEN))


def null_if_missing(c: str | Column) -> Column:
    """NULL for the missing token, the cell unchanged otherwise."""
    return F.nullif(_col(c), F.lit(MISSING_TOKEN))


def strict_int_text(c: str | Column) -> Column:
    """True when the trimmed cell is an optional minus and ASCII digits."""
    return trim_spaces(c).rlike(INT_PATTERN)


def decimal_text(c: str | Column) -> Column:
    """True when the trimmed cell is a plain decimal number."""
    return trim_spaces(c).rlike(DECIMAL_PATTERN)


def parse_int(c: str | Column, type_name: str = "int") -> Column:
    """Strictly parse an integer cell into ``type_name``; NULL when it does not fit."""
    t = trim_spaces(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast(type_name))


def parse_decimal(c: str | Column, type_name: str = "double") -> Column:
    """Strictly parse a decimal cell (``7.5``, ``-3``) into ``type_name``."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


def strip_list_markup(c: str | Column) -> Column:
    """Delete every ``[``, ``]`` and ``"`` character, wherever it stands."""
    return F.translate(_col(c), '[]"', "")


def two_letter_code(c: str | Column, case: str) -> Column:
    """Keep a code of exactly two ASCII letters in the given case, else NULL.

    No trimming: `` US`` and ``U S`` are rejected. ``case`` is ``upper`` or
    ``lower``.
    """
    c = _col(c)
    folded = F.upper(c) if case == "upper" else F.lower(c)
    return F.when((F.length(c) == 2) & c.rlike(TWO_LETTERS_PATTERN), folded)
