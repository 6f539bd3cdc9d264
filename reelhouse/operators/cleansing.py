"""Projection, filtering and cleansing operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import (
    MISSING_TOKEN,
    null_if_missing,
    parse_decimal,
    parse_int,
    strip_list_markup,
    trim_spaces,
    two_letter_code,
)


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, order and rename the listed columns (``{source: target}``)."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert column types; ``strict`` fails on bad values, otherwise they become NULL."""
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def parse_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strictly parse text columns into integer types; anything else is NULL."""
    return df.withColumns({c: parse_int(c, t) for c, t in types.items()})


def parse_decimals(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strictly parse text columns into fractional types."""
    return df.withColumns({c: parse_decimal(c, t) for c, t in types.items()})


def null_sentinel(df: DataFrame, cols: Sequence[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Turn cells exactly equal to ``token`` into NULL, in ``cols`` only."""
    if token == MISSING_TOKEN:
        return df.withColumns({c: null_if_missing(c) for c in cols})
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in cols})


def strip_markup(df: DataFrame, col: str) -> DataFrame:
    """Delete list markup characters ``[``, ``]`` and ``"`` from a column."""
    return df.withColumn(col, strip_list_markup(col))


def split_first(df: DataFrame, col: str, sep: str, names: tuple[str, str]) -> DataFrame:
    """Split at the first ``sep`` into two columns; the second keeps the remainder.

    Without a separator the first column takes the whole value and the second
    is NULL.
    """
    c = F.col(col)
    pos = F.instr(c, sep)
    head = F.when(pos == 0, c).otherwise(F.expr(f"substring(`{col}`, 1, instr(`{col}`, '{sep}') - 1)"))
    tail = F.when(pos > 0, F.expr(f"substring(`{col}`, instr(`{col}`, '{sep}') + {len(sep)})"))
    return df.withColumns({names[0]: head, names[1]: tail})


def drop_blank_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row only when all listed columns are NULL."""
    return df.dropna(how="all", subset=list(cols))


def normalize_code(df: DataFrame, col: str, case: str) -> DataFrame:
    """Keep exactly two ASCII letters folded to ``case``; anything else is NULL."""
    return df.withColumn(col, two_letter_code(col, case))


def normalize_text(df: DataFrame, cols: Sequence[str], case: str | None = None) -> DataFrame:
    """Trim outer spaces and optionally fold case."""
    def fold(c: Column) -> Column:
        if case == "lower":
            return F.lower(c)
        if case == "upper":
            return F.upper(c)
        return c

    return df.withColumns({c: fold(trim_spaces(c)) for c in cols})


def filter_range_or_null(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range filter that keeps NULLs."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(c.isNull() | cond)


def require_present(df: DataFrame, cols: Sequence[str], reject_blank: bool = False) -> DataFrame:
    """Reject rows with NULL (and optionally blank or missing-token) values."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if reject_blank:
            cond = cond & (trim_spaces(c) != "") & (F.col(c) != F.lit(MISSING_TOKEN))
    return df.where(cond)


def explode_list(df: DataFrame, col: str, out: str, outer: bool = True, sep: str = ",") -> DataFrame:
    """One row per ``sep``-separated item, untrimmed, repeats kept.

    The outer form keeps one row with a NULL item for a NULL list.
    """
    items = F.split(F.col(col), sep, -1)
    exploded = F.explode_outer(items) if outer else F.explode(items)
    return df.withColumn(out, exploded)


def list_items(col: str | Column, sep: str = ",") -> Column:
    """Distinct trimmed non-blank items of a list column, as an array."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(F.split(c, sep, -1), lambda x: F.btrim(x, F.lit(" ")))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def lookup(df: DataFrame, **equals) -> DataFrame:
    """Equality slice: ``lookup(df, title_type="movie")``."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)
