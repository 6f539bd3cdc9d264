"""Type-2 history operators: version numbers, validity intervals, change detection.

Each entity's versions are ordered inside a window partitioned by the entity
key, so the work is spread over entities. Sorting a partition spills to disk,
so an entity with very many versions slows one task down but cannot exhaust
its memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def validity_intervals(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: Sequence[str] = (),
    start: str = "effective_start_date",
    end: str = "effective_end_date",
    current: str = "is_current_flag",
    version: str = "version_number",
) -> DataFrame:
    """Number versions and give each a half-open validity interval.

    Versions are ordered by ``ts`` and then ``tiebreak`` (ascending, NULLs
    first). The start is the UTC date of ``ts``; the end is the next
    version's start (NULL for the newest, which gets the current flag 1).
    Input that is already partitioned by ``key`` is not shuffled again.
    """
    w = Window.partitionBy(key).orderBy(*_order([ts, *tiebreak]))
    start_date = utc_date(F.col(ts))
    return df.select(
        "*",
        start_date.alias(start),
        F.lead(start_date).over(w).alias(end),
        F.when(F.lead(F.lit(1)).over(w).isNull(), 1).otherwise(0).alias(current),
        F.row_number().over(w).cast("int").alias(version),
    )


def same_as_previous(key: str, order: Sequence[Column], attrs: Sequence[str]) -> Column:
    """True when every attribute equals the previous row's (NULL equal to NULL)."""
    w = Window.partitionBy(key).orderBy(*order)
    cond = F.lag(F.lit(1)).over(w).isNotNull()
    for a in attrs:
        cond = cond & F.col(a).eqNullSafe(F.lag(F.col(a)).over(w))
    return cond


def keep_changes(df: DataFrame, key: str, order: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Drop rows whose attributes repeat those of the previous row of the same key in ``order``."""
    same = same_as_previous(key, _order(order), attrs)
    return df.withColumn("__same", same).where(~F.col("__same")).drop("__same")
