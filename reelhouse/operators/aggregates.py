"""Aggregation operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projection."""
    return df.select(*cols).distinct()


def collapse_list(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Undo an explode: a sorted, de-duplicated comma string per key (``''`` when all NULL)."""
    return df.groupBy(*keys).agg(
        F.concat_ws(",", F.array_sort(F.collect_set(col))).alias(out or col)
    )


def rollup_entity(
    df: DataFrame,
    key: str,
    pick: dict[str, str],
    sets: dict[str, str],
) -> DataFrame:
    """One row per entity: the greatest value of each ``pick`` column and
    sorted, de-duplicated comma lists of each ``sets`` column.

    ``pick`` and ``sets`` map output names to input columns. NULL items are
    ignored; an entity with none gets ``''``.
    """
    return df.groupBy(key).agg(
        *[F.max(c).alias(out) for out, c in pick.items()],
        *[F.concat_ws(",", F.array_sort(F.collect_set(c))).alias(out) for out, c in sets.items()],
    )


def classify_source(df: DataFrame, key: str, tag: str, out: str, both: str = "both") -> DataFrame:
    """Label each key with its single tag, or ``both`` when several tags hold it."""
    return df.groupBy(key).agg(
        F.when(F.min(tag) != F.max(tag), F.lit(both)).otherwise(F.min(tag)).alias(out)
    )


def weighted_mean(value: str, weight: str):
    """``sum(value * weight) / sum(weight)`` in doubles, without rounding; NULL for zero weight."""
    v, w = F.col(value).cast("double"), F.col(weight).cast("double")
    both = v.isNotNull() & w.isNotNull()
    total = F.sum(F.when(both, w))
    return F.when(total != 0, F.sum(F.when(both, v * w)) / total)
