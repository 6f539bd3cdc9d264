"""Differences between two snapshots of a uniquely keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_type(in_old: Column, in_new: Column, same: Column) -> Column:
    """``insert``, ``delete`` or ``update``; NULL for a key that stayed the same or is in neither snapshot."""
    return (
        F.when(~in_old & in_new, F.lit("insert"))
        .when(in_old & ~in_new, F.lit("delete"))
        .when(in_old & in_new & ~same, F.lit("update"))
    )


def snapshot_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], attrs: Sequence[str], out: str = "change_type"
) -> DataFrame:
    """Rows inserted, deleted or updated between two snapshots.

    ``insert`` when a key is only in ``new``, ``delete`` when only in ``old``,
    ``update`` when any attribute differs (NULL equal to NULL). Unchanged keys
    are left out.
    """
    keys = list(keys)
    o = old.select(*keys, *[F.col(a).alias(f"__o_{a}") for a in attrs], F.lit(True).alias("__in_old"))
    n = new.select(*keys, *[F.col(a).alias(f"__n_{a}") for a in attrs], F.lit(True).alias("__in_new"))
    j = o.join(n, keys, "full")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"__o_{a}").eqNullSafe(F.col(f"__n_{a}"))
    kind = change_type(F.col("__in_old").isNotNull(), F.col("__in_new").isNotNull(), same)
    return j.select(*keys, kind.alias(out)).where(F.col(out).isNotNull())
