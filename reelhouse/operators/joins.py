"""Join operators used to enrich rows and resolve surrogate keys.

No join here forces a broadcast of data whose size grows with the catalogue.
Spark's adaptive execution measures each side at run time and broadcasts it
only when it is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise it
falls back to a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import trim_spaces


def enrich(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Add optional attributes from ``other``; unmatched rows are kept."""
    return df.join(other, on, "left")


def resolve_keys(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    """Swap natural keys for surrogate keys with inner joins, in the given order."""
    out = fact
    for dim, cond in lookups:
        out = out.join(dim, cond, "inner")
    return out


def join_in_ranges(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner join to a dimension that is unique on ``on``, leaving the rows partitioned by ranges of ``on``.

    A join hashes its keys, so ranking its result by the same key shuffles
    every row again. Here both sides are dealt by range together, and each
    row takes over the columns of the dimension row it meets there. The first
    of those columns must never be NULL.
    """
    added = [c for c in dim.columns if c != on]
    both = dim.withColumn("__row", F.lit(False)).unionByName(
        df.where(F.col(on).isNotNull()).withColumn("__row", F.lit(True)), allowMissingColumns=True
    )
    same = Window.partitionBy(on)
    met = both.repartitionByRange(on).select(
        "__row", *df.columns, *[F.max(c).over(same).alias(c) for c in added]
    )
    return met.where(F.col("__row") & F.col(added[0]).isNotNull()).drop("__row")


def join_current(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join to the current version of a type-2 dimension."""
    return df.join(dim.where(F.col("is_current_flag") == 1), on, "inner")


def loose_key(c: str | Column) -> Column:
    """Join key that ignores case and outer spaces."""
    return F.lower(trim_spaces(c))


def join_normalized(df: DataFrame, dim: DataFrame, left: str, right: str) -> DataFrame:
    """Inner join where the text keys match ignoring case and outer spaces."""
    a = df.withColumn("__lk", loose_key(left))
    b = dim.withColumn("__rk", loose_key(right))
    return a.join(b, a["__lk"] == b["__rk"], "inner").drop("__lk", "__rk")


def keep_known(df: DataFrame, codes: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows whose ``left`` code exists in ``codes[right]`` (semi join, no fan-out)."""
    return df.join(codes.select(F.col(right).alias("__code")), F.col(left) == F.col("__code"), "left_semi")


def missing_keys(df: DataFrame, dim: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct non-NULL ``left`` values absent from ``dim[right]``."""
    keys = df.select(left).where(F.col(left).isNotNull()).distinct()
    ref = dim.select(F.col(right).alias("__ref")).where(F.col("__ref").isNotNull())
    return keys.join(ref, keys[left] == ref["__ref"], "left_anti")
