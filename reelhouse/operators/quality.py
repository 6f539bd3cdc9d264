"""Data-quality operators: duplicate splitting, rule gates, content hashes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.hashing import record_hash

# Surplus copies of one repeated row are generated in chunks of this many
# rows, so even a row repeated billions of times never builds a huge array in
# one task.
COPY_CHUNK = 100_000


def with_record_hash(df: DataFrame, cols: Sequence[str], out: str = "record_hash") -> DataFrame:
    """Add a content hash of ``cols`` that tells NULL from empty text."""
    return df.withColumn(out, record_hash(cols))


def count_copies(df: DataFrame, keys: Sequence[str] | None = None, out: str = "__copies") -> DataFrame:
    """One row per distinct key tuple (all columns by default) with its number of copies.

    Grouping uses map-side partial aggregation, so a row repeated very often
    is collapsed before the shuffle.
    """
    keys = list(keys or df.columns)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def expand_copies(counted: DataFrame, n_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Emit each row ``n_col`` times, spreading large counts over many tasks."""
    n = F.col(n_col)
    chunks = counted.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    sized = chunks.withColumn(
        "__size", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * F.lit(chunk))
    )
    spread = sized.repartition("__chunk", *[c for c in counted.columns if c != n_col][:1])
    out = spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))))
    return out.drop("__chunk", "__size", "__i", n_col)


def split_counted(counted: DataFrame, n_col: str) -> tuple[DataFrame, DataFrame]:
    """Unique rows and surplus copies from the output of :func:`count_copies`."""
    cols = [c for c in counted.columns if c != n_col]
    unique = counted.select(*cols)
    surplus = expand_copies(counted.withColumn(n_col, F.col(n_col) - 1), n_col)
    return unique, surplus.select(*cols)


def split_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first copy of each row and the surplus copies.

    Rows are equal when all ``keys`` (default: all columns) are equal, NULL
    equal to NULL. The two outputs together hold exactly the input rows.
    When ``keys`` is a subset, the kept copy is the least row of its group.
    """
    cols = df.columns
    if keys is None or list(keys) == cols:
        return split_counted(count_copies(df, cols, "__copies"), "__copies")
    keys = list(keys)
    rest = [c for c in cols if c not in keys]
    first = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__first"))
    unique = first.select(*keys, "__first.*").select(*cols)
    counted = count_copies(df, cols, "__copies")
    marked = counted.join(
        first.select(*keys, F.lit(1).alias("__is_first"), *[F.col(f"__first.{c}").alias(f"__f_{c}") for c in rest]),
        keys,
        "left",
    )
    is_first = F.lit(True)
    for c in rest:
        is_first = is_first & F.col(c).eqNullSafe(F.col(f"__f_{c}"))
    surplus_n = F.when(is_first, F.col("__copies") - 1).otherwise(F.col("__copies"))
    surplus = expand_copies(marked.select(*cols, surplus_n.alias("__copies")), "__copies")
    return unique, surplus.select(*cols)


def quality_gate(df: DataFrame, rules: Mapping[str, Column], out: str = "failed_rules") -> DataFrame:
    """Add the sorted names of failed rules and a ``passed`` flag.

    A rule fails when its expression is false or NULL.
    """
    failed = F.array(
        *[F.when(~F.coalesce(expr, F.lit(False)), F.lit(name)) for name, expr in rules.items()]
    )
    names = F.array_sort(F.array_compact(failed))
    return df.withColumn(out, names).withColumn("passed", F.size(F.col(out)) == 0)


def reconcile_counts(stages: Sequence[tuple[str, str | None, DataFrame]], key: str) -> DataFrame:
    """Distinct ``key`` values per stage and how many of the parent's the stage lost.

    ``stages`` lists ``(stage, parent_stage, frame)``; each frame is reduced to
    its distinct non-NULL keys.
    """
    ids = {name: frame.select(key).where(F.col(key).isNotNull()).distinct() for name, _, frame in stages}
    rows = None
    for name, parent, _ in stages:
        here = ids[name].select(key, F.lit(True).alias("__here"))
        if parent is None:
            row = here.agg(
                F.count(F.lit(1)).alias("titles"), F.lit(None).cast("bigint").alias("lost")
            )
        else:
            before = ids[parent].select(key, F.lit(True).alias("__before"))
            both = before.join(here, key, "full")
            row = both.agg(
                F.count_if(F.col("__here").isNotNull()).alias("titles"),
                F.count_if(F.col("__before").isNotNull() & F.col("__here").isNull()).alias("lost"),
            )
        row = row.select(
            F.lit(name).alias("stage"),
            F.lit(parent).cast("string").alias("parent_stage"),
            F.col("titles"),
            F.col("lost").cast("bigint").alias("lost"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
