"""Gap-free dense surrogate keys computed in parallel.

``dense_rank().over(Window.orderBy(...))`` has no partition clause, so Spark
moves every row into a single task. :func:`dense_key` gives the same numbers
while keeping the work spread out:

1. take the distinct key tuples (map-side partial aggregation collapses hot
   keys before the shuffle);
2. range-partition them on the key order and sort within each partition;
3. record each row's partition id and position inside its partition, and
   write the result as a table in the shared folder - range bounds are
   sampled, so a recomputation could draw different partitions and the
   numbering must not change; the stored table also cuts the lineage;
4. add the number of tuples in all earlier partitions (a table with one row
   per partition, so broadcasting it is bounded by the partition count);
5. join the key back to the input rows with NULL-safe equality.

Where no key holds many rows, the rows themselves are range-partitioned and
gathered into one list per key, which saves the join: each row is then
shuffled once. :func:`number_ranges` does the same for rows that an earlier
step has already range-partitioned.

Keys are INT, start at 1 and follow ascending order with NULLs first; text
compares by code point because Spark orders strings by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.sinks import TABLE_OPTIONS
from reelhouse.sources.workspace import new_run_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_POSITION_BITS = (1 << 33) - 1

_PID = "__key_pid"
_POS = "__key_pos"
_ROWS = "__key_rows"


def _ranged(df: DataFrame, order_cols: Sequence[str], num_partitions: int | None) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)


def _ranked(keys: DataFrame, order_cols: Sequence[str], num_partitions: int | None) -> DataFrame:
    return _positions(_ranged(keys, order_cols, num_partitions), order_cols)


def _positions(ranged: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    return (
        ranged.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_cols])
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)))
    )


def _freeze(ranked: DataFrame) -> DataFrame:
    """Store the numbered rows once and read them back."""
    path = new_run_dir(ranked.sparkSession, "dense-key")
    ranked.write.options(**TABLE_OPTIONS).parquet(path)
    return ranked.sparkSession.read.schema(ranked.schema).parquet(path)


def _with_offsets(ranked: DataFrame, name: str) -> DataFrame:
    """Add the number of rows in earlier partitions to each row's position."""
    counts = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        ranked.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__offset") + F.col(_POS) + F.lit(1)).cast("int"))
        .drop(_PID, _POS, "__offset")
    )


def dense_key(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    distinct_input: bool = False,
    num_partitions: int | None = None,
    not_null: bool = False,
    few_repeats: bool = False,
) -> DataFrame:
    """Add ``name``: the dense rank of ``order_cols`` over the whole DataFrame.

    Set ``distinct_input`` when the rows are already unique on ``order_cols``;
    the rows are then ranked directly and no join back is needed. Set
    ``not_null`` when no key column can be NULL, so the join back can use
    plain equality. Set ``few_repeats`` when no key holds many rows: all rows
    of a key then meet in one task.
    """
    order_cols = list(order_cols)
    if distinct_input:
        return _with_offsets(_freeze(_ranked(df, order_cols, num_partitions)), name)
    if few_repeats:
        return number_ranges(_ranged(df, order_cols, num_partitions), order_cols, name)
    # The rows are read twice (distinct keys, then the join back); storing
    # them once keeps their upstream joins from running twice.
    rows = _freeze(df)
    keys = rows.select(*order_cols).distinct()
    ranked = _freeze(_ranked(keys, order_cols, num_partitions))
    numbered = _with_offsets(ranked, name)
    renamed = numbered.select(
        *[F.col(c).alias(f"__k_{c}") for c in order_cols], F.col(name)
    )
    cond = None
    for c in order_cols:
        left, right = rows[c], renamed[f"__k_{c}"]
        term = (left == right) if not_null else left.eqNullSafe(right)
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, "inner")
    return joined.drop(*[f"__k_{c}" for c in order_cols])


def number_ranges(ranged: DataFrame, order_cols: Sequence[str], name: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the dense rank of ``order_cols``, to rows that are already range-partitioned.

    The ranges must be those of the first columns of ``order_cols``. The rows
    are not shuffled again: those of one key are gathered into a list where
    they are, so no key may hold many. Columns in ``leave_out`` only help to
    order the rows and are dropped.
    """
    rest = [c for c in ranged.columns if c not in order_cols]
    # Without other columns a list of constants still tells how often a key occurs.
    row = F.struct(*(rest or [F.lit(0).alias(_ROWS)]))
    gathered = ranged.groupBy(*order_cols).agg(F.collect_list(row).alias(_ROWS))
    ranked = _freeze(_positions(gathered, order_cols).drop(*leave_out))
    kept = [c for c in ranged.columns if c not in leave_out]
    keys = [c for c in kept if c in order_cols]
    return _with_offsets(ranked, name).select(*keys, name, F.inline(_ROWS)).select(*kept, name)


def dense_key_window(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Single-task form of :func:`dense_key` (one unpartitioned window), for small inputs and tests."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def running_total(df: DataFrame, order_cols: Sequence[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to this one in key order.

    Rows must be unique on ``order_cols``. The rows are range-partitioned and
    stored like :func:`dense_key`; each partition sums its own rows (a window
    bounded by the partition) and adds the totals of all earlier partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranked = _freeze(_ranked(df, list(order_cols), None))
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranked.groupBy(_PID).agg(F.sum(weight).alias("__part_total"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("__part_total").over(before), F.lit(0)).alias("__offset"))
    return (
        ranked.withColumn("__local", F.sum(weight).over(within))
        .join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__offset") + F.col("__local"))
        .drop(_PID, _POS, "__offset", "__local")
    )
