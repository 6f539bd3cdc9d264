"""Small helpers on tables that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.sinks import materialize
from reelhouse.sources.workspace import new_run_dir

#: A table is broadcast only if its rows, counted first, take no more than this.
BROADCAST_BYTES = 32 << 20


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session hand texts to Python in batches of ``rows`` at most.

    Spark's default of 10,000 documents takes much of an executor's memory
    outside the heap, both in the JVM and in Python. A lower setting stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    What follows starts from the stored rows, so a lost executor never makes
    the work before this point run again.
    """
    return materialize(df, new_run_dir(df.sparkSession, label))


def with_ids(documents: DataFrame) -> DataFrame:
    """The documents with ``doc_id`` as a long, and for a null id a number made of the text.

    Results can so be joined back to every document. Equal texts without ids
    share the number, as if one document came several times. It is 2**62 or
    more, so that ids counted from 0 come first.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def match(large: DataFrame, small: DataFrame, on: list[str] | str, how: str, row_bytes: int = 64, size: Column | None = None) -> DataFrame:
    """Join ``large`` with a stored table, without moving ``large`` if the other is small.

    ``small`` is measured: ``row_bytes`` for each row, and ``size``, the bytes of
    what has no fixed length in a row. If that is at most ``BROADCAST_BYTES``,
    every executor gets a copy of it. Otherwise both sides are shuffled by the
    key as usual.
    """
    rows, more = small.agg(F.count("*"), F.sum(F.lit(0) if size is None else size)).first()
    if rows * row_bytes + (more or 0) <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, on, how)
