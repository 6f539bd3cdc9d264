"""Append each newly landed file to a bronze table exactly once.

A file source remembers the files it has processed in its checkpoint, so a
rerun with no new files appends nothing and a restart resumes where the last
run stopped. ``trigger(availableNow=True)`` processes everything that has
landed and then stops, which suits scheduled batch refreshes. The file sink
commits each micro-batch atomically through its own log, so a failed batch
is retried without writing rows twice. There is no watermark and no
de-duplication: a late file is appended with its own later load time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.sources.feeds import landed_name, parse_tsv_lines
from reelhouse.sources.sinks import TABLE_OPTIONS


def with_lineage(df: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Add ``load_dt``, ``source_file_path`` and ``source_file_name`` from the file metadata.

    Every file of one micro-batch shares the batch's load time unless
    ``load_ts`` is given.
    """
    return df.select(
        "*",
        (load_ts if load_ts is not None else F.current_timestamp()).alias("load_dt"),
        F.col("_metadata.file_path").alias("source_file_path"),
        landed_name().alias("source_file_name"),
    ).drop("_metadata")


def read_landed(
    spark: SparkSession,
    src_dir: str,
    schema: T.StructType,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files landing in ``src_dir`` with an explicit schema.

    ``fmt`` is ``parquet`` for landed tables or ``tsv`` for raw headed
    tab-separated feed files, which are read as lines and split on tabs.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "tsv":
        lines = reader.format("text").option("recursiveFileLookup", "true").load(src_dir)
        return parse_tsv_lines(lines.select("value", "_metadata"), schema)
    return reader.schema(schema).format(fmt).load(src_dir)


def start_ingest(
    spark: SparkSession,
    src_dir: str,
    schema: T.StructType,
    dest: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending rows of files not yet ingested into the Parquet table ``dest``.

    The query processes everything landed so far and then stops; several
    feeds can be started together and awaited afterwards.
    """
    stream = read_landed(spark, src_dir, schema, file_glob, fmt, max_files_per_trigger)
    if transform is not None:
        stream = transform(stream)
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .options(**TABLE_OPTIONS)
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .trigger(availableNow=True)
        .start()
    )


def finish_ingest(query: StreamingQuery) -> int:
    """Wait for a started ingest; return the number of micro-batches that read rows."""
    query.awaitTermination()
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def ingest_files(
    spark: SparkSession,
    src_dir: str,
    schema: T.StructType,
    dest: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> int:
    """Append rows of files not yet ingested into the Parquet table ``dest``.

    Returns the number of micro-batches that ran (0 when nothing was new).
    """
    return finish_ingest(
        start_ingest(spark, src_dir, schema, dest, checkpoint, transform, file_glob, fmt, max_files_per_trigger)
    )
