"""Readers for landed feeds, code lists and warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.schemas import CODE_LIST_SCHEMAS, feed_schema


def parse_tsv_lines(lines: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Turn lines of a headed tab-separated feed into text columns.

    Quotes have no meaning, so a title starting with ``"`` cannot swallow the
    following columns. Every cell keeps its text: an empty cell is ``''`` and
    the missing token stays the two characters backslash-N (prep turns it
    into NULL). A truncated line gives NULL in the cells it lacks; cells
    beyond the schema are ignored. Header lines (the column names joined by
    tabs) are dropped, and a carriage return before the line end is removed.
    """
    names = [f.name for f in schema.fields]
    line = F.col(value)
    line = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    cells = F.split(line, "\t", -1)
    parsed = lines.select("*", cells.alias("__cells"), line.alias("__line")).where(
        F.col("__line") != F.lit("\t".join(names))
    )
    return parsed.select(
        *[F.get(F.col("__cells"), i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
        *[c for c in lines.columns if c != value],
    )


def landed_name() -> Column:
    """Name of the text file a line came from.

    A file written in parts is a folder of ``part-`` files, called ``name`` or ``column=name``.
    """
    name = F.col("_metadata.file_name")
    # This runs for every line, and a regular expression over the long path would take most of the reading time.
    folder = F.substring_index(F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1), "=", -1)
    return F.when(name.startswith("part-") & (folder != ""), folder).otherwise(name)


def read_feed(spark: SparkSession, path: str, schema: T.StructType, lineage: bool = False) -> DataFrame:
    """Scan headed tab-separated feed files (UTF-8) as text; see :func:`parse_tsv_lines`.

    With ``lineage`` the rows also get ``load_dt`` (the read time),
    ``source_file_path`` and ``source_file_name``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if not lineage:
        return parse_tsv_lines(lines, schema)
    with_files = lines.select(
        "value",
        F.current_timestamp().alias("load_dt"),
        F.col("_metadata.file_path").alias("source_file_path"),
        landed_name().alias("source_file_name"),
    )
    return parse_tsv_lines(with_files, schema)


def read_raw(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """Read a landed feed table ``<raw_dir>/<feed>_raw.parquet`` with its text schema."""
    return spark.read.schema(feed_schema(feed)).parquet(f"{raw_dir}/{feed}_raw.parquet")


def read_code_list(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "csv"
) -> DataFrame:
    """Read a headed code list; types are inferred only when no schema is given."""
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.csv(path, header=True, schema=schema)


def read_raw_code_list(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a landed code list table ``<raw_dir>/<name>_raw.parquet``."""
    return read_code_list(
        spark, f"{raw_dir}/{name}_raw.parquet", CODE_LIST_SCHEMAS[name], fmt="parquet"
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a warehouse table stored as Parquet."""
    return spark.read.parquet(path)
