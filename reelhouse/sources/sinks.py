"""Writers for warehouse tables and CSV extracts.

CSV text must round-trip: NULL is written as an unquoted empty field and the
empty string as ``""``; quotes are escaped by doubling them; leading and
trailing spaces are kept (Spark's writer trims them by default). The reader
maps only an unquoted empty field to NULL, so ``""`` comes back as ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tables take less disk than with Parquet's default compression.
TABLE_OPTIONS = {"compression": "zstd"}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Never produced by the writer: an unquoted empty field is the only NULL.
_UNQUOTED_EMPTY = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new Parquet table at ``path`` and return it read back.

    Reading back cuts the lineage, so later jobs start from stored data and a
    lost executor never forces the whole upstream plan to run again. The
    write fails if ``path`` already exists: nothing is ever replaced.
    """
    writer = df.write.mode("errorifexists").options(**TABLE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return df.sparkSession.read.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if present."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_clean_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write comma CSV with a header and quotes only where needed to a new folder.

    The write fails if ``path`` exists; earlier output is never deleted.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def export_extract(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a headed CSV extract to a new folder and return the rows written, counted on the way."""
    written = Observation()
    write_clean_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path, single_file=single_file)
    return written.get["rows"]


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_clean_csv` back with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
