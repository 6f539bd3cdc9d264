"""Check feed rows as they arrive and part them into a clean and a quarantine table.

Two tables can't be written at one instant. Each batch therefore writes both
under a name of its own, and then commits the pair with one small file that
holds the name. Readers only see committed pairs. If a run stops in between, the
batch is repeated under a new name, and what the first attempt left is never
read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType

from reelhouse.functions.text import is_missing, parse_decimal, parse_int
from reelhouse.sources.schemas import FEED_COLUMNS, feed_schema
from reelhouse.streaming.ingest import read_landed

#: The columns that prep types as numbers, with their types.
NUMBERS = {
    "title_basics": {"isAdult": "smallint", "startYear": "int", "endYear": "int", "runtimeMinutes": "int"},
    "name_basics": {"birthYear": "int", "deathYear": "int"},
    "title_crew": {},
    "title_episode": {"seasonNumber": "int", "episodeNumber": "int"},
    "title_ratings": {"averageRating": "double", "numVotes": "bigint"},
    "title_akas": {"ordering": "int", "isOriginalTitle": "smallint"},
    "title_principals": {"ordering": "int"},
}

FAULTS = ["bad_ids", "bad_numbers", "cut_off"]


def faults(feed: str) -> Column:
    """The names of a raw row's faults.

    ``bad_ids``: the first column is no id of its kind. ``bad_numbers``: a cell
    that should hold a number is neither missing nor one. ``cut_off``: the last
    column is NULL, as the line ended early.
    """
    columns = FEED_COLUMNS[feed]
    kind = "nm" if feed == "name_basics" else "tt"
    unread = F.lit(False)
    for name, type_name in NUMBERS[feed].items():
        parse = parse_decimal if type_name == "double" else parse_int
        unread = unread | (~is_missing(name) & parse(name, type_name).isNull())
    tests = [~F.coalesce(F.col(columns[0]).rlike(rf"^{kind}[0-9]{{7,}}\z"), F.lit(False)), unread, F.col(columns[-1]).isNull()]
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in zip(FAULTS, tests)]))


def start_gate(
    spark: SparkSession, feed: str, src_dir: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start checking the files of a feed that have landed since the last run; the query stops when all are done."""

    def keep(batch: DataFrame, number: int) -> None:
        if number in _committed(spark, root, feed):
            return  # the run stopped after the commit, before the stream noted it
        name = f"{number}-{uuid.uuid4().hex[:12]}"
        judged = batch.withColumn("faults", faults(feed))
        judged.where(F.size("faults") == 0).drop("faults").write.parquet(f"{root}/clean/{feed}/{name}")
        judged.where(F.size("faults") > 0).write.parquet(f"{root}/quarantine/{feed}/{name}")
        spark.createDataFrame([(number, name)], "batch bigint, name string").coalesce(1).write.mode("append").json(f"{root}/commits/{feed}/{number}")

    landed = read_landed(spark, src_dir, feed_schema(feed), file_glob, max_files_per_trigger=max_files_per_trigger)
    return landed.writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/checkpoints/{feed}").trigger(availableNow=True).start()


def _committed(spark: SparkSession, root: str, feed: str) -> dict[int, str]:
    """The name of every committed batch; one row a batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/commits/{feed}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return {}
    rows = spark.read.schema("batch bigint, name string").json(f"{root}/commits/{feed}/*").collect()
    return {row["batch"]: row["name"] for row in rows}


def gated(spark: SparkSession, feed: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The clean and the quarantined rows of a feed; the latter with their ``faults``."""
    names = _committed(spark, root, feed).values()
    clean = feed_schema(feed)
    quarantine = feed_schema(feed).add("faults", ArrayType(StringType()))

    def table(kind: str, schema) -> DataFrame:
        paths = [f"{root}/{kind}/{feed}/{name}" for name in names]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    return table("clean", clean), table("quarantine", quarantine)


def gate_report(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """Per landed file: how many rows passed, how many did not, and how often each fault was found."""
    clean, quarantine = gated(spark, feed, root)
    both = clean.select("source_file_name", F.array().cast("array<string>").alias("faults")).unionByName(quarantine.select("source_file_name", "faults"))
    return both.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("faults") == 0).alias("passed"),
        F.count_if(F.size("faults") > 0).alias("quarantined"),
        *[F.count_if(F.array_contains("faults", name)).alias(name) for name in FAULTS],
    ).select(F.lit(feed).alias("feed"), "*")
