"""Keep the title history up to date load by load, renewing only the titles that a load touches.

The history is a table that only grows. Each load adds a part that holds the
whole history of every title it touches, and a title's history is what the
latest part about it says. Stored parts are never written again.

A load is done once its line in the log is written, which names the part. A run
that stops earlier leaves a part that no line names; the next run writes the load
again under a new name.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.history import validity_intervals
from reelhouse.plans import gold, silver
from reelhouse.sources.sinks import materialize

LOG = "number int, load_dt timestamp, part string, inputs string, titles bigint, versions bigint, new_titles bigint, changed_titles bigint"


def update_title_history(spark: SparkSession, basics: DataFrame, episodes: DataFrame, root: str) -> DataFrame:
    """Take in the loads of the two cleaned feeds that ``root`` has not seen, in order of ``load_dt``.

    Rows of both feeds with the same ``load_dt`` are one load. Returns a row for
    every load ever taken in: the titles and versions of the history after it,
    the titles that came new with it, and those whose versions changed.
    """
    # One row per load. Instants are whole numbers here, so that no time zone comes between.
    at = F.unix_micros("load_dt").alias("at")
    loads = basics.select(at).union(episodes.select(at)).where("at IS NOT NULL").distinct()
    fresh = [row["at"] for row in loads.join(_log(spark, root).select(at), "at", "left_anti").orderBy("at").collect()]
    if fresh:
        inputs = f"{root}/inputs/{uuid.uuid4().hex[:12]}"
        _store_inputs(basics, episodes, fresh, inputs)
        for at in fresh:
            _take_load(spark, root, at, inputs)
    return _log(spark, root).select("load_dt", "titles", "versions", "new_titles", "changed_titles")


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """The title history after the last load, with the columns of :func:`~reelhouse.plans.gold.dim_title_history`."""
    return _latest(_parts(spark, root)).select(*gold.HISTORY_COLUMNS)


def _log(spark: SparkSession, root: str) -> DataFrame:
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{root}/log/0")
    return spark.read.schema(LOG).parquet(f"{root}/log/*")


def _store_inputs(basics: DataFrame, episodes: DataFrame, fresh: list[int], path: str) -> None:
    """Store what the new loads say about titles, each load in a folder of its own."""
    at = F.unix_micros("load_dt").alias("at")
    new = at.isin(fresh)
    versions = gold.title_versions(silver.title_basics_silver(basics.where(new))).withColumn("at", F.unix_micros("load_ts"))
    versions.repartition("at", F.pmod(F.xxhash64("title_id"), F.lit(8))).write.partitionBy("at").parquet(f"{path}/versions")
    kept = episodes.where(new & F.col("title_id").isNotNull()).select("title_id", *gold.EPISODE_ATTRIBUTES, at)
    kept.repartition("at").write.partitionBy("at").parquet(f"{path}/episodes")


def _inputs(spark: SparkSession, root: str, at: int, inputs: str, table: str) -> DataFrame:
    """What all loads taken in so far and the one at ``at`` say; every load is read from where it was stored."""
    sources = {row["inputs"]: row["loads"] for row in _log(spark, root).groupBy("inputs").agg(F.collect_set(F.unix_micros("load_dt")).alias("loads")).collect()}
    sources[inputs] = [*sources.get(inputs, []), at]
    schema = {
        "versions": f"title_id string, {_types(gold.TITLE_ATTRIBUTES)}, load_ts timestamp, genres string, at bigint",
        "episodes": f"title_id string, {_types(gold.EPISODE_ATTRIBUTES)}, at bigint",
    }[table]
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(f"{path}/{table}").where(F.col("at").isin(loads)) for path, loads in sources.items()])


def _types(columns: list[str]) -> str:
    numbers = {"is_adult", "year", "runtime_minutes", "season_number", "episode_number"}
    return ", ".join(f"{c} {'int' if c in numbers else 'string'}" for c in columns)


def _parts(spark: SparkSession, root: str) -> DataFrame:
    """All parts of the history that the log names, with the number of their load."""
    log = {row["number"]: row["part"] for row in _log(spark, root).select("number", "part").collect()}
    history = ", ".join(f"{f} {t}" for f, t in HISTORY_TYPES.items())
    parts = [spark.read.schema(history).parquet(part).withColumn("number", F.lit(number)) for number, part in log.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{history}, number int")


HISTORY_TYPES = {
    "title_id": "string", "season_number": "int", "episode_number": "int", "parent_title_id": "string", "original_title": "string",
    "primary_title": "string", "title_type": "string", "is_adult": "int", "year": "int", "runtime_minutes": "int", "genres": "string",
    "effective_start_date": "date", "effective_end_date": "date", "is_current_flag": "int", "version_number": "int", "load_ts": "timestamp",
}


def _latest(parts: DataFrame) -> DataFrame:
    """Of each title the rows of its latest part."""
    newest = F.max("number").over(Window.partitionBy("title_id"))
    return parts.withColumn("newest", newest).where("number = newest").drop("newest", "number")


def _digest(history: DataFrame, name: str) -> DataFrame:
    """One row per title: its number of versions and what they hold, by two hashes."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in gold.HISTORY_COLUMNS]
    held = F.struct(F.count(F.lit(1)).alias("versions"), *[F.bit_xor(F.xxhash64(F.lit(seed), *cells)).alias(f"hash{seed}") for seed in (1, 2)])
    return history.groupBy("title_id").agg(held.alias(name))


def _take_load(spark: SparkSession, root: str, at: int, inputs: str) -> None:
    before = _log(spark, root).agg(F.coalesce(F.max("number"), F.lit(0)), F.max_by("titles", "number"), F.max_by("versions", "number")).first()
    versions, episodes = (_inputs(spark, root, at, inputs, table) for table in ("versions", "episodes"))
    touched = versions.where(F.col("at") == at).select("title_id").union(episodes.where(F.col("at") == at).select("title_id")).distinct()
    name = f"{root}/parts/{uuid.uuid4().hex[:12]}"
    touched = materialize(touched, f"{name}/touched")

    renewed = versions.join(touched, "title_id", "left_semi").drop("at").join(episodes.join(touched, "title_id", "left_semi").drop("at"), "title_id", "left")
    history = validity_intervals(renewed, "title_id", "load_ts", gold.HISTORY_TIEBREAK).select(*gold.HISTORY_COLUMNS)
    history = materialize(history, f"{name}/history")

    old = _latest(_parts(spark, root).join(touched, "title_id", "left_semi"))
    both = _digest(history, "now").join(_digest(old, "earlier"), "title_id", "left")
    new, changed, more = both.agg(
        F.count_if(F.col("earlier").isNull()),
        F.count_if(F.col("earlier") != F.col("now")),
        F.coalesce(F.sum(F.col("now.versions") - F.coalesce("earlier.versions", F.lit(0))), F.lit(0)),
    ).first()
    number = before[0] + 1
    line = spark.createDataFrame([(number, at, f"{name}/history", inputs, (before[1] or 0) + new, (before[2] or 0) + more, new, changed)], LOG.replace("load_dt timestamp", "load_dt bigint"))
    line.withColumn("load_dt", F.timestamp_micros("load_dt")).coalesce(1).write.mode("append").parquet(f"{root}/log/{number}")
