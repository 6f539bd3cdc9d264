"""Current ratings kept up to date while rating files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.prep import prep_title_ratings
from reelhouse.sources.schemas import feed_schema
from reelhouse.streaming.ingest import read_landed

#: Order that decides which rating is the current one: the greatest row.
NEWEST = ["load_dt", "source_file_name", "num_votes", "average_rating"]


def running_ratings(ratings: DataFrame) -> DataFrame:
    """Per title: the newest rating, the range of all, and the instants of their loads.

    A streaming aggregate without a watermark, so its state keeps every title
    and no row is too late. All parts are maxima, minima and a set, which
    neither the order of arrival nor a repeated row changes.
    """
    rated = ratings.where("title_id IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL")
    return rated.groupBy("title_id").agg(
        F.max(F.struct(*NEWEST)).alias("newest"),
        F.min("average_rating").alias("lowest_rating"),
        F.max("average_rating").alias("highest_rating"),
        F.collect_set("load_dt").alias("load_dts"),
    )


def live_ratings(spark: SparkSession, src_dir: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in newly landed rating files and return every title's rating as it now stands.

    The state of all titles lives in the stream's checkpoint under ``root`` and
    survives restarts. Each batch writes only the titles it touched, into a
    folder of its own; a batch that is repeated after a failure adds the same
    rows again, which changes nothing. What holds for a title is what the last
    batch said about it.
    """
    changes = f"{root}/changes"
    state = running_ratings(prep_title_ratings(read_landed(spark, src_dir, feed_schema("title_ratings"), file_glob, max_files_per_trigger=max_files_per_trigger)))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in state.schema)}, batch bigint"

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(f"{changes}/batch={number}")

    # The state store is cut into as many parts as the first run had shuffle partitions.
    query = (
        state.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).foreachBatch(keep).start()
    )
    query.awaitTermination()
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(changes)
    told = spark.read.schema(schema).parquet(changes)
    latest = told.groupBy("title_id").agg(F.max_by(F.struct(*[c for c in told.columns if c not in ("title_id", "batch")]), "batch").alias("now"))
    return latest.select(
        "title_id",
        "now.newest.average_rating",
        "now.newest.num_votes",
        "now.newest.load_dt",
        "now.lowest_rating",
        "now.highest_rating",
        F.size("now.load_dts").cast("bigint").alias("loads"),
    )
