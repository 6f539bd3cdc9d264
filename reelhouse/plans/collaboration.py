"""How far people are from the busiest one, by the movies they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.sinks import materialize


def collaboration_distance(credits: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Fewest shared movies between each credited person and the one with the most movies.

    ``credits`` has ``person_id`` and ``title_id``, ``movies`` one row per
    ``title_id``. Each step goes from the people reached last to their movies
    and on to the casts of those, so a cast of any size costs one row per
    credit and never one per pair of people. The people of every step are
    written under ``out_dir``, and the next step starts from there. People
    whom no chain reaches have a NULL distance.
    """
    spark = credits.sparkSession
    cast = credits.where(F.col("person_id").isNotNull()).select("person_id", "title_id").distinct()
    cast = materialize(cast.join(movies.select("title_id"), "title_id"), f"{out_dir}/cast")
    busiest = cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("movies")).orderBy(F.desc("movies"), "person_id").limit(1)
    reached = materialize(busiest.select("person_id", F.lit(0).alias("distance")), f"{out_dir}/reached/0")
    latest, distance = reached, 0
    while not latest.isEmpty():
        distance += 1
        titles = cast.join(latest, "person_id").select("title_id").distinct()
        found = cast.join(titles, "title_id").select("person_id").distinct().join(reached, "person_id", "left_anti")
        latest = materialize(found.select("person_id", F.lit(distance).alias("distance")), f"{out_dir}/reached/{distance}")
        reached = spark.read.schema(latest.schema).parquet(*[f"{out_dir}/reached/{step}" for step in range(distance + 1)])
    return cast.select("person_id").distinct().join(reached, "person_id", "left")
