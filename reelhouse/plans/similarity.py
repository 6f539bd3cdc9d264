"""Movies that were made by much the same people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.sinks import materialize

#: People with more movies than this are busy: their movies are not all compared with each other.
BUSY = 1_000

#: Pairs that one task counts or ranks. Few rows can make very many pairs, so the size of a table doesn't tell how many tasks it needs.
PAIRS_PER_TASK = 250_000


def similar_movies(credits: DataFrame, movies: DataFrame, out_dir: str, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For every movie the ``k`` others that share the greatest part of their people with it.

    ``credits`` has ``title_id`` and ``person_id``, ``movies`` one row per
    ``title_id`` with its ``primary_title``. The similarity of two movies is the
    number of people that both have over the number that either has.

    Movies meet through the people they share. For a busy person that would be
    every pair of very many movies, so movies that share nobody else take
    another way, without loss. How alike such two movies are depends only on
    the busy people in each and on the sizes of their casts. So movies with the
    same busy people stand in one group, and the first ``k + 1`` of a group, by
    cast size and id, beat or equal all others in it for any movie.
    """
    cast = credits.where(F.col("person_id").isNotNull()).select("title_id", "person_id").distinct()
    cast = materialize(cast.join(movies.select("title_id"), "title_id"), f"{out_dir}/cast")
    many = cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") > busy)
    many = materialize(many.select("person_id", F.lit(True).alias("is_busy")), f"{out_dir}/busy")
    marked = cast.join(many, "person_id", "left")
    own_busy = F.array_sort(F.collect_list(F.when(F.col("is_busy"), F.col("person_id"))))
    titles = materialize(marked.groupBy("title_id").agg(F.count(F.lit(1)).alias("people"), own_busy.alias("busy")), f"{out_dir}/titles")

    quiet = marked.where("is_busy IS NULL").select("title_id", "person_id").join(titles, "title_id")
    quiet = materialize(quiet, f"{out_dir}/quiet")
    others = titles.select(F.col("title_id").alias("similar_title_id"), F.col("people").alias("others"), F.col("busy").alias("others_busy"))
    other_quiet = quiet.toDF("similar_title_id", "person_id", "others", "others_busy")
    pairs = _pairs(quiet, other_quiet, "person_id")
    met = _dealt(quiet, pairs, "person_id").join(_dealt(other_quiet, pairs, "person_id"), "person_id").where("title_id <> similar_title_id")
    met = met.select("title_id", "similar_title_id", "people", "others", _shared_busy().alias("also"))
    met = _dealt(met, pairs, "title_id").groupBy("title_id", "similar_title_id", "people", "others", "also").agg(F.count(F.lit(1)).alias("shared"))
    met = _best(_scored(met, F.col("shared") + F.col("also")), ["title_id"], k)

    first = Window.partitionBy("others_busy").orderBy("others", "similar_title_id")
    leaders = others.where(F.size("others_busy") > 0).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    leaders = materialize(leaders.withColumn("person_id", F.explode("others_busy")), f"{out_dir}/leaders")
    groups = titles.where(F.size("busy") > 0).select("busy", "people").distinct()
    groups = materialize(groups.withColumn("person_id", F.explode("busy")), f"{out_dir}/groups")
    pairs = _pairs(groups, leaders, "person_id")
    through = _dealt(groups, pairs, "person_id").join(_dealt(leaders, pairs, "person_id"), "person_id")
    # Those that share several busy people meet through each of them; one meeting is enough.
    through = through.where(F.col("person_id") == F.array_min(F.array_intersect("busy", "others_busy")))
    through = _dealt(_scored(through, _shared_busy(), "busy", "people"), pairs, "busy", "people")
    # One more than k, as a movie may find itself among the answers of its group.
    through = _best(through, ["busy", "people"], k + 1).join(titles, ["busy", "people"]).where("title_id <> similar_title_id")

    # Movies that also share a quiet person come both ways; the greater count is the whole one.
    columns = ["title_id", "similar_title_id", "shared_people", "similarity"]
    both = _dealt(met.select(*columns).unionByName(through.select(*columns)), titles.count() * (2 * k + 1), "title_id")
    both = both.groupBy("title_id", "similar_title_id").agg(F.max("shared_people").alias("shared_people"), F.max("similarity").alias("similarity"))
    names = movies.select(F.col("title_id").alias("similar_title_id"), F.col("primary_title").alias("similar_title"))
    return _best(both, ["title_id"], k).join(names, "similar_title_id").select(
        "title_id", "rank", "similar_title_id", "similar_title", "shared_people", "similarity"
    )


def _pairs(left: DataFrame, right: DataFrame, key: str) -> int:
    """How many pairs of rows a join on ``key`` makes."""
    sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("m")), key)
    return sizes.agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0


def _dealt(df: DataFrame, pairs: int, *keys: str) -> DataFrame:
    return df.repartition(pairs // PAIRS_PER_TASK + 1, *keys)


def _shared_busy() -> Column:
    return F.size(F.array_intersect("busy", "others_busy")).cast("bigint")


def _scored(pairs: DataFrame, shared: Column, *keys: str) -> DataFrame:
    either = F.col("people") + F.col("others") - F.col("shared_people")
    scored = pairs.withColumn("shared_people", shared).withColumn("similarity", F.col("shared_people") / either)
    return scored.select(*(keys or ["title_id"]), "similar_title_id", "shared_people", "similarity")


def _best(scored: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("similarity"), "similar_title_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
