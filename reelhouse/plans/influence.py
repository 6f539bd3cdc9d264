"""How central directors and writers are in the network of people who make movies together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.sinks import materialize

#: Share of a person's influence that goes to the people they work with; the rest is spread over everybody.
DAMPING = 0.85


def crew_influence(crew: DataFrame, people: DataFrame, out_dir: str, precision: float = 5e-4) -> DataFrame:
    """Weighted PageRank of the people of ``crew``, with their movies and partners.

    ``crew`` has ``title_id`` and ``person_id``, ``people`` a ``person_name``
    for each ``person_id``. Two people are linked by the number of movies they
    share. People without a link give their influence to everybody alike.

    A round sends every person's influence along the links. As links run both
    ways, Chebyshev's weights for the last two rounds halve the number of
    rounds. They end when no influence can be off by more than ``precision`` of
    itself. The links and each round are written under ``out_dir``, so a lost
    executor repeats one round at most.
    """
    crew = materialize(crew.select("title_id", "person_id").distinct(), f"{out_dir}/crew")
    other = crew.select("title_id", F.col("person_id").alias("partner_id"))
    links = crew.join(other, "title_id").where("person_id <> partner_id").groupBy("person_id", "partner_id").agg(F.count(F.lit(1)).alias("shared"))
    links = materialize(links, f"{out_dir}/links")
    movies = crew.groupBy("person_id").agg(F.count(F.lit(1)).alias("movies"))
    ties = links.groupBy("person_id").agg(F.count(F.lit(1)).alias("partners"), F.sum("shared").alias("weight"))
    members = materialize(movies.join(ties, "person_id", "left"), f"{out_dir}/members")

    everybody, alone = members.agg(F.count(F.lit(1)), F.count_if(F.col("partners").isNull())).first()
    # Whoever has no link gets this much and no more; all others get it before anything comes along a link.
    base = (1 - DAMPING) / ((everybody - DAMPING * alone) or 1)
    linked = members.where("partners IS NOT NULL")
    start = linked.select("person_id", "weight", F.lit(base / (1 - DAMPING)).alias("influence"), F.lit(0.0).alias("before"))
    ranks, step, pull, off = materialize(start, f"{out_dir}/influence/0"), 0, 1.0, everybody > alone
    while off:
        step += 1
        sent = links.join(ranks, "person_id").groupBy(F.col("partner_id").alias("person_id")).agg(F.sum(F.col("influence") * F.col("shared") / F.col("weight")).alias("sent"))
        told = base + DAMPING * F.col("sent")
        now = pull * (told - F.col("before")) + F.col("before")
        rounds = ranks.join(sent, "person_id").select("person_id", "weight", now.alias("influence"), F.col("influence").alias("before"), F.abs(told - F.col("influence")).alias("gap"))
        rounds = materialize(rounds, f"{out_dir}/influence/{step}")
        # Per unit of weight, a person's influence is a mean of their partners', so no error exceeds the greatest gap by more than this.
        gap, least = rounds.agg(F.max(F.col("gap") / F.col("weight")), F.min(F.col("before") / F.col("weight"))).first()
        off = not gap / (1 - DAMPING) <= precision * least
        pull = 1 / (1 - DAMPING**2 / 2) if step == 1 else 1 / (1 - DAMPING**2 * pull / 4)
        settled, ranks = rounds.select("person_id", F.col("before").alias("influence")), rounds.drop("gap")
    influence = settled if everybody > alone else start.select("person_id", "influence")
    return (
        members.join(influence, "person_id", "left")
        .join(people.select("person_id", "person_name"), "person_id")
        .select(
            "person_id", "person_name", "movies", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"), F.coalesce("influence", F.lit(base)).alias("influence")
        )
    )
