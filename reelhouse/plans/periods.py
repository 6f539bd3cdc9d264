"""Credits with the title and person details that were in force at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(history: DataFrame) -> DataFrame:
    """The versions that were in force on at least one day; a version replaced on its first day never was."""
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    return history.where(end.isNull() | (start < end))


def credit_details_over_time(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row for each credit and period in which neither its title nor its person changed.

    ``credits`` has ``title_id``, ``person_id`` and ``category``; ``titles`` and
    ``people`` are histories as :func:`~reelhouse.operators.history.validity_intervals`
    gives them. ``valid_to`` is the first day after the period, NULL while it
    lasts.

    Matching every version of a title with every version of a person and then
    comparing dates would cost the product of the two. Instead, the start of
    each version is an event in the credit's own timeline. Carrying the last
    version of either side forward gives what holds from each event on, so the
    work grows with the sum.
    """
    credit = ["title_id", "person_id", "category"]
    known = credits.where(" AND ".join(f"{c} IS NOT NULL" for c in credit)).select(*credit).distinct()
    title = F.struct(F.col("version_number").alias("title_version"), "primary_title", "genres", F.col("effective_end_date").alias("title_end"))
    person = F.struct(F.col("version_number").alias("person_version"), F.col("primary_name").alias("person_name"), F.col("effective_end_date").alias("person_end"))
    since = F.col("effective_start_date").alias("valid_from")
    title_events = in_force(titles).select("title_id", since, title.alias("title"))
    person_events = in_force(people).select("person_id", since, person.alias("person"))
    events = known.join(title_events, "title_id").unionByName(known.join(person_events, "person_id"), allowMissingColumns=True)

    # Two versions of one side never start on the same day, so an event day has at most one of each.
    days = events.groupBy(*credit, "valid_from").agg(F.max("title").alias("title"), F.max("person").alias("person"))
    so_far = Window.partitionBy(*credit).orderBy("valid_from")
    timeline = days.select(
        *credit,
        "valid_from",
        F.last("title", ignorenulls=True).over(so_far).alias("title"),
        F.last("person", ignorenulls=True).over(so_far).alias("person"),
    )
    # A version's end is the start of the next one or a gap; either closes the period.
    periods = timeline.select(*credit, "valid_from", "title.*", "person.*").withColumn("valid_to", F.least("title_end", "person_end"))
    both = F.col("title_version").isNotNull() & F.col("person_version").isNotNull()
    return periods.where(both & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))).select(
        *credit, "valid_from", "valid_to", "title_version", "person_version", "primary_title", "genres", "person_name"
    )
