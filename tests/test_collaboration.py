"""Distances between people, and changes between landed files, on rows worked out by hand."""

import datetime as dt

from reelhouse.plans.audits import load_changes
from reelhouse.plans.collaboration import collaboration_distance
from reelhouse.sources.schemas import feed_schema


def test_collaboration_distance(spark, scratch):
    # "hub" has three movies; d is two steps further than b; x and y are on their own.
    pairs = [("hub", "m1"), ("hub", "m2"), ("hub", "m3"), ("b", "m3"), ("b", "m4"), ("c", "m4"), ("c", "m5"), ("d", "m5"),
             ("x", "m6"), ("y", "m6"), ("b", "m3"), (None, "m1"), ("z", "series")]
    credits = spark.createDataFrame(pairs, "person_id string, title_id string")
    movies = spark.createDataFrame([(f"m{i}",) for i in range(1, 7)], "title_id string")
    got = {r.person_id: r.distance for r in collaboration_distance(credits, movies, f"{scratch}/a").collect()}
    assert got == {"hub": 0, "b": 1, "c": 2, "d": 3, "x": None, "y": None}
    assert collaboration_distance(credits.limit(0), movies, f"{scratch}/b").count() == 0


def test_load_changes(spark):
    days = [dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
    rows = [
        ("tt1", "8.0", "10", days[0], "a"), ("tt1", "8.0", "10", days[0], "a"), ("tt2", None, "5", days[0], "a"),
        ("tt1", "8.0", "10", days[1], "b"), ("tt2", "5", None, days[1], "b"), ("tt3", "1.0", "1", days[1], "b"),
        ("tt2", "5", None, days[2], "c"), ("tt3", "1.0", "1", days[2], "c"), ("tt3", "1.0", "2", days[2], "c"),
    ]
    report = load_changes(spark.createDataFrame(rows, feed_schema("title_ratings")), "title_ratings")
    got = sorted(tuple(r)[2:] for r in report.collect())
    # file, rows, records, new, changed, unchanged
    assert got == [("a", 3, 2, 2, 0, 0), ("b", 3, 3, 1, 1, 1), ("c", 3, 2, 0, 1, 1)]
