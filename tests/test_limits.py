"""Values at the edges: long ratings, very long integers, titles of the current year."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators.aggregates import weighted_mean
from reelhouse.plans.analytics import rating_year_over_year
from reelhouse.plans.warehouse import Warehouse


def test_weighted_mean_keeps_all_decimals(spark):
    df = spark.createDataFrame([(7.123456, 10), (None, 5)], "rating double, votes long")
    assert df.agg(weighted_mean("rating", "votes")).first()[0] == 7.123456


def test_year_dimension_follows_the_date(spark, scratch):
    wh = Warehouse(spark, scratch, as_of=dt.date(2026, 5, 1))
    assert wh.dim_year.agg(F.max("year")).first()[0] == 2026
    assert Warehouse(spark, scratch).as_of == dt.datetime.now(dt.timezone.utc).date()


def test_rating_change_does_not_bridge_a_gap(spark):
    movies = spark.createDataFrame(
        [("a", 2000, 6.0, 10), ("b", 2001, 9.0, 10), ("c", 2003, 5.0, 10), ("d", 2003, None, None)],
        "title_id string, year int, average_rating double, num_votes long",
    )
    got = {r.year: (r.weighted_rating, r.previous_rating, r.change, r.relative_change) for r in rating_year_over_year(movies).collect()}
    assert got == {2000: (6.0, None, None, None), 2001: (9.0, 6.0, 3.0, 0.5), 2003: (5.0, None, None, None)}
