"""Parallel dense keys equal a single-task dense_rank on awkward inputs."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import keys
from reelhouse.operators.joins import join_in_ranges
from reelhouse.operators.keys import dense_key, dense_key_window
from reelhouse.plans import gold


def _data(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        a = rnd.choice([None, "tt9999999", "tt10000001", "b", "B", " a", "é", "é", str(rnd.randint(0, 30))])
        b = rnd.choice([None, 0, 1, -1, rnd.randint(-5, 5)])
        rows.append((i, a, b))
    rows += [(1000 + i, "hot", 1) for i in range(300)]
    return spark.createDataFrame(rows, "id int, a string, b int")


@pytest.mark.parametrize("few_repeats", [False, True])
@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 7), (4, None)])
def test_dense_key_matches_window(spark, seed, parts, few_repeats):
    df = _data(spark, seed)
    got = dense_key(df, ["a", "b"], "k", num_partitions=parts, few_repeats=few_repeats).select("id", "k")
    want = dense_key_window(df, ["a", "b"], "k").select("id", F.col("k").alias("w"))
    joined = got.join(want, "id")
    assert joined.count() == df.count()
    assert joined.where(F.col("k") != F.col("w")).count() == 0


def test_distinct_input_keys_are_gap_free(spark):
    df = spark.range(0, 1000).select(F.format_string("tt%07d", "id").alias("title_id"))
    keys = sorted(r.k for r in dense_key(df, ["title_id"], "k", distinct_input=True).collect())
    assert keys == list(range(1, 1001))


def test_only_the_partition_counts_meet_in_one_task(spark):
    df = _data(spark, 5)
    keyed = dense_key(df, ["a", "b"], "k")
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    # One single-task step: the running total over one count per range partition.
    assert len(single) == 1
    assert "keys=[__key_pid" in plan


def test_empty_input_gets_no_keys(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert dense_key(empty, ["a", "b"], "k").count() == 0
    assert dense_key(empty, ["a"], "k", distinct_input=True).count() == 0
    assert dense_key(empty, ["a"], "k", few_repeats=True).count() == 0


@pytest.fixture()
def shuffles(monkeypatch):
    """Number of shuffles behind each table that numbering rows stores."""
    found = []
    freeze = keys._freeze

    def counted(ranked):
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        found.append(len(re.findall(r"(?<!Broadcast)Exchange ", plan)))
        return freeze(ranked)

    monkeypatch.setattr(keys, "_freeze", counted)
    return found


def test_rows_with_few_repeats_are_shuffled_once(spark, shuffles):
    df = spark.createDataFrame([(2, "x"), (None, "y"), (2, "x"), (1, None)], "a int, v string")
    got = dense_key(df, ["a"], "k", few_repeats=True)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None, 2), (2, "x", 3), (2, "x", 3), (None, "y", 1)]
    only_keys = dense_key(df.select("a"), ["a"], "k", few_repeats=True)
    assert sorted(map(tuple, only_keys.collect()), key=str) == [(1, 2), (2, 3), (2, 3), (None, 1)]
    assert shuffles == [1, 1]


def test_join_in_ranges_equals_inner_join(spark):
    rows = spark.createDataFrame([("b", 1), ("b", 1), ("a", None), ("z", 3), (None, 4)], "id string, n int")
    dim = spark.createDataFrame([("a", 10, None), ("b", 20, "x"), ("c", 30, "y")], "id string, k int, t string")
    got = join_in_ranges(rows, dim, "id").select("id", "n", "k", "t")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.join(dim, "id").collect()), key=str)


def test_ratings_are_shuffled_once_with_their_titles(spark, shuffles):
    titles = spark.createDataFrame([("t1", 1, 1999), ("t2", 2, 1700), ("t3", 3, 2001)], "title_id string, title_key int, year int")
    ratings = [("t3", 5.0, 7), ("t1", 6.5, 8), ("t1", 6.5, 8), ("t2", 1.0, 1), ("t9", 2.0, 2), (None, 3.0, 3)]
    silver = spark.createDataFrame(ratings, "title_id string, average_rating double, num_votes long")
    fact = gold.fact_title_rating(silver, titles, gold.dim_year(spark, dt.date(2025, 1, 1)))
    assert sorted(map(tuple, fact.collect())) == [(1, 1, 1999, 6.5, 8), (1, 1, 1999, 6.5, 8), (2, 3, 2001, 5.0, 7)]
    assert shuffles == [1]


def test_bridge_rows_are_shuffled_once_with_their_titles(spark, shuffles):
    titles = spark.createDataFrame([("t1", 1), ("t2", 2)], "title_id string, title_key int")
    rows = [("t2", "US", "en"), ("t1", "FR", "fr"), ("t1", "FR", "fr"), ("t1", "DE", "fr"), ("t1", "XX", "fr"), ("t9", "US", "en"), ("t1", None, "fr")]
    akas = spark.createDataFrame(rows, "title_id string, region string, language string")
    regions = spark.createDataFrame([("US",), ("FR",), ("DE",)], "region_code string")
    languages = spark.createDataFrame([("en",), ("fr",)], "language_code string")
    bridge = gold.bridge_title_region_language(akas, titles, regions, languages)
    assert sorted(map(tuple, bridge.collect())) == [(1, 1, "DE", "fr"), (2, 1, "FR", "fr"), (3, 2, "US", "en")]
    assert shuffles == [1]
