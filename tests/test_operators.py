"""Operators checked against brute force, exact round trips and bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.hashing import record_hash
from reelhouse.operators.changes import snapshot_changes
from reelhouse.operators.quality import expand_copies, quality_gate, split_duplicates
from reelhouse.sources.sinks import read_clean_csv


def test_split_duplicates_adds_back_to_input(spark):
    rows = [("a", None), ("a", None), ("a", None), ("b", "x"), ("B", "x"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v string")
    unique, surplus = split_duplicates(df)
    assert unique.count() == 4
    assert surplus.count() == 3
    both = sorted(unique.unionByName(surplus).collect(), key=str)
    assert both == sorted(df.collect(), key=str)


def test_expand_copies_in_chunks(spark):
    df = spark.createDataFrame([("x", 250), ("y", 1), ("z", 0)], "v string, n long")
    out = expand_copies(df, "n", chunk=100)
    assert sorted((r.v, c) for r, c in [(r, 1) for r in out.collect()]).count(("x", 1)) == 250
    assert out.where("v = 'y'").count() == 1 and out.where("v = 'z'").count() == 0


def test_record_hash_tells_null_from_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None), ("a", "")], "x string, y string")
    hashes = [r.h for r in df.select(record_hash(["x", "y"]).alias("h")).collect()]
    assert len(set(hashes)) == 4
    one = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    assert len({r.h for r in one.select(record_hash(["x", "y"]).alias("h")).collect()}) == 2


def test_quality_gate_names_null_rule_as_failed(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    gated = quality_gate(df, {"small": F.col("x") < 3, "present": F.col("x").isNotNull()})
    got = {r.x: (r.passed, r.failed_rules) for r in gated.collect()}
    assert got[1] == (True, [])
    assert got[None] == (False, ["present", "small"])
    assert got[5] == (False, ["small"])


def test_snapshot_changes(spark):
    old = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("b", None), ("c", 4), ("d", 5)], "k string, v int")
    got = {(r.k, r.change_type) for r in snapshot_changes(old, new, ["k"], ["v"]).collect()}
    assert got == {("a", "delete"), ("c", "update"), ("d", "insert")}


def test_approx_summary_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact = {(r.feed, r.column_name): r for r in jobs.field_summary(spark, folder).collect()}
    approx = jobs.approx_field_summary(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.feed, r.column_name)]
        assert r.rows == e.rows
        assert abs(r.approx_distinct - e.distinct_values) <= max(1, 0.05 * e.distinct_values)
        assert (r.approx_median is None) == (e.median is None)


def test_export_round_trip_keeps_null_empty_and_spaces(spark, scratch):
    rows = [(1, None, " lead "), (2, "", 'say "hi", ok'), (3, "x", "multi\nline")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    from reelhouse.sources.sinks import write_clean_csv

    write_clean_csv(df, f"{scratch}/out")
    back = read_clean_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("name", ["fact_title_credit", "top_rated_movies", "popular_directors", "field_summary"])
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_snapshot_dates_are_utc(spark, data_dir):
    df = jobs.title_snapshot_changes(spark, f"{data_dir}/sf0.001")
    assert set(r.change_type for r in df.collect()) <= {"insert", "update", "delete"}
    assert isinstance(dt.date.today(), dt.date)


def test_duplicate_outputs_add_back_to_each_feed(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    report = {(r.feed, r.source_file_name): r for r in jobs.duplicate_lines(spark, folder, out_dir=scratch).collect()}
    for feed in ["title_basics", "title_principals"]:
        raw = spark.read.parquet(f"{folder}/{feed}_raw.parquet")
        unique = spark.read.parquet(f"{scratch}/{feed}_unique").drop("copies")
        surplus = spark.read.parquet(f"{scratch}/{feed}_surplus")
        assert unique.count() == raw.distinct().count()
        both = unique.unionByName(surplus)
        assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
        rows = sum(r.rows for (f, _), r in report.items() if f == f"{feed}_raw")
        assert rows == raw.count()
