"""Cleansing, join, aggregate and set operators on small invented rows."""

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_decimal, parse_int
from reelhouse.operators import aggregates, cleansing, joins, sets


def collect(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_strict_number_parsing(spark):
    cells = [" 1999", "1999.0", "19x5", "", "+5", "-3", "\t7", "99999999999", "1,204", "12k", None, "\\N"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_int("c", "int")).collect()]
    assert got == [1999, None, None, None, None, -3, None, None, None, None, None, None]
    dec = spark.createDataFrame([("7.5",), ("7,5",), (" 8 ",), (".5",), ("5.",), ("-0.25",)], "c string")
    assert [r[0] for r in dec.select(parse_decimal("c")).collect()] == [7.5, None, 8.0, None, None, -0.25]


def test_rename_cast_and_sentinel(spark):
    df = spark.createDataFrame([("a", "1", "\\N"), ("b", "x", "N")], "k string, n string, t string")
    renamed = cleansing.select_rename(df, {"n": "number", "k": "key"})
    assert renamed.columns == ["number", "key"]
    assert collect(cleansing.cast_columns(df, {"n": "int"}), "k", "n") == [("a", 1), ("b", None)]
    assert collect(cleansing.null_sentinel(df, ["t"]), "k", "t") == [("a", None), ("b", "N")]
    assert collect(cleansing.null_sentinel(df, ["t"], token="N"), "k", "t") == [("a", "\\N"), ("b", None)]


def test_markup_split_and_blank_rows(spark):
    df = spark.createDataFrame([('["Dr. \\"X\\"","N"]',)], "c string")
    assert cleansing.strip_markup(df, "c").first()[0] == "Dr. \\X\\,N"
    names = spark.createDataFrame([("FR France",), ("XK",), (" Lead",), ("US United  States",), (None,)], "Name string")
    split = cleansing.split_first(names, "Name", " ", ("code", "name"))
    assert collect(split, "code", "name") == [
        ("", "Lead"), ("FR", "France"), ("US", "United  States"), ("XK", None), (None, None),
    ]
    rows = spark.createDataFrame([(None, None), ("", ""), ("a", None)], "x string, y string")
    assert cleansing.drop_blank_rows(rows, ["x", "y"]).count() == 2


def test_codes_text_ranges_and_presence(spark):
    df = spark.createDataFrame([("us",), ("XWW",), (" US",), ("U S",), ("",), ("É",), (None,)], "c string")
    assert collect(cleansing.normalize_code(df, "c", "upper"), "c") == [("US",)] + [(None,)] * 6
    text = spark.createDataFrame([("  Drama\t ",)], "g string")
    assert cleansing.normalize_text(text, ["g"], "lower").first()[0] == "drama\t"
    years = spark.createDataFrame([(1885,), (1886,), (None,), (2031,)], "y int")
    assert collect(cleansing.filter_range_or_null(years, "y", lo=1886), "y") == [(1886,), (2031,), (None,)]
    present = spark.createDataFrame([("a",), (" ",), ("\\N",), (None,)], "v string")
    assert cleansing.require_present(present, ["v"]).count() == 3
    assert cleansing.require_present(present, ["v"], reject_blank=True).count() == 1


def test_explode_and_lookup(spark):
    df = spark.createDataFrame([("t1", "a,b,a,"), ("t2", None)], "id string, l string")
    outer = collect(cleansing.explode_list(df, "l", "item"), "id", "item")
    assert outer == [("t1", ""), ("t1", "a"), ("t1", "a"), ("t1", "b"), ("t2", None)]
    assert cleansing.explode_list(df, "l", "item", outer=False).count() == 4
    items = df.select(cleansing.list_items(F.lit(" Drama, ,drama,Drama")).alias("g")).first()[0]
    assert items == ["Drama", "drama"]
    assert cleansing.lookup(df, id="t2").count() == 1


def test_joins(spark):
    facts = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "code string, v int")
    dim = spark.createDataFrame([("x", 10, 1), ("x", 11, 0), (" X ", 12, 1)], "code string, k int, is_current_flag int")
    assert joins.enrich(facts, dim.where("is_current_flag = 1").select("code", "k"), "code").count() == 3
    assert collect(joins.join_current(facts, dim, "code"), "v", "k") == [(1, 10)]
    assert collect(joins.join_normalized(facts, dim.select(F.col("code").alias("name"), "k"), "code", "name"), "v", "k") == [
        (1, 10), (1, 11), (1, 12),
    ]
    assert collect(joins.keep_known(facts, dim, "code", "code"), "v") == [(1,)]
    assert collect(joins.missing_keys(facts, dim, "code", "code"), "code") == [("y",)]
    resolved = joins.resolve_keys(facts, [(dim.where("is_current_flag = 1").select("code", "k"), "code")])
    assert collect(resolved, "v", "k") == [(1, 10)]


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("p", "b", "N1", 7.0, 10), ("p", "a", "N2", 9.0, 30), ("p", None, "N1", None, 5), ("q", None, None, 5.0, 0)],
        "k string, item string, name string, r double, v long",
    )
    assert collect(aggregates.collapse_list(df, ["k"], "item"), "k", "item") == [("p", "a,b"), ("q", "")]
    rolled = aggregates.rollup_entity(df, "k", pick={"name": "name"}, sets={"items": "item"})
    assert collect(rolled, "k", "name", "items") == [("p", "N2", "a,b"), ("q", None, "")]
    w = {r.k: r.w for r in df.groupBy("k").agg(aggregates.weighted_mean("r", "v").alias("w")).collect()}
    assert w["p"] == pytest.approx(8.5) and w["q"] is None
    tags = spark.createDataFrame([("actor", "job"), ("actor", "profession"), ("self", "job")], "role string, tag string")
    assert collect(aggregates.classify_source(tags, "role", "tag", "src"), "role", "src") == [
        ("actor", "both"), ("self", "job"),
    ]
    assert aggregates.distinct_rows(tags, ["role"]).count() == 2


def test_sets(spark):
    a = spark.createDataFrame([("x",)], "v string")
    b = spark.createDataFrame([("y",)], "v string")
    assert collect(sets.union_tagged([(a, "one"), (b, "two")], "src"), "v", "src") == [("x", "one"), ("y", "two")]
    codes = spark.createDataFrame([("US", "United States"), (None, "Nowhere")], "code string, name string")
    seen = spark.createDataFrame([("US",), ("ZZ",), (None,), ("ZZ",)], "region string")
    done = sets.complete_code_list(codes, seen, "code", "region")
    assert collect(done, "code", "name") == [("US", "United States"), ("ZZ", None), (None, "Nowhere")]


def test_explode_then_collapse_gives_sorted_set(spark):
    lists = [("a", "z,b,b,Á,a"), ("b", None), ("c", "x"), ("d", ",y,")]
    df = spark.createDataFrame(lists, "k string, l string")
    back = aggregates.collapse_list(cleansing.explode_list(df, "l", "item"), ["k"], "item")
    got = dict(collect(back, "k", "item"))
    for k, l in lists:
        want = ",".join(sorted(set(l.split(",")))) if l is not None else ""
        assert got[k] == want
