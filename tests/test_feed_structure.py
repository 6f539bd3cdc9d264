"""Keys and dependencies found in tables, and CSV files byte by byte."""

import csv
import glob
import io
from itertools import combinations

import numpy as np
import pytest

from reelhouse.operators import dependencies
from reelhouse.operators.dependencies import keys_and_dependencies
from reelhouse.sources.csv_text import Written, write_crlf_csv


def _brute(rows, columns):
    rows = set(rows)
    at = lambda row, some: tuple(row[columns.index(c)] for c in some)
    found = []
    for column in [None, *columns]:
        least = []
        for size in range(len(columns) + 1):
            for some in combinations(columns, size):
                if column in some or any(set(s) <= set(some) for s in least):
                    continue
                seen = {}
                if all(seen.setdefault(at(r, some), r if column is None else at(r, [column])) == (r if column is None else at(r, [column])) for r in rows):
                    least.append(some)
        found += [(s, column) for s in least]
    return sorted(found, key=str)


@pytest.mark.parametrize("sample", [2000, 3])
def test_keys_and_dependencies_match_brute_force(spark, monkeypatch, sample):
    # With a sample of three rows, most of the evidence comes from tests on the whole table.
    monkeypatch.setattr(dependencies, "SAMPLE", sample)
    rng = np.random.default_rng(1)
    rows = [(f"id{i // 2}", str(i % 2), f"name{i // 2 % 7}", None if i % 3 else "x", "same", str(rng.integers(0, 30))) for i in range(120)]
    columns = ["id", "part", "name", "flag", "constant", "noise"]
    df = spark.createDataFrame([*rows, rows[0]], ", ".join(f"{c} string" for c in columns))
    assert sorted(keys_and_dependencies(df, columns), key=str) == _brute(rows, columns)


def test_sets_with_a_common_column_are_tested_with_one_shuffle_of_the_rows(spark, monkeypatch):
    # Without a sample to speak of, every pair of columns that holds the id needs a test on the whole table.
    monkeypatch.setattr(dependencies, "SAMPLE", 40)
    full = []
    agreed = dependencies._agreed
    monkeypatch.setattr(dependencies, "_agreed", lambda *args: full.append(agreed(*args)) or full[-1])
    rows = [(f"id{i // 4}", str(i % 2), str(i // 2 % 2), str(i % 4 // 3), str(i % 3)) for i in range(4000)]
    columns = ["id", "a", "b", "c", "d"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert sorted(keys_and_dependencies(df, columns), key=str) == _brute(rows, columns)
    tests = [tested for tested in full if tested.collect() and "ReusedExchange" in tested._jdf.queryExecution().executedPlan().toString()]
    assert tests
    for tested in tests:
        plan = tested._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1


def test_few_passes_over_the_rows(spark, monkeypatch):
    # Without a sample to speak of, most of the evidence comes from tests on the whole table.
    monkeypatch.setattr(dependencies, "SAMPLE", 40)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # One pair of rows in a thousand differs in a column that else follows from the id.
    rows = [(f"id{i // 2}", str(i // 2 % 9), str(i // 2 % 5 + (i % 2000 == 1)), str(i % 2), str(i // 2 % 7 + (i % 2000 == 3))) for i in range(20_000)]
    columns = ["id", "a", "b", "c", "d"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert sorted(keys_and_dependencies(df.mapInArrow(counted, df.schema), columns), key=str) == _brute(rows, columns)
    assert read.value <= 3 * len(rows)


def test_common_values_nulls_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "SAMPLE", 40)
    # A third of the ids is the same and some are missing; every seventh row comes three times.
    rows = [(None if i % 10 == 9 else f"id{i // 2 if i % 3 else 0}", None if i % 4 else "", f"n{i % 50}", str(i % 50 // 5)) for i in range(600)]
    rows += 2 * rows[::7]
    columns = ["id", "flag", "number", "tens"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert sorted(keys_and_dependencies(df, columns), key=str) == _brute(rows, columns)


def test_a_table_of_one_row_or_none_is_determined_by_nothing(spark):
    for rows in ([], [("x", None)]):
        got = keys_and_dependencies(spark.createDataFrame(rows, "a string, b string"), ["a", "b"])
        assert sorted(got, key=str) == sorted([((), None), ((), "a"), ((), "b")], key=str)


def test_csv_files_hold_exactly_the_cells(spark, scratch):
    rows = [
        ("plain", 7.0, 1), ("", 0.1, None), (None, None, 2), ('say "hi"', 1e-5, 3), ("a,b", 12345678901.5, 4), ("two\nlines", 1e22, 5), ("cr\rhere", -3.25e-4, 6),
        (" spaces ", 123456789.0, 7), ("back\\slash", -1.5, 8), ("日本", 0.0, 9), ("\\N", 1e7, 10), ("#start", 100.0, 11),
    ]
    written = write_crlf_csv(spark.createDataFrame(rows, "text string, number double, n int").repartition(3), f"{scratch}/out")
    names = [n for n in glob.glob(f"{scratch}/out/part-*") if open(n, "rb").read()]
    files = [open(n, "rb").read() for n in names]
    header = b"text,number,n\r\n"
    assert all(f.startswith(header) and f.endswith(b"\r\n") for f in files)
    assert written == Written(12, 5, sum(len(f) - len(header) for f in files))
    cells = [row for f in files for row in list(csv.reader(io.StringIO(f.decode(), newline="")))[1:]]
    plain = lambda v: "" if v is None else str(v)
    assert sorted((t, n) for t, _, n in cells) == sorted((plain(t), plain(n)) for t, _, n in rows)
    assert {n: x for _, x, n in cells if n} == {
        "1": "7.0", "2": "", "3": "0.00001", "4": "12345678901.5", "5": "10000000000000000000000.0", "6": "-0.000325", "7": "123456789.0", "8": "-1.5", "9": "0.0", "10": "10000000.0", "11": "100.0",
    }
    data = b"".join(files)
    assert b'\r\n"",0.1,\r\n' in data and b"\r\n,,2\r\n" in data and b'"two\nlines"' in data


def test_an_empty_table_gives_a_file_with_only_the_header(spark, scratch):
    assert write_crlf_csv(spark.createDataFrame([], "a string, b int"), f"{scratch}/out") == Written(0, 0, 0)
    assert b"".join(open(n, "rb").read() for n in glob.glob(f"{scratch}/out/part-*")) == b"a,b\r\n"
