"""Each exact query equals its independent DuckDB statement, row for row."""

import os

import pytest

from reelhouse import jobs
from reelhouse.plans import sql as statements
from tests.compare import diff, duckdb_connection, run_statement

NAMES = statements.available()


@pytest.fixture(scope="module")
def small(data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, small, name):
    folder, con = small
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert diff(got, run_statement(con, name)) == ""


ODD = ["dim_title_history", "dim_person", "fact_title_credit", "bridge_title_genre", "top_rated_movies",
       "field_summary", "duplicate_lines", "quality_gate", "title_snapshot_changes", "crew_roles_per_title"]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_statement_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows next to the scale folders")
    con = duckdb_connection(folder)
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert diff(got, run_statement(con, name)) == ""
