"""Catalogue state at an instant and the changes between two instants, on invented rows."""

import datetime as dt

from reelhouse.plans.audits import title_snapshot_changes, title_state_at

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 6, 1, tzinfo=UTC)
SCHEMA = (
    "title_id string, title_type string, primary_title string, original_title string, is_adult smallint, "
    "start_year int, end_year int, runtime_minutes int, genres string, load_dt timestamp, source_file_name string"
)


def _row(tid, title, runtime, when, name):
    return (tid, "movie", title, title, 0, 2000, None, runtime, "Drama", when, name)


def test_state_breaks_ties_by_file_then_attributes(spark):
    rows = [
        _row("tt1", "A", 90, T1, "a.tsv"),
        _row("tt1", "B", 95, T1, "b.tsv"),        # same instant, greater file name wins
        _row("tt2", "C", None, T1, "a.tsv"),
        _row("tt2", "C", 80, T1, "a.tsv"),        # same instant and file: greater attributes win, NULL least
        _row("tt3", "D", 70, T2, "c.tsv"),        # loaded after the instant
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    state = {r.title_id: r for r in title_state_at(df, dt.datetime(2025, 3, 1, tzinfo=UTC)).collect()}
    assert set(state) == {"tt1", "tt2"}
    assert state["tt1"].primary_title == "B"
    assert state["tt2"].runtime_minutes == 80


def test_changes_between_instants(spark):
    rows = [
        _row("tt1", "A", 90, T1, "a.tsv"),
        _row("tt1", "A", 90, T2, "b.tsv"),        # resent unchanged: not a change
        _row("tt2", "B", None, T1, "a.tsv"),
        _row("tt2", "B", 100, T2, "b.tsv"),       # NULL to a value: an update
        _row("tt3", "C", 70, T2, "b.tsv"),        # new title: an insert
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.title_id, r.change_type) for r in title_snapshot_changes(
        df, dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 12, 6, tzinfo=UTC)).collect()}
    assert got == {("tt2", "update"), ("tt3", "insert")}
