"""Work that goes on from load to load: title history, live ratings, the gate on arriving rows, and profiles of loads."""

import datetime as dt
import os

import pytest

from reelhouse import jobs
from reelhouse.plans import title_states
from reelhouse.plans.load_profiles import profile_loads, profile_spans
from reelhouse.plans.periods import credit_details_over_time
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.schemas import FEED_COLUMNS, feed_schema
from reelhouse.streaming import gate
from reelhouse.streaming.ratings import live_ratings

UTC = dt.timezone.utc


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_history_by_loads_equals_a_rebuild_and_leaves_stored_parts_alone(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    basics, episodes = wh.prep("title_basics"), wh.prep("title_episode")
    until = dt.datetime(2025, 4, 1, 12, tzinfo=UTC)
    earlier = [df.where(df.load_dt < until) for df in (basics, episodes)]
    first = title_states.update_title_history(spark, *earlier, scratch).collect()
    stored = _files(scratch)

    report = sorted(title_states.update_title_history(spark, basics, episodes, scratch).collect())
    assert report[: len(first)] == sorted(first) and len(report) > len(first)
    assert stored.items() <= _files(scratch).items()
    full = wh.dim_title_history
    held = title_states.current_history(spark, scratch)
    assert held.exceptAll(full).isEmpty() and full.exceptAll(held).isEmpty()
    assert (report[-1].titles, report[-1].versions) == (full.select("title_id").distinct().count(), full.count())
    assert sum(r.new_titles for r in report) == report[-1].titles

    stored = _files(scratch)
    assert sorted(title_states.update_title_history(spark, basics, episodes, scratch).collect()) == report
    assert _files(scratch) == stored


def _rating(title, rating, votes, day, name):
    return title, rating, votes, dt.datetime(2025, 1, day, tzinfo=UTC), f"{name}.tsv"


def _land(spark, folder, name, feed, rows):
    spark.createDataFrame(rows, feed_schema(feed)).coalesce(1).write.parquet(f"{folder}/{name}")


def test_live_ratings_take_late_files_after_a_restart(spark, scratch):
    landed, root = f"{scratch}/landed", f"{scratch}/root"
    _land(spark, landed, "a", "title_ratings", [_rating("tt1", "7.0", "10", 5, "a"), _rating("tt1", "7.0", "10", 5, "a"), _rating("tt2", "x", "1", 5, "a")])
    now = lambda: {tuple(r)[:3] + (r.load_dt.astimezone(UTC).day, r.lowest_rating, r.highest_rating, r.loads) for r in live_ratings(spark, f"{landed}/*", root, "*.parquet", 1).collect()}
    assert now() == {("tt1", 7.0, 10, 5, 7.0, 7.0, 1)}
    _land(spark, landed, "late", "title_ratings", [_rating("tt1", "9.5", "99", 2, "late"), _rating("tt3", "1.0", "3", 2, "late")])
    _land(spark, landed, "new", "title_ratings", [_rating("tt1", "6.0", "12", 7, "new")])
    expected = {("tt1", 6.0, 12, 7, 6.0, 9.5, 3), ("tt3", 1.0, 3, 2, 1.0, 1.0, 1)}
    assert now() == expected and now() == expected


def test_a_stop_between_the_two_tables_loses_and_repeats_no_row(spark, scratch, monkeypatch):
    landed, root = f"{scratch}/landed", f"{scratch}/root"
    rows = [_rating("tt0000001", "7.0", "10", 1, "a"), _rating("tt12", "7,5", "10", 1, "a"), _rating("tt0000002", "\\N", None, 1, "a")]
    _land(spark, landed, "a", "title_ratings", rows)
    report = lambda: sorted(tuple(r)[1:] for r in gate.gate_report(spark, "title_ratings", root).collect())

    def run():
        gate.start_gate(spark, "title_ratings", f"{landed}/*", root, "*.parquet").awaitTermination()

    # The second write of the batch fails once, after the clean rows were written.
    from pyspark.sql.readwriter import DataFrameWriter

    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: 1 / 0 if "/quarantine/" in path else write(self, path, *a, **k))
    with pytest.raises(Exception):
        run()
    assert report() == []
    monkeypatch.undo()
    run()
    expected = [("a.tsv", 3, 1, 2, 1, 1, 1)]
    assert report() == expected
    run()
    assert report() == expected
    _land(spark, landed, "b", "title_ratings", [_rating("tt0000001", "7.0", "10", 2, "b")] * 2)
    run()
    assert report() == [*expected, ("b.tsv", 2, 2, 0, 0, 0, 0)]
    faults = {r.tconst: r.faults for r in gate.gated(spark, "title_ratings", root)[1].collect()}
    assert faults == {"tt12": ["bad_ids", "bad_numbers"], "tt0000002": ["cut_off"]}


def test_span_profiles_add_up_within_their_error(spark, data_dir):
    raw = Warehouse(spark, f"{data_dir}/sf0.01").raw("title_ratings")
    from pyspark.sql import functions as F

    got = profile_spans(profile_loads(raw, "title_ratings").withColumn("feed", F.lit("x"))).collect()
    rows = raw.toPandas()
    loads = sorted(set(zip(rows["load_dt"], rows["source_file_name"])))
    assert len(got) == len(loads) * (len(loads) + 1) // 2 * len(FEED_COLUMNS["title_ratings"])
    for r in got:
        span = rows[[load in loads[r.first_load - 1 : r.last_load] for load in zip(rows["load_dt"], rows["source_file_name"])]]
        cells = span[r.column_name]
        present = cells[cells.notna() & (cells != "\\N")]
        assert (r.rows, r.missing) == (len(cells), len(cells) - len(present))
        assert abs(r.approx_distinct - present.nunique()) <= max(1, 0.05 * present.nunique())
        numbers = sorted(float(x) for x in present.str.strip(" ") if x.replace(".", "", 1).removeprefix("-").isdigit() and not x.endswith(".") and not x.startswith("."))
        if not numbers:
            assert r.approx_median is None
            continue
        places = [i for i, x in enumerate(numbers) if x == r.approx_median]
        assert min(abs(i - (len(numbers) - 1) / 2) for i in places) <= max(1, 0.01 * len(numbers))


def test_periods_of_credits_by_hand(spark):
    day = lambda d: dt.date(2025, 1, d)
    history = "string, effective_start_date date, effective_end_date date, version_number int, primary_"
    titles = [("t1", day(1), day(5), 1, "One", "g"), ("t1", day(5), day(5), 2, "Never", "g"), ("t1", day(5), day(9), 3, "Two", None), ("t2", day(1), None, 1, "Solo", "g")]
    people = [("p1", day(3), day(5), 1, "A"), ("p1", day(5), day(7), 2, "B"), ("p1", day(8), None, 3, "C")]  # nothing on the 7th
    credits = [("t1", "p1", "actor")] * 2 + [("t2", "p9", "actor"), ("t1", None, "actor"), (None, "p1", "x")]
    got = credit_details_over_time(
        spark.createDataFrame(credits, "title_id string, person_id string, category string"),
        spark.createDataFrame(titles, f"title_id {history}title string, genres string"),
        spark.createDataFrame(people, f"person_id {history}name string"),
    )
    assert sorted(tuple(r)[3:] for r in got.collect()) == [
        (day(3), day(5), 1, 1, "One", "g", "A"), (day(5), day(7), 3, 2, "Two", None, "B"), (day(8), day(9), 3, 3, "Two", None, "C"),
    ]


def test_a_rerun_of_the_lasting_jobs_gives_the_same(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    for job in (jobs.stream_quality_gate, jobs.live_ratings, jobs.incremental_title_history):
        root = f"{scratch}/{job.__name__}"
        first = sorted(map(str, job(spark, folder, root).collect()))
        assert first and sorted(map(str, job(spark, folder, root).collect())) == first
