"""Incremental ingest: each landed file once, reruns add nothing, restarts resume."""

import datetime as dt
import time

from reelhouse.plans.prep import prep_title_ratings
from reelhouse.sources.schemas import feed_schema
from reelhouse.streaming.ingest import ingest_files, read_landed

UTC = dt.timezone.utc


def _land(spark, folder, name, rows, when):
    data = [r + (when, f"{name}.tsv") for r in rows]
    spark.createDataFrame(data, feed_schema("title_ratings")).coalesce(1).write.parquet(f"{folder}/{name}")


def _ingest(spark, landing, root):
    return ingest_files(
        spark, f"{landing}/*", feed_schema("title_ratings"), f"{root}/bronze", f"{root}/checkpoint",
        transform=prep_title_ratings, file_glob="*.parquet",
    )


def test_rerun_and_new_file(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, "ratings_2025-01-01", [("tt1", "8.0", "100"), ("tt1", "8.0", "100")],
          dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert _ingest(spark, landing, scratch) == 1

    def bronze():
        return spark.read.parquet(f"{scratch}/bronze")

    assert bronze().count() == 2  # repeated rows stay repeated

    assert _ingest(spark, landing, scratch) == 0
    assert bronze().count() == 2

    _land(spark, landing, "ratings_2024-12-01", [("tt2", "7,5", "12k")], dt.datetime(2025, 2, 1, tzinfo=UTC))
    assert _ingest(spark, landing, scratch) == 1
    rows = {(r.title_id, r.average_rating, r.num_votes, r.source_file_name) for r in bronze().collect()}
    assert ("tt2", None, None, "ratings_2024-12-01.tsv") in rows
    assert bronze().count() == 3


def test_restart_resumes_from_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        _land(spark, landing, f"ratings_{i}", [(f"tt{i}", "5.0", str(i + 1))], dt.datetime(2025, 1, 1 + i, tzinfo=UTC))
    ingest_files(
        spark, f"{landing}/*", feed_schema("title_ratings"), f"{scratch}/bronze", f"{scratch}/checkpoint",
        transform=prep_title_ratings, file_glob="*.parquet", max_files_per_trigger=1,
    )
    _land(spark, landing, "ratings_3", [("tt3", "5.0", "4")], dt.datetime(2025, 1, 4, tzinfo=UTC))
    _ingest(spark, landing, scratch)
    got = sorted(r.title_id for r in spark.read.parquet(f"{scratch}/bronze").collect())
    assert got == ["tt0", "tt1", "tt2", "tt3"]


def test_stop_mid_backlog_then_restart_writes_each_row_once(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(4):
        _land(spark, landing, f"ratings_{i}", [(f"tt{i}", "5.0", str(i + 1))], dt.datetime(2025, 1, 1 + i, tzinfo=UTC))
    stream = prep_title_ratings(
        read_landed(spark, f"{landing}/*", feed_schema("title_ratings"), "*.parquet", max_files_per_trigger=1)
    )
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch}/checkpoint")
        .option("path", f"{scratch}/bronze")
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        deadline = time.time() + 60
        while not [p for p in query.recentProgress if p.get("numInputRows", 0) > 0] and time.time() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    first = spark.read.parquet(f"{scratch}/bronze").count()
    assert 1 <= first <= 4
    _land(spark, landing, "ratings_4", [("tt4", "5.0", "5")], dt.datetime(2025, 1, 5, tzinfo=UTC))
    _ingest(spark, landing, scratch)
    got = sorted(r.title_id for r in spark.read.parquet(f"{scratch}/bronze").collect())
    assert got == ["tt0", "tt1", "tt2", "tt3", "tt4"]
