"""Ingests and refreshes go on from where the last run ended, from landed tables and raw text."""

import datetime as dt
import os

from reelhouse import jobs
from reelhouse.plans.text_feeds import ingest_text_feeds
from reelhouse.sources.schemas import FEED_COLUMNS, feed_schema
from tests.catalogue import FEEDS, land

UTC = dt.timezone.utc


def test_ingest_job_takes_only_new_files(spark, scratch):
    folder = land(spark, scratch)
    first = jobs.bronze_title_ratings(spark, folder)
    files = sorted(first.inputFiles())
    assert first.count() == 6
    again = jobs.bronze_title_ratings(spark, folder)
    assert sorted(f for f in again.inputFiles()) == files

    late = [("tt8", "3.0", "2", dt.datetime(2025, 3, 1, tzinfo=UTC), "late.tsv")]
    spark.createDataFrame(late, feed_schema("title_ratings")).write.mode("append").parquet(f"{folder}/title_ratings_raw.parquet")
    more = jobs.bronze_title_ratings(spark, folder)
    assert more.count() == 7
    assert set(files) < set(more.inputFiles())


def test_a_replaced_single_file_is_read_anew(spark, scratch):
    import pandas as pd

    path = f"{scratch}/title_crew_raw.parquet"
    row = {"tconst": "tt1", "directors": "nm1", "writers": "nm2", "load_dt": pd.Timestamp("2025-01-01", tz="UTC"), "source_file_name": "a.tsv"}
    pd.DataFrame([row]).to_parquet(path, coerce_timestamps="us")
    assert jobs.bronze_title_crew(spark, scratch).count() == 1
    pd.DataFrame([row, row, row | {"tconst": "tt2"}]).to_parquet(path, coerce_timestamps="us")
    assert jobs.bronze_title_crew(spark, scratch).count() == 3


def _write_text(folder, feed, name, lines):
    os.makedirs(f"{folder}/{feed}", exist_ok=True)
    with open(f"{folder}/{feed}/{name}", "w", encoding="utf-8") as f:
        f.write("\t".join(FEED_COLUMNS[feed]) + "\n")
        f.writelines(line.replace("|", "\t") + "\n" for line in lines)


def test_text_feeds_report_what_arrived(spark, scratch):
    text = f"{scratch}/text"
    for feed in FEEDS:
        _write_text(text, feed, "empty.tsv", [])
    # A quote, a missing year, a blank cell, a repeated line and one without its last cell.
    lines = [r'nm1|"Ann |1970|\N||tt1', r'nm1|"Ann |1970|\N||tt1', r"nm2|Zoë|\N|\N|x"]
    _write_text(text, "name_basics", "people.tsv", lines)
    # A large file may be a folder of parts.
    os.makedirs(f"{text}/name_basics/big.tsv")
    for part in "01":
        with open(f"{text}/name_basics/big.tsv/part-{part}", "w", encoding="utf-8") as f:
            f.write(f"nm{part}\tB\t1\t2\tc\td\n")

    want = {("name_basics", "people.tsv", 3, 2, 5, 37), ("name_basics", "big.tsv", 2, 2, 0, 16)}
    for _ in range(2):
        assert {tuple(r) for r in ingest_text_feeds(spark, text, f"{scratch}/warehouse").collect()} == want
        bronze = spark.read.parquet(f"{scratch}/warehouse/bronze/name_basics_bronze")
        assert sorted(r.source_file_name for r in bronze.collect()) == ["big.tsv"] * 2 + ["people.tsv"] * 3
