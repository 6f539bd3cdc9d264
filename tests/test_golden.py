"""Golden results on the tiny hand-written catalogue, one check per known trap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import analytics, gold
from reelhouse.plans.warehouse import Warehouse
from tests.catalogue import land


@pytest.fixture(scope="module")
def wh(spark):
    import tempfile

    folder = land(spark, tempfile.mkdtemp(prefix="run-"))
    return Warehouse(spark, folder)


@pytest.fixture(scope="module")
def wh2(spark):
    import tempfile

    folder = land(spark, tempfile.mkdtemp(prefix="run-"), second_load=True)
    return Warehouse(spark, folder)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_silver_counts(wh):
    assert wh.name_profession_silver.count() == 4
    assert wh.person_knownfor_title_silver.count() == 4
    assert wh.title_basics_silver.count() == 7
    assert wh.title_director_silver.count() == 2
    assert wh.title_writer_silver.count() == 3
    assert wh.title_rating_silver.count() == 6
    assert wh.title_akas_silver.count() == 5


def test_silver_traps(wh):
    s3 = wh.title_basics_silver
    assert s3.where("title_id = 'tt3'").count() == 0
    assert s3.where("title_id = 'tt4' and genre is null").count() == 1
    akas = rows(wh.title_akas_silver, "title_id", "ordering", "region", "language")
    assert ("tt1", 1, "US", "en") in akas
    assert ("tt1", 2, None, "en") in akas
    assert ("tt2", 2, "US", None) in akas
    chars = {r[0] for r in wh.title_principals_silver.select("characters").collect()}
    assert "Twin,Narrator" in chars and "N" in chars


def test_dimensions(wh):
    assert rows(wh.dim_genre, "genre_key", "genre_name") == [(1, "Action"), (2, "Comedy"), (3, "Drama")]
    assert rows(wh.dim_role, "role_key", "role_name", "role_source") == [
        (1, "actor", "both"), (2, "director", "both"), (3, "self", "job"), (4, "writer", "profession"),
    ]
    assert rows(wh.dim_person, "person_id", "profession", "known_for_titles") == [
        ("nm1", "actor,writer", "tt1,tt2"), ("nm2", "director", ""),
    ]
    assert rows(wh.dim_language, "language_code", "language_name") == [
        ("en", "English"), ("fr", "French"), ("qq", None),
    ]
    assert rows(wh.dim_region, "region_code", "region_name") == [
        ("FR", "France"), ("US", "United States"), ("ZZ", None),
    ]
    assert wh.dim_year.count() == 151


def test_title_dimension(wh):
    keys = rows(wh.dim_title, "title_key", "title_id", "genres")
    assert keys == [
        (1, "tt1", "Comedy,Drama"), (2, "tt2", "Drama"), (3, "tt4", ""), (4, "tt5", "Drama"),
        (5, "tt6", "Drama"), (6, "tt7", "Action"),
    ]


def test_facts_and_bridges(wh):
    assert sorted(r[0] for r in wh.fact_title_credit.select("title_credit_id").collect()) == [1, 1, 2]
    assert rows(wh.fact_title_rating, "rating_id", "title_key") == [(1, 1), (2, 2), (3, 5)]
    assert rows(wh.bridge_title_genre, "title_key", "genre_key") == [
        (1, 2), (1, 3), (2, 3), (4, 3), (5, 3), (6, 1),
    ]
    assert rows(wh.bridge_title_region_language, "title_region_language_key", "title_key", "region_code", "language_code") == [
        (1, 1, "US", "en"), (2, 1, "ZZ", "qq"),
    ]


def test_audits(spark, wh):
    assert jobs.audit_orphan_codes(spark, wh.raw_dir).count() == 0
    early = rows(jobs.audit_early_or_undated_titles(spark, wh.raw_dir), "title_id", "start_year")
    assert early == [("tt3", 1885), ("tt4", None)]


def test_top_rated_and_performance(wh):
    m = analytics.movies(wh.dim_title, wh.latest_ratings)
    top = rows(analytics.top_rated_movies(m, k=1, min_votes=0), "year", "genre", "title_id")
    assert top == [(1999, "Comedy", "tt1"), (1999, "Drama", "tt1"), (2030, "Action", "tt7")]
    by_genre = {r["genre"]: r for r in analytics.movie_performance_by_genre(m).collect()}
    assert by_genre["Drama"]["mean_rating"] == pytest.approx(7.0)
    weighted = {r["genre"]: r for r in analytics.weighted_rating_by_genre(m).collect()}
    assert weighted["Drama"]["weighted_rating"] == pytest.approx(6.5)


def test_second_load_history(wh2):
    history = wh2.dim_title_history
    assert history.count() == 8
    assert gold.title_history_changes_only(history).count() == 7
    first = history.where("title_id = 'tt1' and version_number = 1").first()
    assert first["effective_end_date"] == dt.date(2025, 2, 1)
    assert first["is_current_flag"] == 0
    assert wh2.dim_title.count() == 6
    assert wh2.bridge_title_genre.count() == 6
    current = wh2.dim_title.where(F.col("title_id") == "tt1").first()
    assert current["runtime_minutes"] == 125 and current["genres"] == "Drama"


def test_current_titles_are_the_last_versions_of_the_history(wh2):
    columns = wh2.dim_title_history.columns
    last = wh2.dim_title_history.where("is_current_flag = 1")
    assert sorted(map(str, wh2.current_titles.select(columns).collect())) == sorted(map(str, last.collect()))


def test_history_and_current_titles_read_each_feed_once(wh2):
    for table in (wh2.dim_title_history, wh2.current_titles):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 2


def test_dates_are_utc_whatever_the_session_zone(spark, wh2):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        history = gold.dim_title_history(wh2.title_basics_silver, wh2.title_episode_silver)
        starts = {r.effective_start_date for r in history.where("title_id = 'tt1'").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert starts == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}


def test_bronze_ingest_reads_folder_tables(spark, wh):
    # The tiny catalogue lands each feed as a folder of part files.
    import tempfile

    fresh = Warehouse(spark, wh.raw_dir, root=tempfile.mkdtemp(prefix="run-"))
    bronze = fresh.ingest_all_bronze()
    assert bronze["title_basics"].count() == 7
    assert bronze["title_principals"].count() == 5
    assert fresh.ingest_all_bronze()["title_basics"].count() == 7
