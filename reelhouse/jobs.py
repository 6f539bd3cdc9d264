"""Runnable jobs over a folder of landed catalogue tables.

Each job takes a ``SparkSession`` and the folder holding the landed
``<feed>_raw.parquet`` tables and returns a DataFrame. Jobs that the
warehouse persists (silver and gold tables, extracts, audit outputs) write
their tables under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Bronze
ingests and the refresh keep a lasting folder there and go on from where the
last run ended.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import profiling
from reelhouse.operators.dependencies import keys_and_dependencies
from reelhouse.operators.quality import count_copies, split_counted
from reelhouse.plans import analytics, audits, collaboration, gold, influence, load_profiles, people, periods, prep, similarity, title_states
from reelhouse.plans.refresh import export_extracts as _export_extracts
from reelhouse.plans.refresh import warehouse_backfill as _warehouse_backfill
from reelhouse.plans.refresh import warehouse_refresh as _warehouse_refresh
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv_text import write_crlf_csv
from reelhouse.sources.schemas import CODE_LIST_SCHEMAS, FEED_COLUMNS, FEEDS, LINEAGE
from reelhouse.sources.sinks import materialize
from reelhouse.sources.workspace import landing, lasting_dir, new_run_dir
from reelhouse.streaming import gate
from reelhouse.streaming.ratings import live_ratings as _live_ratings

UTC = dt.timezone.utc

# Catalogue states compared by the snapshot change report; the later one also ends the year dimension.
SNAPSHOT_OLD = dt.datetime(2025, 3, 1, tzinfo=UTC)
SNAPSHOT_NEW = dt.datetime(2025, 12, 6, tzinfo=UTC)

# Days after which the backfill rebuilds the warehouse.
BACKFILL_DATES = [dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 12, 6), dt.date(2027, 1, 1)]

FEED_TABLES = [f"{feed}_raw" for feed in FEEDS]


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse(spark, raw_dir, as_of=SNAPSHOT_NEW.date())


def _written(spark: SparkSession, label: str, df: DataFrame, layer: str) -> DataFrame:
    return materialize(df, f"{new_run_dir(spark, label)}/{layer}/{label}")


# -- prep -------------------------------------------------------------------


def _prep(feed: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        wh = _wh(spark, raw_dir)
        return _written(spark, f"prep_{feed}", wh.prep(feed), "prep")

    job.__name__ = f"prep_{feed}"
    job.__doc__ = f"Clean the {feed.replace('_', ' ')} feed and write the cleaned rows."
    return job


prep_title_basics = _prep("title_basics")
prep_name_basics = _prep("name_basics")
prep_title_crew = _prep("title_crew")
prep_title_episode = _prep("title_episode")
prep_title_ratings = _prep("title_ratings")
prep_title_akas = _prep("title_akas")
prep_title_principals = _prep("title_principals")


def clean_csv_files(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned feeds and code lists as CSV files for other tools, and report rows, quoted cells and bytes.

    Each table gets a folder of its own in ``out_dir``, by default a new one.
    """
    wh = _wh(spark, raw_dir)
    out_dir = out_dir or new_run_dir(spark, "clean_csv_files")
    tables = {feed: wh.prep(feed).drop(*LINEAGE) for feed in FEEDS} | {name: wh.table(f"prep_{name}") for name in CODE_LIST_SCHEMAS}

    def one(name: str) -> tuple:
        return name, *write_crlf_csv(tables[name], f"{out_dir}/{name}.csv")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        rows = list(pool.map(one, tables))
    return spark.createDataFrame(rows, "file string, rows bigint, quoted_cells bigint, bytes bigint")


def prep_language_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drop language list rows holding neither a language nor a code; write the list."""
    wh = _wh(spark, raw_dir)
    return _written(spark, "prep_language_codes", prep.prep_language_codes(wh.code_list("language_codes")), "prep")


def prep_region_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split region list entries into code and name; write the list."""
    wh = _wh(spark, raw_dir)
    return _written(spark, "prep_region_codes", prep.prep_region_codes(wh.code_list("region_codes")), "prep")


# -- bronze -----------------------------------------------------------------


def _bronze(feed: str):
    def job(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
        root = root or lasting_dir(spark, f"bronze_{feed}", [f"{raw_dir}/{feed}_raw.parquet"])
        return Warehouse(spark, raw_dir, root=root).ingest_bronze(feed)

    job.__name__ = f"bronze_{feed}"
    job.__doc__ = (
        f"Stream newly landed {feed.replace('_', ' ')} files into their bronze table.\n\n"
        "The table and its progress stay in ``root``, by default a folder that belongs to the landed table."
    )
    return job


bronze_title_basics = _bronze("title_basics")
bronze_name_basics = _bronze("name_basics")
bronze_title_crew = _bronze("title_crew")
bronze_title_episode = _bronze("title_episode")
bronze_title_ratings = _bronze("title_ratings")
bronze_title_akas = _bronze("title_akas")
bronze_title_principals = _bronze("title_principals")


# -- silver and gold tables ------------------------------------------------


def _table(name: str, doc: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        wh = _wh(spark, raw_dir)
        return _written(spark, name, wh.table(name), "silver" if name.endswith("_silver") else "gold")

    job.__name__ = name
    job.__doc__ = doc
    return job


name_profession_silver = _table("name_profession_silver", "One row per person row and profession item.")
person_knownfor_title_silver = _table("person_knownfor_title_silver", "One row per person row and known-for title.")
title_basics_silver = _table("title_basics_silver", "One row per title row and genre, with lineage.")
title_director_silver = _table("title_director_silver", "One row per title row and director id.")
title_writer_silver = _table("title_writer_silver", "One row per title row and writer id.")
title_episode_silver = _table("title_episode_silver", "Typed episode rows.")
title_rating_silver = _table("title_rating_silver", "Typed rating rows.")
title_akas_silver = _table("title_akas_silver", "Alternate titles with validated codes.")
title_principals_silver = _table("title_principals_silver", "Credits with trimmed text and lower-case category.")
dim_year = _table("dim_year", "Year dimension ending at the as-of year.")
dim_genre = _table("dim_genre", "Genre dimension keyed by name.")
dim_role = _table("dim_role", "Role dimension from credit categories and professions.")
dim_person = _table("dim_person", "Person dimension for people with a profession.")
dim_language = _table("dim_language", "Language code list completed with observed codes.")
dim_region = _table("dim_region", "Region code list completed with observed codes.")
dim_title_history = _table("dim_title_history", "Type-2 title history, one version per title and load.")
dim_title = _table("dim_title", "Current title dimension keyed by title id.")
fact_title_credit = _table("fact_title_credit", "Credit fact with resolved title, person, role and year keys.")
fact_title_rating = _table("fact_title_rating", "Rating fact with resolved title and year keys.")
bridge_title_genre = _table("bridge_title_genre", "Title-genre bridge.")
bridge_title_region_language = _table("bridge_title_region_language", "Title-region-language bridge.")
fact_title_crew = _table("fact_title_crew", "Distinct title, person and crew role from the crew feed.")


def title_history_changes_only(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Title history where a version starts only when attributes change."""
    wh = _wh(spark, raw_dir)
    return gold.title_history_changes_only(wh.dim_title_history)


def dim_person_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history of people, a version per change of attributes; written as gold."""
    wh = _wh(spark, raw_dir)
    return _written(spark, "dim_person_history", gold.dim_person_history(wh.bronze("name_basics")), "gold")


def incremental_title_history(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Bring the title history up to date load by load, renewing only the titles touched, and report every load.

    The history stays in ``root``, by default a folder that belongs to the landed tables.
    """
    wh = _wh(spark, raw_dir)
    root = root or lasting_dir(spark, "title_history", [f"{raw_dir}/{feed}_raw.parquet" for feed in ("title_basics", "title_episode")])
    return title_states.update_title_history(spark, wh.prep("title_basics"), wh.prep("title_episode"), root)


def credit_details_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every credit with the title and person details in force together, one row per period."""
    wh = _wh(spark, raw_dir)
    titles = gold.title_history_changes_only(wh.dim_title_history)
    return periods.credit_details_over_time(wh.title_principals_silver, titles, gold.dim_person_history(wh.bronze("name_basics")))


def title_parent_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each current title with its parent series' title key."""
    return gold.title_parent_key(_wh(spark, raw_dir).dim_title)


def latest_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current rating of each title: its newest parseable rating row."""
    return _wh(spark, raw_dir).latest_ratings


def live_ratings(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Every title's current rating and its range so far, kept up to date by a stream.

    The stream's state stays in ``root``, by default a folder that belongs to the landed table.
    """
    root = root or lasting_dir(spark, "live_ratings", [f"{raw_dir}/title_ratings_raw.parquet"])
    folder, only = landing(spark, raw_dir, "title_ratings_raw")
    return _live_ratings(spark, folder, root, file_glob=only)


def fact_episode_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per series and season: episodes, ratings and votes; written as gold."""
    wh = _wh(spark, raw_dir)
    df = analytics.fact_episode_metrics(wh.dim_title, wh.latest_ratings)
    return _written(spark, "fact_episode_metrics", df, "gold")


# -- analytics --------------------------------------------------------------


def _movies(spark: SparkSession, raw_dir: str) -> tuple[Warehouse, DataFrame]:
    # Movie analytics never use surrogate keys, so they skip key assignment.
    wh = _wh(spark, raw_dir)
    return wh, analytics.movies(wh.current_titles, wh.latest_ratings)


def top_rated_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten movies per year and genre by current rating, at least 100 votes."""
    _, m = _movies(spark, raw_dir)
    return analytics.top_rated_movies(m, k=10, min_votes=100)


def rating_vote_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies per whole rating point and order of magnitude of votes."""
    return analytics.rating_vote_distribution(_movies(spark, raw_dir)[1])


def runtime_by_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean and median movie runtime per decade."""
    return analytics.runtime_by_decade(_movies(spark, raw_dir)[1])


def runtime_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean and median movie runtime per genre."""
    return analytics.runtime_by_genre(_movies(spark, raw_dir)[1])


def adult_share_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Adult and other movie counts and the adult share per year."""
    return analytics.adult_share_by_year(_movies(spark, raw_dir)[1])


def movie_performance_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies, votes and mean rating per genre."""
    return analytics.movie_performance_by_genre(_movies(spark, raw_dir)[1])


def movie_performance_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies, votes and mean rating per release year."""
    return analytics.movie_performance_by_year(_movies(spark, raw_dir)[1])


def movie_performance_by_rating_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies, votes and mean rating per whole-point rating band."""
    return analytics.movie_performance_by_rating_band(_movies(spark, raw_dir)[1])


def movie_performance_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies, votes and mean rating per release region."""
    wh, m = _movies(spark, raw_dir)
    return analytics.movie_performance_by_region(m, wh.title_akas_silver)


def adjusted_movie_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movie ratings within each genre, corrected for few votes."""
    return analytics.adjusted_movie_ratings(_movies(spark, raw_dir)[1])


def movie_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies, votes and rating for every combination of genre, region and decade, with all subtotals."""
    wh, m = _movies(spark, raw_dir)
    return analytics.movie_cube(m, wh.title_akas_silver)


def weighted_rating_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vote-weighted movie rating per genre."""
    return analytics.weighted_rating_by_genre(_movies(spark, raw_dir)[1])


def weighted_rating_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vote-weighted movie rating per release region."""
    wh, m = _movies(spark, raw_dir)
    return analytics.weighted_rating_by_region(m, wh.title_akas_silver)


def weighted_rating_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vote-weighted movie rating per release year."""
    return analytics.weighted_rating_by_year(_movies(spark, raw_dir)[1])


def rating_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vote-weighted movie rating per release year and the change from the previous year."""
    return analytics.rating_year_over_year(_movies(spark, raw_dir)[1])


def rating_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every title's ratings over time, with votes gained and the title details then in force."""
    wh = _wh(spark, raw_dir)
    return analytics.rating_history(wh.bronze("title_ratings"), wh.dim_title_history)


def movies_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movies per release year and the change from the previous year."""
    return analytics.movies_year_over_year(_movies(spark, raw_dir)[1])


def votes_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current movie votes per year and the change from the previous year."""
    return analytics.votes_year_over_year(_movies(spark, raw_dir)[1])


def releases_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct movies per release region."""
    wh, m = _movies(spark, raw_dir)
    return analytics.releases_by_region(m, wh.title_akas_silver)


def releases_by_language(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct movies per release language."""
    wh, m = _movies(spark, raw_dir)
    return analytics.releases_by_language(m, wh.title_akas_silver)


def regional_dominance_by_decade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each region's share and rank of movie releases per decade."""
    wh, m = _movies(spark, raw_dir)
    return analytics.regional_dominance_by_decade(m, wh.title_akas_silver)


def title_locale_diversity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct validated languages, regions and alternate titles per title."""
    return analytics.title_locale_diversity(_wh(spark, raw_dir).title_akas_silver)


def crew_roles_per_title(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per title and credit category: credits, people, jobs, characters and share."""
    return analytics.crew_roles_per_title(_wh(spark, raw_dir).title_principals_silver)


def multi_profession_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People with two or more professions."""
    return analytics.multi_profession_people(_wh(spark, raw_dir).dim_person)


def person_careers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per credited person: titles, first and last year, and the role held in most titles."""
    wh = _wh(spark, raw_dir)
    return analytics.person_careers(wh.resolved_credits, wh.dim_person, wh.dim_role)


def collaboration_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fewest shared movies between each credited person and the one with the most movies."""
    wh = _wh(spark, raw_dir)
    movies = wh.current_titles.where("title_type = 'movie'")
    return collaboration.collaboration_distance(wh.title_principals_silver, movies, new_run_dir(spark, "collaboration"))


def similar_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every movie the ten others with the most people in common, for their size."""
    wh = _wh(spark, raw_dir)
    movies = wh.current_titles.where("title_type = 'movie'").select("title_id", "primary_title")
    out_dir = new_run_dir(spark, "similar_movies")
    return similarity.similar_movies(wh.title_principals_silver, materialize(movies, f"{out_dir}/movies"), out_dir)


def crew_influence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How central each director and writer is among the people who make movies together."""
    wh = _wh(spark, raw_dir)
    named = materialize(gold.people(wh.name_profession_silver).select("person_id", "person_name"), new_run_dir(spark, "people"))
    movies = wh.current_titles.where("title_type = 'movie'").select("title_id")
    crew = wh.crew_members.join(movies, "title_id").join(named, "person_id", "left_semi")
    return influence.crew_influence(crew, named, new_run_dir(spark, "crew_influence"))


def person_master_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every person id with the one id that stands for all ids of that person."""
    wh = _wh(spark, raw_dir)
    out_dir = new_run_dir(spark, "person_master_ids")
    current = gold.dim_person_history(wh.bronze("name_basics")).where("is_current_flag = 1").select("person_id", "primary_name", "birth_year")
    return people.person_master_ids(materialize(current, f"{out_dir}/current"), out_dir)


def _popular_crew(wh: Warehouse, role: str) -> DataFrame:
    named = gold.people(wh.name_profession_silver)
    return analytics.popular_crew(wh.crew_members, wh.current_titles, named, wh.latest_ratings, role)


def popular_directors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top twenty directors by total current votes of their movies."""
    return _popular_crew(_wh(spark, raw_dir), "director")


def popular_writers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top twenty writers by total current votes of their movies."""
    return _popular_crew(_wh(spark, raw_dir), "writer")


def seasons_vs_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per series: seasons, episodes and episodes per season."""
    return analytics.seasons_vs_episodes(_wh(spark, raw_dir).current_titles)


def missing_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of episode numbers missing from each season of each series."""
    return analytics.missing_episodes(_wh(spark, raw_dir).current_titles)


def episode_volume_vs_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Series count and their own ratings per band of episode count."""
    wh = _wh(spark, raw_dir)
    seasons = analytics.seasons_vs_episodes(wh.current_titles)
    return analytics.episode_volume_vs_rating(seasons, wh.current_titles, wh.latest_ratings)


def series_preference_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Votes and weighted rating of series per start year and genre."""
    wh = _wh(spark, raw_dir)
    return analytics.series_preference_trend(wh.current_titles, wh.latest_ratings)


# -- audits and profiles ----------------------------------------------------


def audit_orphan_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Observed region and language codes missing from their dimensions."""
    wh = _wh(spark, raw_dir)
    return audits.audit_orphan_codes(wh.title_akas_silver, wh.dim_region, wh.dim_language)


def audit_early_or_undated_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw title rows with a missing or very early start year."""
    return audits.audit_early_or_undated_titles(_wh(spark, raw_dir).raw("title_basics"))


def person_professions_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct person, trimmed name and normalised profession."""
    return audits.person_professions_audit(_wh(spark, raw_dir).name_profession_silver)


def duplicate_lines(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, distinct rows and surplus rows per feed and file; writes both splits per feed.

    The unique rows of a feed are written with how many ``copies`` of each
    there were; the report and the surplus copies derive from that. The feeds
    are independent, so their jobs are submitted together.
    """
    wh = _wh(spark, raw_dir)
    out_dir = out_dir or new_run_dir(spark, "duplicate_lines")

    def one_feed(table: str) -> DataFrame:
        feed = table.removesuffix("_raw")
        raw = wh.raw(feed)
        unique = materialize(count_copies(raw, raw.columns, "copies"), f"{out_dir}/{feed}_unique")
        split_counted(unique, "copies")[1].write.parquet(f"{out_dir}/{feed}_surplus")
        return audits.duplicate_lines_from_counts(unique, table, "copies")

    with ThreadPoolExecutor(max_workers=len(FEED_TABLES)) as pool:
        reports = list(pool.map(one_feed, FEED_TABLES))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return materialize(report, f"{out_dir}/report")


def load_change_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per landed file of every feed: how many records were new, changed or merely resent."""
    wh = _wh(spark, raw_dir)
    reports = [audits.load_changes(wh.raw(feed), feed) for feed in FEEDS]
    return reduce(DataFrame.unionByName, reports)


def stream_quality_gate(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Check newly landed rows of all feeds, part them into clean and quarantine tables, and report every landed file.

    The tables and the streams' progress stay in ``root``, by default a folder that belongs to the landed tables.
    """
    root = root or lasting_dir(spark, "quality_gate", [f"{raw_dir}/{table}.parquet" for table in FEED_TABLES])
    places = {feed: landing(spark, raw_dir, f"{feed}_raw") for feed in FEEDS}
    for query in [gate.start_gate(spark, feed, folder, root, only) for feed, (folder, only) in places.items()]:
        query.awaitTermination()
    return reduce(DataFrame.unionByName, [gate.gate_report(spark, feed, root) for feed in FEEDS])


def load_span_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every run of consecutive loads of each feed from one stored profile per load."""
    wh = _wh(spark, raw_dir)
    return load_profiles.load_span_profile(spark, {feed: wh.raw(feed) for feed in FEEDS}, new_run_dir(spark, "load_profiles"))


def feed_keys_and_dependencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which columns identify a row of each feed, and which columns determine others."""
    wh = _wh(spark, raw_dir)

    def one(feed: str) -> list[tuple[str, str, str | None]]:
        found = keys_and_dependencies(wh.raw(feed), [*FEED_COLUMNS[feed], "source_file_name"])
        return [(feed, ",".join(columns), determined) for columns, determined in found]

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        rows = [row for found in pool.map(one, FEEDS) for row in found]
    return spark.createDataFrame(rows, "feed string, column_set string, determines string")


def _cells(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return audits.feed_cells({t: wh.raw(t.removesuffix("_raw")) for t in FEED_TABLES})


def field_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact per-column profile of every feed."""
    return profiling.summarize_fields(_cells(spark, raw_dir))


def approx_field_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct counts and medians per feed column."""
    return profiling.approx_summarize_fields(_cells(spark, raw_dir))


def value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten most frequent raw values of every feed column."""
    return profiling.value_profile(_cells(spark, raw_dir), k=10)


def narrow_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Narrowest integer type and longest text per alternate-title and credit column."""
    wh = _wh(spark, raw_dir)
    cells = audits.feed_cells({t: wh.raw(t.removesuffix("_raw")) for t in ["title_akas_raw", "title_principals_raw"]})
    return profiling.narrow_types(cells)


def record_hash(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Content hash of each raw title row, ignoring lineage."""
    return audits.title_record_hash(_wh(spark, raw_dir).raw("title_basics"))


def reconcile_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct titles per stage from raw feed to facts, and the loss per stage."""
    wh = _wh(spark, raw_dir)
    wh.prepare(["dim_title", "dim_person", "dim_role"])
    return audits.title_reconcile_counts(
        wh.raw("title_basics"), wh.title_basics_silver, wh.dim_title, wh.resolved_ratings, wh.resolved_credits
    )


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Judge raw title rows; write passing rows and quarantined rows with rule names."""
    wh = _wh(spark, raw_dir)
    out_dir = new_run_dir(spark, "quality_gate")
    gated = materialize(audits.judged_titles(wh.raw("title_basics")), f"{out_dir}/judged")
    gated.where(F.col("passed")).drop("passed", "failed_rules").write.parquet(f"{out_dir}/clean")
    gated.where(~F.col("passed")).drop("passed").write.parquet(f"{out_dir}/quarantine")
    return audits.verdicts(gated)


def _star_schema(spark: SparkSession, raw_dir: str, label: str) -> dict[str, DataFrame]:
    """The tables of the star schema, written once and read back, as every check reads them again."""
    wh = _wh(spark, raw_dir)
    wh.prepare(["dim_genre", "dim_role", "dim_person", "dim_title", "dim_language", "dim_region"])
    wh.prepare(["fact_title_credit", "fact_title_rating", "bridge_title_genre", "bridge_title_region_language"])
    out_dir = new_run_dir(spark, label)

    def keep(name: str) -> DataFrame:
        return materialize(wh.table(name), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(audits.REQUIRED_COLUMNS, pool.map(keep, audits.REQUIRED_COLUMNS)))


def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violation counts of the star schema's keys."""
    return audits.check_constraints(_star_schema(spark, raw_dir, "check_constraints"))


def required_columns_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing values in every column that the star schema declares as required."""
    return audits.required_columns_audit(_star_schema(spark, raw_dir, "required_columns"))


def title_snapshot_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Titles inserted, updated or deleted between 2025-03-01 and 2025-12-06."""
    return audits.title_snapshot_changes(_wh(spark, raw_dir).prep("title_basics"), SNAPSHOT_OLD, SNAPSHOT_NEW)


# -- refresh and extracts ---------------------------------------------------


def warehouse_refresh(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Ingest what has newly landed, rebuild silver and gold, publish, and report each table's rows.

    The warehouse stays in ``root``, by default a folder that belongs to the landed tables.
    """
    root = root or lasting_dir(spark, "warehouse", [f"{raw_dir}/{table}.parquet" for table in FEED_TABLES])
    return _warehouse_refresh(spark, raw_dir, root, as_of=SNAPSHOT_NEW.date())


def warehouse_backfill(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Replay four dated refreshes, each with the loads known by then, and report every table's rows after each.

    The warehouse is built in ``root``, by default a new folder.
    """
    return _warehouse_backfill(spark, raw_dir, root or new_run_dir(spark, "backfill"), BACKFILL_DATES)


def export_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write headed CSV extracts of the main gold tables and report rows written."""
    wh = _wh(spark, raw_dir)
    return _export_extracts(wh, f"{wh.root}/extracts")


def catalogue() -> dict:
    """Every job of this module by name."""
    import inspect

    return {
        name: fn
        for name, fn in sorted(globals().items())
        if inspect.isfunction(fn)
        and fn.__module__ == __name__
        and not name.startswith("_")
        and name != "catalogue"
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_dir"]
    }
