"""Gold jobs: the star schema (dimensions, type-2 title history, facts, bridges).

Surrogate keys are dense ranks computed in parallel by
:func:`reelhouse.operators.keys.dense_key`. Keys are rebuilt on every refresh
and can shift when new ids arrive, so the whole gold layer is always rebuilt
together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import trim_spaces
from reelhouse.operators.aggregates import classify_source, rollup_entity
from reelhouse.operators.history import keep_changes, utc_date, validity_intervals
from reelhouse.operators.joins import join_in_ranges, keep_known, loose_key
from reelhouse.operators.keys import dense_key, number_ranges
from reelhouse.operators.sets import complete_code_list, union_tagged

# The year dimension spans this many years ending at the as-of year.
YEAR_SPAN = 151

TITLE_ATTRIBUTES = [
    "title_type", "primary_title", "original_title", "is_adult", "year", "runtime_minutes",
]

EPISODE_ATTRIBUTES = ["parent_title_id", "season_number", "episode_number"]

# Tie-break order of versions loaded at the same instant.
HISTORY_TIEBREAK = [
    "genres", "runtime_minutes", "primary_title", "original_title", "title_type", "is_adult",
    "year", *EPISODE_ATTRIBUTES,
]

HISTORY_COLUMNS = [
    "title_id", "season_number", "episode_number", "parent_title_id", "original_title",
    "primary_title", "title_type", "is_adult", "year", "runtime_minutes", "genres",
    "effective_start_date", "effective_end_date", "is_current_flag", "version_number", "load_ts",
]

# Attributes compared when only real changes start a new version.
HISTORY_CHANGE_ATTRIBUTES = [
    "season_number", "episode_number", "parent_title_id", "original_title", "primary_title",
    "title_type", "is_adult", "year", "runtime_minutes", "genres",
]

PERSON_ATTRIBUTES = ["primary_name", "birth_year", "death_year", "primary_profession", "known_for_titles"]


def dim_year(spark: SparkSession, as_of: dt.date) -> DataFrame:
    """Years ending at the as-of year; the key is the year, decade rounds down to 10."""
    first = as_of.year - YEAR_SPAN + 1
    years = spark.range(first, as_of.year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(
        F.col("year").alias("year_key"),
        "year",
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
    )


def dim_genre(title_basics_silver: DataFrame) -> DataFrame:
    """Distinct genre texts (case and spaces kept), keyed by name."""
    genres = (
        title_basics_silver.select(F.col("genre").alias("genre_name"))
        .where(F.col("genre_name").isNotNull())
        .distinct()
    )
    return dense_key(genres, ["genre_name"], "genre_key", distinct_input=True).select(
        "genre_key", "genre_name"
    )


def dim_role(title_principals_silver: DataFrame, name_profession_silver: DataFrame) -> DataFrame:
    """Roles from credit categories (tag ``job``) and professions (tag ``profession``)."""
    jobs = title_principals_silver.select(F.col("category").alias("role_name")).where(
        F.col("role_name").isNotNull()
    )
    professions = name_profession_silver.select(trim_spaces("profession").alias("role_name")).where(
        F.col("role_name").isNotNull() & (F.col("role_name") != "")
    )
    tagged = union_tagged([(jobs, "job"), (professions, "profession")], "__tag")
    roles = classify_source(tagged, "role_name", "__tag", "role_source")
    return dense_key(roles, ["role_name"], "role_key", distinct_input=True).select(
        "role_key", "role_name", "role_source"
    )


def people(name_profession_silver: DataFrame) -> DataFrame:
    """People with at least one non-blank profession: greatest name over all rows, sorted professions."""
    item = trim_spaces("profession")
    present = item.isNotNull() & (item != "")
    return (
        name_profession_silver.groupBy("person_id")
        .agg(
            F.max("primary_name").alias("person_name"),
            F.concat_ws(",", F.array_sort(F.collect_set(F.when(present, item)))).alias("profession"),
            F.max(present.cast("int")).alias("__has_profession"),
        )
        .where(F.col("__has_profession") == 1)
        .drop("__has_profession")
    )


def dim_person(name_profession_silver: DataFrame, person_knownfor_title_silver: DataFrame) -> DataFrame:
    """People with a profession: greatest name, sorted profession and known-for lists."""
    known = rollup_entity(
        person_knownfor_title_silver.select("person_id", "known_for_title"),
        "person_id",
        pick={},
        sets={"known_for_titles": "known_for_title"},
    )
    joined = people(name_profession_silver).join(known, "person_id", "left").withColumn(
        "known_for_titles", F.coalesce("known_for_titles", F.lit(""))
    )
    return dense_key(joined, ["person_id"], "person_key", distinct_input=True).select(
        "person_key", "person_id", "person_name", "profession", "known_for_titles"
    )


def dim_language(language_codes: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """The cleaned code list plus observed language codes missing from it."""
    listed = language_codes.select(
        F.lower(trim_spaces("code")).alias("language_code"),
        trim_spaces("language").alias("language_name"),
    )
    return _complete(listed, title_akas_silver, "language", "language_code", "language_name")


def dim_region(region_codes: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """The split region list plus observed region codes missing from it."""
    listed = region_codes.select(
        F.upper(trim_spaces("region_code")).alias("region_code"),
        trim_spaces("region_name").alias("region_name"),
    )
    return _complete(listed, title_akas_silver, "region", "region_code", "region_name")


def _complete(listed: DataFrame, akas: DataFrame, observed: str, code: str, name: str) -> DataFrame:
    return complete_code_list(listed, akas, code, observed).select(code, name)


def title_versions(title_basics_silver: DataFrame) -> DataFrame:
    """One row per title, attributes and load instant, with its genres collapsed into one list.

    Rows are dealt by title first, so every later step on the versions of a
    title (collapsing, joining episodes, numbering) finds them in one place.
    """
    by_title = title_basics_silver.where(F.col("title_id").isNotNull()).repartition("title_id")
    return (
        by_title.groupBy("title_id", *TITLE_ATTRIBUTES, "load_dt")
        .agg(F.concat_ws(",", F.array_sort(F.collect_set("genre"))).alias("genres"))
        .withColumnRenamed("load_dt", "load_ts")
    )


def dim_title_history(title_basics_silver: DataFrame, title_episode_silver: DataFrame) -> DataFrame:
    """Type-2 title history: one version per title and load, no change detection.

    Genres are collapsed back per title, attributes and load instant; every
    episode row of the title is attached (repeated episode rows multiply
    versions). Versions are ordered by load instant, then by the remaining
    columns so that ties resolve the same way on every run.
    """
    episodes = title_episode_silver.where(F.col("title_id").isNotNull()).select("title_id", *EPISODE_ATTRIBUTES)
    joined = title_versions(title_basics_silver).join(episodes, "title_id", "left")
    return validity_intervals(joined, "title_id", "load_ts", HISTORY_TIEBREAK).select(*HISTORY_COLUMNS)


def title_history_changes_only(history: DataFrame) -> DataFrame:
    """Keep a version only when its attributes differ from the previous version."""
    kept = keep_changes(history, "title_id", ["version_number"], HISTORY_CHANGE_ATTRIBUTES)
    base = kept.select(
        "title_id", *HISTORY_CHANGE_ATTRIBUTES, "load_ts", F.col("version_number").alias("__v")
    )
    # The history's version number follows load time first and holds its tie-breaks.
    return validity_intervals(base, "title_id", "load_ts", ["__v"]).select(*HISTORY_COLUMNS)


def current_titles(title_basics_silver: DataFrame, title_episode_silver: DataFrame) -> DataFrame:
    """The current rows of :func:`dim_title_history`, without building the history.

    A title's last version is its greatest one in the history's order, joined
    with the greatest of its episode rows; ``max`` over a struct finds both.
    Its version number is the number of versions times that of episode rows.
    """
    own = [c for c in HISTORY_TIEBREAK if c not in EPISODE_ATTRIBUTES]
    latest = title_versions(title_basics_silver).groupBy("title_id").agg(
        F.max(F.struct("load_ts", *own)).alias("__v"), F.count(F.lit(1)).alias("__versions")
    )
    episodes = (
        title_episode_silver.where(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(F.max(F.struct(*EPISODE_ATTRIBUTES)).alias("__e"), F.count(F.lit(1)).alias("__episodes"))
    )
    return latest.join(episodes, "title_id", "left").select(
        "title_id",
        "__v.*",
        *[F.col(f"__e.{c}").alias(c) for c in EPISODE_ATTRIBUTES],
        utc_date(F.col("__v.load_ts")).alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(1).alias("is_current_flag"),
        (F.col("__versions") * F.coalesce("__episodes", F.lit(1))).cast("int").alias("version_number"),
    ).select(*HISTORY_COLUMNS)


def dim_title(current: DataFrame) -> DataFrame:
    """Current version of every title, keyed by title id (text order)."""
    keyed = dense_key(current, ["title_id"], "title_key", distinct_input=True)
    return keyed.select(
        "title_key", "season_number", "episode_number", "parent_title_id", "title_id",
        "original_title", "primary_title", "title_type", "is_adult", "year", "runtime_minutes",
        "genres", "effective_start_date", "effective_end_date", "is_current_flag",
        "version_number", "load_ts",
    )


def dim_person_history(prep_name_basics: DataFrame) -> DataFrame:
    """Type-2 history of people; a new version starts only when attributes change."""
    rows = (
        prep_name_basics.where(F.col("person_id").isNotNull())
        .select("person_id", *PERSON_ATTRIBUTES, "load_dt")
        .repartition("person_id")
        .distinct()
    )
    kept = keep_changes(rows, "person_id", ["load_dt", *PERSON_ATTRIBUTES], PERSON_ATTRIBUTES)
    out = validity_intervals(kept, "person_id", "load_dt", PERSON_ATTRIBUTES)
    return out.select(
        "person_id", *PERSON_ATTRIBUTES, "effective_start_date", "effective_end_date",
        "is_current_flag", "version_number",
    )


def resolved_credits(
    title_principals_silver: DataFrame,
    dim_title_df: DataFrame,
    dim_person_df: DataFrame,
    dim_role_df: DataFrame,
    dim_year_df: DataFrame,
) -> DataFrame:
    """One row per credit whose title, person, role and year resolve, with their keys."""
    titles = dim_title_df.select("title_id", "title_key", F.col("year").alias("__year"))
    persons = dim_person_df.select("person_id", "person_key")
    roles = dim_role_df.select(F.col("role_name").alias("category"), "role_key")
    years = F.broadcast(dim_year_df.select(F.col("year").alias("__year"), "year_key"))
    return (
        title_principals_silver.select("title_id", "person_id", "category", "ordering", "characters")
        .join(titles, "title_id")
        .join(persons, "person_id")
        .join(roles, "category")
        .join(years, "__year")
    )


def _dated_titles(dim_title_df: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """Keys of the titles whose year resolves."""
    years = F.broadcast(dim_year_df.select("year", "year_key"))
    return dim_title_df.select("title_id", "title_key", "year").join(years, "year").drop("year")


def fact_title_credit(
    title_principals_silver: DataFrame,
    dim_title_df: DataFrame,
    dim_person_df: DataFrame,
    dim_role_df: DataFrame,
    dim_year_df: DataFrame,
) -> DataFrame:
    """The credits of :func:`resolved_credits` with an id that ranks their four keys.

    Title keys ascend with title ids, so the credits are ranked where they meet their titles.
    """
    credits = (
        title_principals_silver.select(
            "title_id", "person_id", "category", F.col("ordering").alias("credit_order"), "characters"
        )
        .join(dim_role_df.select(F.col("role_name").alias("category"), "role_key"), "category")
        .join(dim_person_df.select("person_id", "person_key"), "person_id")
        .drop("category", "person_id")
    )
    rows = join_in_ranges(credits, _dated_titles(dim_title_df, dim_year_df), "title_id")
    keys = ["title_key", "person_key", "role_key", "year_key"]
    keyed = number_ranges(rows, ["title_id", *keys], "title_credit_id", leave_out=["title_id"])
    return keyed.select("title_credit_id", *keys, "credit_order", "characters")


def resolved_ratings(title_rating_silver: DataFrame, dim_title_df: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """One row per rating row whose title and year resolve, with their keys."""
    titles = dim_title_df.select("title_id", "title_key", F.col("year").alias("__year"))
    years = F.broadcast(dim_year_df.select(F.col("year").alias("__year"), "year_key"))
    return title_rating_silver.join(titles, "title_id").join(years, "__year")


def fact_title_rating(title_rating_silver: DataFrame, dim_title_df: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """The ratings of :func:`resolved_ratings`; all rows of a title share an id."""
    rows = join_in_ranges(title_rating_silver, _dated_titles(dim_title_df, dim_year_df), "title_id")
    keyed = number_ranges(rows, ["title_id", "title_key", "year_key"], "rating_id", leave_out=["title_id"])
    return keyed.select("rating_id", "title_key", "year_key", "average_rating", "num_votes")


def _title_bridge(rows: DataFrame, dim_title_df: DataFrame, name: str) -> DataFrame:
    """Distinct rows of current titles, numbered by title key and then their other columns."""
    others = [c for c in rows.columns if c != "title_id"]
    met = join_in_ranges(rows, dim_title_df.select("title_id", "title_key"), "title_id").distinct()
    keyed = number_ranges(met, ["title_id", "title_key", *others], name, leave_out=["title_id"])
    return keyed.select(name, "title_key", *others)


def bridge_title_genre(title_basics_silver: DataFrame, dim_title_df: DataFrame, dim_genre_df: DataFrame) -> DataFrame:
    """Distinct current titles and every genre ever attached, matching names loosely."""
    pairs = (
        title_basics_silver.where(F.col("genre").isNotNull())
        .select("title_id", loose_key("genre").alias("__g"))
        .join(dim_genre_df.select(loose_key("genre_name").alias("__g"), "genre_key"), "__g")
        .select("title_id", "genre_key")
    )
    return _title_bridge(pairs, dim_title_df, "title_genre_key")


def bridge_title_region_language(
    title_akas_silver: DataFrame,
    dim_title_df: DataFrame,
    dim_region_df: DataFrame,
    dim_language_df: DataFrame,
) -> DataFrame:
    """Distinct (title, region, language) where both codes exist in their dimensions."""
    akas = title_akas_silver.where(F.col("region").isNotNull() & F.col("language").isNotNull()).select(
        "title_id", F.col("region").alias("region_code"), F.col("language").alias("language_code")
    )
    # Codes have two letters, so their lists stay small however large the catalogue is.
    akas = keep_known(akas, F.broadcast(dim_region_df), "region_code", "region_code")
    akas = keep_known(akas, F.broadcast(dim_language_df), "language_code", "language_code")
    return _title_bridge(akas, dim_title_df, "title_region_language_key")


def crew_members(title_director_silver: DataFrame, title_writer_silver: DataFrame) -> DataFrame:
    """Distinct (title id, person id, crew role) of listed directors and writers."""
    return union_tagged(
        [
            (title_director_silver.select("title_id", F.col("director_id").alias("person_id")), "director"),
            (title_writer_silver.select("title_id", F.col("writer_id").alias("person_id")), "writer"),
        ],
        "crew_role",
    ).where(F.col("person_id").isNotNull() & F.col("title_id").isNotNull()).distinct()


def fact_title_crew(crew: DataFrame, dim_title_df: DataFrame, dim_person_df: DataFrame) -> DataFrame:
    """The :func:`crew_members` whose title and person resolve, by their keys."""
    return (
        crew.join(dim_title_df.select("title_id", "title_key"), "title_id")
        .join(dim_person_df.select("person_id", "person_key"), "person_id")
        .select("title_key", "person_key", "crew_role")
    )


def title_parent_key(dim_title_df: DataFrame) -> DataFrame:
    """Each current title with the title key of its parent series (NULL when unknown)."""
    parents = dim_title_df.select(
        F.col("title_id").alias("parent_title_id"), F.col("title_key").alias("parent_title_key")
    )
    return dim_title_df.select("title_key", "title_id", "parent_title_id").join(
        parents, "parent_title_id", "left"
    ).select("title_key", "title_id", "parent_title_id", "parent_title_key")


def latest_ratings(prep_title_ratings: DataFrame) -> DataFrame:
    """Newest parseable rating per title.

    The newest row has the greatest load instant; ties go to the greatest
    file name, then votes, then rating. ``max`` over a struct is a plain
    aggregate, so it combines partially before the shuffle even for titles
    rated in very many files.
    """
    rows = prep_title_ratings.where(
        F.col("title_id").isNotNull() & F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull()
    )
    best = rows.groupBy("title_id").agg(
        F.max(F.struct("load_dt", "source_file_name", "num_votes", "average_rating")).alias("__r")
    )
    return best.select(
        "title_id",
        F.col("__r.average_rating").alias("average_rating"),
        F.col("__r.num_votes").alias("num_votes"),
        F.col("__r.load_dt").alias("load_dt"),
    )
