"""Silver jobs: one normalised table per question, read from bronze (all loads).

None of them removes repeats: every load of a row is kept, and list columns
are exploded with one row per item (a NULL list keeps one row with a NULL
item). These are narrow transformations, so silver never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import MISSING_TOKEN, trim_spaces, two_letter_code
from reelhouse.operators.cleansing import explode_list

# Titles dated before this year are not catalogue releases.
FIRST_RELEASE_YEAR = 1886


def name_profession_silver(bronze: DataFrame) -> DataFrame:
    """One row per person row and profession item."""
    return explode_list(bronze, "primary_profession", "profession").select(
        "person_id", "primary_name", "profession"
    )


def person_knownfor_title_silver(bronze: DataFrame) -> DataFrame:
    """One row per person row and known-for title id."""
    return explode_list(bronze, "known_for_titles", "known_for_title").select(
        "person_id", "primary_name", "known_for_title"
    )


def title_basics_silver(bronze: DataFrame) -> DataFrame:
    """One row per title row and genre, keeping NULL or post-1885 start years, with lineage.

    The path of the source file comes along where bronze has it.
    """
    kept = bronze.where(F.col("start_year").isNull() | (F.col("start_year") >= FIRST_RELEASE_YEAR))
    return explode_list(kept, "genres", "genre").select(
        "title_id",
        "title_type",
        "primary_title",
        "original_title",
        F.col("is_adult").cast("int").alias("is_adult"),
        F.col("start_year").alias("year"),
        "runtime_minutes",
        "genre",
        "load_dt",
        "source_file_name",
        *[c for c in bronze.columns if c == "source_file_path"],
    )


def title_director_silver(bronze: DataFrame) -> DataFrame:
    """One row per title row and director id."""
    return explode_list(bronze, "directors", "director_id").select("title_id", "director_id")


def title_writer_silver(bronze: DataFrame) -> DataFrame:
    """One row per title row and writer id."""
    return explode_list(bronze, "writers", "writer_id").select("title_id", "writer_id")


def title_episode_silver(bronze: DataFrame) -> DataFrame:
    """Typed episode rows without lineage."""
    return bronze.select("title_id", "parent_title_id", "season_number", "episode_number")


def title_rating_silver(bronze: DataFrame) -> DataFrame:
    """Typed rating rows without lineage."""
    return bronze.select("title_id", "average_rating", "num_votes")


def title_akas_silver(bronze: DataFrame) -> DataFrame:
    """Alternate titles with validated codes: regions upper case, languages lower case."""
    return bronze.select(
        "title_id",
        "ordering",
        "title",
        two_letter_code("region", "upper").alias("region"),
        two_letter_code("language", "lower").alias("language"),
        "types",
        "attributes",
        "is_original_title",
    )


def _clean_text(c: str):
    v = F.col(c)
    return F.when(v.isNotNull() & (v != F.lit(MISSING_TOKEN)), trim_spaces(v))


def title_principals_silver(bronze: DataFrame) -> DataFrame:
    """Credits with trimmed text fields and a lower-cased category."""
    return bronze.select(
        "title_id",
        "ordering",
        "person_id",
        F.lower(_clean_text("category")).alias("category"),
        _clean_text("job").alias("job"),
        _clean_text("characters").alias("characters"),
    )
