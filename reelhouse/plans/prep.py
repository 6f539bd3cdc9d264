"""Prep jobs: turn each raw feed into typed, renamed rows.

One output row per input row; nothing is de-duplicated. The missing token
becomes NULL only in the columns each feed lists, and numbers are parsed
strictly (see :mod:`reelhouse.functions.text`). Lineage columns pass through
unchanged when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import (
    null_if_missing,
    parse_decimal,
    parse_int,
    strip_list_markup,
)
from reelhouse.operators.cleansing import drop_blank_rows, split_first
from reelhouse.sources.schemas import LINEAGE


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in [*LINEAGE, "source_file_path"] if c in df.columns]


def prep_title_basics(raw: DataFrame) -> DataFrame:
    """Rename title columns, NULL a missing genre list, type flag, years and runtime."""
    return raw.select(
        F.col("tconst").alias("title_id"),
        F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        parse_int("isAdult", "smallint").alias("is_adult"),
        parse_int("startYear", "int").alias("start_year"),
        parse_int("endYear", "int").alias("end_year"),
        parse_int("runtimeMinutes", "int").alias("runtime_minutes"),
        null_if_missing("genres").alias("genres"),
        *_lineage(raw),
    )


def prep_name_basics(raw: DataFrame) -> DataFrame:
    """Rename person columns, NULL missing lists, type the years; the name is kept as is."""
    return raw.select(
        F.col("nconst").alias("person_id"),
        F.col("primaryName").alias("primary_name"),
        parse_int("birthYear", "int").alias("birth_year"),
        parse_int("deathYear", "int").alias("death_year"),
        null_if_missing("primaryProfession").alias("primary_profession"),
        null_if_missing("knownForTitles").alias("known_for_titles"),
        *_lineage(raw),
    )


def prep_title_crew(raw: DataFrame) -> DataFrame:
    """Rename the title id and NULL missing director and writer lists."""
    return raw.select(
        F.col("tconst").alias("title_id"),
        null_if_missing("directors").alias("directors"),
        null_if_missing("writers").alias("writers"),
        *_lineage(raw),
    )


def prep_title_episode(raw: DataFrame) -> DataFrame:
    """Rename episode columns and type season and episode numbers."""
    return raw.select(
        F.col("tconst").alias("title_id"),
        F.col("parentTconst").alias("parent_title_id"),
        parse_int("seasonNumber", "int").alias("season_number"),
        parse_int("episodeNumber", "int").alias("episode_number"),
        *_lineage(raw),
    )


def prep_title_ratings(raw: DataFrame) -> DataFrame:
    """Type the rating as DOUBLE and votes as BIGINT; unparseable values become NULL."""
    return raw.select(
        F.col("tconst").alias("title_id"),
        parse_decimal("averageRating", "double").alias("average_rating"),
        parse_int("numVotes", "bigint").alias("num_votes"),
        *_lineage(raw),
    )


def prep_title_akas(raw: DataFrame) -> DataFrame:
    """NULL the missing token in six text columns, type ordering and the original flag."""
    return raw.select(
        null_if_missing("titleId").alias("title_id"),
        parse_int("ordering", "int").alias("ordering"),
        null_if_missing("title").alias("title"),
        null_if_missing("region").alias("region"),
        null_if_missing("language").alias("language"),
        null_if_missing("types").alias("types"),
        null_if_missing("attributes").alias("attributes"),
        parse_int("isOriginalTitle", "smallint").alias("is_original_title"),
        *_lineage(raw),
    )


def prep_title_principals(raw: DataFrame) -> DataFrame:
    """NULL the missing token in five text columns, type ordering, strip list markup."""
    characters = null_if_missing("characters")
    return raw.select(
        null_if_missing("tconst").alias("title_id"),
        parse_int("ordering", "int").alias("ordering"),
        null_if_missing("nconst").alias("person_id"),
        null_if_missing("category").alias("category"),
        null_if_missing("job").alias("job"),
        F.when(characters.isNotNull(), strip_list_markup(characters)).alias("characters"),
        *_lineage(raw),
    )


def prep_language_codes(raw: DataFrame) -> DataFrame:
    """Drop rows holding neither a language nor a code; copy the rest unchanged."""
    return drop_blank_rows(raw.select("language", "code"), ["language", "code"])


def prep_region_codes(raw: DataFrame) -> DataFrame:
    """Split each entry at its first space into a code and a name, without trimming."""
    return split_first(raw.select("Name"), "Name", " ", ("region_code", "region_name")).select(
        "region_code", "region_name"
    )


PREP_JOBS = {
    "title_basics": prep_title_basics,
    "name_basics": prep_name_basics,
    "title_crew": prep_title_crew,
    "title_episode": prep_title_episode,
    "title_ratings": prep_title_ratings,
    "title_akas": prep_title_akas,
    "title_principals": prep_title_principals,
}
