"""Explicit schemas of the raw catalogue feeds and code lists.

Every feed column is text exactly as it landed. Landed feed tables also carry
two lineage columns: ``load_dt`` (the instant the file was loaded) and
``source_file_name``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw data columns of the seven feeds, in file order.
FEED_COLUMNS: dict[str, list[str]] = {
    "title_basics": [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ],
    "name_basics": [
        "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles",
    ],
    "title_crew": ["tconst", "directors", "writers"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_akas": [
        "titleId", "ordering", "title", "region", "language", "types", "attributes",
        "isOriginalTitle",
    ],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
}

FEEDS: list[str] = list(FEED_COLUMNS)

LINEAGE: list[str] = ["load_dt", "source_file_name"]

CODE_LIST_SCHEMAS: dict[str, T.StructType] = {
    "language_codes": T.StructType(
        [T.StructField("language", T.StringType()), T.StructField("code", T.StringType())]
    ),
    "region_codes": T.StructType([T.StructField("Name", T.StringType())]),
}


def feed_schema(feed: str, with_lineage: bool = True) -> T.StructType:
    """All-text schema of a feed, optionally with the two lineage columns."""
    fields = [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[feed]]
    if with_lineage:
        fields += [
            T.StructField("load_dt", T.TimestampType()),
            T.StructField("source_file_name", T.StringType()),
        ]
    return T.StructType(fields)
