"""A tiny hand-written catalogue for golden tests.

Every row is invented for the tests. ``|`` separates raw columns, and the
two characters backslash-N mark a missing value, as in the landed feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from reelhouse.sources.schemas import CODE_LIST_SCHEMAS, feed_schema

UTC = dt.timezone.utc
FIRST_LOAD = dt.datetime(2025, 1, 1, tzinfo=UTC)
SECOND_LOAD = dt.datetime(2025, 2, 1, tzinfo=UTC)

FEEDS = {
    "title_basics": [
        r"tt1|movie|Alpha|Alpha|0|1999|\N|120|Drama,Comedy",
        r'tt2|movie|"Beta|"Beta|1|1999|\N|\N|Drama',
        r"tt3|short|Early|Early|0|1885|\N|1|Short",
        r"tt4|movie|Undated|Undated|0|\N|\N|90|\N",
        r"tt5|tvSeries|Summer|Été|0|2010|2012|45|Drama",
        r"tt6|tvEpisode|Pilot|Pilot|0|2010|\N|44|Drama",
        r"tt7|movie|Future|Future|0|2030|\N|100|Action",
    ],
    "name_basics": [
        r"nm1|Ann|1970|\N|writer,actor|tt2,tt1",
        r"nm2|Bo|\N|\N|director|\N",
        r"nm3|Cy|1950|2020|\N|tt1",
    ],
    "title_crew": [r"tt1|nm2|nm1,nm3", r"tt2|\N|\N"],
    "title_episode": [r"tt6|tt5|1|1"],
    "title_ratings": [
        r"tt1|8.0|100", r"tt2|6.0|300", r"tt4|9.0|5", r"tt6|7.5|40", r"tt7|5.0|7", r"tt9|4.0|9",
    ],
    "title_akas": [
        r"tt1|1|Alpha|us|EN|original|\N|1",
        r"tt1|2|Alfa|XWW|en|\N|\N|0",
        r"tt1|3|Alpha|ZZ|qq|\N|\N|0",
        r"tt2|1|Bêta|FR|\N|\N|\N|0",
        r"tt2|2|Beta|US|cmn|\N|\N|0",
    ],
    "title_principals": [
        r'tt1|1|nm1|actor|\N|["Hero"]',
        r'tt1|2|nm1|Actor|\N|["Twin","Narrator"]',
        r"tt1|3|nm2|director|\N|\N",
        r'tt1|4|nm3|self|\N|["Self"]',
        r'tt4|1|nm1|actor|\N|["N"]',
    ],
}

LANGUAGES = [("English", "en"), ("French", "fr"), (None, None)]
REGIONS = [("US United States",), ("FR France",)]

SECOND_TITLE_LOAD = [
    r"tt1|movie|Alpha|Alpha|0|1999|\N|125|Drama",
    r'tt2|movie|"Beta|"Beta|1|1999|\N|\N|Drama',
]


def _rows(lines, when, file_name):
    return [tuple(line.split("|")) + (when, file_name) for line in lines]


def land(spark: SparkSession, folder: str, second_load: bool = False) -> str:
    """Write the catalogue as landed tables under ``folder`` and return it."""
    for feed, lines in FEEDS.items():
        rows = _rows(lines, FIRST_LOAD, f"{feed}_2025-01-01.tsv")
        if feed == "title_basics" and second_load:
            rows += _rows(SECOND_TITLE_LOAD, SECOND_LOAD, "title_basics_2025-02-01.tsv")
        spark.createDataFrame(rows, feed_schema(feed)).write.mode("overwrite").parquet(f"{folder}/{feed}_raw.parquet")
    spark.createDataFrame(LANGUAGES, CODE_LIST_SCHEMAS["language_codes"]).write.mode("overwrite").parquet(
        f"{folder}/language_codes_raw.parquet"
    )
    spark.createDataFrame(REGIONS, CODE_LIST_SCHEMAS["region_codes"]).write.mode("overwrite").parquet(
        f"{folder}/region_codes_raw.parquet"
    )
    return folder
