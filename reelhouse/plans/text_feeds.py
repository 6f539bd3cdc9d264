"""Take raw text feeds into bronze and report what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import MISSING_TOKEN
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.feeds import read_feed
from reelhouse.sources.schemas import FEED_COLUMNS, feed_schema


def arrivals(lines: DataFrame, feed: str) -> DataFrame:
    """Per source file: lines, distinct ids, missing cells and characters of all others, before any cleaning."""
    cells = FEED_COLUMNS[feed]
    missing = {c: F.col(c).isNull() | (F.col(c) == F.lit(MISSING_TOKEN)) for c in cells}
    return (
        lines.groupBy("source_file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(cells[0]).alias("ids"),
            F.sum(sum(missing[c].cast("bigint") for c in cells)).alias("missing_cells"),
            F.sum(sum(F.when(missing[c], 0).otherwise(F.length(c)) for c in cells)).alias("characters"),
        )
        .select(F.lit(feed).alias("feed"), "*")
    )


def ingest_text_feeds(spark: SparkSession, text_dir: str, root: str) -> DataFrame:
    """Append new files of ``<text_dir>/<feed>/`` to the bronze tables in ``root`` and report all files there.

    Files are headed, tab-separated and without quoting. Each is taken once,
    so a rerun without new files appends nothing.
    """
    Warehouse(spark, text_dir, root=root, text_dir=text_dir).ingest_all_bronze()
    reports = [
        arrivals(read_feed(spark, f"{text_dir}/{feed}", feed_schema(feed, with_lineage=False), lineage=True), feed)
        for feed in FEED_COLUMNS
    ]
    return reduce(DataFrame.unionByName, reports)
