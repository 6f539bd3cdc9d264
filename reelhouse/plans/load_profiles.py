"""Profiles of single loads that add up to the profile of any span of loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing, parse_decimal
from reelhouse.sources.schemas import FEED_COLUMNS
from reelhouse.sources.sinks import materialize

#: Precision of the sketches: distinct counts are off by 0.8 % and ranks of medians by 0.3 % as a rule.
DISTINCT_BITS, RANK_SIZE = 14, 800


def load_numbers(raw: DataFrame) -> DataFrame:
    """The loads of a feed, each a file at one load time, numbered from 1 in the order they came."""
    # One row per load, so a single task numbers them.
    order = Window.orderBy("load_dt", "source_file_name")
    return raw.select("load_dt", "source_file_name").distinct().withColumn("load", F.row_number().over(order))


def profile_loads(raw: DataFrame, feed: str) -> DataFrame:
    """One row for each load and data column: rows, missing cells, and sketches of the values and of the numbers among them."""
    columns = FEED_COLUMNS[feed]
    cells = raw.unpivot(["load_dt", "source_file_name"], columns, "column_name", "value")
    present = F.when(~is_missing("value"), F.col("value"))
    profiles = cells.groupBy("load_dt", "source_file_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("value")).alias("missing"),
        F.hll_sketch_agg(present, DISTINCT_BITS).alias("values"),
        F.kll_sketch_agg_double(parse_decimal(present), RANK_SIZE).alias("numbers"),
    )
    return profiles.join(load_numbers(raw), ["load_dt", "source_file_name"])


def profile_spans(profiles: DataFrame) -> DataFrame:
    """The profile of every run of consecutive loads, from the stored profiles of its loads alone.

    ``approx_distinct`` and ``approx_median`` carry the error of the sketches;
    the median is one of the numbers, or NULL without any.
    """
    loads = profiles.groupBy("feed").agg(F.max("load").alias("loads"))
    spans = loads.select("feed", F.explode(F.sequence(F.lit(1), "loads")).alias("first_load"), "loads")
    spans = spans.select("feed", "first_load", F.explode(F.sequence("first_load", "loads")).alias("last_load"))
    inside = (F.col("load") >= F.col("first_load")) & (F.col("load") <= F.col("last_load"))
    merged = profiles.join(spans, "feed").where(inside).groupBy("feed", "column_name", "first_load", "last_load").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("approx_distinct"),
        F.kll_merge_agg_double("numbers").alias("numbers"),
    )
    median = F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5)))
    return merged.withColumn("approx_median", median).drop("numbers")


def load_span_profile(spark: SparkSession, raws: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store a profile for every load of the given feeds under ``root`` and profile all spans of loads from those."""
    stored = [
        materialize(profile_loads(raw, feed), f"{root}/{feed}").select(F.lit(f"{feed}_raw").alias("feed"), "*") for feed, raw in raws.items()
    ]
    profiles = stored[0]
    for more in stored[1:]:
        profiles = profiles.unionByName(more)
    return profile_spans(profiles)
