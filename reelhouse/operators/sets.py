"""Set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import missing_keys


def union_tagged(frames: Sequence[tuple[DataFrame, str]], tag: str) -> DataFrame:
    """Stack inputs by column name, each with a literal source tag."""
    out = None
    for df, value in frames:
        tagged = df.withColumn(tag, F.lit(value))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def complete_code_list(codes: DataFrame, observed: DataFrame, key: str, observed_col: str) -> DataFrame:
    """Append observed codes missing from the list, with NULL in the other columns."""
    extra = missing_keys(observed, codes, observed_col, key).select(F.col(observed_col).alias(key))
    return codes.unionByName(extra, allowMissingColumns=True)

