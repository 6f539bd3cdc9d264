"""Groups of values that chains of links join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.sinks import materialize


def connected_groups(links: DataFrame, out_dir: str) -> DataFrame:
    """The least value that each linked value can reach, as ``node`` and ``least``.

    ``links`` has two columns ``a`` and ``b`` of one type. Every value keeps the
    least value known to be in its group. A round takes over the least of all
    neighbours, then that value's own least, which shortens long chains by half
    or more. Only minima are gathered, so a value with very many links is no
    burden. Every round is written under ``out_dir``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both.where("a <> b"), f"{out_dir}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("least"))
    labels, step, changed = materialize(labels, f"{out_dir}/0"), 0, True
    while changed:
        step += 1
        near = both.join(labels.select(F.col("node").alias("b"), "least"), "b").groupBy(F.col("a").alias("node")).agg(F.min("least").alias("near"))
        # What a value took as its least also learns of the lesser ones that its followers see.
        told = labels.join(near, "node").groupBy(F.col("least").alias("node")).agg(F.min("near").alias("told"))
        met = labels.join(near, "node").join(told, "node", "left").select("node", F.col("least").alias("before"), F.least("least", "near", "told").alias("next"))
        beyond = labels.select(F.col("node").alias("next"), F.col("least").alias("beyond"))
        labels = met.join(beyond, "next", "left").select("node", F.least("next", "beyond").alias("least"), "before")
        labels = materialize(labels, f"{out_dir}/{step}")
        changed = not labels.where("least <> before").isEmpty()
        labels = labels.select("node", "least")
    return labels
