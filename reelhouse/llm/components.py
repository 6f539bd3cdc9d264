"""Connected components of a graph whose links and labels stay in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

#: A node with more than this part of all links is joined by broadcast, so at most twice as many nodes are.
HOT_PART = 1000


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. Each round hangs every node's
    larger neighbours on its smallest one, then its smaller neighbours
    likewise, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. A node's neighbours are never gathered in
    one place: only their minimum is, which combines before the shuffle. The
    links of a node that has very many stay where they are.
    Returns ``node`` and ``component`` for every node with a link to another.
    """
    links = stored(_downward(links), "links")
    seen = _checksum(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n")), "least")
        large = stored(_downward(_hung(both.filter("b > a"), least, seen[0])), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")), "least")
        small = _hung(large, least, large.count())
        links = stored(_downward(small.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _hung(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """The far end of each link, hung on the ``least`` of its near end; ``n`` counts the links that ``least`` was taken from."""
    hot = F.col("n") * HOT_PART > total
    many = F.broadcast(least.filter(hot))
    few = links.join(many.select("a"), "a", "left_anti").join(least.filter(~hot), "a")
    return links.join(many, "a").unionByName(few).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _checksum(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
