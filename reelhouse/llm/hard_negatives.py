"""Hard negatives for contrastive training, found with packed R-trees.

Vectors are packed by sort-tile-recursive: those of one label are cut into
slabs of equal count by their first component and each slab into tiles by the
second. A tile is searched in one task, which packs its vectors further into a
tree of minimum bounding boxes. A box gives an interval for each component, and
so an interval for the inner product with a query. The search takes the most
promising box first and leaves out boxes whose interval lies outside the score
window, or whose best score is strictly below the ``k``-th found. Whole tiles
are left out the same way before anything is sent to them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import BROADCAST_BYTES, stored
from reelhouse.operators.keys import dense_key

#: Vectors in a tile, queries that meet a tile in one task, and vectors in a leaf of a tile's tree.
TILE, QUERIES, LEAF = 4_096, 4_096, 64
FANOUT = 8
#: Cut points looked up for each slab, which is the most parts that one component can give.
CUTS = 64

_QUERY = ["anchor_id", "about"]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels that score as much or a little less.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of integers;
    other columns are ignored. Rows with a null in any of the three take no
    part. Of rows that share an id the one with the least label and vector
    counts. Scores are inner products, exact up to 2**53; equal ones go to the
    smaller ``vec_id``. Only vectors of one length are compared.

    An anchor's positives are its ``positives`` best other rows of its label. A
    negative of such a pair has another label and a score from
    ``least_percent`` of the positive's up to all of it, so a positive with a
    score below 0 has none. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; fewer
    rows where fewer exist.
    """
    whole = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").withColumn("anchor", is_anchor)
    points = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    tiles = stored(_tiles(points.withColumn("length", F.size("vector"))), "vector-tiles")
    boxes = _boxes(tiles)
    anchors = tiles.filter("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "length", "vector")

    alike = anchors.select("*", F.col("anchor_id").alias("about"), F.lit(True).alias("same"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    nearest = _search(alike, tiles, boxes, positives).select("anchor_id", F.col("vec_id").alias("about"), F.col("score").alias("positive_score"))
    nearest = stored(nearest, "positives")

    # Scores are whole numbers, so the least one is rounded up.
    least = F.expr(f"(positive_score * {int(least_percent)} + 99) div 100")
    pairs = anchors.join(nearest.filter("positive_score >= 0"), "anchor_id")
    unlike = pairs.select(*anchors.columns, "about", F.lit(False).alias("same"), least.cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    found = _search(unlike, tiles, boxes, negatives).join(nearest, _QUERY)
    return found.select("anchor_id", F.col("about").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _tiles(points: DataFrame) -> DataFrame:
    """Number the tiles from 1, neighbours next to each other, and give every vector its tile.

    Vectors that no component tells apart, copies for example, are dealt by
    their id where they would overfill a tile.
    """
    keys = ["length", "label"]
    for level in (0, 1):
        value = F.coalesce(F.get("vector", F.lit(level)), F.lit(0))
        cuts = F.percentile_approx(value, [i / CUTS for i in range(1, CUTS)], 10_000).alias("cuts")
        groups = points.groupBy(*keys).agg(F.count("*").alias("n"), cuts)
        parts = F.least(F.lit(CUTS), F.ceil((F.col("n") / TILE) ** (0.5 if level == 0 else 1.0)))
        place = F.size(F.filter("cuts", lambda cut: cut < value))
        points = points.join(groups, keys).withColumn(f"slab{level}", F.floor(place * parts / CUTS).cast("int")).drop("n", "cuts")
        keys.append(f"slab{level}")
    full = points.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).alias("parts"))
    points = points.join(full, keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    return dense_key(points, [*keys, "part"], "tile", not_null=True).select("vec_id", "label", "length", "vector", "anchor", "tile")


class Boxes(NamedTuple):
    """One box for every ``span`` consecutive tiles: the length and the labels in it, and the corners."""

    span: int
    tiles: int
    rows: pd.DataFrame


def _boxes(tiles: DataFrame) -> Boxes:
    """The boxes of all tiles, or of runs of tiles where all of them would take more than ``BROADCAST_BYTES``."""
    corner = tiles.schema["vector"].dataType.simpleString()
    label = tiles.schema["label"].dataType.simpleString()
    schema = f"at int, length int, first {label}, last {label}, low {corner}, high {corner}"

    def surround(rows: pd.DataFrame) -> pd.DataFrame:
        out = [(at, length, own["first"].min(), own["last"].max(), np.stack(own["low"]).min(axis=0), np.stack(own["high"]).max(axis=0))
               for (at, length), own in rows.groupby(["at", "length"])]
        return pd.DataFrame(out, columns=["at", "length", "first", "last", "low", "high"])

    each = tiles.select(F.col("tile").alias("at"), "length", F.col("label").alias("first"), F.col("label").alias("last"), F.col("vector").alias("low"), F.col("vector").alias("high"))
    boxes = stored(each.groupBy("at").applyInPandas(surround, schema), "tile-boxes")
    number, size = boxes.agg(F.count("*"), F.sum(F.col("length") * 16 + 64)).first()
    span = -(-(size or 0) // BROADCAST_BYTES) or 1
    if span > 1:
        boxes = boxes.withColumn("at", F.floor((F.col("at") - 1) / span).cast("int") * span + 1).groupBy("at").applyInPandas(surround, schema)
    return Boxes(span, number, boxes.toPandas())


def _search(queries: DataFrame, tiles: DataFrame, boxes: Boxes, k: int) -> DataFrame:
    """The ``k`` best vectors inside each query's score window, of its own label or of all others.

    Every query first meets the tile that promises most. What it finds there
    rules out other tiles before the query is sent to them.
    """
    shared = queries.sparkSession.sparkContext.broadcast(boxes)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)
    routed = stored(queries.mapInPandas(lambda batches: _route(batches, shared.value), f"{fields}, tile int, best double, leads boolean"), "routed-queries")
    chunks = -(-queries.count() // QUERIES) or 1

    def meet(asked: DataFrame) -> DataFrame:
        chunk = F.pmod(F.xxhash64(*_QUERY), F.lit(chunks)).cast("int")
        data = tiles.select("tile", "label", "length", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
        both = asked.withColumn("chunk", chunk).groupBy("tile", "chunk").cogroup(data.groupBy("tile", "chunk"))
        return both.applyInPandas(lambda q, x: _search_tile(q, x, k), "anchor_id long, about long, vec_id long, score long")

    first = stored(meet(routed.filter("leads")), "first-answers")
    reached = first.groupBy(*_QUERY).agg(F.min("score").alias("kth"), F.count("*").alias("n")).filter(F.col("n") >= k).drop("n")
    others = routed.filter("NOT leads").join(reached, _QUERY, "left").filter("kth IS NULL OR best >= kth")
    others = others.withColumn("low", F.greatest("low", F.col("kth").cast("double"))).drop("kth")
    order = Window.partitionBy(*_QUERY).orderBy(F.desc("score"), "vec_id")
    return first.unionByName(meet(others)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _intervals(asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each query can have with a vector in each box."""
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _route(batches: Iterator[pd.DataFrame], boxes: Boxes) -> Iterator[pd.DataFrame]:
    """A row for each query and tile that may hold an answer; ``leads`` marks the tile with the highest bound."""
    for queries in batches:
        for length, asked in queries.groupby("length"):
            own = boxes.rows[boxes.rows["length"] == length]
            low, high = np.stack(own["low"]).astype(float), np.stack(own["high"]).astype(float)
            least, best = _intervals(np.stack(asked["vector"]).astype(float), low, high)
            label, first, last = asked["label"].to_numpy()[:, None], own["first"].to_numpy(), own["last"].to_numpy()
            fits = np.where(asked["same"].to_numpy()[:, None], (first <= label) & (label <= last), (first != label) | (last != label))
            fits &= (best >= asked["low"].to_numpy()[:, None]) & (least <= asked["high"].to_numpy()[:, None])
            row, box = np.nonzero(fits)
            top = np.where(fits, best, -np.inf).argmax(axis=1)
            out = asked.iloc[row].assign(tile=own["at"].to_numpy()[box], best=best[row, box], leads=box == top[row])
            for step in range(boxes.span):  # a box of several tiles stands for each of them
                each = out.assign(tile=out["tile"] + step, leads=out["leads"] & (step == 0))
                yield each[each["tile"] <= boxes.tiles]


class Node(NamedTuple):
    """A box with the rows of the matrix that lie in it; a leaf has no children."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    children: list[Node]


def packed_tree(points: np.ndarray, members: np.ndarray) -> Node:
    """A packed R-tree over the given rows: each node is cut into equal runs along its widest component."""
    own = points[members]
    low, high = own.min(axis=0), own.max(axis=0)
    if len(members) <= LEAF:
        return Node(low, high, members, [])
    order = members[np.argsort(own[:, (high - low).argmax()], kind="stable")]
    parts = np.array_split(order, min(FANOUT, -(-len(members) // LEAF)))
    return Node(low, high, members, [packed_tree(points, part) for part in parts])


def _search_tile(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    none = pd.DataFrame({"anchor_id": [], "about": [], "vec_id": [], "score": []}, dtype="int64")
    if queries.empty or data.empty:
        return none
    # A box of several tiles may have brought queries that this tile's label or length does not fit.
    fits = ((queries["label"] == data["label"].iloc[0]) == queries["same"]) & (queries["length"] == data["length"].iloc[0])
    queries, data = queries[fits], data.sort_values("vec_id")
    if queries.empty:
        return none
    asked, points = np.stack(queries["vector"]).astype(float), np.stack(data["vector"]).astype(float)
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    own, ids = queries["anchor_id"].to_numpy(), data["vec_id"].to_numpy()
    scores, found = np.full((len(asked), k), -np.inf), np.full((len(asked), k), -1)
    number = count()
    queue = [(0.0, next(number), packed_tree(points, np.arange(len(points))), np.arange(len(asked)))]
    while queue:
        _, _, node, live = heapq.heappop(queue)
        least, best = (x[:, 0] for x in _intervals(asked[live], node.low[None], node.high[None]))
        live = live[(best >= np.maximum(low[live], scores[live, -1])) & (least <= high[live])]
        if not len(live):
            continue
        if node.children:
            for child in node.children:
                promise = _intervals(asked[live], child.low[None], child.high[None])[1].max()
                heapq.heappush(queue, (-promise, next(number), child, live))
            continue
        products = asked[live] @ points[node.members].T
        outside = (products < low[live, None]) | (products > high[live, None]) | (own[live, None] == ids[node.members])
        products[outside] = -np.inf
        better = (products >= scores[live, -1:]).any(axis=1) & ~outside.all(axis=1)
        live, products = live[better], products[better]
        together = np.concatenate([scores[live], products], axis=1)
        places = np.concatenate([found[live], np.broadcast_to(node.members, products.shape)], axis=1)
        # Rows of the matrix follow the ids, so the smaller id wins among equal scores.
        order = np.lexsort((places, -together), axis=1)[:, :k]
        scores[live], found[live] = np.take_along_axis(together, order, axis=1), np.take_along_axis(places, order, axis=1)
    row, column = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"anchor_id": own[row], "about": queries["about"].to_numpy()[row], "vec_id": ids[found[row, column]], "score": scores[row, column].astype(np.int64)})
