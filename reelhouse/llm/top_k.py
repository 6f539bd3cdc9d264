"""Exact nearest vectors by inner product, with cover trees over queries and data.

Vectors and queries are dealt into cells of bounded size. In each cell a cover
tree stands over the vectors and one over the queries; pairs of nodes are
searched together, and a pair is left out when even the best product that the
two nodes' centres and covering radii allow is below the worst ``k``-th score
of the queries in it. The best of all cells are then merged for each query.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
#: Vectors and queries that meet in one cell.
CELL_VECTORS, CELL_QUERIES = 16_384, 4_096


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(fine & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every row that ``is_query`` holds for.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; rows with a null in either take no part. A query is never its own
    answer: rows with its id are left out. Equal scores go to the smaller
    ``vec_id``, and a repeated row counts once. Only vectors of one length are
    compared. Scores are exact up to 2**53. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows where fewer exist.
    """
    points = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["vec_id"]).select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("asks"))
    rows, asking = points.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-rows // CELL_VECTORS) or 1, -(-asking // CELL_QUERIES) or 1
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = points.select("vec_id", "vector", "length", deal(blocks, 1).alias("block"), every(groups).alias("group"))
    queries = points.filter("asks").select("vec_id", "vector", "length", deal(groups, 2).alias("group"), every(blocks).alias("block"))
    found = (
        queries.groupBy("length", "block", "group")
        .cogroup(data.groupBy("length", "block", "group"))
        .applyInPandas(lambda q, x: _search_cell(q, x, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Node(NamedTuple):
    """``members`` are rows of the matrix, all within ``radius`` of ``center``; a leaf has no children."""

    center: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, members: np.ndarray, shrink: float = 1.5) -> Node:
    """A cover tree over the given rows: each child covers a radius smaller by ``shrink``, centres are data points.

    Where smaller balls would hold but a few points each, as in many
    dimensions, the node is halved instead, so no leaf has more than ``LEAF``
    rows.
    """
    center = points[members[0]]
    away = np.sqrt(((points[members] - center) ** 2).sum(axis=1))
    radius = float(away.max())
    parts: list[np.ndarray] = []
    if len(members) > LEAF:
        rest, most = members, len(members) // 32
        while radius > 0 and len(rest) and len(parts) <= most:
            near = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1) <= (radius / shrink) ** 2
            parts.append(rest[near])
            rest = rest[~near]
        if len(rest):  # the points are equal, or too far apart for smaller balls to gather them
            parts = _halves(points, members, points[members[away.argmax()]])
    return Node(center, float(np.sqrt((center**2).sum())), radius, members, [cover_tree(points, part, shrink) for part in parts])


def _halves(points: np.ndarray, members: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Two halves of the rows, by their place on the line from ``end`` to the point farthest from it."""
    own = points[members]
    other = own[((own - end) ** 2).sum(axis=1).argmax()]
    order = np.argsort(own @ (other - end), kind="stable")
    return [members[part] for part in np.array_split(order, 2)]


def _search_cell(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or data.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    data = data.sort_values("vec_id")
    ask, points = np.stack(queries["vector"]).astype(np.float64), np.stack(data["vector"]).astype(np.float64)
    ask_ids, ids = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy()
    scores = np.full((len(ask), k), -np.inf)
    found = np.full((len(ask), k), -1)
    stack = [(cover_tree(ask, np.arange(len(ask))), cover_tree(points, np.arange(len(points))))]
    while stack:
        q, x = stack.pop()
        bound = q.center @ x.center + q.norm * x.radius + x.norm * q.radius + q.radius * x.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1 < scores[q.members, -1].min():
            continue
        if q.children and (not x.children or q.radius > x.radius):
            stack += [(child, x) for child in q.children]
        elif x.children:
            # The most promising child is searched first: it is the last one on the stack.
            stack += [(q, child) for child in sorted(x.children, key=lambda c: q.center @ c.center + q.norm * c.radius)]
        else:
            products = ask[q.members] @ points[x.members].T
            products[ask_ids[q.members][:, None] == ids[x.members][None, :]] = -np.inf
            # Only queries and vectors with a product among the best so far are sorted.
            among = products >= scores[q.members, -1:]
            asked, near = q.members[among.any(axis=1)], x.members[among.any(axis=0)]
            products = products[among.any(axis=1)][:, among.any(axis=0)]
            together = np.concatenate([scores[asked], products], axis=1)
            places = np.concatenate([found[asked], np.broadcast_to(near, products.shape)], axis=1)
            # Places follow the ids, so the smaller id wins among equal scores.
            order = np.lexsort((places, -together), axis=1)[:, :k]
            scores[asked] = np.take_along_axis(together, order, axis=1)
            found[asked] = np.take_along_axis(places, order, axis=1)
    row, column = np.nonzero(found >= 0)
    row, column = row[np.isfinite(scores[row, column])], column[np.isfinite(scores[row, column])]
    return pd.DataFrame({"query_id": ask_ids[row], "vec_id": ids[found[row, column]], "score": scores[row, column].astype(np.int64)})
