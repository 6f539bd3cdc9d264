"""Approximate nearest vectors by inner product, with an inverted multi-index.

The two halves of every vector are quantised separately, so a pair of
centroids, one for each half, names a cell. A query visits the cells by the sum
of its distances to the two centroids, nearest first, and is compared with the
original vectors there. How far it goes is measured, not guessed: a bounded
sample of queries is answered by brute force over all vectors, and every query
visits as many entries as the sample needed for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

#: Entries in an average cell, and the most centroids for each half; a million cells take 16 MB in every task.
CELL, MOST_CENTROIDS = 32, 1_024
#: Components of the vectors that the centroids are fitted on, and queries that the depth of the search is measured on.
FIT_VALUES, MEASURED_QUERIES = 1 << 21, 256
#: Entries and queries that meet in one task.
BLOCK, QUERIES = 8_192, 4_096


class Index(NamedTuple):
    """The centroids of both halves, the entries in each cell, and the blocks that hold them.

    Cell ``c`` lies in ``parts[c]`` blocks from ``block[c]`` on.
    """

    centroids: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    block: np.ndarray
    parts: np.ndarray


def nearest_by_index(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """Most of the ``k`` vectors with the greatest inner product for every row that ``is_query`` holds for.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored. Rows take no part if either is null, if a component is
    null or not finite, or if all are 0. Of rows that share an id the one with
    the least vector counts. A query is never its own answer. Only vectors of
    one length are compared. Equal scores go to the smaller ``vec_id``.

    ``recall`` is the share of the true nearest that the search finds on
    average over the measured queries. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product of the original vectors.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    points = vectors.select("vec_id", vector.alias("vector"), is_query.alias("asks")).filter(F.col("vec_id").isNotNull() & sound)
    points = points.groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("length"))
    points = stored(points, "vectors")
    lengths = [(row["length"], row["n"]) for row in points.groupBy("length").agg(F.count("*").alias("n")).collect()]
    found = [_nearest(points.filter(F.col("length") == length), length, n, k, recall) for length, n in lengths]
    if not found:
        return points.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionByName, found)


def _nearest(points: DataFrame, length: int, n: int, k: int, recall: float) -> DataFrame:
    context = points.sparkSession.sparkContext
    by_chance = F.xxhash64("vec_id")
    some = points.orderBy(by_chance, "vec_id").limit(max(1, FIT_VALUES // length)).select("vector").toPandas()
    number = min(MOST_CENTROIDS, max(1, round((n / CELL) ** 0.5)))
    halves = np.split(np.stack(some["vector"]), [length // 2], axis=1)
    centroids = tuple(fit_centroids(half, number) for half in halves)

    shared = context.broadcast(centroids)
    entries = stored(points.select("vec_id", "vector", "asks").mapInPandas(lambda batches: _with_cells(batches, shared.value), "vec_id long, vector array<double>, asks boolean, cell int"), "index-entries")
    counted = entries.groupBy("cell").agg(F.count("*").alias("n")).toPandas()
    sizes = np.zeros(len(centroids[0]) * len(centroids[1]), dtype=np.int64)
    sizes[counted["cell"]] = counted["n"]
    parts = np.maximum(1, -(-sizes // BLOCK))
    # Small cells follow each other until a block is full; a large one is dealt over blocks of its own.
    small = np.where(parts == 1, sizes, 0)
    block = np.cumsum(small) // BLOCK
    large = np.flatnonzero(parts > 1)
    block[large] = block.max() + 1 + np.cumsum(parts[large]) - parts[large]
    index = Index(centroids, sizes, block, parts)

    asking = entries.filter("asks")
    measured = asking.orderBy(by_chance, "vec_id").limit(MEASURED_QUERIES).select("vec_id", "vector").toPandas()
    depth = _depth(entries, measured, index, k, recall)

    shared_index = context.broadcast(index)
    visits = asking.select("vec_id", "vector").mapInPandas(
        lambda batches: _visits(batches, shared_index.value, depth), "query_id long, vector array<double>, block int, cells array<int>"
    )
    chunks = -(-asking.count() // QUERIES) or 1
    visits = visits.withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int"))
    # The table of cells is bounded by the square of MOST_CENTROIDS.
    places = points.sparkSession.createDataFrame(pd.DataFrame({"cell": np.flatnonzero(sizes), "block": block[sizes > 0], "parts": parts[sizes > 0]}), "cell int, block int, parts int")
    data = entries.join(F.broadcast(places), "cell").select(
        "vec_id", "vector", "cell", (F.col("block") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )
    found = visits.groupBy("block", "chunk").cogroup(data.groupBy("block", "chunk")).applyInPandas(
        lambda q, x: _search_block(q, x, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def fit_centroids(points: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    """``number`` centres of the rows by k-means, or as many as there are different rows."""
    if not points.shape[1]:  # the first half of a vector of one component
        return np.zeros((1, 0))
    distinct = np.unique(points, axis=0)
    centers = distinct[np.random.default_rng(0).permutation(len(distinct))[:number]]
    for _ in range(rounds):
        own = _nearest_center(points, centers)
        counts = np.bincount(own, minlength=len(centers))
        sums = np.stack([np.bincount(own, weights=column, minlength=len(centers)) for column in points.T], axis=1)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


def _nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = (centers**2).sum(axis=1) / 2
    return np.concatenate([(part @ centers.T - half).argmax(axis=1) for part in np.array_split(points, len(points) // BLOCK + 1)])


def _with_cells(batches: Iterator[pd.DataFrame], centroids: tuple[np.ndarray, np.ndarray]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            first, second = (_nearest_center(half, centers) for half, centers in zip(np.split(np.stack(batch["vector"]), [centroids[0].shape[1]], axis=1), centroids))
            yield batch.assign(cell=(first * len(centroids[1]) + second).astype(np.int32))


def _depth(entries: DataFrame, measured: pd.DataFrame, index: Index, k: int, recall: float) -> int:
    """The number of entries that the measured queries must visit to find the share ``recall`` of their true nearest."""
    if measured.empty:
        return 0
    ids, asked = measured["vec_id"].to_numpy(), np.stack(measured["vector"])
    shared = entries.sparkSession.sparkContext.broadcast((ids, asked))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, queries = shared.value
        for batch in batches:
            if len(batch):
                scores = queries @ np.stack(batch["vector"]).T
                scores[own[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(own)), top.shape[1])
                yield pd.DataFrame({"query": rows, "score": scores[rows, top.ravel()], "vec_id": batch["vec_id"].to_numpy()[top.ravel()], "cell": batch["cell"].to_numpy()[top.ravel()]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = entries.select("vec_id", "vector", "cell").mapInPandas(best, "query int, score double, vec_id long, cell int").filter("score > double('-inf')")
    true = true.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query", "cell").toPandas()
    needed = []
    for query, cells in true.groupby("query")["cell"]:
        visited = visited_cells(asked[query], index, int(index.sizes.sum()))
        until = dict(zip(visited, np.cumsum(index.sizes[visited]).tolist()))
        needed += [until[cell] for cell in cells]
    return max(k + 1, int(np.quantile(needed, recall, method="higher"))) if needed else k + 1


def visited_cells(query: np.ndarray, index: Index, depth: int) -> list[int]:
    """The cells nearest to a query that together hold ``depth`` entries, nearest first.

    A pair's distance is the sum of its halves', each the negated inner product
    with the centroid. The heap holds the next pair of every first centroid
    reached so far.
    """
    first, second = (-(centers @ half) for centers, half in zip(index.centroids, np.split(query, [index.centroids[0].shape[1]])))
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second, sizes = np.sort(first).tolist(), np.sort(second).tolist(), index.sizes
    heap, cells, held = [(first[0] + second[0], 0, 0)], [], 0
    while heap and held < depth:
        _, i, j = heap[0]
        if j + 1 < len(second):
            heapq.heapreplace(heap, (first[i] + second[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        cell = rows[i] * len(second) + columns[j]
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
    return cells


def _visits(batches: Iterator[pd.DataFrame], index: Index, depth: int) -> Iterator[pd.DataFrame]:
    """A row for each query and block with cells to visit."""
    for batch in batches:
        out = []
        for query, vector in zip(batch["vec_id"], batch["vector"]):
            cells = np.array(visited_cells(vector, index, depth), dtype=np.int64)
            parts = index.parts[cells]
            step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            cells, blocks = np.repeat(cells, parts), np.repeat(index.block[cells], parts) + step
            order = np.argsort(blocks, kind="stable")
            names, starts = np.unique(blocks[order], return_index=True)
            out += [(query, vector, name, own) for name, own in zip(names, np.split(cells[order].astype(np.int32), starts[1:]))]
        yield pd.DataFrame(out, columns=["query_id", "vector", "block", "cells"])


def _search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int, at_once: int = 256) -> pd.DataFrame:
    """The best of one block for each query, among the cells that it visits."""
    found = [pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})]
    if data.empty:
        return found[0]
    data = data.sort_values(["cell", "vec_id"])
    points, ids = np.stack(data["vector"]), data["vec_id"].to_numpy()
    cells, starts = np.unique(data["cell"].to_numpy(), return_index=True)
    ends = np.append(starts[1:], len(ids))
    longest = np.sqrt((points**2).sum(axis=1).max())
    for begin in range(0, len(queries), at_once):
        some = queries.iloc[begin : begin + at_once]
        asked, own = np.stack(some["vector"]), some["query_id"].to_numpy()
        scores = np.full((len(own), len(ids)), -np.inf)
        visitor, visited = np.repeat(np.arange(len(own)), some["cells"].map(len)), np.concatenate(some["cells"].to_list())
        order = np.argsort(visited, kind="stable")
        names, first = np.unique(visited[order], return_index=True)
        for cell, rows in zip(names, np.split(visitor[order], first[1:])):
            at = np.searchsorted(cells, cell)
            if at < len(cells) and cells[at] == cell:  # a part of a large cell may have got no entry
                scores[rows, starts[at] : ends[at]] = asked[rows] @ points[starts[at] : ends[at]].T
        scores[own[:, None] == ids] = -np.inf
        kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        # A matrix product adds up in an order of its own, so whatever is as good as equal stays until its score is exact.
        slack = 1e-12 * np.sqrt((asked**2).sum(axis=1)) * longest
        row, column = np.nonzero((scores >= (kth - slack)[:, None]) & (scores > -np.inf))
        exact = np.zeros(len(row))
        for component in range(points.shape[1]):
            exact += asked[row, component] * points[column, component]
        best = pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": exact}).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(best.groupby("query_id").head(k))
    return pd.concat(found)
