"""Find the keys of a table and which columns determine others.

Two rows that agree in some columns and differ in others are evidence: none of
the columns they agree in determine any of the others. With every such set of
agreeing columns known, all keys and dependencies follow. The search collects
them step by step. A bounded sample gives most at once. What the evidence so far
leaves possible is then tested on the whole table, which either confirms it or
adds evidence, until nothing untested is left.

Once rows are sorted, those that agree in the first columns of the order stand
together. If they don't all agree in another column, two neighbours differ in it.
So comparing neighbours tests every set of columns that the order begins with.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows compared with each other on the driver to begin with.
SAMPLE = 2_000

#: Columns are spread out if their most common values hold at most this part of the sample.
SPREAD = 0.05


def keys_and_dependencies(df: DataFrame, columns: Sequence[str]) -> list[tuple[tuple[str, ...], str | None]]:
    """All minimal keys ``(columns, None)`` and minimal dependencies ``(columns, determined column)``.

    Rows that agree in all ``columns`` count as one. Values compare exactly, by
    64-bit hashes, and NULL equals NULL. The result grows with the columns, of
    which there may be a dozen or so, and not with the rows.
    """
    columns = list(columns)
    width = len(columns)
    # A hash skips NULLs, so a flag tells NULL from other values.
    cells = df.select(*[F.xxhash64(F.col(c), F.col(c).isNull()).alias(f"cell{i}") for i, c in enumerate(columns)])
    everything = (1 << width) - 1
    sample = _sample(cells)
    evidence = _sampled_evidence(sample) - {everything}
    # Rows that agree in all columns count as one.
    tested = {everything}
    while True:
        found = _possible(width, evidence)
        untested = {determinant for determinant, _ in found} - tested
        if not untested:
            break
        if dealt := _shared_part(sample, untested):
            orders = _orders(width, dealt, [mask for mask in untested if mask & dealt == dealt])
            agreed = _agreed(cells, dealt.bit_count(), orders)
            tested |= {sum(1 << i for i in order[:n]) for order in orders for n in range(dealt.bit_count(), width)}
        else:
            agreed = reduce(DataFrame.unionByName, [_in_common(cells, mask) for mask in untested])
            tested |= untested
        # At most two to the power of the width.
        evidence |= {row[0] for row in agreed.where("agreed IS NOT NULL").distinct().collect()} - {everything}
    names = lambda mask: tuple(c for i, c in enumerate(columns) if mask >> i & 1)
    return [(names(determinant), None if column is None else columns[column]) for determinant, column in found]


def _possible(width: int, evidence: set[int]) -> list[tuple[int, int | None]]:
    """The smallest sets that may still be keys (None) or determine a column; sets are bit masks."""
    found: list[tuple[int, int | None]] = []
    by_size = sorted(range(1 << width), key=int.bit_count)
    for column in [None, *range(width)]:
        # Only rows that differ in the column speak against it.
        against = [agreed for agreed in evidence if column is None or not agreed >> column & 1]
        least: list[int] = []
        for mask in by_size:
            if column is not None and mask >> column & 1:
                continue
            if not any(mask & small == small for small in least) and not any(mask & agreed == mask for agreed in against):
                least.append(mask)
        found += [(mask, column) for mask in least]
    return found


def _sample(cells: DataFrame) -> np.ndarray:
    """A bounded number of rows: some that share a value, for every column, and some from anywhere."""
    # Rows with a value whose hash is among the least come together; the hash of a row's number picks any row.
    anywhere = F.xxhash64(F.monotonically_increasing_id())
    rows = cells.withColumn("least", F.least(anywhere, *cells.columns)).orderBy("least").limit(SAMPLE).drop("least").collect()
    return np.array(rows, dtype=np.int64).reshape(-1, len(cells.columns))


def _sampled_evidence(rows: np.ndarray) -> set[int]:
    """Where the rows of the sample agree, pair by pair."""
    seen: set[int] = set()
    for i in range(1, len(rows)):
        seen |= set(np.unique((rows[:i] == rows[i]) @ (1 << np.arange(rows.shape[1]))).tolist())
    return seen


def _shared_part(sample: np.ndarray, sets: Iterable[int]) -> int:
    """The columns that most of the given sets have in common and that are spread out, or none (0)."""
    width = sample.shape[1]
    shared = {part: sum(mask & part == part for mask in sets) for part in range(1, 1 << width)}
    for part in sorted((part for part, n in shared.items() if n), key=lambda part: (-shared[part], part.bit_count())):
        _, counts = np.unique(sample[:, [i for i in range(width) if part >> i & 1]], axis=0, return_counts=True)
        if max(counts, default=0) <= SPREAD * len(sample):
            return part
    return 0


def _orders(width: int, dealt: int, sets: Iterable[int]) -> list[list[int]]:
    """Orders of all columns that begin with the dealt ones, so that each given set is the beginning of one of them."""
    chains: list[list[int]] = []
    for mask in sorted(sets, key=int.bit_count):
        chain = next((chain for chain in chains if chain[-1] & mask == chain[-1]), None)
        if chain is None:
            chains.append(chain := [dealt])
        chain.append(mask)
    place = lambda chain, i: next((n for n, mask in enumerate(chain) if mask >> i & 1), len(chain))
    return [sorted(range(width), key=lambda i: place(chain, i)) for chain in chains]


def _mask(agree: Iterable[Column]) -> Column:
    """The columns that agree, as a bit mask."""
    return reduce(lambda a, b: a + b, [same.cast("int") * (1 << i) for i, same in enumerate(agree)]).alias("agreed")


def _agreed(cells: DataFrame, dealt: int, orders: Sequence[Sequence[int]]) -> DataFrame:
    """The columns in which neighbours agree when the rows are sorted in each of the given orders.

    All orders begin with the same columns, as many as ``dealt``. Once the rows
    are dealt by these, they are sorted in every order where they are, and what
    is shuffled doesn't grow with the number of orders.
    """
    names = [[cells.columns[i] for i in order] for order in orders]
    # All orders read the same columns, so that Spark reuses the shuffle.
    rows = cells.repartition(*names[0][:dealt])
    sorts = [Window.partitionBy(*order[:dealt]).orderBy(*order[dealt:]) for order in names]
    return reduce(DataFrame.unionByName, [rows.select(_mask(F.col(c) == F.lag(c).over(by) for c in cells.columns)) for by in sorts])


def _in_common(cells: DataFrame, mask: int) -> DataFrame:
    """For each group of rows that agree in a set of columns, the columns in which all of them agree.

    Groups are formed before the shuffle, which suits sets with very common values.
    """
    groups = cells.groupBy(*[c for i, c in enumerate(cells.columns) if mask >> i & 1])
    return groups.agg(_mask(F.min(c) == F.max(c) for c in cells.columns)).select("agreed")
