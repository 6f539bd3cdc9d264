"""Near-duplicate documents by fast similarity sketches, banding and an exact check.

A sketch has 128 coordinates. In each round every shingle of a document lands
by its hash in one coordinate, which keeps the least value; from round 128 on
all shingles go to one coordinate after the other, so none stays empty. Two
sketches agree in a coordinate with the probability of the sets' similarity.
Documents whose sketches agree in a whole band of four coordinates are
compared by sketch; those that may be similar enough form a family, and within
it the full shingle sets decide. At a similarity of 0.75 about one pair in
200,000 shares no band. Neither step gives a row for each similar pair: a group
is passed on as links to one of its members, however large it is.

Documents with equal shingle sets are one from the start: only the one with
the smallest id is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.tables import match, small_batches, stored, with_ids
from reelhouse.llm.words import NOT_BLANK, distinct_grams, find_words, mix, slices, text_grams, word_hashes

COORDINATES = 128
BAND = 4
#: Members of a group that are compared in one go, and their shingles; larger groups are dealt into blocks.
BLOCK, BLOCK_SHINGLES = 1024, 1_000_000
#: With fewer equal coordinates of 128 a similarity of 0.75 is out of the question (4.5 standard deviations).
MAYBE = 74


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words are runs of
    non-blank characters with A-Z lower-cased. A text of fewer words is one
    shingle; a null or blank text has none and is linked with nothing. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (true for that document).
    Rows that repeat an id share its component. A null id is replaced by the
    number that ``with_ids`` makes of the text, also in the result. An empty table gives no rows.
    The sketches are made for a ``percent`` of 75 or more; a lower one is refused.
    """
    if percent < 75:
        raise ValueError("near duplicates are found from a similarity of 75 % on")
    small_batches(documents.sparkSession)
    documents = with_ids(documents.select("doc_id", "text"))
    sketched = stored(
        documents.mapInArrow(
            lambda batches: _sketch(batches, words),
            "doc_id long, n_shingles long, sum long, xor long, bands array<long>, sketch binary",
        ),
        "sketches",
    )
    same_set = ["n_shingles", "sum", "xor"]
    filled = sketched.filter("n_shingles > 0")
    firsts = stored(filled.groupBy(*same_set).agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"), F.count("*").alias("copies")), "sets")
    alone = firsts.select("first.*", "n_shingles")

    links = _similar_pairs(documents, alone, words, percent)
    joined = components(links)
    copied = firsts.filter("copies > 1").select(*same_set, F.col("first.doc_id").alias("first_id"))
    # A document without shingles has no place in either table and stays alone.
    return (
        sketched.select("doc_id", *same_set)
        .join(copied, same_set, "left")
        .withColumn("node", F.coalesce("first_id", "doc_id"))
        .join(joined, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _similar_pairs(documents: DataFrame, alone: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents with different sets, enough to join all that belong together."""
    members = alone.select("doc_id", F.posexplode("bands").alias("band", "value")).select("doc_id", F.xxhash64("band", "value").alias("group"))
    shared = members.groupBy("group").agg(F.count("*").alias("members"), F.min("doc_id").alias("leader")).filter("members > 1")
    buckets = members.join(shared.withColumn("blocks", F.ceil(F.col("members") / BLOCK)), "group")
    maybe = _compare(buckets, alone.select("doc_id", "sketch"), _alike_by_sketch)

    families = stored(components(maybe).select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "families")
    sized = families.join(alone.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    # A family is named for its smallest member.
    placed = families.join(sized.groupBy("group").agg(F.count("*").alias("members"), F.col("group").alias("leader"), blocks.alias("blocks")), "group")
    texts = stored(match(documents, families.select("doc_id"), "doc_id", "left_semi", row_bytes=32).dropDuplicates(["doc_id"]), "family-texts")
    return _compare(placed, texts, lambda rows: _alike_by_text(rows, words, percent))


def _compare(grouped: DataFrame, contents: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that join all members of each ``group`` that are alike, directly or through others.

    A group is dealt into its number of ``blocks``, and its ``leader`` sits in
    each. Only members that no block links to the leader then meet all the
    others, so the work on a group of copies grows with its size, not with the
    square of it.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    large = grouped.filter("blocks > 1")
    leaders = large.filter("doc_id = leader").select("doc_id", "group", own.alias("own"), every("blocks").alias("block")).filter("block <> own")
    seats = grouped.select("doc_id", "group", own.alias("block")).unionByName(leaders.drop("own"))
    link = lambda cells: _sorted_by_cell(cells.join(contents, "doc_id"), contents.columns[1]).mapInArrow(lambda batches: _each_cell(batches, alike), "a long, b long")
    links = stored(link(seats.select("doc_id", F.xxhash64("group", "block").alias("cell"))), "group-links")

    led = links.select(F.col("a").alias("leader"), F.col("b").alias("doc_id")).distinct()
    left = stored(large.filter("doc_id <> leader").join(led, ["leader", "doc_id"], "left_anti"), "without-leader")
    if left.isEmpty():
        return links
    turns = left.groupBy("group").agg(F.ceil(F.count("*") * F.max("blocks") / F.max("members")).alias("turns"))
    asking = left.join(turns, "group").select("doc_id", "group", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("turns")).alias("turn"), every("blocks").alias("block"))
    others = large.join(turns, "group").select("doc_id", "group", every("turns").alias("turn"), own.alias("block"))
    cells = asking.unionByName(others).select("doc_id", F.xxhash64("group", "turn", "block").alias("cell")).distinct()
    return links.unionByName(link(cells))


def _sorted_by_cell(placed: DataFrame, column: str) -> DataFrame:
    return placed.repartition("cell").sortWithinPartitions("cell", "doc_id").select("cell", "doc_id", column)


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    found = find_words(texts, NOT_BLANK)
    return distinct_grams(*text_grams(word_hashes(found), found.first, words))


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            n = rows.num_rows
            grams, owners = _shingles(rows.column("text"), words)
            sizes = np.bincount(owners, minlength=n)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            spread = mix(grams + np.uint64(7))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
            coordinates = fill_coordinates(grams, owners, n)
            bands = np.zeros((n, COORDINATES // BAND), dtype=np.uint64)
            for k in range(BAND):
                bands = mix(bands + coordinates[:, k::BAND])
            full = sizes > 0
            xors = np.zeros(n, dtype=np.uint64)
            if full.any():
                xors[full] = np.bitwise_xor.reduceat(mix(grams), ends[:-1][full])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel().view(np.int64)))
            marks = mix(coordinates).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                    pa.array(xors.view(np.int64)),
                    lists,
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), n, [None, pa.py_buffer(marks)]).cast(pa.binary()),
                ],
                ["doc_id", "n_shingles", "sum", "xor", "bands", "sketch"],
            )


def fill_coordinates(grams: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """The sketches of ``n`` sets, a row each; ``owners`` says which set each of the sorted ``grams`` belongs to."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(n * COORDINATES, empty, dtype=np.uint64)
    for turn in range(2 * COORDINATES):
        if not len(grams):
            break
        hashed = mix(grams ^ mix(np.uint64([turn + 1])))
        place = (hashed & np.uint64(COORDINATES - 1)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(sketch, owners * COORDINATES + place, np.uint64(turn << 56) | (hashed >> np.uint64(8)))
        open_sets = (sketch.reshape(n, COORDINATES) == empty).any(axis=1)
        left = open_sets[owners]
        grams, owners = grams[left], owners[left]
    return sketch.reshape(n, COORDINATES)


def _each_cell(batches: Iterator[pa.RecordBatch], alike: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Link the members of each cell by ``alike``; cells lie one after the other and may reach into the next batch."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        if not len(cells):
            continue
        last = int(np.searchsorted(cells, cells[-1]))
        if last:
            yield _links(pa.Table.from_batches([*rest, batch.slice(0, last)]), alike)
            rest = []
        elif rest and rest[0].column("cell")[0].as_py() != cells[0]:
            yield _links(pa.Table.from_batches(rest), alike)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield _links(pa.Table.from_batches(rest), alike)


def _links(rows: pa.Table, alike: Callable[[pa.Table], np.ndarray]) -> pa.RecordBatch:
    """For each cell in ``rows``, links from the first of all members that are alike, directly or through others, to the rest."""
    rows = rows.combine_chunks()
    cells, ids = rows.column("cell").to_numpy(), rows.column("doc_id").to_numpy()
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    pairs: list[tuple[int, int]] = []
    for start, size in zip(starts.tolist(), np.diff(np.append(starts, len(cells))).tolist(), strict=True):
        if size < 2:
            continue
        near = alike(rows.slice(start, size))
        free = np.ones(size, dtype=bool)
        for root in range(size):
            if not free[root]:
                continue
            free[root], front = False, [root]
            while front:
                node = front.pop()
                more = np.flatnonzero(near[node] & free)
                free[more] = False
                front.extend(more.tolist())
                pairs += [(start + root, start + other) for other in more.tolist()]
    linked = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked[:, 0]]), pa.array(ids[linked[:, 1]])], ["a", "b"])


def _alike_by_sketch(rows: pa.Table) -> np.ndarray:
    marks = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return np.stack([(marks == row).sum(axis=1) >= MAYBE for row in marks])


def _alike_by_text(rows: pa.Table, words: int, percent: int) -> np.ndarray:
    """Which texts have sets that are similar enough, from a count of common shingles for every two of them."""
    n = rows.num_rows
    grams, owners = _shingles(rows.column("text").combine_chunks(), words)
    sizes = np.bincount(owners, minlength=n)
    _, column, holders = np.unique(grams, return_inverse=True, return_counts=True)
    several = holders[column] > 1
    column, owners = np.unique(column[several], return_inverse=True)[1], owners[several]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    common = np.zeros((n, n), dtype=np.float32)  # counts stay far below 2**24, so they are exact
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((n, 4096), dtype=np.float32)
        held[owners[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
