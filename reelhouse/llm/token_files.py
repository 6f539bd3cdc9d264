"""Token-id files of a corpus: documents in id order, packed in pages.

A page is a row of a Parquet table and holds whole documents, about 64 Ki ids
or one longer document: its ids, packed as :mod:`reelhouse.llm.packed_ints`
says, and the id and length of each document. Pages are numbered within the
part that one task wrote, and parts follow each other in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.packed_ints import pack, unpack
from reelhouse.llm.tables import small_batches
from reelhouse.llm.tokens import encode, load, read_vocabulary
from reelhouse.llm.words import slices
from reelhouse.sources.workspace import new_run_dir

PAGE_SCHEMA = "part int, page int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"
PAGE_IDS = 1 << 16


def write_token_file(documents: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encode every text with the tokenizer file ``vocabulary`` and write the ids to a new folder ``path``.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty; each document ends with ``end_id``. Documents go in
    ascending ``doc_id`` order, null first; rows that share an id are ordered
    by a hash of the text. Returns the written pages.
    """
    small_batches(documents.sparkSession)
    rules = read_vocabulary(vocabulary)
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(lambda batches: _pages(batches, rules, end_id), PAGE_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.schema(PAGE_SCHEMA).parquet(path)


def read_token_file(pages: DataFrame) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` has them as little-endian unsigned 32-bit integers.
    """
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so one window over all of them is small.
    starts = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    places = pages.select("part", "page", "n_ids").select("part", "page", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("page_start"))
    read = pages.mapInArrow(_documents, "part int, page int, doc_id long, before long, n_tokens long, ids binary, ids_crc32 long")
    return (
        read.join(places.join(F.broadcast(starts), "part").select("part", "page", (F.col("part_start") + F.col("page_start")).alias("page_start")), ["part", "page"])
        .select("doc_id", (F.col("page_start") + F.col("before")).alias("start"), "n_tokens", "ids", "ids_crc32")
    )


def token_file_digest(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write a corpus as a token file, read it back and list each document's place, length and checksum."""
    pages = write_token_file(documents, new_run_dir(documents.sparkSession, "token-file"), vocabulary)
    return read_token_file(pages).select("doc_id", "start", "n_tokens", "ids_crc32")


def _pages(batches: Iterator[pa.RecordBatch], rules: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, page, tokenizer = TaskContext.get().partitionId(), 0, load(rules)
    for batch in batches:
        for rows in slices(batch, "text"):
            doc_ids = rows.column("doc_id")
            ids, bounds = encode(rows.column("text"), tokenizer, end_id)
            first = 0
            while first < rows.num_rows:
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PAGE_IDS, side="right")) - 1)
                own = ids[bounds[first] : bounds[last]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([page], pa.int32()),
                        pa.array([len(own)], pa.int64()),
                        pa.array([doc_ids.slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.diff(bounds[first : last + 1])], pa.list_(pa.int64())),
                        pa.array([pack(own)], pa.binary()),
                    ],
                    ["part", "page", "n_ids", "doc_ids", "lengths", "ids"],
                )
                first, page = last, page + 1


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in range(batch.num_rows):
            row = batch.slice(page, 1).to_pylist()[0]
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(row["ids"]).astype("<u4")
            own = [ids[end - length : end].tobytes() for length, end in zip(lengths, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(own), pa.int32()),
                    pa.array([row["page"]] * len(own), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.array(own, pa.binary()),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()),
                ],
                ["part", "page", "doc_id", "before", "n_tokens", "ids", "ids_crc32"],
            )
