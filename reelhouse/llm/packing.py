"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost, the sum
of the squares of its pieces' lengths. Pieces go, longest first, into the open
sequence that has room for them in every respect and is left with the least
weighted norm of residual capacities, or the greatest weighted dot product with
the piece. Only if none has room, a new sequence begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import small_batches, stored
from reelhouse.llm.tokens import encode, load, read_vocabulary
from reelhouse.llm.words import slices

#: Pieces that one task packs at a time. Every such group leaves about one sequence partly empty.
GROUP = 30_000


class Capacity(NamedTuple):
    """What fits in a sequence, and how much each residual counts in the choice of one.

    By default only the tokens bind: a sequence can't hold more documents than
    tokens, and no mixture of short documents costs more than one that fills
    it. All three count in the choice of a sequence.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "norm"


def pack_documents(documents: DataFrame, vocabulary: str, capacity: Capacity = Capacity(), end_id: int = 0) -> DataFrame:
    """Encode whole texts with the tokenizer file ``vocabulary`` and place them in sequences.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty; each document ends with ``end_id``. Only documents longer
    than a sequence are cut, the first piece being the shorter one. Returns
    for each piece ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in
    the document's ids, ``ids_crc32`` of them, ``sequence_id`` and ``offset``
    in the sequence. Repeated rows are packed each on its own.
    """
    small_batches(documents.sparkSession)
    rules = read_vocabulary(vocabulary)
    cut = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pieces(batches, rules, capacity.tokens, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    pieces = stored(cut, "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(lambda rows: _place(rows, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence, from 0, of each piece; ``lengths`` are in descending order and at most ``capacity.tokens``."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], axis=1) / limits
    least = lengths[-1] / capacity.tokens if len(lengths) else 0
    room, number, is_open = np.zeros((3, 1024)), np.zeros(1024, np.int64), 0
    placed, sequences = np.zeros(len(lengths), dtype=np.int64), 0
    for i, need in enumerate(needs):
        left = room[:, :is_open] - need[:, None]
        fits = (left > -1e-12).all(axis=0)
        if capacity.rule == "norm":
            score = weights @ np.square(left)
        else:
            score = -(weights * need) @ room[:, :is_open]
        score[~fits] = np.inf
        best = int(score.argmin()) if is_open else 0
        if not is_open or score[best] == np.inf:
            if is_open == len(number):
                room, number = np.concatenate([room, np.zeros_like(room)], axis=1), np.concatenate([number, np.zeros_like(number)])
            best, is_open = is_open, is_open + 1
            room[:, best], number[best] = 1, sequences
            sequences += 1
        placed[i] = number[best]
        room[:, best] -= need
        if room[0, best] < least - 1e-12:  # no piece fits any more: the last open sequence takes its place
            is_open -= 1
            room[:, best], number[best] = room[:, is_open], number[is_open]
    return placed


def _place(rows: pd.DataFrame, capacity: Capacity) -> pd.DataFrame:
    rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    rows["sequence_id"] = best_fit(rows["length"].to_numpy(), capacity) + (int(rows["group"].iloc[0]) << 32)
    rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    return rows.drop(columns="group")


def _pieces(batches: Iterator[pa.RecordBatch], rules: str, tokens: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load(rules)
    for batch in batches:
        for rows in slices(batch, "text", 4 << 20):
            ids, bounds = encode(rows.column("text"), tokenizer, end_id)
            ids = ids.astype("<u4", copy=False)
            lengths = np.diff(bounds)
            count = -(-lengths // tokens)
            row = np.repeat(np.arange(len(lengths)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            end = lengths[row] - (count[row] - 1 - piece) * tokens
            start = np.maximum(end - tokens, 0)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[row] + start, bounds[row] + end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )
