"""Select documents that read like a target corpus, by importance resampling.

Two models of hashed single words and word pairs, one of the target texts and
one of all texts, give every document the log-ratio of its probabilities. With
Gumbel noise added, the documents with the greatest sums are a sample without
replacement that follows the ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import match, small_batches, stored
from reelhouse.llm.words import NOT_BLANK, find_words, gram_hashes, slices, word_hashes

BUCKETS = 10_000


def resample(documents: DataFrame, targets: DataFrame, share: float = 0.5, seed: int = 0) -> DataFrame:
    """Weigh every document and select ``share`` of them.

    ``documents`` has ``doc_id`` and ``text``, ``targets`` the ``doc_id`` of
    texts as they are wanted; other columns are ignored. A null or blank text
    weighs 0, as does everything if no target is found. Rows whose noisy
    weights tie at the threshold are all selected, which only repeated rows
    do. Returns ``doc_id``, ``log_weight``, ``noisy_weight`` and ``selected``.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = stored(targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("target", F.lit(True)), "targets")
    counted = match(texts, marked, "doc_id", "left", row_bytes=32).select("text", F.coalesce("target", F.lit(False)).alias("target"))
    # One row for each bucket, however large the corpus is.
    counts = counted.mapInArrow(_count, "bucket int, wanted long, found long").groupBy("bucket").agg(F.sum("wanted"), F.sum("found")).toPandas().to_numpy()
    wanted, found = np.ones(BUCKETS), np.ones(BUCKETS)
    if len(counts) and counts[:, 1].sum():
        wanted[counts[:, 0]] += counts[:, 1]
        found[counts[:, 0]] += counts[:, 2]
    ratios = np.log(wanted / wanted.sum()) - np.log(found / found.sum())

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = texts.mapInArrow(lambda batches: _weigh(batches, ratios), "doc_id long, log_weight double")
    weighed = stored(weighed.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    threshold = greatest(weighed, F.col("noisy_weight"), round(share * weighed.count()))
    return weighed.withColumn("selected", F.lit(False) if threshold is None else F.col("noisy_weight") >= threshold)


def greatest(rows: DataFrame, value: Column, k: int) -> float | None:
    """The ``k``-th greatest value, exactly; None if ``k`` is 0.

    Each pass counts the values in 4,096 equal steps and goes on inside the
    step that holds the answer, so no task or driver ever holds more than the
    steps' counts.
    """
    if k < 1:
        return None
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        step = F.least(F.lit(4095), F.floor((value - low) / width))
        steps = rows.filter((value >= low) & (value <= high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(steps.collect(), reverse=True):
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
    return high


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the text of each."""
    words = find_words(texts, NOT_BLANK)
    hashes = word_hashes(words)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = gram_hashes(hashes, 2)
    inside = owners[:-1] == owners[1:]
    buckets = np.concatenate([hashes, pairs[inside]]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owners, owners[:-1][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wanted, found = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for rows in slices(batch, "text"):
            buckets, owners = _features(rows.column("text"))
            target = rows.column("target").to_numpy(zero_copy_only=False).astype(bool)[owners]
            wanted += np.bincount(buckets[target], minlength=BUCKETS)
            found += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(wanted), pa.array(found)], ["bucket", "wanted", "found"])


def _weigh(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            buckets, owners = _features(rows.column("text"))
            weight = np.bincount(owners, weights=ratios[buckets], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(weight)], ["doc_id", "log_weight"])
