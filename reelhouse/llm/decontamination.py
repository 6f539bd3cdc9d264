"""Find benchmark passages in documents by winnowed fingerprints.

Of every 7 consecutive 7-word grams the one with the least hash is kept, so any
13 words that a document and an item share leave a fingerprint that both have.
Documents and pieces of items with a common fingerprint are then compared in
full: each 13-word window of the item marks the words of the document where it
occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import match, small_batches, stored, with_ids
from reelhouse.llm.words import ALPHANUMERIC, distinct_grams, find_words, gram_hashes, slices, text_grams, word_hashes

WINDOW = 13
GRAM = 7
#: Bits of the filter that tells most grams of documents apart from all fingerprints of items; 2 MiB.
FILTER_BITS = 1 << 24
#: Long items are cut into pieces of so many windows, and a document is compared with so many pieces at a time.
PIECE, AT_ONCE = 500, 64


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that lie inside benchmark windows.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. Words are letters, digits and
    non-ASCII characters, with A-Z lower-cased. A window is 13 consecutive
    words of an item, or all of them if it has fewer; an item without words
    has none. Items that share an id count as one, and items without an id are
    searched but not named. Returns a row for each document row: ``doc_id``,
    ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted,
    comma-joined ids) and ``contaminated`` (at least a twentieth of the words
    are hit). Rows that share an id share the hits of the one with most. A null
    ``doc_id`` is replaced by the number that ``with_ids`` makes of the text,
    also in the result.
    """
    small_batches(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL").distinct()
    pieces = stored(items.mapInArrow(_pieces, "item_id string, text string").withColumn("piece", F.monotonically_increasing_id()), "item-pieces")
    marks = stored(pieces.select("piece", "text").mapInArrow(_item_marks, "piece long, words int, mark long"), "item-marks")
    short = sorted(row[0] for row in marks.select("words").distinct().collect() if row[0] < WINDOW)
    # At most FILTER_BITS / 64 rows, however large the benchmark is.
    bit = F.pmod("mark", F.lit(FILTER_BITS))
    bits = marks.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits")).toPandas()
    known = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    known[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(known)

    texts = with_ids(documents.select("doc_id", "text"))
    searched = stored(texts.mapInArrow(lambda batches: _document_marks(batches, shared.value, short), "doc_id long, n_words long, marks array<long>"), "document-marks")
    pairs = searched.select("doc_id", F.explode("marks").alias("mark")).join(marks.select("mark", "piece"), "mark").select("doc_id", "piece").distinct()
    part = F.floor((F.row_number().over(Window.partitionBy("doc_id").orderBy("piece")) - 1) / AT_ONCE).alias("part")
    suspects = pairs.select("doc_id", "piece", part).join(pieces, "piece").groupBy("doc_id", "part").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    suspects = stored(suspects, "suspects")
    size = F.aggregate("items", F.lit(0).cast("long"), lambda total, item: total + F.octet_length(item["text"]) + 64)
    found = match(texts, suspects, "doc_id", "inner", size=size).mapInArrow(_mark_hits, "doc_id long, of long, spans array<struct<begin: long, end: long>>, items array<string>")
    found = stored(found, "hits")
    hits = _covered(found).groupBy("doc_id").agg(F.max("n_hit").alias("n_hit"))
    named = found.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.least(F.coalesce("n_hit", F.lit(0)), "n_words")
    return searched.join(hits.join(named, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def _covered(found: DataFrame) -> DataFrame:
    """The words of each text that lie in at least one span; ``of`` tells texts with one ``doc_id`` apart."""
    spans = found.select("doc_id", "of", F.explode_outer("spans").alias("span")).select("doc_id", "of", "span.*")
    before = Window.partitionBy("doc_id", "of").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    return spans.withColumn("fresh", fresh).groupBy("doc_id", "of").agg(F.coalesce(F.sum("fresh"), F.lit(0)).alias("n_hit"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut items into pieces that overlap by a window less one word, so that every window lies in one piece.

    What is stored and sent for an item so grows with its length, and no row is large.
    """
    for batch in batches:
        for rows in slices(batch, "text"):
            words = find_words(rows.column("text"), ALPHANUMERIC)
            names, texts = [], []
            for i, name in enumerate(rows.column("item_id").to_pylist()):
                first, last = int(words.first[i]), int(words.first[i + 1])
                for start in range(first, max(last - WINDOW, first) + (last > first), PIECE):
                    end = min(start + PIECE + WINDOW - 1, last)
                    names.append(name)
                    texts.append(words.data[words.begin[start] : words.end[end - 1]].tobytes().decode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string())], ["item_id", "text"])


def winnow(hashes: np.ndarray, owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of every ``window`` consecutive ones of a text; a text of fewer gives its least one."""
    if not len(hashes):
        return hashes, owners
    least = hashes.copy()
    for k in range(1, window):
        same = owners[k:] == owners[:-k]
        np.minimum(least[:-k], hashes[k:], out=least[:-k], where=same)
    # Near a text's end the windows are cut short; they keep more than is needed and miss nothing.
    return distinct_grams(least, owners)


def _word_grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n``-word grams of the texts that have as many words, and their texts."""
    owners = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = gram_hashes(hashes, n)
    inside = owners[: len(grams)] == owners[len(owners) - len(grams) :]
    return grams[inside], owners[: len(grams)][inside]


def _item_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints of items; an item shorter than a window has the hash of all its words as the only one."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words = find_words(rows.column("text"), ALPHANUMERIC)
            hashes, counts = word_hashes(words), np.diff(words.first)
            marks, owners = winnow(*_word_grams(hashes, words.first, GRAM), WINDOW - GRAM + 1)
            long = counts[owners] >= WINDOW
            whole, short = text_grams(hashes, words.first, WINDOW)
            alone = counts[short] < WINDOW
            marks, owners = np.concatenate([marks[long], whole[alone]]), np.concatenate([owners[long], short[alone]])
            yield pa.RecordBatch.from_arrays(
                [rows.column("piece").take(pa.array(owners)), pa.array(counts[owners].astype(np.int32)), pa.array(marks.view(np.int64))], ["piece", "words", "mark"]
            )


def _document_marks(batches: Iterator[pa.RecordBatch], known: np.ndarray, short: list[int]) -> Iterator[pa.RecordBatch]:
    """The fingerprints of each document that may be an item's, besides its grams as long as the short items."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words = find_words(rows.column("text"), ALPHANUMERIC)
            hashes = word_hashes(words)
            found = [winnow(*_word_grams(hashes, words.first, GRAM), WINDOW - GRAM + 1), *(_word_grams(hashes, words.first, n) for n in short)]
            kept = []
            for marks, owners in found:
                bit = marks.view(np.int64) % FILTER_BITS
                seen = (known[bit // 64] >> (bit % 64)) & 1 == 1
                kept.append((marks[seen], owners[seen]))
            marks, owners = distinct_grams(np.concatenate([x[0] for x in kept]), np.concatenate([x[1] for x in kept]))
            bounds = np.searchsorted(owners, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(marks.view(np.int64)))], ["doc_id", "n_words", "marks"]
            )


def _mark_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of words that lie in windows of the given pieces, and the items whose windows occur."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words = find_words(rows.column("text"), ALPHANUMERIC)
            hashes = word_hashes(words)
            which, spans, names = [], [], []
            for i, items in enumerate(rows.column("items").to_pylist()):
                own = hashes[words.first[i] : words.first[i + 1]]
                asked = find_words(pa.array([item["text"] for item in items], pa.string()), ALPHANUMERIC)
                covered, occurring = hit_words(own, word_hashes(asked), asked.first)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
                which.append(int(np.bitwise_xor.reduce(gram_hashes(own, 1) * np.arange(1, 2 * len(own), 2, dtype=np.uint64)).view(np.int64)))
                spans.append([{"begin": begin, "end": end} for begin, end in edges.reshape(-1, 2).tolist()])
                names.append([items[k]["item_id"] for k in occurring if items[k]["item_id"] is not None])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(which, pa.int64()), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))], ["doc_id", "of", "spans", "items"])


def hit_words(document: np.ndarray, items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a document lie in a window of some item, and which items have such a window.

    All are word hashes; item ``i`` is ``items[first[i]:first[i + 1]]``.
    """
    edges = np.zeros(len(document) + 1, dtype=np.int64)
    occurring = np.zeros(len(first) - 1, dtype=bool)
    lengths = np.minimum(np.diff(first), WINDOW)
    for n in np.unique(lengths[lengths > 0]):
        grams = gram_hashes(document, n)
        for i in np.flatnonzero(lengths == n):
            at = np.flatnonzero(np.isin(grams, gram_hashes(items[first[i] : first[i + 1]], n)))
            occurring[i] = len(at) > 0
            np.add.at(edges, at, 1)
            np.subtract.at(edges, at + n, 1)
    return np.cumsum(edges[:-1]) > 0, np.flatnonzero(occurring)
