"""Phrases whose words stand together far more often than chance, by partitioned mining.

The corpus is cut into shards, and the pairs of words in each are mined
completely at a support that is lowered in proportion. A pair that is frequent in
the whole corpus must be so in at least one shard. The union of what the shards
find, and every longer phrase made of such pairs alone, is then counted in the
whole corpus, exactly and by its text, so a clash of hashes changes nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import small_batches, stored
from reelhouse.llm.words import Words, byte_class, find_words, gram_hashes, mix, slices, word_hashes

#: Phrases end at these: . , ; : ! ? and the control characters line feed to carriage return.
BREAKS = byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
WORD = ~(BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))
LONGEST = 3
#: Bits of the filter that tells pairs worth counting; 32 MiB at most.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28


def collocations(documents: DataFrame, min_count: int = 10, inside_percent: int = 50, top: int = 2_000, shards: int = 5) -> DataFrame:
    """The phrases of two or three words that are bound together most, for each language.

    ``documents`` has ``lang`` and ``text``; other columns are ignored. A null
    ``lang`` counts as ``und``, a null text as empty. A-Z are lower-cased, words
    are parted by spaces and tabs, and no phrase crosses a punctuation mark or a
    line end. Every occurrence counts, also in repeated rows.

    A phrase needs ``min_count`` occurrences. It is cut in two where the parts
    explain it best, and its score is ``a * a / (l * r)`` in millionths, rounded
    down: its count squared over the counts of the parts. It is left out if one
    longer frequent phrase around it has ``inside_percent`` of its occurrences
    or more. Returns the ``top`` phrases of each language by score, then count,
    then text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    in the language) and ``score``. Counts must stay below 10**14.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    wanted = _worth_counting(texts, min_count, shards)
    shared = documents.sparkSession.sparkContext.broadcast(wanted)
    counted = texts.mapInArrow(lambda batches: _count_phrases(batches, shared.value), "lang string, words int, phrase string, n long")
    counts = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    counts = stored(counts.filter((F.col("words") == 1) | (F.col("n") >= min_count)), "phrase-counts")
    return _ranked(_scored(counts), counts, inside_percent, top)


def _worth_counting(texts: DataFrame, min_count: int, shards: int) -> np.ndarray:
    """A filter of the word pairs that the shards' own counts leave possible, as bits by the pair's hash.

    A pair that misses the local support in a shard has at most one less
    there. With that, its counts in the other shards must reach ``min_count``.
    """
    local = -(-min_count // shards)
    mined = texts.mapInArrow(lambda batches: _mine(batches, shards), "shard int, gram long, n long").groupBy("shard", "gram").agg(F.sum("n").alias("n"))
    frequent = mined.filter(F.col("n") >= local).groupBy("gram").agg(F.sum("n").alias("n"), F.count("*").alias("seen"))
    possible = stored(frequent.filter(F.col("n") + (shards - F.col("seen")) * (local - 1) >= min_count).select("gram"), "possible-pairs")
    bits = LEAST_BITS
    while bits < min(MOST_BITS, 8 * possible.count()):
        bits *= 2
    bit = F.pmod("gram", F.lit(bits))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    # At most MOST_BITS / 64 rows. With more pairs than bits the filter lets more pass, and the exact counts decide.
    rows = possible.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    wanted = np.zeros(bits // 64, dtype=np.int64)
    wanted[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return wanted


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase with the cut that gives it the lowest score; ties go to the earlier cut."""
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("own"))
    cuts = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.withColumn("left", left).withColumn("right", F.substring("phrase", F.length("left") + 2, F.length("phrase")))
    cuts = cuts.join(part.withColumnsRenamed({"part": "left", "own": "l"}), ["lang", "left"]).join(part.withColumnsRenamed({"part": "right", "own": "r"}), ["lang", "right"])
    whole = lambda c: f"cast({c} as decimal(15, 0))"
    score = F.expr(f"({whole('a')} * {whole('a')} * 1000000) div ({whole('l')} * {whole('r')})")
    return cuts.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "words", "phrase", "a", "cut.*")


def _ranked(scored: DataFrame, counts: DataFrame, inside_percent: int, top: int) -> DataFrame:
    around = counts.filter(F.col("words") == LONGEST)
    first, last = F.substring_index("phrase", " ", LONGEST - 1), F.substring_index("phrase", " ", 1 - LONGEST)
    around = around.select("lang", F.explode(F.array(first, last)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    # Each of many parts gives its best first, so no task gets all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    parted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(parted)).filter(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    total = counts.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _pairs(rows: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch, the text of each, and the places and hashes of the phrases of two words.

    The language is part of a hash.
    """
    words = find_words(rows.column("text"), WORD)
    texts = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
    names = rows.column("lang").dictionary_encode()
    seeds = mix(np.array([zlib.crc32(name.encode()) for name in names.dictionary.to_pylist()] or [0], dtype=np.uint64))
    language = seeds[names.indices.to_numpy(zero_copy_only=False)][texts]
    piece = texts + np.cumsum(BREAKS[words.data])[words.begin] if len(texts) else texts
    places = np.flatnonzero(piece[1:] == piece[:-1])
    return words, texts, places, mix(gram_hashes(word_hashes(words), 2)[places] ^ language[places]).view(np.int64)


def _mine(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The phrases of two words in a partition, all of which belongs to one shard."""
    shard = TaskContext.get().partitionId() % shards
    for batch in batches:
        for rows in slices(batch, "text"):
            distinct, counts = np.unique(_pairs(rows)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), shard, dtype=np.int32)), pa.array(distinct), pa.array(counts)], ["shard", "gram", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count single words, and the phrases of which the filter lets every pair pass, by their text."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words, texts, places, pairs = _pairs(rows)
            if not len(texts):
                continue
            bounds = pa.py_buffer(np.append(0, np.cumsum(words.end - words.begin)).astype(np.int32))
            spelled = pa.Array.from_buffers(pa.string(), len(texts), [None, bounds, pa.py_buffer(words.data[WORD[words.data]])])
            languages = rows.column("lang").take(pa.array(texts))
            bit = pairs % (len(wanted) * 64)
            passed = np.zeros(len(texts) + 1, dtype=bool)
            passed[places] = (wanted[bit // 64] >> (bit % 64)) & 1 == 1
            for n in range(1, LONGEST + 1):
                at = np.arange(len(texts))
                for k in range(n - 1):  # every two words in a row must pass
                    at = at[passed[at + k]]
                phrase = pc.binary_join_element_wise(*[spelled.take(pa.array(at + k)) for k in range(n)], " ")
                found = pa.table([languages.take(pa.array(at)), phrase], ["lang", "phrase"]).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
                if len(found):
                    yield _counts(found["lang"], n, found["phrase"], found["count_all"])


def _counts(lang: pa.ChunkedArray, words: int, phrase: pa.ChunkedArray, n: pa.ChunkedArray) -> pa.RecordBatch:
    table = pa.table([lang, pa.array(np.full(len(lang), words, dtype=np.int32)), phrase, n], ["lang", "words", "phrase", "n"])
    return table.combine_chunks().to_batches()[0]
