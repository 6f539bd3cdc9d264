"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word.

Every line with one word left out is a variant of it. Two lines within one
substituted, added or missing word of each other have a variant in common, so
equal variants are joined by hash, the pairs checked word by word, and the
earliest line kept. A line only goes if one that stays is that close to it. Variants are only made for lines that share their first or
second half with another one, which any two such lines do. Everything runs on
built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import match, stored, with_ids

#: In shorter lines, such as headings and greetings, another word often means another thing; only equal ones repeat.
MIN_WORDS = 5


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to drop: ``doc_id`` and ``dropped``, their sorted places in the text from 0.

    Reads ``doc_id`` and ``text`` and ignores other columns. Lines end at line
    feeds, and words are what stands between single spaces. A line goes if an
    equal one, or one within one word that stays itself, comes earlier by
    ``doc_id`` and place.
    A null id is replaced by the number that ``with_ids`` makes of the text,
    also in the result. Lines of fewer than ``min_words`` words only go for an
    equal one, and blank lines always stay. Null and empty texts have no lines to drop. Rows that share an id
    lose the same places.
    """
    documents = with_ids(documents.select("doc_id", "text"))
    lines = _lines(documents, min_words)
    identity = ["hash", "check"]
    lines_once = lines.groupBy(*identity).agg(F.min(F.struct("doc_id", "place", "halves")).alias("first"), F.count("*").alias("copies"))
    distinct = stored(lines_once.select(*identity, "first.*", "copies"), "distinct-lines")

    near = stored(_near_repeats(documents, distinct), "near-lines")
    doomed = distinct.join(near.withColumn("near", F.lit(True)), ["doc_id", "place"], "left").filter("copies > 1 OR near")
    doomed = stored(doomed.select(*identity, F.when(F.col("near"), None).otherwise(F.struct("doc_id", "place")).alias("stays")), "repeated-lines")
    found = match(lines.select("doc_id", "place", *identity), doomed, identity, "inner")
    gone = found.filter(F.col("stays").isNull() | ~F.struct("doc_id", "place").eqNullSafe(F.col("stays")))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at the given places; all of it if ``dropped`` is null."""
    left = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(dropped, place))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(left, "\n"))


def deduplicate_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its remaining text: ``doc_id``, ``text``, ``n_lines`` it had and ``n_dropped``.

    A document that loses all its lines keeps its row with an empty text.
    """
    documents = with_ids(documents.select("doc_id", "text"))
    drops = stored(repeated_lines(documents, min_words), "dropped-lines")
    return match(documents, drops, "doc_id", "left", row_bytes=128).select(
        "doc_id",
        without_lines(F.col("text"), F.col("dropped")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """All lines that are not blank, with two hashes of the text and, if it is long enough, those of its halves."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    words = F.split("line", " ")
    n = F.size("words")
    first, last = lambda k: F.xxhash64(F.lit(1), F.slice("words", 1, k)), lambda k: F.xxhash64(F.lit(2), F.slice("words", n - k + 1, k))
    half, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    # The shorter of two lines, of m words, shares floor(m / 2) at the start or all the others at the end.
    halves = F.when(n >= min_words, F.array_distinct(F.array(first(half), last(n - half), first(less), last(n - 1 - less))))
    return (
        lines.withColumn("words", words)
        .filter(F.col("line").rlike(r"\S"))
        .select("doc_id", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(3), "line").alias("check"), halves.alias("halves"))
    )


def _near_repeats(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """``doc_id`` and ``place`` of first occurrences that are within one word of an earlier line that stays."""
    halves = distinct.select("doc_id", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).filter("lines > 1")
    suspects = halves.join(shared, "half").groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    chosen = match(documents.select("doc_id", "text"), stored(suspects, "suspect-lines"), "doc_id", "inner", row_bytes=128)
    line = F.explode(F.transform("places", lambda place: F.struct(place.alias("place"), F.split(F.get(F.split("text", "\n"), place), " ").alias("words"))))
    lines = stored(chosen.select("doc_id", line.alias("line")).select(F.struct("doc_id", "line.place").alias("id"), "line.words").filter("words IS NOT NULL"), "suspect-words")

    # A variant's hash joins those of its words and their places in it, so running sums give all variants of a line.
    words = lines.select("id", F.size("words").alias("size"), F.posexplode("words").alias("gap", "word"))
    words = words.select("id", "size", "gap", F.xxhash64("gap", "word").alias("here"), F.xxhash64(F.col("gap") - 1, "word").alias("moved"))
    line_so_far = Window.partitionBy("id").orderBy("gap")
    before = F.coalesce(F.bit_xor("here").over(line_so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.coalesce(F.bit_xor("moved").over(line_so_far.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    variants = stored(words.select("id", "size", "gap", before.bitwiseXOR(after).alias("variant")), "variants")
    whole = words.groupBy("id", "size").agg(F.bit_xor("here").alias("variant"))

    # Lines that sit at one key are neighbours: all that are equal but for the word at a gap, or a line and those with one word more.
    key = ["size", "gap", "variant"]
    shared = variants.groupBy(*key).agg(F.count("*").alias("lines")).filter("lines > 1")
    substituted = variants.join(shared, key).select("id", F.xxhash64(*key).alias("key"), F.lit("equal").alias("side"), "gap")
    longer = variants.select(F.col("id").alias("long"), "gap", "variant", (F.col("size") - 1).alias("size"))
    missing = longer.join(whole.withColumnRenamed("id", "short"), ["size", "variant"]).withColumn("key", F.xxhash64("size", "variant"))
    sides = F.array(
        F.struct(F.col("long").alias("id"), "key", F.lit("longer").alias("side"), "gap"),
        F.struct(F.col("short").alias("id"), "key", F.lit("shorter").alias("side"), F.lit(-1).alias("gap")),
    )
    pairs = _kept_neighbours(substituted.unionByName(missing.select(F.inline(sides)).distinct()))

    # The edit distance is at most one exactly if both lines are equal without the word at the gap.
    rest = lambda words, gap: F.when(gap < 0, words).otherwise(F.concat(F.slice(words, 1, gap), F.slice(words, gap + 2, F.size(words))))
    checked = pairs.join(lines, "id").join(lines.select(F.col("id").alias("kept"), F.col("words").alias("kept_words")), "kept")
    return checked.filter(rest(F.col("words"), F.col("gap")) == rest(F.col("kept_words"), F.col("kept_gap"))).select("id.*").distinct()


def _kept_neighbours(seats: DataFrame) -> DataFrame:
    """For each line to drop, an earlier one that stays: ``id``, ``kept``, and the gaps ``gap`` and ``kept_gap`` of both.

    A line stays if no neighbour before it does. In each round the lines
    without an undecided neighbour before them stay, and their neighbours go.
    Two or three rounds settle nearly all; only a long chain of lines, each
    changed from the one before, takes a round for every two of them.
    """
    across = {"equal": "equal", "longer": "shorter", "shorter": "longer"}
    opposite = lambda: F.coalesce(*[F.when(F.col("side") == side, F.col(other)) for side, other in across.items()])
    least = lambda value: [F.min(F.when(F.col("side") == side, value)).alias(side) for side in across]
    dropped = []
    while True:
        seats = stored(seats, "undecided-lines")
        if dropped and seats.isEmpty():
            return reduce(DataFrame.unionByName, dropped)
        earlier = F.coalesce(opposite() < F.col("id"), F.lit(False))
        waits = seats.join(seats.groupBy("key").agg(*least(F.col("id"))), "key").groupBy("id").agg(F.bool_or(earlier).alias("waits"))
        stay = stored(waits.filter("NOT waits").select("id"), "lines-that-stay")
        nearest = seats.join(stay, "id").groupBy("key").agg(*least(F.struct("id", "gap")))
        found = seats.join(nearest, "key").withColumn("other", opposite()).filter("other.id < id")
        gone = found.groupBy("id").agg(F.min(F.struct(F.col("other.id").alias("kept"), "gap", F.col("other.gap").alias("kept_gap"))).alias("pair"))
        dropped.append(stored(gone.select("id", "pair.*"), "lines-that-go"))
        seats = seats.join(stay.unionByName(dropped[-1].select("id")), "id", "left_anti")
