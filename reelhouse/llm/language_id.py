"""Language of a text by interpolated Kneser-Ney character models.

One model per language gives the probability of a letter after up to three
letters of the same word. All models stand side by side in arrays sorted by
the n-gram's key. A text gets the language with the lowest cross-entropy per
letter, and is rejected if that is clearly higher than is usual for labelled
texts of the language that the models have not seen.

Letters are lower-cased, and whatever is no letter only ends a word, so a
word's score depends on nothing but the word. Each distinct word of a batch is
therefore scored once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import small_batches, stored
from reelhouse.llm.words import byte_class, find_words, mix, slices

ORDER = 4
UNKNOWN = "und"
#: Bytes that letters are made of, once A-Z are lower-cased; some other non-ASCII characters too.
_MAYBE_LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))
#: Nats a letter costs that no training text had.
_UNSEEN = -12.0


class Entries(NamedTuple):
    """Values of n-grams: sorted ``keys``, and from ``first`` on each one's ``language`` numbers and ``value`` in them.

    A language takes up room only for the n-grams it has.
    """

    keys: np.ndarray
    first: np.ndarray
    language: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    """Per order from 1: the log-probability of each n-gram, and the log-weight that a context passes on to the shorter one."""

    languages: list[str]
    grams: list[Entries]
    backoffs: list[Entries]


def train(documents: DataFrame) -> Model:
    """Estimate the models from all rows with non-null ``text`` and ``lang``.

    Counting, discounts and interpolation run as Spark jobs; only the finished
    arrays come to the driver. Their size follows the number of
    different n-grams of letters, of which new texts bring ever fewer. Without
    any letters in the table the model has no language.
    """
    small_batches(documents.sparkSession)
    counted = documents.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(_count_grams, "lang string, gram string, n long")
    grams = stored(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "char-grams")
    languages = [row[0] for row in grams.select("lang").distinct().orderBy("lang").collect()]

    by_order = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):  # a shorter gram counts once for each letter seen before it
        by_order[order] = stored(by_order[order + 1].groupBy("lang", F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n")), f"char-grams-{order}")
    shorter, tables = None, []
    for order in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when(once + twice > 0, F.least(F.lit(0.95), F.greatest(F.lit(0.1), once / (once + 2 * twice)))).otherwise(0.5)
        # One row for each language.
        discounts = by_order[order].groupBy("lang").agg(discount.alias("discount"))
        rows = by_order[order].join(F.broadcast(discounts), "lang").withColumn("context", F.substring("gram", 1, order - 1))
        context = Window.partitionBy("lang", "context")
        rows = rows.withColumn("total", F.sum("n").over(context)).withColumn("backoff", F.col("discount") * F.count("*").over(context) / F.col("total"))
        own = (F.col("n") - F.col("discount")) / F.col("total")
        if shorter is None:
            rows = rows.withColumn("p", own + F.col("backoff") / 1000)
        else:
            lower = shorter.select("lang", F.col("gram").alias("end"), F.col("p").alias("lower"))
            rows = rows.withColumn("end", F.substring("gram", 2, order - 1)).join(lower, ["lang", "end"]).withColumn("p", own + F.col("backoff") * F.col("lower"))
        shorter = stored(rows.select("lang", "gram", "context", "p", "backoff"), f"grams-{order}")
        tables.append(shorter)
    arrays = lambda key, value, order: _sorted_arrays(tables[order].groupBy(_key(F.col(key), order + (key == "gram")).alias("key"), "lang").agg(F.max(F.log(value)).alias("value")), languages)
    return Model(languages, [arrays("gram", "p", k) for k in range(ORDER)], [arrays("context", "backoff", k) for k in range(ORDER)])


def predict(documents: DataFrame, model: Model, labelled: bool = False) -> DataFrame:
    """Score every whole ``text``; other columns than ``doc_id`` are neither read nor returned, but for ``lang`` if ``labelled``.

    Returns ``doc_id``, ``lang_pred`` (``und`` for a null text or one without
    letters, or if the model has no language), ``score`` (0 to 1, how far the
    language is ahead of all others), ``entropy`` (nats per letter) and
    ``letters``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    label = ["lang"] if labelled else []
    return documents.select("doc_id", "text", *label).mapInArrow(
        lambda batches: _score(batches, shared.value, label), ", ".join(["doc_id long, lang_pred string, score double, entropy double, letters long", *[f"{x} string" for x in label]])
    )


def with_rejection(predicted: DataFrame, unseen: Column, quantile: float = 0.95, slack: float = 1.5) -> DataFrame:
    """Add ``rejected``: no language, or an entropy over what is usual in the language by more than ``slack``.

    Usual is the ``quantile`` of the entropies of the texts that ``unseen``
    holds for and whose label ``lang`` is the predicted language. The models
    must not have learned from them. A few odd texts among them therefore move
    no limit, however large the corpus is. A language without such texts takes
    the quantile of all languages; if no language has any, only texts without
    a language are rejected.
    """
    # Steps of a thousandth keep the values to be counted few, however many texts there are.
    usual = F.percentile(F.round("entropy", 3), quantile).alias("usual")
    # One row for each language, and one for all.
    limits = predicted.filter(unseen & (F.col("lang") == F.col("lang_pred"))).rollup("lang_pred").agg(usual).collect()
    by_language = {row.lang_pred: row.usual for row in limits}
    limit = F.lit(by_language.pop(None, None)).cast("double")
    if by_language:
        known = F.create_map(*[F.lit(x) for pair in by_language.items() for x in pair])
        limit = F.coalesce(F.try_element_at(known, F.col("lang_pred")), limit)
    strange = (F.col("lang_pred") == UNKNOWN) | F.coalesce(F.col("entropy") > limit + slack, F.lit(False))
    return predicted.withColumn("rejected", strange)


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training: one of ``parts`` by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def set_aside(doc_id: Column) -> Column:
    """Whether a document that is not held out is kept from the models to set the limits of rejection: one in eight."""
    apart = F.floor(F.crc32(doc_id.cast("string").cast("binary")) / 4) % 8 == 0
    return F.coalesce(apart, F.lit(False)) & ~held_out(doc_id)


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict every one.

    The models learn from seven eighths of these, and the rest says which
    entropy is usual in each language. The labels of the quarter held out are
    never read. Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and
    ``rejected``.
    """
    doc_id = F.col("doc_id")
    model = train(documents.filter(~held_out(doc_id) & ~set_aside(doc_id)))
    seen = documents.select("doc_id", "text", F.when(set_aside(doc_id), F.col("lang")).alias("lang"))
    predicted = stored(predict(seen, model, labelled=True).withColumn("held_out", held_out(doc_id)), "languages")
    return with_rejection(predicted, set_aside(doc_id)).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _key(gram: Column, length: int) -> Column:
    """A gram's code points side by side, 16 bits each: no two grams share a key, but for some with letters beyond U+FFFF."""
    codes = [F.shiftleft(F.ascii(F.substring(gram, k + 1, 1)).cast("long"), 16 * k) for k in range(length)]
    return functools.reduce(Column.bitwiseXOR, codes, F.lit(0).cast("long"))


def _keys(grams: np.ndarray) -> np.ndarray:
    """The same for rows of code points."""
    codes = grams.astype(np.int64) << (16 * np.arange(grams.shape[1]))
    return np.bitwise_xor.reduce(codes, axis=1)


def _sorted_arrays(values: DataFrame, languages: list[str]) -> Entries:
    rows = values.toArrow()
    keys = rows.column("key").to_numpy()
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    number = pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()
    return Entries(keys, np.append(first, len(order)), number[order].astype(np.int16), rows.column("value").to_numpy()[order].astype(np.float32))


def _look_up(entries: Entries, keys: np.ndarray, languages: int) -> np.ndarray:
    """A row of values in all languages for each key; NaN where a language lacks it."""
    table = np.full((len(keys), languages), np.nan, dtype=np.float32)
    if len(entries.keys):
        at = np.minimum(np.searchsorted(entries.keys, keys), len(entries.keys) - 1)
        row = np.flatnonzero(entries.keys[at] == keys)
        begin, count = entries.first[at[row]], entries.first[at[row] + 1] - entries.first[at[row]]
        entry = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        table[np.repeat(row, count), entries.language[entry]] = entries.value[entry]
    return table


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case code point of every letter; a space for everything else."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.int32)


class _Events(NamedTuple):
    """What the distinct words of a batch hold to be scored: their letters and the end of each run of letters.

    ``grams`` has a row for each event: ``ORDER`` code points, the event's own
    last, with a space for all that lies before the run. ``word`` is the
    distinct word of each event.
    """

    grams: np.ndarray
    word: np.ndarray


def _word_events(texts: pa.Array) -> tuple[_Events, np.ndarray, np.ndarray]:
    """The events of the distinct words; for each word of the batch, its text and its distinct word."""
    words = find_words(texts, _MAYBE_LETTERS)
    if not len(words.begin):
        return _Events(np.zeros((0, ORDER), np.int32), np.zeros(0, np.int64)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Arrow wants the words end to end.
    bounds = np.append(0, np.cumsum(words.end - words.begin)).astype(np.int32)
    data = pa.py_buffer(words.data[_MAYBE_LETTERS[words.data]])
    distinct = pa.Array.from_buffers(pa.binary(), len(words.end), [None, pa.py_buffer(bounds), data]).dictionary_encode()
    text = (b"\n" + b"\n".join(distinct.dictionary.to_pylist()) + b"\n").decode("utf-8", "replace")
    raw = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = _letters()[raw]
    letter = codes != 32
    at = np.flatnonzero(letter | np.append(False, letter[:-1]))
    grams = np.full((len(at), ORDER), 32, dtype=np.int32)
    grams[:, -1] = codes[at]
    inside = np.ones(len(at), dtype=bool)
    for k in range(1, ORDER):
        before = codes[np.maximum(at - k, 0)]
        inside &= before != 32
        grams[inside, ORDER - 1 - k] = before[inside]
    own = np.cumsum(raw == 10)[at] - 1 - (raw[at] == 10)
    return _Events(grams, own), np.repeat(np.arange(len(texts)), np.diff(words.first)), distinct.indices.to_numpy(zero_copy_only=False)


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct gram first occurs, and for every gram which distinct one it is."""
    packed = np.zeros(len(grams), dtype=np.uint64)
    for k in range(ORDER):
        packed = mix(packed + grams[:, k].astype(np.uint64))
    return np.unique(packed, return_index=True, return_inverse=True)[1:]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            languages = rows.column("lang").dictionary_encode()
            events, texts, words = _word_events(rows.column("text"))
            if not len(events.word):
                continue
            sample, gram = _distinct(events.grams)
            names = np.array(["".join(map(chr, row)) for row in events.grams[sample].tolist()], dtype=object)
            language = languages.indices.to_numpy(zero_copy_only=False)[texts]
            for i, name in enumerate(languages.dictionary.to_pylist()):
                times = np.bincount(words[language == i], minlength=events.word[-1] + 1)
                counts = np.bincount(gram, weights=times[events.word], minlength=len(sample)).astype(np.int64)
                seen = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * int(seen.sum()), pa.string()), pa.array(names[seen], pa.string()), pa.array(counts[seen])], ["lang", "gram", "n"]
                )


def _event_scores(grams: np.ndarray, model: Model) -> np.ndarray:
    """The log-probability of each event in every language: the longest known gram's, after the weights of longer contexts."""
    total = np.full((len(grams), len(model.languages)), _UNSEEN, dtype=np.float32)
    for order in range(1, ORDER + 1):
        own = _look_up(model.grams[order - 1], _keys(grams[:, ORDER - order :]), len(model.languages))
        passed = _look_up(model.backoffs[order - 1], _keys(grams[:, ORDER - order : ORDER - 1]), len(model.languages))
        total = np.where(np.isnan(own), total + np.nan_to_num(passed) * (order > 1), own)
    return total


def _score(batches: Iterator[pa.RecordBatch], model: Model, label: list[str]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        for rows in slices(batch, "text"):
            n = rows.num_rows
            events, texts, words = _word_events(rows.column("text"))
            distinct = int(words.max(initial=-1)) + 1
            scores = np.zeros((distinct, len(model.languages)))
            sample, gram = _distinct(events.grams)
            known = _event_scores(events.grams[sample], model)
            for i in range(len(model.languages)):
                scores[:, i] = np.bincount(events.word, weights=known[gram, i], minlength=distinct)
            count = lambda of_word: np.bincount(texts, weights=of_word[words], minlength=n)
            letters = count(np.bincount(events.word[events.grams[:, -1] != 32], minlength=distinct))
            scored = np.maximum(count(np.bincount(events.word, minlength=distinct)), 1)
            total = np.stack([count(scores[:, i]) for i in range(len(model.languages))], axis=1) if model.languages else np.zeros((n, 1))
            best = total.argmax(axis=1)
            known = (letters > 0) & bool(model.languages)
            # Neighbouring letters tell much the same, so four of them count as one piece of evidence.
            ahead = 1 / np.exp((total - total.max(axis=1, keepdims=True)) / ORDER).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(known, ahead, 0.0)),
                    pa.array(np.where(known, -total.max(axis=1) / scored, 0.0)),
                    pa.array(letters.astype(np.int64)),
                    *[rows.column(x) for x in label],
                ],
                ["doc_id", "lang_pred", "score", "entropy", "letters", *label],
            )
