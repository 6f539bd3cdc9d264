"""Words, shingles and their hashes for whole Arrow batches of texts at once.

All helpers work on the UTF-8 bytes of a batch with a handful of array
operations, so a task spends its time per byte and not per Python object.
Hashes are 64-bit, seeded and equal on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SEED = 20_240_607
_BASE = np.uint64(0x9E3779B97F4A7C15 - 2)  # odd, and 3 modulo 8: powers repeat as late as they can
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true inside the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the space and the control characters tab to carriage return.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Lower-case letters, digits and every non-ASCII character (after lower-casing).
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """The words of a batch: ``begin``/``end`` are byte positions in ``data``, ``first`` has each text's first word."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``max_bytes``, so that memory stays bounded.

    No row is split: a text longer than ``max_bytes`` comes alone.
    """
    ends = np.cumsum(byte_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    _give_back()


def _give_back() -> None:
    """Return freed memory to the system: Python processes live through many tasks and share the executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text, 0 for null."""
    bounds, _ = text_bytes(texts)
    return np.diff(bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of each text and the bytes they point into; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bounds - bounds[0], whole[bounds[0] : bounds[-1]]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the maximal runs of ``word_bytes``; no word crosses from one text into the next."""
    bounds, data = text_bytes(texts)
    data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[bounds] = False
    begin = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[bounds] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, begin, end, np.searchsorted(begin, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in the word's bytes, from running sums over the batch."""
    n = len(words.data)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * powers[:-1], out=sums[1:])
    powers.fill(_BASE_INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[words.end] - sums[words.begin]) * powers[words.begin] + (words.end - words.begin).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, by place of the first; the order of words counts."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total += hashes[k : len(hashes) - n + 1 + k] * mix(np.uint64([n * 64 + k + 1]))[0].__or__(np.uint64(1))
    return mix(total)


def text_grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all ``n``-word grams that lie within one text, and the number of the text of each.

    A text of fewer than ``n`` words, but not none, gives its whole word sequence as one gram.
    """
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts)), counts)
    grams = gram_hashes(hashes, n)
    inside = texts[: len(grams)] == texts[len(hashes) - len(grams) :] if len(grams) else np.zeros(0, dtype=bool)
    grams, owners = grams[inside], texts[: len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.concatenate([gram_hashes(hashes[first[i] : first[i + 1]], counts[i]) for i in short])
        grams, owners = np.concatenate([grams, whole]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        grams, owners = grams[order], owners[order]
    return grams, owners


def distinct_grams(grams: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's grams once, sorted within the text."""
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[fresh], owners[fresh]
