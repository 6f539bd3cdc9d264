"""Token ids of whole batches of texts from a public tokenizer's file.

A text's ids are those of its pieces in a row, where a piece is a run of white
space and the run of other characters after it, further cut where punctuation
follows a letter: no token of a tokenizer that splits at white space and at
punctuation reaches from one piece into the next. So each distinct piece goes
through the tokenizer once for each batch, and each process remembers the latest ones.
"""

from __future__ import annotations

import functools
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelhouse.llm.words import Words, byte_class, text_bytes, word_hashes

#: Stands between pieces that are encoded as one text; a control character that no merge rule holds.
_MARK = "\x01"
#: Places for the pieces that a process remembers, a power of two, and the most ids of such a piece.
_PLACES, _KEPT_IDS = 1 << 19, 8
#: Pieces that go through the tokenizer as one text, and at once; it takes more time per piece of a longer text.
_JOINED, _AT_ONCE = 200, 20_000
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


class TokenIds(NamedTuple):
    """The ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read where the job is started; tasks get it with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def load(vocabulary: str) -> Tokenizer:
    """The tokenizer, built once in each Python process.

    A task has one core, so the tokenizer starts no threads of its own unless the environment says so.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(vocabulary)


def encode(texts: pa.Array, tokenizer: Tokenizer, end_id: int | None = None) -> TokenIds:
    """The ids of every text, each followed by ``end_id`` if given; a null text counts as empty."""
    whole = np.flatnonzero(_holds_added_token(texts, tokenizer))
    if len(whole):  # such a token may reach over pieces, so these texts are encoded as they are
        others = encode(pc.if_else(pa.array(np.isin(np.arange(len(texts)), whole)), None, texts), tokenizer)
        parts = np.split(others.ids, others.bounds[1:-1])
        for i, encoded in zip(whole, tokenizer.encode_batch_fast(texts.take(pa.array(whole)).to_pylist(), add_special_tokens=False), strict=True):
            parts[i] = np.array(encoded.ids, dtype=np.uint32)
        return _ended(np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts])), end_id)
    bounds, data = text_bytes(texts)
    starts = _piece_starts(data, bounds)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    distinct = pieces.dictionary_encode()
    codes = distinct.indices.to_numpy(zero_copy_only=False)
    known = _remembered(tokenizer).look_up(distinct.dictionary)
    lengths = known.length[codes]
    piece_ends = np.concatenate([[0], np.cumsum(lengths)])
    ids = known.ids[np.repeat(known.start[codes] - piece_ends[:-1], lengths) + np.arange(piece_ends[-1])]
    return _ended(ids, piece_ends[np.searchsorted(starts, bounds)], end_id)


def _ended(ids: np.ndarray, bounds: np.ndarray, end_id: int | None) -> TokenIds:
    if end_id is None:
        return TokenIds(ids, bounds)
    return TokenIds(np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds)))


def _holds_added_token(texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Which texts hold the string of a token that the tokenizer looks for before it splits a text."""
    found = np.zeros(len(texts), dtype=bool)
    for token in _added_tokens(tokenizer):
        found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
    return found


@functools.lru_cache(maxsize=2)
def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every text's start, every space or line feed after what is surely no white space, and punctuation after a letter.

    Where the character before may be Unicode white space there is no cut;
    the piece is then longer, which changes nothing but the time.
    """
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        before = data[:-1]
        solid = (before > 0x20) & (before < 0x7F)
        solid[1:] |= (before[1:] >= 0x80) & (before[:-1] >= 0xC3) & (before[:-1] < 0xE0)
        cut[1:] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & solid
        letter = _LETTER[before]
        # The two-byte letters from U+00C0 to U+00FF, without the signs for times and divided by.
        letter[1:] |= (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        cut[1:] |= _PUNCTUATION[data[1:]] & letter
    begins = bounds[:-1]
    cut[begins[begins < len(data)]] = True
    return np.flatnonzero(cut)


class _Pieces(NamedTuple):
    """The ids of piece ``i`` are the ``length[i]`` ones in ``ids`` from ``start[i]``."""

    ids: np.ndarray
    start: np.ndarray
    length: np.ndarray


class _Memory:
    """Pieces of few ids by hash, with a check of their length and outer bytes.

    The hash names a piece's place, where a later piece replaces an earlier
    one only if that was not looked up since a piece last tried. So the memory
    never grows, and rare pieces leave the common ones in place.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.keys, self.checks = np.zeros(_PLACES, np.uint64), np.zeros(_PLACES, np.int64)
        self.ids, self.length = np.zeros((_PLACES, _KEPT_IDS), np.uint32), np.zeros(_PLACES, np.uint8)
        self.latest, self.used = np.zeros(_PLACES, np.int32), np.zeros(_PLACES, dtype=bool)

    def look_up(self, pieces: pa.Array) -> _Pieces:
        """The ids of distinct pieces; those not remembered are encoded."""
        bounds, data = text_bytes(pieces)
        keys = word_hashes(Words(data, bounds[:-1], bounds[1:], bounds))
        checks = np.diff(bounds) << 16 | data[bounds[:-1]].astype(np.int64) << 8 | data[bounds[1:] - 1]
        places = (keys & np.uint64(_PLACES - 1)).astype(np.int64)
        known = (self.keys[places] == keys) & (self.checks[places] == checks)
        old, fresh = places[known], np.flatnonzero(~known)
        self.used[old] = True
        start, length = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        start[known], length[known] = np.arange(len(old)) * _KEPT_IDS, self.length[old]
        ids = self.ids[old].ravel()
        if len(fresh):
            new = _encode_pieces(pieces.take(pa.array(fresh)).to_pylist(), self.tokenizer)
            start[fresh], length[fresh] = new.start + len(ids), new.length
            ids = np.concatenate([ids, new.ids])
            self._keep(places[fresh], keys[fresh], checks[fresh], new)
        return _Pieces(ids, start, length)

    def _keep(self, places: np.ndarray, keys: np.ndarray, checks: np.ndarray, new: _Pieces) -> None:
        short = np.flatnonzero(new.length <= _KEPT_IDS)
        self.latest[places[short]] = short
        kept = short[self.latest[places[short]] == short]  # one piece for each place
        free = ~self.used[places[kept]]
        self.used[places[kept]] = False
        kept = kept[free]
        at, length = places[kept], new.length[kept]
        self.keys[at], self.checks[at], self.length[at] = keys[kept], checks[kept], length
        for k in range(_KEPT_IDS):
            more = length > k
            self.ids[at[more], k] = new.ids[new.start[kept[more]] + k]


@functools.lru_cache(maxsize=2)
def _remembered(tokenizer: Tokenizer) -> _Memory:
    return _Memory(tokenizer)


def _encode_pieces(pieces: list[str], tokenizer: Tokenizer) -> _Pieces:
    """Encode distinct pieces: most of them joined by marks as one text, the odd ones singly."""
    joinable = [i for i, p in enumerate(pieces) if p[:1] in (" ", "\n") and not p[-1].isspace() and _MARK not in p]
    before = len(tokenizer.encode("a", add_special_tokens=False).ids)
    mark = tokenizer.encode(f"a {_MARK}", add_special_tokens=False).ids[before:]
    start, length = np.zeros(len(pieces), np.int64), np.full(len(pieces), -1, np.int64)
    parts, total = [np.zeros(0, np.uint32)], 0
    for k in range(0, len(joinable), _AT_ONCE):
        some = np.array(joinable[k : k + _AT_ONCE])
        texts = ["".join([f"{pieces[i]} {_MARK}" for i in some[j : j + _JOINED]]) for j in range(0, len(some), _JOINED)]
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark[-1]) + 1
        if len(ends) == len(some):
            start[some] = total + np.append(0, ends[:-1])
            length[some] = np.diff(ends, prepend=0) - len(mark)
            parts.append(ids)
            total += len(ids)
    rest = np.flatnonzero(length < 0)
    for i, encoded in zip(rest, tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
        start[i], length[i] = total, len(encoded.ids)
        parts.append(np.array(encoded.ids, dtype=np.uint32))
        total += len(encoded.ids)
    return _Pieces(np.concatenate(parts), start, length)
