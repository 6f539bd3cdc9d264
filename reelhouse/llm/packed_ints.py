"""Patched frame-of-reference coding of unsigned 32-bit integers.

Integers go in blocks of 256. A block stores its minimum, then every value's
distance from it in as many bits as 90 % of the distances need, then the
distances that need more as a list of exceptions. The header has where each
block starts, so one block can be read without the others.

Layout, little endian: count of integers (4 bytes), count of blocks (4), start
of each block in the body (4 each); then the body. A block: minimum (4 bytes),
bit width (1), number of exceptions (2), packed distances (32 bytes a bit of
width), places of the exceptions (1 each), their whole distances (4 each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_HEAD = 7


def pack(values: np.ndarray, percentile: float = 0.9) -> bytes:
    """Encode ``values``; an empty array gives a header alone."""
    count = len(values)
    n = -(-count // BLOCK)
    padded = np.full(n * BLOCK, values[-1] if count else 0, dtype=np.uint32)
    padded[:count] = values
    blocks = padded.reshape(n, BLOCK)
    least = blocks.min(axis=1, initial=0xFFFFFFFF)
    distance = blocks - least[:, None]
    typical = np.partition(distance, int(percentile * (BLOCK - 1)), axis=1)[:, int(percentile * (BLOCK - 1))] if n else np.zeros(0, np.uint32)
    width = _bits(typical)
    outside = distance >> np.minimum(width, 31)[:, None].astype(np.uint32) > 0
    outside[width == 32] = False
    exceptions = outside.sum(axis=1)
    starts = np.concatenate([[0], np.cumsum(_HEAD + 32 * width + 5 * exceptions)]).astype(np.int64)
    body = np.zeros(starts[-1], dtype=np.uint8)
    head = np.zeros((n, _HEAD), dtype=np.uint8)
    head[:, :4] = least.astype("<u4").view(np.uint8).reshape(n, 4)
    head[:, 4] = width
    head[:, 5:] = exceptions.astype("<u2").view(np.uint8).reshape(n, 2)
    body[starts[:-1, None] + np.arange(_HEAD)] = head
    for bits in np.unique(width):
        some = np.flatnonzero(width == bits)
        planes = np.unpackbits(distance[some].astype("<u4").view(np.uint8).reshape(len(some), BLOCK, 4), axis=2, bitorder="little")[:, :, :bits]
        body[starts[some, None] + _HEAD + np.arange(32 * bits)] = np.packbits(planes.reshape(len(some), -1), axis=1, bitorder="little")
    block, place = np.nonzero(outside)
    at, nth = _exceptions(starts, width, exceptions, block)
    body[at + nth] = place
    body[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = distance[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.concatenate([np.array([count, n], "<u4"), starts[:-1].astype("<u4")]).tobytes() + body.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """All integers of one encoded run."""
    count, n = (int(x) for x in np.frombuffer(data, "<u4", 2))
    starts = np.frombuffer(data, "<u4", n, 8).astype(np.int64)
    body = np.frombuffer(data, np.uint8, offset=8 + 4 * n)
    head = body[starts[:, None] + np.arange(_HEAD)]
    least = np.ascontiguousarray(head[:, :4]).view("<u4").ravel()
    width = head[:, 4].astype(np.int64)
    exceptions = np.ascontiguousarray(head[:, 5:]).view("<u2").ravel().astype(np.int64)
    distance = np.zeros((n, BLOCK), dtype=np.uint32)
    for bits in np.unique(width):
        some = np.flatnonzero(width == bits)
        packed = body[starts[some, None] + _HEAD + np.arange(32 * bits)]
        planes = np.zeros((len(some), BLOCK, 32), dtype=np.uint8)
        planes[:, :, :bits] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, bits)
        distance[some] = np.packbits(planes, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(n), exceptions)
    at, nth = _exceptions(starts, width, exceptions, block)
    whole = body[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)]
    distance[block, body[at + nth]] = whole.view("<u4").ravel()
    return (distance + least[:, None]).ravel()[:count]


def unpack_block(data: bytes, block: int) -> np.ndarray:
    """The integers of one block, found through the header."""
    count, n = (int(x) for x in np.frombuffer(data, "<u4", 2))
    starts = np.append(np.frombuffer(data, "<u4", n, 8), len(data) - 8 - 4 * n)
    size = min(BLOCK, count - block * BLOCK)
    alone = np.array([size, 1, 0], "<u4").tobytes()
    return unpack(alone + data[8 + 4 * n + starts[block] : 8 + 4 * n + starts[block + 1]])


def _exceptions(starts: np.ndarray, width: np.ndarray, exceptions: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each exception, of which ``block`` has the blocks in order: where its block's list starts, and its number there."""
    first = np.cumsum(exceptions) - exceptions
    return (starts[: len(width)] + _HEAD + 32 * width)[block], np.arange(len(block)) - first[block]


def _bits(values: np.ndarray) -> np.ndarray:
    """The bits that each value takes, 0 for 0."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)
