"""Vectorised words and word hashes of whole texts.

Texts are handled as UTF-8 bytes in blocks of some hundred kilobytes: numpy finds the
words of a block at once and hashes each to 64 bits, so memory is bounded by
the block and the longest single text, and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
BLOCK_BYTES = 400_000

# ASCII white space: the space and \t \n \v \f \r.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that scrambles every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n+1 offsets; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes each (one row at least)."""
    n, start = len(offsets) - 1, 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of characters other than those marked in ``between``
    (ASCII white space), and the number of words before each row (n+1 counts). Words never cross rows."""
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][(offsets[:-1] < len(data)) & (offsets[:-1] < offsets[1:])]
    opens[cuts] = inside[cuts]
    closes = np.zeros(len(data) + 1, dtype=bool)
    closes[1:] = inside
    closes[1:-1] &= opens[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, with A-Z lower-cased on request.

    Each byte's code is multiplied by a power of an odd number given by its
    place in the word; the sum is scrambled with the word's length.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    codes = _BYTE_CODE[LOWER[data] if lower else data]
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = _ODD ** np.arange(int(place.max()) + 1, dtype=np.uint64)
    codes *= powers[place]
    # Sums up to each byte wrap around, as do their differences.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive words, from the hashes of the words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k: len(words) - n + 1 + k]
        total *= _ODD
        total ^= total >> np.uint64(32)
    return mix(total)


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows: (first row, end row, hashes of their words, words before each row)."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        part, own = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        starts, ends, before = word_spans(part, own)
        yield a, b, span_hashes(part, starts, ends, lower), before
