"""Hashed word shingles of whole texts, computed with numpy over Arrow buffers.

A word is a run of characters other than the ASCII white space \\x20 and
\\x09-\\x0D; A-Z count as a-z. A text's shingles are the distinct runs of
``SHINGLE_WORDS`` consecutive words; a shorter text has one shingle, its whole
word sequence, and a text without words has none.

Words and shingles are 64-bit hashes, computed for many rows at once. They
depend only on the words, so every task gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 21

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_VALUE = _RNG.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the step and of its inverse modulo 2**64, grown when a longer word needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, CHUNK_BYTES + 1)
            factors = np.array([[_STEP], [_STEP_INVERSE]], np.uint64).repeat(size, axis=1)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word data[start:end], a bounded stretch of text at a time."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + CHUNK_BYTES, "right")))
        first, last = int(starts[lo]), int(ends[hi - 1])
        up, down = _POWERS.get(last - first)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[first:last]] * up[:last - first], out=sums[1:])
        at = starts[lo:hi] - first
        out[lo:hi] = (sums[ends[lo:hi] - first] - sums[at]) * down[at]
        lo = hi
    return mix(out)


def _chunk_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a few texts, repeats included, and each text's bounds in them."""
    n_texts = len(offsets) - 1
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    word = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~word[:-1]
    closes[:-1] = ~word[1:]
    opens[edges] = closes[edges - 1] = True
    starts, ends = np.flatnonzero(word & opens), np.flatnonzero(word & closes) + 1
    hashes = _word_hashes(data, starts, ends)
    words = np.searchsorted(starts, offsets)
    counts = np.diff(words)
    kept = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(kept)])
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for place in range(SHINGLE_WORDS):
        runs += hashes[place:n + place] * _PLACE_VALUE[place]
    out = np.empty(bounds[-1], np.uint64)
    short = (counts > 0) & (counts < SHINGLE_WORDS)
    owner = np.repeat(np.arange(n_texts), counts)
    whole = owner[:n] == owner[SHINGLE_WORDS - 1:] if n else np.empty(0, bool)
    to = np.ones(len(out), bool)
    to[bounds[:-1][short]] = False
    out[to] = runs[whole]
    for text in np.flatnonzero(short):
        own = hashes[words[text]:words[text + 1]]
        out[bounds[text]] = (own * _PLACE_VALUE[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), bounds


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) over runs of texts of at most ``size`` bytes.

    A text longer than the bound makes a chunk of its own. NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def all_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Every shingle occurrence of the texts, in bounded pieces."""
    for _, _, data, offsets in text_chunks(texts):
        yield _chunk_shingles(data, offsets)[0]


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, hashes, bounds): row i of a chunk owns the
    sorted distinct hashes[bounds[i]:bounds[i + 1]]."""
    for row, end, data, offsets in text_chunks(texts):
        hashes, bounds = _chunk_shingles(data, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            hashes[a:b].sort()
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        first[bounds[:-1][bounds[:-1] < len(hashes)]] = True
        yield row, end, hashes[first], np.concatenate([[0], np.cumsum(first)])[bounds]
