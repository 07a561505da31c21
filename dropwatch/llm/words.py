"""Word and shingle hashes of many texts at once, on numpy arrays.

A column of texts is one run of UTF-8 bytes.  Words are bounded by ASCII white
space, which never occurs inside a longer UTF-8 character, so the bytes can be
cut and hashed without decoding them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_P = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_P_INVERSE = pow(_P, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class ByteHashes:
    """Hashes of any stretches of one byte array, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        power = np.full(n, _P, np.uint64)
        inverse = np.full(n + 1, _P_INVERSE, np.uint64)
        if n:
            power[0] = 1
        inverse[0] = 1
        np.cumprod(power, out=power)
        self._inverse = np.cumprod(inverse)
        self._sums = np.zeros(n + 1, np.uint64)
        power *= data.astype(np.uint64) + np.uint64(1)
        np.cumsum(power, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one entry more than texts). Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


@dataclass
class Words:
    """Words of many texts: ``starts``/``ends`` in the bytes; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    word = inside[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next text
    begins[edges] |= word[edges]
    stops[edges - 1] |= word[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by the place of its first word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_P) + words[k : k + n]
    return mix(total)


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, as sorted 64-bit hashes.

    A-Z count as lower case.  A text of fewer words has its whole sequence as
    its one shingle; a text without words has none.
    """
    data, bounds = text_bytes(texts)
    data = lower_ascii(data)
    found = find_words(data, bounds)
    words = ByteHashes(data).of(found.starts, found.ends)
    windows = window_hashes(words, size)
    sets = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(windows[a : b - size + 1]))
        elif b > a:
            sets.append(window_hashes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
