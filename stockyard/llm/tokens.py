"""Words of many texts at once, as numpy arrays.

The functions work on the UTF-8 bytes of a whole Arrow column, so no Python
loop runs over documents or words.  They are called inside ``mapInArrow``
tasks; Spark decides which rows a task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take up to about 60 times as much.
CHUNK_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def lower_ascii() -> np.ndarray:
    """A byte table that maps A-Z to a-z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = lower_ascii()

#: Bytes that belong to words separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


#: Bytes of ASCII letters and of every non-ASCII character.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(at) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    _, at = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


class Words:
    """The words of a string column.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` is the row of
    each word, ``first`` the index of each row's first word (one more entry
    than rows) and ``code`` a 64-bit hash of each word.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = NOT_SPACE, lower: bool = True):
        data, at = utf8(texts)
        self.data = LOWER[data] if lower else data
        self.at = at
        inside = alphabet[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = at[1:-1]
        cut = cut[cut < len(data)]
        begins[cut] = inside[cut]
        self.start = np.flatnonzero(begins)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        last = at[1:] - 1
        last = last[last >= 0]
        stops[last] = inside[last]
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, at)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.code = self._codes(inside)

    def _codes(self, inside: np.ndarray) -> np.ndarray:
        if not len(self.start):
            self._sums = np.zeros(1, np.uint64)
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        value = _BYTE_CODE[self.data]
        value[~inside] = 0
        # position of each byte within its word
        bounds = np.concatenate([[0], self.start, [len(self.data)]])
        place = np.arange(len(self.data)) - np.repeat(bounds[:-1], np.diff(bounds))
        value *= powers(int(length.max()) + 1)[np.minimum(place, length.max())]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
        return self._code(self.start, self.end)

    def _code(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self._sums[end] - self._sums[start] + (end - start).astype(np.uint64))

    def prefix(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, equal to the ``code`` of such a word; 0 if shorter."""
        out = np.zeros(len(self.start), np.uint64)
        long = self.end - self.start >= size
        out[long] = self._code(self.start[long], self.start[long] + size)
        return out

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``k`` words of a row, and the index of its first word."""
        n = len(self.code) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        place = np.flatnonzero(self.row[:n] == self.row[k - 1:])
        h = np.zeros(n, np.uint64)
        for i in range(k):
            h = h * _BASE + self.code[i: n + i]
        return mix(h[place]), place
