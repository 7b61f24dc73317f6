"""Hashes of all words of many texts at once, on the UTF-8 bytes of an Arrow column.

A word's hash is the sum of a random 64-bit number per byte value times a power of an
odd constant for the byte's place in the word, so one pass of array arithmetic hashes
every word of a megabyte of text.  Texts are taken in slices of about a megabyte, which
bounds memory however long the texts or the batches are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_values(is_word: np.ndarray) -> np.ndarray:
    """A random number per byte value; capitals A-Z share that of a-z, separators have 0."""
    values = _RANDOM.copy()
    values[65:91] = values[97:123]
    values[~is_word] = 0
    return values


_CODES = np.arange(256)
#: Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
SPACED = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
#: Words are runs of ASCII letters and of all characters beyond ASCII.
LETTERS = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first n powers of the odd constant, or of its inverse modulo 2**64."""
    if len(_powers[way]) < n:
        base = _ODD if way == "up" else np.uint64(pow(int(_ODD), -1, 1 << 64))
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about SLICE_BYTES: first row, their bytes, and where each text begins.

    Null texts count as empty.
    """
    column = pc.fill_null(column, "")
    if column.type != pa.large_string():
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and for each text the number of words before it."""
    inside = is_word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = inside[first]
    begin = np.flatnonzero(start)
    return begin, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, begin: np.ndarray, is_word: np.ndarray = SPACED) -> np.ndarray:
    """A 64-bit hash per word, blind to the case of A-Z."""
    return _sums(_byte_values(is_word), data, begin)


def joined_hashes(data: np.ndarray, begin: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of all bytes from each place in ``begin`` to the next, blind to the case of A-Z if ``fold``."""
    return _sums(_byte_values(np.ones(256, bool)) if fold else _RANDOM, data, begin)


def _sums(values: np.ndarray, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    if not len(begin):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(values[data] * _power("up", len(data)), begin)
    return mixed(sums * _power("down", len(data))[begin])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run; no words, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k:len(words) - size + 1 + k]
    return np.unique(mixed(runs + np.uint64(size)))


def node_hashes(children: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash over the hashes from each place in ``begin`` to the next, in their order."""
    return mixed(np.add.reduceat(children * _power("up", len(children)), begin) * _power("down", len(children))[begin])
