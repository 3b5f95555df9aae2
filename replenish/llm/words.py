"""Words and word shingles of whole columns of texts as NumPy arrays.

Tasks that hash every word of a corpus work on the bytes of an Arrow string
column at once instead of looping over words in Python. A word's hash depends
only on its bytes, so it is the same in every task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes hashed at once; keeps the working arrays within the processor's cache.
BLOCK = 1 << 18
#: Text bytes that a task turns into words at once.
SLICE_BYTES = 8 << 20

_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
#: The same with A-Z taking the values of a-z.
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, 2 * BLOCK), _powers(_INVERSE, 2 * BLOCK)


class Words(NamedTuple):
    """Words of several texts. ``bounds[i]:bounds[i + 1]`` are the words of text i;
    ``starts`` and ``ends`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """The words between ``separators`` with their 64-bit hashes; ``lower`` ignores the case of A-Z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    values, i = _LOWER_VALUES if lower else _BYTE_VALUES, 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
        first, n = starts[i], int(ends[j - 1] - starts[i])
        up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first : first + n]] * up[:n], out=total[1:])
        s = starts[i:j] - first
        hashes[i:j] = (total[ends[i:j] - first] - total[s]) * down[s]
        i = j
    return Words(data, offsets, starts, ends, mix(hashes + np.uint64(_ODD)), np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``most`` text bytes; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; fewer words count as one run, none as none."""
    if not len(hashes):
        return hashes
    k = min(n, len(hashes))
    out = np.full(len(hashes) - k + 1, k, np.uint64)
    for i in range(k):
        out += hashes[i : len(hashes) - k + 1 + i] * np.uint64(_ODD + 2 * i * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
    return mix(out)


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def counted(x: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs (or the sum of its weights)."""
    if not len(x):
        return x, np.zeros(0, np.int64)
    if weights is None:
        x = np.sort(x)
    else:
        order = np.argsort(x, kind="stable")
        x, weights = x[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]]))
    if weights is None:
        return x[first], np.diff(np.append(first, len(x)))
    return x[first], np.add.reduceat(weights.astype(np.int64), first)


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`mix`."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def byte_grams(data: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` bytes, by where it starts."""
    out = np.empty(max(0, len(data) - n + 1), np.uint64)
    up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_BASE, BLOCK + n), _powers(_INVERSE, BLOCK + n))
    for i in range(0, len(out), BLOCK):
        part = data[i : min(i + BLOCK, len(out)) + n - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=total[1:])
        m = len(part) - n + 1
        out[i : i + m] = mix((total[n:] - total[:m]) * down[:m])
    return out
