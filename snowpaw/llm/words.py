"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and tab to carriage return.  Texts are taken in
slices of half a megabyte, so memory stays flat however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_SEGMENT = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSES = _powers(_INVERSE, _SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            lo = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, lo + _SEGMENT - 1, side="right")))
            n = int(self.ends[j - 1] - lo)
            up, down = (_POWERS, _INVERSES) if n < _SEGMENT else (_powers(_BASE, n), _powers(_INVERSE, n))
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE[self.data[lo : lo + n]] * up[:n], out=total[1:])
            s, e = self.starts[i:j] - lo, self.ends[i:j] - lo
            out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
            i = j
        return out

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and the word each begins at."""
        counts = np.diff(self.first)
        room = np.repeat(self.first[1:], counts) - np.arange(len(hashes))
        at = np.flatnonzero(room >= size)
        return combine(hashes, at, size), at


def combine(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words that begins at ``at``; order matters."""
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + hashes[at + k])
    return out


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    space = _SPACE[data]
    begins, stops = np.ones(n + 1, bool), np.ones(n + 1, bool)
    begins[1:n] = space[: n - 1]
    stops[1:n] = space[1:]
    begins[offsets] = stops[offsets] = True
    word = ~space
    starts = np.flatnonzero(word & begins[:n])
    ends = np.flatnonzero(word & stops[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sliced_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words) for slices of a text column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + SLICE_BYTES, side="right")) - 1)
        part = data[ends[i] : ends[j]]
        yield i, j, _split(_LOWER[part] if lower else part, ends[i : j + 1] - ends[i])
        i = j


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
