"""Counting quotient filters: compact sorted counters of whole numbers that lose nothing.

A key is permuted invertibly, so that keys of any kind spread evenly, and cut into a quotient (its
upper bits) and a remainder.  The filter keeps all of the remainder, where a sketch would keep a
part: a key can be told from every other and read back.  As the entries are sorted, the quotients need
not be stored; how many entries each has is enough.  Sorted filters merge into one by adding up equal
entries.

Keys are pairs of whole numbers below 2**half each.  ``half`` is at most 63, so a pair may take 126
bits, more than a machine word.
"""

from __future__ import annotations

import struct

import numpy as np

_ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
_HEAD = struct.Struct("<BBqqq")


def _scramble(x: np.ndarray, factor: int, half: int) -> np.ndarray:
    x = (x + np.uint64(factor >> 7)) * np.uint64(factor | 1)
    x ^= x >> np.uint64(32)
    return (x * np.uint64(factor | 1)) >> np.uint64(64 - half)


def permute(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread pairs over all pairs of ``half`` bits each; no two share a place."""
    for factor in _ROUNDS:
        high, low = low, high ^ _scramble(low, factor, half)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`permute`."""
    for factor in reversed(_ROUNDS):
        high, low = low ^ _scramble(high, factor, half), high
    return high, low


def total(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct permuted keys in ascending order, with the sum of their counts (1 each if None)."""
    if 2 * half <= 64:
        keys = high << np.uint64(half) | low
        if counts is None:
            keys.sort()
        else:
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
        high, low = keys >> np.uint64(half), keys & np.uint64((1 << half) - 1)
        new = keys[1:] != keys[:-1]
    else:
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        counts = None if counts is None else counts[order]
        new = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts = np.flatnonzero(np.concatenate(([len(high) > 0], new)))
    sums = np.diff(np.append(starts, len(high))) if counts is None else np.add.reduceat(counts, starts) if len(starts) else counts
    return high[starts], low[starts], sums


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the fewest bytes that hold them all."""
    top = int(values.max(initial=0))
    return values.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if top <= np.iinfo(t).max))


def _pack(values: np.ndarray) -> bytes:
    data = _narrow(values)
    return struct.pack("<Bq", data.itemsize, len(data)) + data.tobytes()


def _unpack(data: bytes, at: int) -> tuple[np.ndarray, int]:
    size, n = struct.unpack_from("<Bq", data, at)
    return np.frombuffer(data, f"<u{size}", n, at + 9), at + 9 + size * n


def to_bytes(high: np.ndarray, low: np.ndarray, counts: np.ndarray, half: int, quotient: int) -> bytes:
    """Sorted distinct permuted keys as a filter whose quotients have ``quotient`` bits.

    Stored are the entries of each quotient between the first and the last, the rest of the upper
    halves, the lower halves, and the counts less 1, where almost all are small: those above 254 are
    listed apart.
    """
    rest = half - quotient
    quotients = (high >> np.uint64(rest)).astype(np.int64)
    first = int(quotients[0]) if len(quotients) else 0
    small = np.minimum(counts - 1, 255)
    return _HEAD.pack(half, quotient, first, 0, 0) + b"".join(map(_pack, (
        np.bincount(quotients - first), high & np.uint64((1 << rest) - 1), low, small, counts[small == 255])))


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permuted keys and counts of a filter."""
    half, quotient, first, _, _ = _HEAD.unpack_from(data)
    parts, at = [], _HEAD.size
    for _ in range(5):
        part, at = _unpack(data, at)
        parts.append(part)
    entries, rest, low, small, large = parts
    quotients = np.repeat(np.arange(first, first + len(entries), dtype=np.uint64), entries)
    counts = small.astype(np.int64) + 1
    counts[small == 255] = large
    return quotients << np.uint64(half - quotient) | rest.astype(np.uint64), low.astype(np.uint64), counts


def merge(filters: list[bytes], half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permuted keys of all filters in ascending order, equal ones added up."""
    parts = [from_bytes(f) for f in filters]
    return total(*(np.concatenate(p) for p in zip(*parts)), half)
