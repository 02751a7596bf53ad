"""Wavelet matrices: token ids stored as bit planes that answer questions without being unpacked."""

from __future__ import annotations

from functools import cached_property

import numpy as np


def _narrow(bits: int) -> type:
    return np.uint16 if bits <= 16 else np.uint32


def bit_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The bits of all ids, the highest first. Below each plane, ids with a 0 there stand before those with a 1."""
    planes, ids = [], ids.astype(_narrow(bits))
    for bit in reversed(range(bits)):
        ones = (ids >> bit & 1).astype(bool)
        planes.append(np.packbits(ones, bitorder="little").tobytes())
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    return planes


class _Plane:
    """One row of bits with rank and select: how many ones stand before a place, and where the k-th bit of a kind is."""

    def __init__(self, data: bytes, size: int) -> None:
        self._words = np.frombuffer(data + bytes(-len(data) % 8 + 8), np.uint64)
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))
        self.zeros = size - int(self._before[-1])

    def at(self, place: int) -> int:
        return int(self._words[place >> 6]) >> (place & 63) & 1

    def rank(self, bit: int, place: int) -> int:
        inside = int(self._words[place >> 6]) & (1 << (place & 63)) - 1
        ones = int(self._before[place >> 6]) + inside.bit_count()
        return ones if bit else place - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """The places of the bits of a kind that have so many of their kind before them."""
        before = self._before if bit else 64 * np.arange(len(self._before)) - self._before
        word = np.searchsorted(before, ranks, side="right") - 1
        inside = np.unpackbits(self._words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return 64 * word + np.argmax(np.cumsum(inside, axis=1) > (ranks - before[word])[:, None], axis=1)


class WaveletMatrix:
    """Reads the bit planes of ``size`` ids."""

    def __init__(self, planes: list[bytes], size: int) -> None:
        self._data, self.size = planes, size

    @cached_property
    def _planes(self) -> list[_Plane]:
        return [_Plane(data, self.size) for data in self._data]

    def ids(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, _narrow(len(self._data)))
        for bit, data in enumerate(reversed(self._data)):
            ones = np.unpackbits(np.frombuffer(data, np.uint8), count=self.size, bitorder="little").view(bool)
            order = np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])
            ids[self.size - np.count_nonzero(ones) :] |= 1 << bit
            above = np.empty_like(ids)
            above[order] = ids
            ids = above
        return ids.astype(np.uint32)

    def at(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for plane in self._planes:
            bit = plane.at(place)
            found, place = found << 1 | bit, plane.rank(bit, place) + bit * plane.zeros
        return found

    def _run(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id between two places stand below the last plane."""
        if token >> len(self._data):
            return 0, 0
        for plane, bit in zip(self._planes, f"{token:0{len(self._data)}b}"):
            start, end = (plane.rank(int(bit), x) + int(bit) * plane.zeros for x in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` up to ``end``."""
        first, last = self._run(token, start, self.size if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of an id, in order."""
        places = np.arange(*self._run(token, 0, self.size))
        for bit, plane in enumerate(reversed(self._planes)):
            one = token >> bit & 1
            places = plane.select(one, places - one * plane.zeros)
        return places
