"""Polynomial hashes of byte spans, computed for a whole text at once.

With prefix sums of ``byte * BASE**position`` the hash of any span is one subtraction and
one multiplication by an inverse power, all modulo 2**64. Equal spans have equal hashes;
different spans collide rarely, so callers that need certainty compare the bytes as well.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16, 2 * len(_powers[0]))
        for k, factor in enumerate((BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class SpanHashes:
    """Hashes of spans of one byte array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SPREAD[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def windows(self, size: int) -> np.ndarray:
        """Hash of every span of ``size`` bytes, by its start."""
        count = max(0, len(self._sums) - size)
        return (self._sums[size:] - self._sums[:count]) * self._inverse[:count]


def mixed(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``hashes`` folded to table indexes of ``bits`` bits."""
    folded = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (folded >> np.uint64(64 - bits)).astype(np.int64)


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``member``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], member, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]
