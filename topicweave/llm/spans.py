"""Hashes of word windows inside one text, for the copy-finding operators."""

from __future__ import annotations

import numpy as np

# An odd multiplier has an inverse modulo 2**64, so any span's hash follows from prefix sums.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of the multiplier and of its inverse, extended as longer texts arrive."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            n = max(n, 2 * len(cls.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes."""
    sums, down = _prefix_sums(data)
    return mixed((sums[length:] - sums[: len(sums) - length]) * down[: len(sums) - length])


class Words:
    """The words of one text joined by single spaces, with the hash of any run of them."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        self.joined = np.frombuffer(b" ".join(words), np.uint8)
        gaps = np.flatnonzero(self.joined == 32)
        self.starts = np.concatenate(([0], gaps + 1))[: self.n]
        self.ends = np.concatenate((gaps, [len(self.joined)]))[: self.n]
        self._sums, self._down = _prefix_sums(self.joined)

    def hashes(self, length: int) -> np.ndarray:
        """One hash for each run of ``length`` words, by its first word."""
        if self.n < length:
            return np.empty(0, np.uint64)
        first = self.starts[: self.n - length + 1]
        return mixed((self._sums[self.ends[length - 1 :]] - self._sums[first]) * self._down[first])
