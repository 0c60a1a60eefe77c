"""Words of many texts as hash numbers, computed on whole byte arrays at once.

A word's hash is a polynomial of its bytes. With running sums of ``byte * BASE ** position`` the
hash of any stretch is a difference of two sums, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes by kind: 0 separates, 1 belongs to words (letters, digits, anything outside ASCII), 2 to runs of signs.
KINDS = np.array([1 if b >= 128 or chr(b).isalnum() else 0 if b <= 32 else 2 for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept between calls and grown when a longer input comes."""
    if len(_powers[0]) < size:
        for n, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(size, 1 << 21), base, np.uint64)
            steps[0] = 1
            _powers[n] = np.cumprod(steps)
    return _powers


class Runs:
    """The words of ``texts`` (and runs of signs, if ``signs``): ``bounds`` says where each text's begin and end."""

    def __init__(self, texts: pa.Array, signs: bool = False, lower: bool = True):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        size = int(offsets[-1] - offsets[0]) if len(texts) else 0
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        kind = KINDS[raw]
        change = np.ones(size + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[offsets] = True
        edges = np.flatnonzero(change)
        wanted = kind[edges[:-1]] > 0 if signs else kind[edges[:-1]] == 1
        self.starts, self.ends = edges[:-1][wanted], edges[1:][wanted]
        self.bounds = np.searchsorted(self.starts, offsets)
        self._powers = _powers_to(size + 1)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum((LOWER[raw] if lower else raw) * self._powers[0][:size], out=self._sums[1:])

    def buckets(self, bits: int, first: int | None = None) -> np.ndarray:
        """A number below ``2 ** bits`` for each word, or for its first ``first`` bytes."""
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        hashes = (self._sums[ends] - self._sums[self.starts]) * self._powers[1][self.starts] + np.uint64(first or 0)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX)
        return (hashes >> np.uint64(64 - bits)).astype(np.int64)
