"""Range asymmetric numeral system over token ids, with many lanes coded side by side.

One static table of frequencies serves all blocks of a file. In a block the ids
lie in rows of ``lanes`` columns; each lane has a 64-bit state of its own, so a
row is coded in a few array operations. The encoder runs backwards and notes the
lanes' states at every ``STRETCH``-th row: at each such checkpoint a decoder can
begin without what stands before. A checksum covers each stretch.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE = 20  # the frequencies of a table add up to 2 ** SCALE
LOW = np.uint64(1 << 31)  # states stay at or above this between symbols
STRETCH = 512
LANES = 1024
WORD, MASK = np.uint64(32), np.uint64((1 << SCALE) - 1)


@dataclass
class Table:
    """Frequencies of the ids that occur, with what coding needs to look up."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        """Scale the counts of ``ids`` to the table's total; every id that occurs keeps a share."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        if len(symbols) > 1 << SCALE:
            raise ValueError(f"{len(symbols)} distinct ids do not fit a table of {1 << SCALE} shares")
        if not len(symbols):
            return cls(symbols.astype(np.uint32), counts.astype(np.uint32))
        room = (1 << SCALE) - len(symbols)
        shares = 1 + counts * room // counts.sum()
        shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
        return cls(symbols.astype(np.uint32), shares.astype(np.uint32))

    def __post_init__(self) -> None:
        self.share = self.counts.astype(np.uint64)
        self.first = np.cumsum(self.share) - self.share
        self.place = np.zeros(int(self.ids[-1]) + 1 if len(self.ids) else 0, np.int32)
        self.place[self.ids] = np.arange(len(self.ids))

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.ids, prepend=np.uint32(0)), self.counts]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, counts = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.uint32), counts)


def encode_block(ids: np.ndarray, table: Table) -> bytes:
    """Code ``ids``, all of which the table must hold."""
    lanes = max(1, min(LANES, len(ids) // 64))
    at = table.place[ids]
    share, first = table.share[at], table.first[at]
    # A state this large would overflow: its low word is written out before the symbol goes in.
    full = share << np.uint64(63 - SCALE)
    state = np.full(lanes, LOW)
    words, points, read_at, written = [], [], [], 0
    for row in reversed(range(0, len(ids), lanes)):
        now = slice(row, min(row + lanes, len(ids)))
        x, f = state[: now.stop - row], share[now]
        out = x >= full[now]
        if out.any():
            words.append(x[out].astype(np.uint32))
            written += len(words[-1])
            x = np.where(out, x >> WORD, x)
        quotient = x // f
        state[: now.stop - row] = (quotient << np.uint64(SCALE)) + (x - quotient * f) + first[now]
        if row // lanes % STRETCH == 0:
            points.append(state.copy())
            read_at.append(written)
    body = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    starts = [len(body) - n for n in reversed(read_at)]
    checks = [zlib.crc32(ids[i : i + lanes * STRETCH].astype("<u4").tobytes()) for i in range(0, len(ids), lanes * STRETCH)]
    head = struct.pack("<QII", len(ids), lanes, len(points))
    states = np.concatenate(points[::-1]) if points else np.zeros(0, np.uint64)
    return b"".join(
        [head, np.array(starts, "<u8").tobytes(), np.array(checks, "<u4").tobytes(), states.astype("<u8").tobytes(), body.astype("<u4").tobytes()]
    )


def stretches(block: bytes) -> int:
    """How many checkpoints ``block`` has."""
    return struct.unpack_from("<QII", block)[2]


def decode_stretch(block: bytes, number: int, table: Table, symbol_at: np.ndarray) -> np.ndarray:
    """The ids from checkpoint ``number`` to the next one. ``symbol_at``: see :func:`share_owners`."""
    size, lanes, points = struct.unpack_from("<QII", block)
    read = int(np.frombuffer(block, "<u8", points, 16)[number])
    check = int(np.frombuffer(block, "<u4", points, 16 + 8 * points)[number])
    state = np.frombuffer(block, "<u8", lanes, 16 + 12 * points + 8 * lanes * number).copy()
    words = np.frombuffer(block, "<u4", offset=16 + 12 * points + 8 * lanes * points)
    start = number * lanes * STRETCH
    found = np.empty(min(lanes * STRETCH, size - start), np.uint32)
    for row in range(0, len(found), lanes):
        x = state[: min(lanes, len(found) - row)]
        slot = x & MASK
        at = symbol_at[slot]
        found[row : row + lanes] = at
        x = table.share[at] * (x >> np.uint64(SCALE)) + slot - table.first[at]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | words[read : read + len(short)]
        read += len(short)
        state[: len(x)] = x
    ids = table.ids[found]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError(f"stretch {number} of the block is damaged: its checksum differs")
    return ids


def share_owners(table: Table) -> np.ndarray:
    """For each share of the table, the position of the id that owns it."""
    return np.repeat(np.arange(len(table.ids), dtype=np.int32), table.counts)


def decode_block(block: bytes, table: Table, symbol_at: np.ndarray) -> np.ndarray:
    """All ids of ``block``, stretch by stretch."""
    parts = [decode_stretch(block, number, table, symbol_at) for number in range(stretches(block))]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
