"""Counting quotient filters of word sequences: compact, exact and quick to merge.

A sequence of word numbers is packed into bits and permuted by a reversible
mixing, which spreads sequences evenly.  The permuted bits are kept whole: their
top is the quotient, of which a filter stores only how many entries share it, and
the rest is the remainder.  So nothing collides, and the sequence can be read
back.  A filter is cut into parts by its leading bits; parts with the same number,
from any shard, hold the same sequences and merge on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SCHEMA = "part bigint, entries bigint, runs binary, high binary, low binary, counters binary"
MAX_WORD_BITS = 25
_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def _mixed(half: np.ndarray, step: int) -> np.ndarray:
    x = (half + np.uint64(step)) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(1)


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers in the fewest bytes each that hold the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.uint64)


@dataclass(frozen=True)
class Layout:
    """Sequences of ``words`` numbers below ``2 ** word_bits``, in filters of ``2 ** part_bits`` parts."""

    words: int
    word_bits: int
    part_bits: int

    @property
    def half(self) -> int:
        """Bits in each half of a packed sequence; at least those that number the parts."""
        return max(-(-self.words * self.word_bits // 2), self.part_bits + 1)

    def permute(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The high and low half of each sequence's permuted bits; ``sequences[i]`` holds the words at place i."""
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        high = low = np.zeros(len(sequences[0]), np.uint64)
        for i, word in enumerate(sequences):
            at, word = np.uint64(i * self.word_bits), word.astype(np.uint64)
            if at < half:
                low = low | word << at & mask
                high = high | (word >> half - at if half - at < 64 else np.uint64(0))
            else:
                high = high | word << at - half
        for step in _STEPS:
            high, low = low, high ^ _mixed(low, step) & mask
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """The sequences from their permuted halves."""
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        for step in reversed(_STEPS):
            high, low = low ^ _mixed(high, step) & mask, high
        found = []
        for i in range(self.words):
            at = np.uint64(i * self.word_bits)
            word = low >> at | high << half - at if at < half else high >> at - half
            found.append((word & np.uint64((1 << self.word_bits) - 1)).astype(np.int64))
        return found

    def counted(self, high: np.ndarray, low: np.ndarray, times: np.ndarray | None = None):
        """Sorted distinct entries with the sum of their ``times`` (one each by default)."""
        if 2 * self.half <= 64:
            keys = high << np.uint64(self.half) | low
            if times is None:
                keys.sort()
            else:
                order = np.argsort(keys, kind="stable")
                keys, times = keys[order], times[order]
            new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            high, low = keys[new] >> np.uint64(self.half), keys[new] & np.uint64((1 << self.half) - 1)
        else:
            order = np.lexsort((low, high))
            high, low, times = high[order], low[order], None if times is None else times[order]
            new = np.flatnonzero((np.diff(high, prepend=~high[:1]) != 0) | (np.diff(low, prepend=~low[:1]) != 0))
            total = len(high)
            high, low = high[new], low[new]
            keys = np.empty(total, np.uint8)
        if times is None:
            return high, low, np.diff(new, append=len(keys))
        return high, low, np.add.reduceat(times, new) if len(new) else times

    def write(self, high: np.ndarray, low: np.ndarray, counters: np.ndarray) -> pa.RecordBatch:
        """The parts of a filter with these sorted entries, a row each."""
        rest = self.half - self.part_bits
        parts = high >> np.uint64(rest)
        starts = np.flatnonzero(np.diff(parts, prepend=~parts[:1]))
        rows = []
        for start, end in zip(starts, [*starts[1:], len(high)]):
            inner = high[start:end] & np.uint64((1 << rest) - 1)
            # About one entry a quotient: more bits in the quotient would cost more than they save.
            quotient_bits = min(rest, int(end - start).bit_length())
            quotients = (inner >> np.uint64(rest - quotient_bits)).astype(np.int64)
            rows.append({
                "part": int(parts[start]), "entries": int(end - start),
                "runs": _packed(np.bincount(quotients, minlength=1 << quotient_bits)),
                "high": _packed(inner & np.uint64((1 << rest - quotient_bits) - 1)),
                "low": _packed(low[start:end]), "counters": _packed(counters[start:end]),
            })
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        names = ["part", "entries", "runs", "high", "low", "counters"]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    def read(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted entries of one stored part: high halves, low halves, counters."""
        rest, entries = self.half - self.part_bits, row["entries"]
        quotient_bits = min(rest, entries.bit_length())
        quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), _unpacked(row["runs"], 1 << quotient_bits).astype(np.int64))
        high = np.uint64(row["part"]) << np.uint64(rest) | quotients << np.uint64(rest - quotient_bits) | _unpacked(row["high"], entries)
        return high, _unpacked(row["low"], entries), _unpacked(row["counters"], entries).astype(np.int64)

    def merged(self, rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of all ``rows``, which are one part of several filters, with their counters added."""
        return self.counted(*[np.concatenate(x) for x in zip(*[self.read(row) for row in rows])])
