"""A counting quotient filter that loses nothing: exact counts of whole numbers in little space.

Keys of ``width`` bits are permuted by a function that can be undone, which spreads
them evenly.  A permuted key is cut in two: its high bits, the quotient, are only
stored as how many entries each quotient has, one bit an entry and one a quotient;
its low bits, the remainder, are stored in full.  So, unlike in a filter of short
fingerprints, every key can be read back and no two are mixed up.  Entries are in
order of the permuted key, so filters merge like sorted lists, and a range of
quotients is a shard.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm.common import join_frames, split_frames
from tracklake.llm.word_blocks import pack, unpack

ODD = 0x9E3779B97F4A7C15


def permute(keys: np.ndarray, width: int, back: bool = False) -> np.ndarray:
    """Keys of ``width`` bits in another order, one to one; ``back`` undoes it."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    factor = np.uint64(pow(ODD, -1, 1 << width) if back else ODD % (1 << width))
    mixed = keys.astype(np.uint64) * factor & mask
    return (mixed ^ (mixed >> half)) * factor & mask


class QuotientFilter:
    """Sorted permuted ``keys`` of ``width`` bits with their ``counts``."""

    def __init__(self, width: int, keys: np.ndarray, counts: np.ndarray):
        self.width, self.keys, self.counts = width, keys, counts

    @classmethod
    def of(cls, width: int, keys: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Count permuted keys in any order, each once or ``counts`` times."""
        order = np.argsort(keys, kind="stable")  # quick where the keys are sorted runs
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        if counts is None:
            sums = np.diff(np.append(first, len(keys)))
        else:
            sums = np.add.reduceat(counts[order], first) if len(first) else np.zeros(0, np.int64)
        return cls(width, keys[first], sums)

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(filters[0].width, np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))

    def shards(self, bits: int) -> list[QuotientFilter]:
        """The filter cut at equal ranges of quotients; 2 ** ``bits`` parts, or fewer if the keys are short."""
        bits = min(bits, self.width)
        starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(self.width - bits)
        at = np.searchsorted(self.keys, starts)
        return [QuotientFilter(self.width, k, c) for k, c in zip(np.split(self.keys, at), np.split(self.counts, at))]

    def to_bytes(self) -> bytes:
        n = len(self.keys)
        span = int(self.keys[-1]) - int(self.keys[0]) if n else 0
        low = np.uint64(max(0, span.bit_length() - n.bit_length()))
        start = self.keys[0] >> low if n else np.uint64(0)
        quotients = ((self.keys >> low) - start).astype(np.int64)
        bits = np.zeros(n + int(quotients[-1]) + 1 if n else 0, np.uint8)
        bits[quotients + np.arange(n)] = 1
        head = np.array([self.width, int(low), int(start), len(bits)])
        return join_frames([pack(head), np.packbits(bits).tobytes(), pack(self.keys & ((np.uint64(1) << low) - np.uint64(1))), pack(self.counts)])

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        head, bits, remainders, counts = split_frames(data)
        width, low, start, size = unpack(head).tolist()
        places = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=size))
        quotients = (places - np.arange(len(places))).astype(np.uint64) + np.uint64(start)
        return cls(width, quotients << np.uint64(low) | unpack(remainders).astype(np.uint64), unpack(counts))
