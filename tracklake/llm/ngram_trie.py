"""One level of an n-gram trie in little space: contexts, their next words, and probabilities.

All lists are kept as sorted whole numbers in Elias-Fano form: low bits as they are,
high bits as gaps in a bit map, about two bits an entry more than the low ones.  The
next words of each context are sorted but start anew with the next context; so each
word is stored relative to where the context before ended, which makes one rising
list.  A word is found by the same sum, as a successor in its context's range.
Probabilities are quantised logarithms of 16 bits.  A level is written to a temporary
file and mapped into memory, so only the pages in use take room.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

from tracklake.llm.common import join_frames, split_frames

#: Entries between two remembered places of a bit map.
SAMPLE = 512
#: Contexts that are decoded at a time.
STEP = 1 << 15
#: Steps of a quantised probability in one power of ten; 0 means that there is none.
STEPS = 500


def quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(p, 1e-300)) * STEPS) + 1, 1, 65535).astype(np.uint16)


def probability(code: np.ndarray) -> np.ndarray:
    return 10.0 ** ((1 - code.astype(np.float64)) / STEPS)


class EliasFano:
    """A list of non-negative numbers that never falls, read by ranges."""

    def __init__(self, data):
        head, self.high, self.low, samples = split_frames(data)
        self.size, self.width = np.frombuffer(head, "<i8").tolist()
        self.samples = np.frombuffer(samples, "<i8")

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> width) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = np.packbits((values[:, None] >> np.arange(width)) & 1 == 1) if width else np.zeros(0, np.uint8)
        samples = np.append(places[::SAMPLE], len(high))
        return join_frames([np.array([n, width], "<i8").tobytes(), np.packbits(high).tobytes(), low.tobytes(), samples.astype("<i8").tobytes()])

    def read(self, start: int, end: int) -> np.ndarray:
        """The entries from ``start`` to before ``end``."""
        first, last = start // SAMPLE, -(-end // SAMPLE)
        a, b = int(self.samples[first]), int(self.samples[min(last, len(self.samples) - 1)])
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, count=-(-b // 8) - a // 8, offset=a // 8))[a % 8 : a % 8 + b - a]
        number = first * SAMPLE
        values = np.flatnonzero(bits) + a - number
        values = values - np.arange(len(values)) << self.width
        if self.width:  # a sample starts at a whole byte of the low bits
            raw = np.frombuffer(self.low, np.uint8, count=-(-len(values) * self.width // 8), offset=number * self.width // 8)
            bits = np.unpackbits(raw, count=len(values) * self.width).reshape(-1, self.width)
            for k in range(self.width):
                values |= bits[:, k].astype(np.int64) << k
        return values[start - number : end - number]


class TrieLevel:
    """Next words after each context with their smoothed probabilities and counts."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, codes: np.ndarray, counts: np.ndarray):
        """``contexts`` and ``words`` are in order, each pair once."""
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        ends = np.append(first[1:], len(words)) - 1
        base = np.concatenate(([0], np.cumsum(words[ends] + 1)[:-1])) if len(first) else first
        rising = words + 1 + np.repeat(base, np.diff(np.append(first, len(words))))
        parts = [EliasFano.pack(x) for x in (contexts[first], np.append(first, len(words)), np.append(0, rising), np.append(0, np.cumsum(counts)))]
        with tempfile.TemporaryFile() as file:
            file.write(join_frames([*parts, codes.astype("<u2").tobytes()]))
            file.flush()
            mapped = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        *lists, self.codes = split_frames(mapped)
        self.contexts, self.pointers, self.rising, self.summed = map(EliasFano, lists)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place (-1 if missing), probability code and count of pairs that are sorted by context."""
        place, code, count = np.full(len(words), -1), np.zeros(len(words), np.uint16), np.zeros(len(words), np.int64)
        codes = np.frombuffer(self.codes, "<u2")
        for at in range(0, self.contexts.size, STEP):
            own = self.contexts.read(at, min(at + STEP, self.contexts.size))
            a, b = np.searchsorted(contexts, own[0]), np.searchsorted(contexts, own[-1], "right")
            if a == b:
                continue
            ends = self.pointers.read(at, at + len(own) + 1)
            rising = self.rising.read(int(ends[0]), int(ends[-1]) + 1)
            sums = self.summed.read(int(ends[0]), int(ends[-1]) + 1)
            rank = np.searchsorted(own, contexts[a:b])
            start, end = ends[rank] - ends[0], ends[rank + 1] - ends[0]
            wanted = rising[start] + 1 + words[a:b]
            successor = np.minimum(np.searchsorted(rising, wanted), len(rising) - 1)
            hit = np.flatnonzero((own[rank] == contexts[a:b]) & (rising[successor] == wanted) & (successor <= end))
            found = successor[hit]
            place[a + hit] = found - 1 + ends[0]
            code[a + hit] = codes[found - 1 + ends[0]]
            count[a + hit] = sums[found] - sums[found - 1]
        return place, code, count
