"""What several corpus operators share: word boundaries, stored steps, components.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``bytes.split()`` in Python and ``WORD`` in Java
regular expressions cut at exactly these characters.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before, and a frame used several times is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to be no column of ``df``."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (any orderable type; order, repeats and
    self-links do not matter).  Returns ``node, component`` for every node that
    can reach a smaller one; a component's smallest node has no row of its own.

    Alternates the large-star and small-star steps: each node's neighbours are
    linked to its smallest neighbour until only stars remain, which takes a
    number of rounds that grows with the logarithm of the longest chain.  A hub
    is aggregated before the shuffle, and its joins can be split.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stored(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root"))
        large = (both.join(smallest, "high").where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), F.least("root", "high").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        moved = large.join(smallest, "high")
        small = (moved.where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .unionByName(smallest.select("high", F.col("root").alias("low"))).distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[p]:starts[p] + lengths[p]]`` for each p of ``picks``."""
    sizes = lengths[picks]
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts[picks] - (ends - sizes), sizes) + np.arange(ends[-1])]


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number

    def of(self, keys) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))

    def since(self, number: int) -> list:
        """The keys from ``number`` on, without a walk over those before."""
        return list(islice(reversed(self), len(self) - number))[::-1]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as one compressed frame, all lowest bytes first."""
    octets = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(np.ascontiguousarray(octets.T).tobytes(), 3)


def unpack_numbers(frame: bytes) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(octets.T).reshape(-1).view("<u4")


class Runs:
    """Arrays of ids of different lengths, kept end to end."""

    def __init__(self):
        self.values, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.starts = self.lengths

    def add(self, lists: list[list[int]]) -> None:
        self.add_flat(np.fromiter(chain.from_iterable(lists), np.uint32), np.array([len(x) for x in lists], np.int64))

    def add_flat(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.concatenate((self.values, values))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def gather(self, picks: np.ndarray) -> np.ndarray:
        return gather_runs(self.values, self.starts, self.lengths, picks)


def in_pieces(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of a few rows at a time: about ``most`` bytes, or one longer text."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            raw = text.as_py() or b""
            ids.append(i)
            texts.append(raw)
            size += len(raw)
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def run_sums(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``numbers`` whose lengths are ``counts``."""
    sums = np.concatenate(([0], np.cumsum(numbers, dtype=np.int64)))
    return np.diff(sums[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))])


#: Distinct words that one Python worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000


class WordRuns:
    """Turns texts into numbers word by word; each distinct word is worked out once.

    It starts anew after ``most`` distinct words.  A subclass says in :meth:`learn`
    which run of numbers stands for a word.
    """

    most = REMEMBERED_WORDS

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.words, self.of_word = Numbering(), Runs()

    def learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The runs of new words end to end, and their lengths."""
        raise NotImplementedError

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts in one array, and how many each text has."""
        if len(self.words) > self.most:
            self.forget()
        split = [t.split() for t in texts]
        picks = self.words.of([w for words in split for w in words])
        if len(self.words) > len(self.of_word.lengths):
            self.of_word.add_flat(*self.learn(self.words.since(len(self.of_word.lengths))))
        return self.of_word.gather(picks), run_sums(self.of_word.lengths[picks], np.array([len(words) for words in split], np.int64))


def join_frames(frames: list[bytes]) -> bytes:
    """Several byte strings as one, with their lengths in front."""
    return struct.pack(f"<{len(frames) + 1}I", len(frames), *map(len, frames)) + b"".join(frames)


def split_frames(data: bytes) -> list[bytes]:
    n = struct.unpack_from("<I", data)[0]
    ends = np.cumsum((4 * n + 4, *struct.unpack_from(f"<{n}I", data, 4))).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]
