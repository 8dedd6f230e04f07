"""Texts as numbered words, in blocks, with numbers and counts that hold for the whole corpus.

Each block of texts keeps its words as small numbers of its own.  Its distinct words
are shuffled by hash; where all blocks' copies of a word meet, its occurrences are
summed and it gets its number, and both go back to the blocks that hold it.  A word
that every text uses travels once per block, and no task sees the whole vocabulary.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.common import Numbering, in_pieces, join_frames, split_frames, stored

#: Bytes of text in a block, and the shards that words and n-grams meet in.
BLOCK_BYTES = 8 << 20
MIN_SHARDS = 64
#: Bytes of text whose words and n-grams meet in one shard, so a larger corpus has more shards, not larger ones.
SHARD_BYTES = 16 << 20
ROWS = "block string, shard int, data binary"


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers as one compressed frame, all lowest bytes first; high zeros cost nothing."""
    octets = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.compress(np.ascontiguousarray(octets.T).tobytes(), 3)


def unpack(frame: bytes) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(octets.T).reshape(-1).view("<i8")


def table_of(rows: list[tuple]) -> pa.Table:
    """Rows of ``block, shard, data``."""
    block, shard, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"block": pa.array(block, pa.string()), "shard": pa.array(shard, pa.int32()), "data": pa.array(data, pa.binary())})


@dataclass
class Block:
    """Texts as ``flat`` numbers of the block's own words, ``counts`` of them for each of ``docs``.

    Each of ``docs`` is its ``doc_id`` and whether its words count as occurrences.

    ``ids`` and ``totals`` give each of these words its number in the corpus (0 if it
    is rarer than asked for) and its occurrences there.
    """

    docs: list
    counts: np.ndarray
    flat: np.ndarray
    ids: np.ndarray
    totals: np.ndarray

    @classmethod
    def read(cls, data: bytes) -> Block:
        docs, *arrays = split_frames(data)
        return cls(json.loads(zstandard.decompress(docs)), *map(unpack, arrays))


class _Builder:
    """Collects a block's texts; ``counted`` ones alone count as occurrences."""

    def __init__(self):
        self.docs, self.counts, self.flats, self.size = [], [], [], 0
        self.words: dict[str, Numbering] = {}

    def add(self, keys: list[dict], texts: list[bytes], cut: Callable[[bytes], list[bytes]]) -> None:
        for key, text in zip(keys, texts):
            words = cut(text)
            self.flats.append((key["lang"], key["counted"], self.words.setdefault(key["lang"], Numbering()).of(words).astype(np.uint32)))
            self.docs.append((key["doc_id"], key["counted"]))
            self.counts.append(len(words))
            self.size += len(text) + 100

    def rows(self, name: str, shards: int) -> Iterator[tuple]:
        """The texts as one row in a shard of their own, and the words as one row per shard."""
        starts, words = {}, []
        for lang, own in self.words.items():
            starts[lang] = len(words)
            head = json.dumps(lang).encode() + b"\t"
            words += [head + word for word in own]
        flat = np.concatenate([part.astype(np.int64) + starts[lang] for lang, _, part in self.flats])
        # Frequent words get small numbers, which compress better.
        order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        flat, words = rank[flat], [words[k] for k in order.tolist()]
        counted = np.repeat([c for _, c, _ in self.flats], self.counts).astype(bool)
        times = np.bincount(flat[counted], minlength=len(words))
        yield name, -1 - zlib.crc32(name.encode()) % (1 << 20), join_frames([zstandard.compress(json.dumps(self.docs).encode(), 1), pack(np.array(self.counts)), pack(flat)])
        shard = np.fromiter((zlib.crc32(word) % shards for word in words), np.int64, len(words))
        order = np.argsort(shard, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if words else ():
            text = [words[k] for k in places.tolist()]
            yield name, int(shard[places[0]]), join_frames([pack(places), pack(times[places]), zstandard.compress(b"\n".join(text), 1)])


def _meet(mark: bytes | None, least: int, shards: int) -> Callable[[pa.Table], pa.Table]:
    aside = b"\t" + mark if mark else b"\n"  # no word holds a line feed

    def run(table: pa.Table) -> pa.Table:
        """Number and count the words of one shard for all blocks."""
        shard = table.column("shard")[0].as_py()
        if shard < 0:
            return table
        total: dict[bytes, int] = {}
        held = []
        for block, data in zip(table.column("block").to_pylist(), table.column("data")):
            places, times, text = split_frames(data.as_py())
            words = zstandard.decompress(text).split(b"\n")
            for word, n in zip(words, unpack(times).tolist()):
                total[word] = total.get(word, 0) + n
            held.append((block, places, words))
        known = sorted(w for w, n in total.items() if n >= least and not w.endswith(aside))
        number = {word: 1 + shard + k * shards for k, word in enumerate(known)}
        rows = [(block, shard, join_frames([places, pack(np.array([number.get(w, 0) for w in words])), pack(np.array([total[w] for w in words]))]))
                for block, places, words in held]
        sums: dict[str, list[int]] = {}
        for word, n in total.items():
            if n and not word.endswith(aside):
                own = sums.setdefault(json.loads(word.rpartition(b"\t")[0]), [0, 0])
                own[0] += n
                own[1] += 1
        about = zstandard.compress(json.dumps(sums).encode(), 1)
        return table_of([*rows, ("", shard, join_frames([about, pack(np.array([total[w] for w in known])), zstandard.compress(b"\n".join(known), 1)]))])

    return run


def _assemble(table: pa.Table) -> pa.Table:
    """Put a block's texts and the numbers of its words together."""
    if table.column("block")[0].as_py() == "":
        return table
    texts, places, ids, totals = None, [], [], []
    for shard, data in zip(table.column("shard").to_pylist(), table.column("data")):
        frames = split_frames(data.as_py())
        if shard < 0:
            texts = frames
        else:
            for part, frame in zip((places, ids, totals), frames):
                part.append(unpack(frame))
    order = np.argsort(np.concatenate(places)) if places else np.zeros(0, np.int64)
    arrays = [pack(np.concatenate(x)[order] if x else order) for x in (ids, totals)]
    return table_of([(table.column("block")[0].as_py(), -1, join_frames([*texts, *arrays]))])


@dataclass
class Corpus:
    """``blocks`` holds one :class:`Block` per row; ``words`` is ``word_id, lang, word, n`` of the numbered words.

    ``sums`` is ``lang, n, distinct``: all counted occurrences and the different words among them.
    """

    blocks: DataFrame
    words: DataFrame
    sums: DataFrame
    shards: int


def shards_for(docs: DataFrame) -> int:
    """How many shards the texts need, as a power of two."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return 1 << (max(MIN_SHARDS, docs.select("doc_id").rdd.getNumPartitions(), -(-size // SHARD_BYTES)) - 1).bit_length()


def number_words(docs: DataFrame, cut: Callable[[bytes], list[bytes]], mark: bytes | None = None, least: int = 1) -> Corpus:
    """Number the words that occur ``least`` times or more in the texts that count.

    ``docs`` has ``doc_id, lang, counted, text``; words of different ``lang`` are
    different words.  ``cut`` makes a list of words of a text, none of which may hold
    a tab or line feed; the word ``mark`` only separates others: it has number 0 and
    is not counted.
    """
    shards = shards_for(docs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, block = TaskContext.get().partitionId(), 0, _Builder()
        for keys, texts in in_pieces(batches):
            block.add(keys, texts, cut)
            if block.size >= BLOCK_BYTES:
                yield from table_of(list(block.rows(f"{part}-{number}", shards))).to_batches()
                number, block = number + 1, _Builder()
        if block.docs:
            yield from table_of(list(block.rows(f"{part}-{number}", shards))).to_batches()

    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), "lang", "counted").alias("doc_id"), "text")
    met = keyed.mapInArrow(build, ROWS).groupBy("shard").applyInArrow(_meet(mark, least, shards), ROWS)
    # The shards' own rows have no block; they are spread by their number.
    alone = F.when(F.col("block") == "", F.col("shard")).otherwise(-1)
    whole = stored(met.groupBy("block", alone).applyInArrow(_assemble, ROWS), "word-blocks")
    own = whole.where("block = ''")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("data")):
                _, totals, text = split_frames(data.as_py())
                totals = unpack(totals)
                pairs = [word.decode("utf-8", "replace").rpartition("\t") for word in zstandard.decompress(text).split(b"\n")] if len(totals) else []
                yield pa.RecordBatch.from_arrays([pa.array(1 + shard + np.arange(len(pairs)) * shards), pa.array([json.loads(p[0]) for p in pairs], pa.string()),
                                                  pa.array([p[2] for p in pairs], pa.string()), pa.array(totals)], ["word_id", "lang", "word", "n"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                found = json.loads(zstandard.decompress(split_frames(data.as_py())[0]))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *[pa.array([v[k] for v in found.values()], pa.int64()) for k in (0, 1)]],
                                                 ["lang", "n", "distinct"])

    return Corpus(whole.where("block != ''"), own.mapInArrow(words, "word_id long, lang string, word string, n long"),
                  own.mapInArrow(sums, "lang string, n long, distinct long").groupBy("lang").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")), shards)
