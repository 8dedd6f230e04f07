"""Byte-level BPE encoding and decoding over a global shuffle of distinct words.

Natural text repeats its words, and merging bytes is the costly part.  So texts
are cut into pre-tokens, each block of documents keeps its distinct pre-tokens
with the positions where they stand, and the pre-tokens are shuffled by hash.
Where all blocks' copies of a word meet it is encoded once, the ids go back to
the blocks that hold the word, and each block puts its documents together again
by position.  A word that every document uses travels once per block.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tracklake.llm.common import Numbering, Runs, documents, gather_runs, in_pieces, join_frames, pack_numbers, run_sums, split_frames, unpack_numbers

#: How the published rank files expect a text to be cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block; what one task holds of it stays in proportion.
BLOCK_BYTES = 8 << 20
MIN_BUCKETS = 64
#: Documents of a block that are put together in one go.
DOCUMENTS_AT_ONCE = 256
#: Ids whose bytes are looked up in one go.
IDS_AT_ONCE = 1 << 16
DOCUMENTS = -1

_CUT = regex.compile(PATTERN)
_LONG_SPACE = regex.compile(r" \s|\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TextCutter:
    """Numbers the distinct pre-tokens of a block and lists each text as numbers.

    A single space always begins a pre-token, so a text without longer white
    space around a space is cut there first, and each distinct piece is cut by
    the pattern once.
    """

    def __init__(self):
        self.pieces, self.words, self.of_piece = Numbering(), Numbering(), Runs()

    def positions(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pre-tokens of all texts in one array, and how many each text has."""
        split = []
        for text in texts:
            if _LONG_SPACE.search(text):
                split.append([text])
            else:
                first, *rest = text.split(" ")
                split.append([first, *[" " + piece for piece in rest]])
        picks = self.pieces.of([piece for pieces in split for piece in pieces])
        new = [_CUT.findall(piece) for piece in self.pieces.since(len(self.of_piece.lengths))]
        self.of_piece.add_flat(self.words.of([word for words in new for word in words]).astype(np.uint32),
                               np.array([len(words) for words in new], np.int64))
        ends = np.concatenate(([0], np.cumsum(self.of_piece.lengths[picks])))
        return self.of_piece.gather(picks), np.diff(ends[np.concatenate(([0], np.cumsum([len(x) for x in split])))])


def _block_rows(name: str, buckets: int, cutter: TextCutter, ids: list, flat: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A block's documents as one row, and its words as one row per bucket."""
    words = list(cutter.words)
    order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    rows = [(DOCUMENTS, join_frames([zstandard.compress(json.dumps(ids).encode(), 3), pack_numbers(counts), pack_numbers(rank[flat])]))]
    held: dict[int, tuple[list[int], list[bytes]]] = {}
    for place, k in enumerate(order.tolist()):
        word = words[k].encode("utf-8", "replace")
        places, packed = held.setdefault(zlib.crc32(word) % buckets, ([], []))
        places.append(place)
        packed.append(word)
    for bucket, (places, packed) in held.items():
        rows.append((bucket, join_frames([pack_numbers(np.diff(places, prepend=0)), pack_numbers(np.array([len(w) for w in packed])),
                                    zstandard.compress(b"".join(packed), 9)])))
    return pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), pa.array([r[0] for r in rows], pa.int32()),
                                       pa.array([r[1] for r in rows], pa.binary())], ["block", "bucket", "data"])


def _blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """``block, bucket, data`` with the rows of :func:`_block_rows` for all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        cutter, ids, flats, counts, size = TextCutter(), [], [], [], 0
        for some, texts in in_pieces(batches):
            flat, count = cutter.positions([t.decode("utf-8", "replace") for t in texts])
            ids += some
            flats.append(flat)
            counts.append(count)
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield _block_rows(f"{part}-{number}", buckets, cutter, ids, np.concatenate(flats), np.concatenate(counts))
                number += 1
                cutter, ids, flats, counts, size = TextCutter(), [], [], [], 0
        if ids:
            yield _block_rows(f"{part}-{number}", buckets, cutter, ids, np.concatenate(flats), np.concatenate(counts))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block string, bucket int, data binary")


_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def own_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The library's encoder for these ranks; a Python worker builds it once."""
    if id(ranks) not in _ENCODINGS:
        _ENCODINGS.clear()
        _ENCODINGS[id(ranks)] = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[id(ranks)]


class TokenTable:
    """The bytes of each token end to end, to look up many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.octets = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def texts(self, lists: pa.ListArray) -> pa.Array:
        """What each list of ids stands for."""
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].astype(np.uint32)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise KeyError(f"no token has the id {ids[lengths == 0][0]}")
        whole = b"".join(gather_runs(self.octets, self.starts, self.lengths, ids[k : k + IDS_AT_ONCE]).tobytes()
                         for k in range(0, len(ids), IDS_AT_ONCE))
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets - offsets[0]].tolist()
        return pa.array([whole[a:b] for a, b in zip(ends, ends[1:])], pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's whole text.

    A null text is an empty one and has no ids; repeated rows give repeated
    results; an empty table gives no rows.  Text that looks like a special token
    is ordinary text.  With ``decoded`` the ids are decoded as by :func:`decode`, by
    the Python worker that put them together, so that a task needs no second one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    tokens = docs.sparkSession.sparkContext.broadcast(TokenTable(ranks)) if decoded else None
    partitions = docs.select("doc_id").rdd.getNumPartitions()
    # A block's documents pass through the first shuffle as a bucket of their own.
    alone = F.when(F.col("bucket") == DOCUMENTS, -1 - F.pmod(F.hash("block"), F.lit(1 << 20))).otherwise(F.col("bucket"))
    blocks = _blocks(docs, max(MIN_BUCKETS, partitions)).withColumn("bucket", alone.cast("int"))

    def meet(table: pa.Table) -> pa.Table:
        """Encode each distinct word of a bucket once, for all blocks that hold it."""
        if table.column("bucket")[0].as_py() < 0:
            return table
        library, known = own_encoding(sent.value), {}
        out = []
        for data in table.column("data"):
            places, lengths, text = split_frames(data.as_py())
            raw, ends = zstandard.decompress(text), np.cumsum(unpack_numbers(lengths)).tolist()
            found = []
            for a, b in zip([0, *ends], ends):
                word = raw[a:b]
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = library.encode_ordinary(word.decode("utf-8"))
                found.append(ids)
            out.append(join_frames([places, pack_numbers(np.array([len(x) for x in found])),
                              pack_numbers(np.fromiter((i for x in found for i in x), np.uint32))]))
        return table.set_column(table.column_names.index("data"), "data", pa.array(out, pa.binary()))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put a block's documents together from the ids of its words, a few at a time."""
        places, lengths, values = [], [], []
        for batch in batches:
            for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data")):
                frames = split_frames(data.as_py())
                if bucket < 0:
                    ids, counts, flat = json.loads(zstandard.decompress(frames[0])), unpack_numbers(frames[1]), unpack_numbers(frames[2])
                else:
                    for part, frame in zip((places, lengths, values), frames):
                        part.append(unpack_numbers(frame))
                    places[-1] = np.cumsum(places[-1], dtype=np.int64)
        none = [np.zeros(0, np.uint32)]
        length, where, known = (np.concatenate(x or none).astype(np.int64, copy=False) for x in (lengths, places, values))
        del places, lengths, values
        first, size = np.empty(len(where), np.int64), np.empty(len(where), np.int64)
        first[where], size[where] = np.cumsum(length) - length, length
        at = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        for k in range(0, len(ids), DOCUMENTS_AT_ONCE):
            end = min(k + DOCUMENTS_AT_ONCE, len(ids))
            words = flat[at[k] : at[end]]
            ends = np.concatenate(([0], np.cumsum(run_sums(size[words], counts[k:end]))))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gather_runs(known, first, size, words).astype(np.int32)))
            columns = {"doc_id": pa.array(ids[k:end], pa.int64()), "ids": lists}
            if decoded:
                columns["decoded"] = tokens.value.texts(lists)
            yield pa.RecordBatch.from_pydict(columns)

    met = blocks.groupBy("bucket").applyInArrow(meet, "block string, bucket int, data binary")
    return met.groupBy("block").applyInArrow(assemble, "doc_id long, ids array<int>" + (", decoded binary" if decoded else ""))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, by a look-up in the token table.

    The table is sent to every executor; it is as large as the vocabulary, not the corpus.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(TokenTable(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", tokens.value.texts(batch.column("ids")))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def with_digests(decoded: DataFrame) -> DataFrame:
    """Token count, and SHA-256 of the ids in decimals joined by commas and of the text."""
    decimals = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(decimals.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trip(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode ``docs`` with the many-language ranks, and describe both results."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return with_digests(encode(docs, ranks, decoded=True))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(documents(spark, folder))
