"""Token ids in binary files of byte or bit planes.

A file holds segments, each followed by a line feed.  A segment is::

    b"TPL1"  uint32 length of the header  header (JSON)  body

The body is a run of zstandard frames.  Token ids are cut into blocks of
``BLOCK_IDS``; a block is transposed, so that all lowest bytes (or bits) come
first, then all second ones, and each plane is one frame: high planes are nearly
constant and take next to no room.  The header's chunk index lists the length of
each frame, block by block, so one block can be read without the others.  It is
preceded by two frames with the ids and token counts of the segment's documents.

Files are written and read by Spark's own text and binary-file sources, so they
can lie in any store that Spark reaches and a failed task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import Numbering, Runs, WordRuns, documents, in_pieces, run_sums, stored
from tracklake.session import run_folder

MAGIC = b"TPL1"
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 21
SEGMENTS_PER_FILE = 8
END_ID = 2
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of unsigned 32-bit ids, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(4)]
    flat = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(flat[:, k], bitorder="little").tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes :func:`to_planes` gave."""
    if len(planes) == 4:
        return np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")
    flat = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n, bitorder="little") for p in planes], axis=1)
    return np.packbits(flat, axis=1, bitorder="little").reshape(-1).view("<u4")


def pack_segment(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray, bits: bool = False) -> bytes:
    """One segment with the documents' ids, token counts and tokens."""
    press = zstandard.ZstdCompressor(level=3).compress
    known = np.array([i or 0 for i in doc_ids], "<i8")
    frames = [press(known.tobytes()), press(np.asarray(counts, "<i8").tobytes())]
    index = []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = [press(p) for p in to_planes(ids[at : at + BLOCK_IDS], bits)]
        index.append([len(p) for p in planes])
        frames += planes
    head = {"docs": len(doc_ids), "ids": len(ids), "block": BLOCK_IDS, "tables": [len(frames[0]), len(frames[1])],
            "index": index, "no_id": [k for k, i in enumerate(doc_ids) if i is None]}
    header = json.dumps(head, separators=(",", ":")).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *frames])


def segments(content: bytes) -> Iterator[tuple[dict, int]]:
    """The headers of a file's segments, each with the offset of its body."""
    at = 0
    while at < len(content):
        if content[at : at + 4] != MAGIC:
            raise ValueError(f"no segment at byte {at}")
        size = struct.unpack_from("<I", content, at + 4)[0]
        head = json.loads(content[at + 8 : at + 8 + size])
        yield head, at + 8 + size
        at += 8 + size + sum(head["tables"]) + sum(map(sum, head["index"])) + 1


def read_block(content: bytes, head: dict, body: int, block: int) -> np.ndarray:
    """The ids of one block, found by the chunk index."""
    at = body + sum(head["tables"]) + sum(map(sum, head["index"][:block]))
    planes = []
    for size in head["index"][block]:
        planes.append(zstandard.decompress(content[at : at + size]))
        at += size
    return from_planes(planes, min(head["block"], head["ids"] - block * head["block"]))


def read_documents(content: bytes, head: dict, body: int) -> tuple[list[int | None], np.ndarray]:
    """A segment's document ids and token counts."""
    first, second = head["tables"]
    ids = np.frombuffer(zstandard.decompress(content[body : body + first]), "<i8").tolist()
    for k in head["no_id"]:
        ids[k] = None
    return ids, np.frombuffer(zstandard.decompress(content[body + first : body + first + second]), "<i8")


class WordEncoder(WordRuns):
    """Encodes texts with a ``tokenizers`` model that never joins words across white space.

    Each distinct word goes through the library once.  Before that, ASCII words are
    lower-cased, as the model's own normaliser does, and punctuation is cut off the
    end of a word where an ASCII letter or digit stands before it: there the
    pre-tokeniser always cuts, while it keeps a run of symbols whole.  What is left in
    ASCII needs no normaliser, and mere letters no pre-tokeniser that splits them.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        steps = json.loads(model)
        as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        whole, ascii_words, letters = ({}, {"normalizer": None}, {"normalizer": None, "pre_tokenizer": as_bytes})
        self.libraries = [Tokenizer.from_str(json.dumps(steps | changes)) for changes in (whole, ascii_words, letters)]
        for library in self.libraries:
            library.encode_special_tokens = True
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.parts, self.of_part = Numbering(), Runs()

    def learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [], []
        for word in words:
            if word.isalpha():
                parts.append(word.lower())
                counts.append(1)
                continue
            if word.isascii():
                word = word.lower()
            core = word.rstrip(PUNCTUATION)
            pair = [core, word[len(core):]] if core != word and core[-1:].isalnum() else [word]
            parts += pair
            counts.append(len(pair))
        picks = self.parts.of(parts)
        unseen = self.parts.since(len(self.of_part.lengths))
        kinds = np.fromiter((part.isascii() + part.isalpha() for part in unseen), np.int64, len(unseen))
        ids: list = [None] * len(unseen)
        for kind, library in enumerate(self.libraries):
            places = np.flatnonzero(kinds == kind).tolist()
            texts = [unseen[k].decode("utf-8", "replace") for k in places]
            for k, found in zip(places, library.encode_batch_fast(texts, add_special_tokens=False)):
                ids[k] = found.ids
        self.of_part.add(ids)
        return self.of_part.gather(picks), run_sums(self.of_part.lengths[picks], np.array(counts))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(model: str) -> WordEncoder:
    """This Python worker's encoder for a model, kept from task to task."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = WordEncoder(model)
    return _ENCODERS[model]


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = END_ID, bits: bool = False) -> None:
    """Encode each row's text, add ``end_id`` and write all ids in order of ``doc_id``.

    Documents are dealt to files by ranges of ``doc_id``, so the files in the order
    of their first ids hold one sequence.  A null text is an empty one; a null
    ``doc_id`` comes first; repeated rows are written each time; an empty table
    gives files without segments.  ``model`` is the text of the tokeniser file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        size = 0

        def segment() -> pa.RecordBatch:
            packed = pack_segment([i for h in held for i in h[0]], np.concatenate([h[1] for h in held]),
                                  np.concatenate([h[2] for h in held]), bits)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["segment"])

        for doc_ids, texts in in_pieces(batches):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            held.append((doc_ids, counts + 1, ids))
            size += len(ids)
            if size >= SEGMENT_IDS:
                yield segment()
                held, size = [], 0
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path, lineSep="\n"))


def read_token_files(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int]) -> DataFrame:
    """One row per document of the files below ``path``.

    ``doc_id, start, n_tokens, digest``: ``start`` counts the ids of all documents
    before this one, and ``digest`` is what the given function makes of its ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                raw = content.as_py()
                for number, (head, body) in enumerate(segments(raw)):
                    doc_ids, counts = read_documents(raw, head, body)
                    ids = np.concatenate([read_block(raw, head, body, b) for b in range(len(head["index"]))])
                    ends = np.cumsum(counts)
                    made = [digest(ids[a:b]) for a, b in zip(ends - counts, ends)]
                    n = len(doc_ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(made, pa.int64()),
                         pa.array([name] * n), pa.array([number] * n, pa.int32()), pa.array([doc_ids[0]] * n, pa.int64())],
                        ["doc_id", "within", "n_tokens", "digest", "file", "segment", "first_id"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = stored(files.mapInArrow(run, "doc_id long, within long, n_tokens long, digest long, file string, segment int, first_id long"), "token-docs")
    place = Window.orderBy(F.col("first_id").asc_nulls_first(), "file", "segment")
    before = found.groupBy("file", "segment", "first_id").agg(F.sum("n_tokens").alias("n")).select(
        "file", "segment", (F.sum("n").over(place) - F.col("n")).alias("before"))
    return found.join(before, ["file", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "digest")


def ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and describe each document as read back.

    ``tokenizers`` is the folder of the vocabulary files; by default the
    environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, model)
    return read_token_files(spark, path, ids_crc32).withColumnRenamed("digest", "ids_crc32")
