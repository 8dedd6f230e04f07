"""Remove long passages that repeat anywhere in the corpus, at word resolution.

Each run of ``WINDOW`` words is an edge of a De Bruijn graph, from its first words
to its last ones, and an edge with two or more occurrences is repeated.  Along a
document, repeated edges that follow each other are compacted to one path, stored
as the place where it starts and ends; joined to the document, it says which words
go.  Edges travel as 64-bit hashes dealt to buckets, packed by chunk of documents,
and only a bit comes back for each.  A chunk sends an edge once however often it
holds it, so a passage that all documents share does not gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import WordRuns, documents, in_pieces, join_frames, pack_numbers, split_frames, stored, unpack_numbers

WINDOW = 35
CHUNK_BYTES = 16 << 20
MIN_BUCKETS = 256
LAYOUT = -1
_BASE = 0x9E3779B97F4A7C15


class WordHashes(WordRuns):
    """Two 32-bit halves of a 64-bit hash for each word."""

    def learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([xxhash.xxh64_intdigest(w) for w in words], "<u8").view("<u4"), np.full(len(words), 2, np.int64)


def edge_hashes(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window that lies in one text, in order, and how many each text has.

    ``words`` has the word hashes of texts with ``counts`` words.  A window's hash is
    its words' polynomial, taken from running sums and then mixed.
    """
    each = np.maximum(counts - window + 1, 0)
    if not each.any():
        return np.zeros(0, np.uint64), each
    n = len(words)
    powers, inverse = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:n], dtype=np.uint64)))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(each) - each), each) + np.arange(each.sum())
    found = (sums[first + window] - sums[first]) * inverse[first]
    found = (found ^ (found >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return found ^ (found >> np.uint64(29)), each


def _chunk_rows(name: str, buckets: int, ids: list, keys: list[int], edges: np.ndarray, each: np.ndarray) -> pa.RecordBatch:
    """A chunk's distinct edges by bucket, and its layout: documents, and where each edge was sent."""
    order = np.argsort(edges, kind="stable")
    ordered = edges[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(edges) else np.zeros(0, bool)
    sent, repeated = np.zeros(len(edges), bool), np.zeros(len(edges), bool)
    sent[order[new]] = True
    repeated[order[~new]] = True
    repeated[order[np.flatnonzero(~new) - 1]] = True
    single = edges[sent]
    bucket = (single % np.uint64(buckets)).astype(np.int64)
    rest = (single // np.uint64(buckets)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
    by = np.argsort(bucket, kind="stable")
    places = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
    rows = [(b, rest[by[places[b] : places[b + 1]]].tobytes()) for b in np.unique(bucket).tolist()]
    documents_frame = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(each, pa.int64())], ["id", "key", "n"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents_frame.schema) as stream:
        stream.write_batch(documents_frame)
    rows.append((LAYOUT, join_frames([sink.getvalue().to_pybytes(), np.packbits(sent).tobytes(), np.packbits(repeated).tobytes(), pack_numbers(bucket)])))
    return pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), pa.array([r[0] for r in rows], pa.int32()),
                                       pa.array([r[1] for r in rows], pa.binary())], ["chunk", "bucket", "data"])


def repeated_paths(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_key, path``: where the repeated passages of a text start and end, in words.

    ``path`` lists start, end, start, end and so on; texts without a repeated
    passage have no row.  ``text_key`` is the hash of the text, so that rows that
    repeat a ``doc_id`` keep apart.
    """
    buckets = max(MIN_BUCKETS, docs.select("doc_id").rdd.getNumPartitions())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, words = TaskContext.get().partitionId(), 0, WordHashes()
        ids, keys, edges, each, size = [], [], [], [], 0
        for some, texts in in_pieces(batches):
            flat, counts = words.encode(texts)
            found, n = edge_hashes(np.ascontiguousarray(flat, "<u4").view("<u8"), counts // 2, window)
            ids += some
            keys += np.array([xxhash.xxh64_intdigest(t, 42) for t in texts], np.uint64).view(np.int64).tolist()
            edges.append(found)
            each.append(n)
            size += sum(map(len, texts))
            if size >= CHUNK_BYTES:
                yield _chunk_rows(f"{part}-{number}", buckets, ids, keys, np.concatenate(edges), np.concatenate(each))
                number += 1
                ids, keys, edges, each, size = [], [], [], [], 0
        if ids:
            yield _chunk_rows(f"{part}-{number}", buckets, ids, keys, np.concatenate(edges), np.concatenate(each))

    def meet(table: pa.Table) -> pa.Table:
        """For each edge of a bucket, whether another chunk has it too."""
        if table.column("bucket")[0].as_py() < 0:
            return table
        raw = [data.as_py() for data in table.column("data")]
        edges = np.zeros((sum(map(len, raw)) // 7, 8), np.uint8)
        edges[:, :7] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, 7)
        _, which, times = np.unique(edges.view("<u8").ravel(), return_inverse=True, return_counts=True)
        again = times[which] > 1
        ends = np.cumsum([len(r) // 7 for r in raw])
        out = [np.packbits(again[a:b]).tobytes() for a, b in zip([0, *ends], ends)]
        return table.set_column(table.column_names.index("data"), "data", pa.array(out, pa.binary()))

    def compact(table: pa.Table) -> pa.Table:
        """Put a chunk's answers in order and join repeated edges that follow each other."""
        answers = dict(zip([b if b >= 0 else LAYOUT for b in table.column("bucket").to_pylist()], table.column("data")))
        listed, sent, repeated, bucket = split_frames(answers.pop(LAYOUT).as_py())
        layout = pa.ipc.open_stream(listed).read_all()
        each, bucket = layout.column("n").to_numpy(), unpack_numbers(bucket).astype(np.int64)
        sent, repeated = (np.unpackbits(np.frombuffer(x, np.uint8), count=int(each.sum())).astype(bool) for x in (sent, repeated))
        by = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=1)
        met = np.zeros(len(bucket), bool)
        bits = [np.unpackbits(np.frombuffer(answers[b].as_py(), np.uint8), count=int(sizes[b])) for b in np.flatnonzero(sizes).tolist()]
        met[by] = np.concatenate(bits) if bits else False
        repeated[np.flatnonzero(sent)[met]] = True
        ids, keys, paths = [], [], []
        for i, key, flags in zip(layout.column("id").to_pylist(), layout.column("key").to_pylist(), np.split(repeated, np.cumsum(each)[:-1])):
            if flags.any():
                turns = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
                turns[1::2] += window - 1
                ids.append(i)
                keys.append(key)
                paths.append(turns.tolist())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "text_key": pa.array(keys, pa.int64()), "path": pa.array(paths, pa.list_(pa.int32()))})

    # Layouts are no bucket's business; a bucket number below zero for each chunk keeps them apart.
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, "chunk string, bucket int, data binary")
    apart = F.when(F.col("bucket") == LAYOUT, -1 - F.pmod(F.hash("chunk"), F.lit(1 << 20))).otherwise(F.col("bucket"))
    met = rows.withColumn("bucket", apart.cast("int")).groupBy("bucket").applyInArrow(meet, "chunk string, bucket int, data binary")
    return met.groupBy("chunk").applyInArrow(compact, "doc_id long, text_key long, path array<int>")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, kept_text, n_words, n_removed`` for each row of ``docs``.

    A word goes if any window of ``window`` words that covers it starts anywhere
    else as well, in the same text or another; all copies of a passage go.  What is
    left is joined by single spaces.  Null texts have no words; repeated rows are
    copies of each other; an empty table gives no rows.
    """
    paths = stored(repeated_paths(docs, window).dropDuplicates(["doc_id", "text_key"]), "repeated-paths").toDF("_doc", "_key", "path")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(paths, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, path in zip(batch.column("text").cast(pa.binary()), batch.column("path").to_pylist()):
                words = text.as_py().split()
                total.append(len(words))
                if path:
                    stay = np.zeros(len(words) + 1, np.int32)
                    np.add.at(stay, path[::2], 1)
                    np.add.at(stay, path[1::2], -1)
                    words = [w for w, covered in zip(words, np.cumsum(stay).tolist()) if not covered]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                             ["doc_id", "kept_text", "n_words", "n_removed"])

    return joined.select("doc_id", "text", "path").mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    return without_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
