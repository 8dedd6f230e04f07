"""A text quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector, and as its meaning
the sum of the random vectors of the words around it in the whole corpus.  Words
share ``BUCKETS`` rows by hash, so the table has the same size for any corpus and
can be sent to every executor.  A document is described by the mean and spread of
its words' vectors; a two-layer network turns that into a score, and a temperature
fitted on rows it did not learn from makes the score a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tracklake.llm.common import WordRuns, documents, in_pieces

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
CONTEXT = 2
HIDDEN = 32
EPOCHS = 60
SEED = 7
#: Labelled rows the network learns from, picked by hash.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3
FOLDS = 5

_PARTS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff]+")


class WordBuckets(WordRuns):
    """Rows of the vector table for the letters, digits and marks of each word."""

    most = 150_000  # quick to work out again

    def learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [_PARTS.findall(word) for word in words]
        return (np.array([zlib.crc32(p) % BUCKETS for found in parts for p in found], np.uint32),
                np.array([len(found) for found in parts], np.int64))


_BUCKETS: list[WordBuckets] = []


def word_buckets() -> WordBuckets:
    """This Python worker's buckets, kept from task to task."""
    if not _BUCKETS:
        _BUCKETS.append(WordBuckets())
    return _BUCKETS[0]


def random_vectors() -> np.ndarray:
    """The sparse random vector of each bucket: a few entries of 1 or -1."""
    rng = np.random.default_rng(SEED)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.int8)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (BUCKETS, 1)), axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.array([-1, 1], np.int8), (BUCKETS, NONZERO)), axis=1)
    return vectors


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Each bucket's unit vector: the summed random vectors of its neighbours in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, random = word_buckets(), random_vectors()
        total = np.zeros((BUCKETS, DIMENSIONS), np.int64)
        for _, texts in in_pieces(batches, 1 << 19):
            flat, counts = buckets.encode(texts)
            if not len(flat):
                continue
            text = np.repeat(np.arange(len(counts)), counts)
            own = random[flat]
            around = np.zeros((len(flat), DIMENSIONS), np.int8)
            for step in range(1, CONTEXT + 1):
                same = (text[step:] == text[:-step])[:, None]
                around[step:] += own[:-step] * same
                around[:-step] += own[step:] * same
            order = np.argsort(flat, kind="stable")
            rows, first = np.unique(flat[order], return_index=True)
            total[rows] += np.add.reduceat(around[order], first, axis=0, dtype=np.int64)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *[pa.array(total[used, k]) for k in range(DIMENSIONS)]],
                                         ["bucket", *[f"d{k}" for k in range(DIMENSIONS)]])

    schema = "bucket int, " + ", ".join(f"d{k} long" for k in range(DIMENSIONS))
    sums = docs.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(run, schema).groupBy("bucket").agg(
        *[F.sum(f"d{k}").alias(f"d{k}") for k in range(DIMENSIONS)])
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    found = sums.toArrow()  # at most BUCKETS rows
    vectors[found.column("bucket").to_numpy()] = np.stack([found.column(f"d{k}").to_numpy() for k in range(DIMENSIONS)], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    flat, counts = word_buckets().encode(texts)
    full = np.flatnonzero(counts)
    if len(full):
        first = (np.cumsum(counts) - counts)[full]
        size = counts[full][:, None]
        own = vectors[flat]
        mean = np.add.reduceat(own, first, axis=0) / size
        out[full, :DIMENSIONS] = mean
        out[full, DIMENSIONS:] = np.sqrt(np.maximum(np.add.reduceat(own * own, first, axis=0) / size - mean * mean, 0))
    return out


@dataclass
class Network:
    """Two layers with a temperature; ``score`` gives the probability of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x).astype(np.float64) / self.temperature, -500, 500)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network by Adam, and its temperature on every fifth row, which it does not learn from.

    Without rows of both labels every text gets the share of label 1, or even odds.
    """
    width = x.shape[1]
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-4) if len(x) else (np.zeros(width), np.ones(width))
    rng = np.random.default_rng(SEED)
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = Network(centre, scale, weights)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        net.weights = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return net
    aside = np.arange(len(x)) % 5 == 0
    z, t = (x[~aside] - centre) / scale, y[~aside]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        shuffled = rng.permutation(len(z))
        for at in range(0, len(z), 256):
            some = shuffled[at : at + 256]
            a, b, c, d = net.weights
            hidden = np.tanh(z[some] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -500, 500))) - t[some]) / len(some)
            back = np.outer(error, c) * (1 - hidden * hidden)
            slopes = [z[some].T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                net.weights[k] = net.weights[k] - 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logit, truth = net.logit(x[aside]), y[aside]
    losses = {t: np.logaddexp(0, np.where(truth == 1, -logit, logit) / t).mean() for t in np.geomspace(0.25, 8, 41)}
    net.temperature = float(min(losses, key=losses.get))
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that the network never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors from all ``docs``, and a network from up to ``rows`` labelled ones.

    ``labels`` has ``doc_id, quality``.  Null labels and the held-out fold are left out.
    """
    vectors = context_vectors(docs)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, texts in in_pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int64()), pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))], ["y", "x"])

    text = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    # The label takes the place of the id, so that the order of rows can be fixed by their contents.
    sample = text.select(F.col("quality").cast("long").alias("doc_id"), "text").mapInArrow(run, "y long, x array<float>").toPandas()
    if not len(sample):
        return vectors, train(np.zeros((0, 2 * DIMENSIONS)), np.zeros(0))
    x, y = np.stack(sample["x"].to_numpy()).astype(np.float64), sample["y"].to_numpy()
    order = np.lexsort((*x.T[:4], y))[np.random.default_rng(SEED).permutation(len(x))]
    return vectors, train(x[order], y[order])


def with_scores(docs: DataFrame, vectors: np.ndarray, network: Network, name: str = "quality_score") -> DataFrame:
    """Add ``name``, the probability that a row's text is of good quality, as the last column.

    Null and empty texts are scored as texts without words; repeated rows are
    scored alike; an empty table gives no rows; other columns are kept, but one
    that is called ``name`` gives way.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            numbered = pa.RecordBatch.from_arrays([pa.array(range(len(batch))), batch.column(column)], ["doc_id", "text"])
            scores = [network.score(pooled(texts, vectors)) for _, texts in in_pieces(iter([numbered]))]
            yield batch.append_column(name, pa.array(np.concatenate(scores) if scores else np.zeros(0)))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is high enough to keep it."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = with_scores(docs, *fit(docs, read_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
