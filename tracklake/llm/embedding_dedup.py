"""Near-duplicate embeddings by search in a robust-pruned flat graph.

Vectors are dealt to overlapping shards around cluster centres, and each shard
links every vector to near ones in different directions.  The shards' adjacency
lists are united, and every vector is searched for from a shard's medoid: greedily
to its surroundings, then outwards as long as the similarity stays near the limit.
Every link is verified in double precision.  A sample of vectors is compared with
all others; if the search missed too many, shards overlap more and it runs again.
If that is not enough, all vectors are compared in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import connected_components, stored

MIN_COSINE = 0.95
SHARD_ROWS = 1500
MAX_SHARDS = 4096
#: Vectors of a block when all are compared.
BLOCK_ROWS = 2000
#: Vectors that the cluster centres are fitted on, and those that recall is measured on.
CENTRE_SAMPLE, AUDIT_SAMPLE = 20_000, 200
MIN_RECALL = 0.95
DEGREE, CANDIDATES, BEAM = 20, 60, 8
ALPHA = 1.2
#: How far below the limit the search still goes on.
SLACK = 0.05


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``node, unit, copies`` for each distinct usable vector; ``node`` is its smallest ``vec_id``."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return (embeddings.where(F.coalesce(usable, F.lit(False))).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("norm", norm).where("norm > 0")
            .select("node", F.transform("embedding", lambda x: x.cast("double") / F.col("norm")).alias("unit"), "copies"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if isinstance(column, pa.Array) else np.stack(column.to_numpy())


def cluster_centres(units: DataFrame) -> np.ndarray:
    """Centres by k-means on a bounded sample, about one for each ``SHARD_ROWS`` vectors."""
    count = units.count()
    table = units.orderBy(F.xxhash64("node")).limit(CENTRE_SAMPLE).select("unit").toArrow()
    points = _matrix(table.column("unit"))
    centres = points[: max(1, min(MAX_SHARDS, count // SHARD_ROWS, len(points)))].copy()
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            if (own := points[nearest == k]).size:
                centres[k] = own.sum(axis=0) / max(np.linalg.norm(own.sum(axis=0)), 1e-12)
    return centres


def prune(point: np.ndarray, near: np.ndarray, vectors: np.ndarray) -> list[int]:
    """Of candidates ``near``, nearest first, those that no kept one is much nearer to."""
    own = 1 - vectors[near] @ point
    among = 1 - vectors[near] @ vectors[near].T
    left, kept = np.ones(len(near), bool), []
    while left.any() and len(kept) < DEGREE:
        k = int(left.argmax())
        kept.append(int(near[k]))
        left[k] = False
        left &= ALPHA * among[k] > own
    return kept


def shard_graph(vectors: np.ndarray) -> list[list[int]]:
    """Pruned neighbours of each vector of a shard, and the same links backwards."""
    out: list[set[int]] = [set() for _ in vectors]
    most = min(CANDIDATES, len(vectors) - 1)
    for at in range(0, len(vectors), 256) if most > 0 else ():
        similar = vectors[at : at + 256] @ vectors.T
        similar[np.arange(len(similar)), np.arange(at, at + len(similar))] = -2
        near = np.argpartition(-similar, most - 1, axis=1)[:, :most]
        for row, found in enumerate(near):
            found = found[np.argsort(-similar[row, found], kind="stable")]
            for other in prune(vectors[at + row], found, vectors):
                out[at + row].add(other)
                out[other].add(at + row)
    return [sorted(x) for x in out]


def range_search(query: np.ndarray, start: int, vectors: np.ndarray, links: list[np.ndarray], limit: float) -> list[int]:
    """Vectors at least ``limit`` similar that a search from ``start`` comes to."""
    first = float(vectors[start] @ query)
    seen, queue, best, found = {start}, [(-first, start)], [first], [start] if first >= limit else []
    while queue:
        similarity, node = heapq.heappop(queue)
        if -similarity < best[0] and len(best) >= BEAM and -similarity < limit - SLACK:
            break
        new = [k for k in links[node].tolist() if k not in seen]
        if new:
            seen.update(new)
            for k, value in zip(new, (vectors[new] @ query).tolist()):
                heapq.heappush(queue, (-value, k))
                (heapq.heappushpop if len(best) >= BEAM else heapq.heappush)(best, value)
                if value >= limit:
                    found.append(k)
    return found


def _links(units: DataFrame, centres: np.ndarray, overlap: int, limit: float) -> DataFrame:
    """Pairs ``a, b`` found with each vector in its ``overlap`` nearest shards."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                similar = _matrix(batch.column("unit")) @ centres.T
                near = np.argsort(-similar, axis=1, kind="stable")[:, :overlap]
                rows = np.repeat(np.arange(len(batch)), near.shape[1])
                home = np.tile(np.arange(near.shape[1]) == 0, len(batch))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel(), pa.int32()), pa.array(home), *[batch.column(c).take(pa.array(rows)) for c in ("node", "unit")]],
                                                 ["shard", "home", "node", "unit"])

    def build(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        graph = shard_graph(_matrix(table.column("unit")))
        return pa.table({"node": nodes, "near": pa.array([nodes[x].tolist() for x in graph], pa.list_(pa.int64()))})

    def search(table: pa.Table) -> pa.Table:
        nodes, vectors = table.column("node").to_numpy(), _matrix(table.column("unit"))
        place = {n: k for k, n in enumerate(nodes.tolist())}
        links = [np.array([place[n] for n in near if n in place], np.int64) for near in table.column("near").to_pylist()]
        medoid = int((vectors @ vectors.sum(axis=0)).argmax())
        pairs = {(min(nodes[k], nodes[j]), max(nodes[k], nodes[j])) for k in np.flatnonzero(table.column("home").to_numpy()).tolist()
                 for j in range_search(vectors[k], medoid, vectors, links, limit) if j != k}
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = stored(units.select("node", "unit").mapInArrow(deal, "shard int, home boolean, node long, unit array<double>"), "vector-shards")
    lists = dealt.groupBy("shard").applyInArrow(build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return stored(dealt.join(united, "node").groupBy("shard").applyInArrow(search, "a long, b long").distinct(), "vector-links")


def exact_links(units: DataFrame, limit: float) -> DataFrame:
    """All pairs ``a, b`` at least ``limit`` similar; each two blocks of vectors are compared by themselves."""
    blocks = -(-units.count() // BLOCK_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        nodes, vectors = table.column("node").to_numpy(), _matrix(table.column("unit"))
        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        row, column = np.nonzero(vectors[left] @ vectors[right].T >= limit)
        a, b = nodes[left[row]], nodes[right[column]]
        once = a < b if low[0] == high[0] else a != b
        return pa.table({"a": np.minimum(a, b)[once], "b": np.maximum(a, b)[once]})

    dealt = units.select("node", "unit", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("node", "unit", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return stored(pairs.groupBy("low", "high").applyInArrow(compare, "a long, b long"), "vector-links")


def recall(units: DataFrame, links: DataFrame, limit: float) -> float:
    """Share of the links of a sample of vectors, compared with all vectors, that ``links`` has."""
    table = units.orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDIT_SAMPLE).select("node", "unit").toArrow()
    nodes, queries = table.column("node").to_numpy(), _matrix(table.column("unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                others = batch.column("node").to_numpy()
                row, query = np.nonzero(_matrix(batch.column("unit")) @ queries.T >= limit)
                a, b = others[row], nodes[query]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["a", "b"])

    true = units.select("node", "unit").mapInArrow(compare, "a long, b long").distinct()
    found = true.join(links.withColumn("hit", F.lit(1)), ["a", "b"], "left").agg(F.count("*").alias("all"), F.count("hit").alias("hit")).first()
    return found["hit"] / found["all"] if found["all"] else 1.0


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors at least ``min_cosine`` similar that were
    found, copies included; the component is the smallest id reachable over links.
    Null and zero vectors, and those with null or non-finite parts, link with
    nothing.  An empty table gives no rows.
    """
    units = stored(unit_vectors(embeddings), "unit-vectors")
    if units.isEmpty():
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres, overlap = cluster_centres(units), 3
    links = _links(units, centres, overlap, min_cosine)
    while recall(units, links, min_cosine) < MIN_RECALL:
        overlap *= 2
        if overlap >= len(centres):
            links = exact_links(units, min_cosine)
            break
        links = _links(units, centres, overlap, min_cosine)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = both.join(units.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    groups = connected_components(links).withColumnRenamed("node", "_node")
    found = units.select("node", "copies").join(counts, "node", "left").join(groups, F.col("node") == F.col("_node"), "left").select(
        "node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    # Equal vectors are grouped again by value, so that each copy gets what its first one has.
    first = embeddings.groupBy("embedding").agg(F.min("vec_id").alias("node")).join(found, "node").select(F.col("embedding").alias("_same"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return embeddings.join(first, F.col("embedding") == F.col("_same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors of the ``embeddings`` table."""
    return near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
