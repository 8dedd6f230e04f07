"""Hard negatives for contrastive training: near vectors that carry another label.

Vectors are put on an integer grid, so that scores are exact whole numbers and
every run ranks them alike.  Anchors and candidates are dealt to square tiles; each
tile's scores are one integer matrix product by Strassen's recursion, which needs
seven products of half the size instead of eight.  The best few of a tile are kept,
and the best few of all tiles are among them, so the lists merge without any task
seeing all candidates of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import stored

GRID = 256
TILE_ROWS = 4096
#: Anchors whose scores a task holds at a time.
SLICE_ROWS = 256
#: Matrices with a side up to this are multiplied directly.
LEAF = 32
#: Scores outside these bounds count as the bound; none of the usual unit vectors comes near.
MOST = 1 << 56
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share of the positive, in percent, and at most as much.
LEAST_PERCENT = 80


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22)
    left, right = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    top, bottom = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out = np.block([[both + bottom - right + strassen(a12 - a22, b21 + b22), right + top],
                    [left + bottom, both - left + top + strassen(a21 - a11, b11 + b12)]])
    return out[:rows, :columns]


def products(anchors: list, others: list) -> np.ndarray:
    """Inner products of all anchors with all others, shorter vectors filled up with zeros."""
    width = max(map(len, [*anchors, *others]))
    a, b = (np.array([np.pad(v, (0, width - len(v))) for v in side], np.int64).reshape(len(side), width) for side in (anchors, others))
    largest = int(np.abs(a.astype(float)).max(initial=0)) * int(np.abs(b.astype(float)).max(initial=0)) * width
    if largest < MOST:
        return strassen(a, b.T)
    whole = strassen(a.astype(object), b.T.astype(object))  # Python's integers do not overflow
    return np.clip(whole, -MOST, MOST).astype(np.int64)


def grid_rows(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, grid`` of the rows that can take part, one for each ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite component, are
    left out.  Of rows that share an id the smallest by label and vector stays.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~odd, F.lit(False))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * GRID).cast("long"))
    return (embeddings.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", grid.alias("grid"))).alias("row"))
            .select("vec_id", "row.label", "row.grid"))


def _over_tiles(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], pick: Callable, schema: str) -> DataFrame:
    """Union of ``pick(anchor rows, scores, ids, labels)`` over all tiles.

    ``pick`` sees a few anchors at a time, with the tile's candidates in order of id.
    """
    high, wide = (max(1, -(-n // TILE_ROWS)) for n in sizes)

    def tile(table: pa.Table) -> pa.Table:
        is_anchor = table.column("anchor").to_numpy()
        own = table.filter(pa.array(is_anchor)).to_pylist()
        others = table.filter(pa.array(~is_anchor)).select(["vec_id", "label", "grid"]).sort_by("vec_id")
        ids, labels = others.column("vec_id").to_numpy(), others.column("label").to_numpy()
        vectors, found = others.column("grid").to_pylist(), []
        for at in range(0, len(own), SLICE_ROWS) if vectors else ():
            some = own[at : at + SLICE_ROWS]
            found += pick(some, products([r["grid"] for r in some], vectors), ids, labels)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * len(names), names)

    names = [part.split()[0] for part in schema.split(", ")]
    block = F.xxhash64("vec_id")
    left = anchors.withColumns({"anchor": F.lit(True), "high": F.pmod(block, F.lit(high)), "wide": F.explode(F.expr(f"sequence(0L, {wide - 1}L)"))})
    right = rows.withColumns({"anchor": F.lit(False), "wide": F.pmod(block, F.lit(wide)), "high": F.explode(F.expr(f"sequence(0L, {high - 1}L)"))})
    return left.unionByName(right, allowMissingColumns=True).groupBy("high", "wide").applyInArrow(tile, schema)


def _ranked(scores: np.ndarray) -> np.ndarray:
    """Places of each row's candidates, best first; equal scores stay in order of id."""
    return np.argsort(-scores, axis=1, kind="stable")


def _first(wanted: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row and column of the first ``most`` true cells of each row."""
    return zip(*(x.tolist() for x in np.nonzero(wanted & (np.cumsum(wanted, axis=1) <= most))))


def _best(df: DataFrame, keys: list[str], other: str, score: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, grid`` as :func:`grid_rows` gives them and
    ``is_anchor`` is a condition on them.  An anchor's positives are the best other
    rows of its label; the negatives of each are the best rows of other labels whose
    scores lie within ``LEAST_PERCENT`` of the positive's and the positive's own.
    Ties go to the smaller id.  Anchors without a positive, positives without a
    negative and empty tables have no rows.
    """
    anchors = rows.where(is_anchor)
    count = rows.agg(F.count_if(F.expr(is_anchor)).alias("anchors"), F.count("*").alias("rows")).first()
    sizes = count["anchors"], count["rows"]

    def near(own: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        order = _ranked(scores)
        mine, label = (np.array([r[c] for r in own])[:, None] for c in ("vec_id", "label"))
        return [(own[i]["vec_id"], int(ids[order[i, j]]), int(scores[i, order[i, j]]))
                for i, j in _first((labels[order] == label) & (ids[order] != mine), positives)]

    def hard(own: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        order, out = _ranked(scores), []
        ranked = np.take_along_axis(scores, order, axis=1)
        apart = labels[order] != np.array([r["label"] for r in own])[:, None]
        for k in range(max(len(r["positives"]) for r in own)):
            having = [i for i, r in enumerate(own) if k < len(r["positives"])]
            score = np.array([own[i]["positives"][k]["score"] for i in having])[:, None]
            some = ranked[having]
            window = apart[having] & (some <= score) & (LEAST_PERCENT * score <= 100 * some)
            for i, j in _first(window, negatives):
                row, positive = having[i], own[having[i]]["positives"][k]
                out.append((own[row]["vec_id"], positive["id"], int(ids[order[row, j]]), positive["score"], int(some[i, j])))
        return out

    found = _over_tiles(anchors, rows, sizes, near, "anchor_id long, positive_id long, score long")
    best = _best(found, ["anchor_id"], "positive_id", "score", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    known = stored(anchors.join(lists, "vec_id"), "anchors")
    found = _over_tiles(known, rows, sizes, hard, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector of the ``embeddings`` table, against all vectors.

    Labels of every seventh vector are moved on by one first, so that labels and
    clusters differ and near vectors of other labels exist.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "label", "embedding")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(stored(grid_rows(table.withColumn("label", moved)), "grid-vectors"), "vec_id % 100 = 0")
