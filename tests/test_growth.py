"""Trees grown from sums of rows against trees grown by trying every feature on whole columns."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.ml import growth
from tracklake.session import together


def _plain_tree(x, label, weight, depth):
    """Each node's weight, label sum and gain, left side first, from dense columns of 0 and 1 or bins."""
    n, s = weight.sum(), (weight * label).sum()
    best = (0.0, None)
    for column in x.T:
        for cut in np.unique(column)[:-1]:
            left = column <= cut
            ln, ls = weight[left].sum(), (weight * label)[left].sum()
            if 0 < ln < n:
                gain = ln * (n - ln) / n**2 * (ls / ln - (s - ls) / (n - ln)) ** 2
                if gain > best[0] + 1e-9:
                    best = (gain, left)
    if not depth or best[1] is None:
        return [(n, s, 0.0)]
    sides = [_plain_tree(x[side], label[side], weight[side], depth - 1) for side in (best[1], ~best[1])]
    return [(n, s, best[0]), *sides[0], *sides[1]]


def _grown(tree, node=0):
    n, s, _ = tree.sums[node]
    if tree.feature[node] < 0:
        return [(n, s, 0.0)]
    return [(n, s, tree.gain[node]), *_grown(tree, tree.left[node]), *_grown(tree, tree.left[node] + 1)]


def test_grown_trees_try_every_number_and_name(spark, scratch, monkeypatch):
    # Few rows per partition, so that names lie across partitions; the first artist has many rows.
    monkeypatch.setattr(growth, "MIN_ROWS_PER_PARTITION", 100)
    rng = np.random.default_rng(5)
    album = rng.integers(0, 40, 900)
    artist = np.where(rng.random(900) < 0.3, 1, rng.integers(0, 12, 900))
    year = rng.integers(2000, 2012, 900).astype(float)
    label = (30.0 * (artist == 1) + 45.0 * (album == 7) + 2 * (year - 2000) + rng.integers(0, 9, 900)).round()
    rows = spark.createDataFrame([(float(a), int(b), int(c), float(d)) for a, b, c, d in zip(year, album, artist, label)],
                                 "year double, album int, artist int, label double")
    trees, cuts = growth.grow(rows, ["year"], ["album", "artist"], 3, 3, 42)
    assert cuts == [[y + 0.5 for y in range(2000, 2011)]]
    drawn = rows.select("*", F.xxhash64(F.lit(42), *rows.columns).alias("draw")).toPandas()
    x = np.column_stack([drawn.year] + [drawn.album == k for k in range(1, 40)] + [drawn.artist == k for k in range(1, 12)]).astype(float)
    for k, tree in enumerate(trees):
        weight = growth._weights(drawn.draw.to_numpy().view(np.uint64), k)
        assert 800 < weight.sum() < 1000
        want = _plain_tree(x, drawn.label.to_numpy(), weight, 3)
        assert np.array(_grown(tree)) == pytest.approx(np.array(want))


def test_cells_are_shuffled_once(spark, capsys):
    cells = spark.range(1000).selectExpr("int(id % 4) tree", "int(id % 3) node", "int(id % 2) feature", "int(id % 9) value", "1D n", "2D s", "4D ss")
    growth._best_splits(cells, 1).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_rows_are_drawn_as_their_random_numbers_say():
    draw = np.random.default_rng(2).integers(0, 2**64, 200_000, np.uint64)
    share = np.bincount(growth._weights(draw, 5).astype(int), minlength=4)[:4] / len(draw)
    assert share == pytest.approx(np.diff(growth.DRAWS[:4], prepend=0), abs=0.005)
    rare = growth.DRAWN < 0
    assert 0 < rare.sum() < 16  # the others need no search


def test_jobs_run_side_by_side_with_results_in_order(spark):
    both = Barrier(2, timeout=60)  # passed only while both jobs run

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert together(spark, lambda: job(3), lambda: job(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1, lambda: 1 // 0)
