"""Hard negatives against a plain search; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tracklake.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, grid string"


def plain(rows: dict[int, tuple[int, list[int]]], step: int) -> set[tuple]:
    """All results by sorting every anchor's scores."""
    out = set()
    for a, (label, vector) in rows.items():
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in rows.items() if i != a)
        for minus, p in [s for s in scores if rows[s[1]][0] == label][:5]:
            near = [(-m, i) for m, i in scores if rows[i][0] != label and 80 * -minus <= 100 * -m <= 100 * -minus]
            out |= {(a, p, rank, i, -minus, score) for rank, (score, i) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (64, 64, 64), (33, 200, 35)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-1000, 1000, shape[:2]), rng.integers(-1000, 1000, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def test_products_beyond_64_bits_are_clipped():
    assert hn.products([[1 << 40, 3]], [[1 << 40], [2, 5]]).tolist() == [[hn.MOST, (2 << 40) + 15]]


@pytest.mark.parametrize("tile", [4096, 37])
def test_negatives_equal_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(hn, "TILE_ROWS", tile)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(k, rng.randrange(3), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "x") for k in range(200)]
    rows += [(200 + k, rows[k][1], rows[k][2], "x") for k in range(20)]  # ties
    rows = [(i, label, np.array(v, np.float32).tolist(), g) for i, label, v, g in rows]
    odd = [(300, None, [1.0] * 8, None), (310, 1, None, None), (320, 1, [float("nan")] * 8, None), (330, 1, [None] * 8, None),
           (None, 1, [1.0] * 8, None), rows[0], rows[1]]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(hn.grid_rows(table), "vec_id % 10 = 0").collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain({i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows}, 10)


def test_tables_without_anchors_or_rows(spark):
    for rows in ([], [(1, 1, [1.0], "x")], [(10, 1, [1.0], "x")]):
        assert hn.hard_negatives(hn.grid_rows(spark.createDataFrame(rows, SCHEMA)), "vec_id % 10 = 0").count() == 0
