"""Grow the trees of a regression forest over numbers and names.

A name's indicator is 1 on the rows of that name only, so its split needs nothing but the
sums of those rows.  All trees grow one level at a time: tasks sum the weights and labels
of their rows by node and bin of each number, and by node and name; Spark adds these up and
picks each node's best split.  The work follows the rows, not the number of names times rows.

For every name column the rows lie in ranges of its codes.  Only the first and last name of
a partition can have rows elsewhere; their sums are added up across partitions, and of
the other names each partition sends the best one per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import together

MAX_BINS = 32
ROWS_PER_PARTITION = 200_000
MIN_ROWS_PER_PARTITION = 10_000
SUMS = ["n", "s", "ss"]  # of the weights, of weight times label, of weight times squared label
CELL = "tree int, node int, feature int, value int, n double, s double, ss double"

# A row is drawn k times into a tree's bootstrap sample with the Poisson(1) probability of k.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Tree:
    """The nodes of one tree in the order they were made; a node's right child follows its left one."""

    def __init__(self, sums: tuple):
        self.feature, self.value, self.left, self.gain, self.sums = [-1], [0], [0], [0.0], [sums]
        self.first_open = 0

    def split(self, node: int, feature: int, value: int, gain: float, right: tuple) -> None:
        self.feature[node], self.value[node], self.gain[node], self.left[node] = feature, value, gain, len(self.feature)
        for sums in (tuple(a - b for a, b in zip(self.sums[node], right)), right):
            for column, start in ((self.feature, -1), (self.value, 0), (self.left, 0), (self.gain, 0.0), (self.sums, sums)):
                column.append(start)


def thresholds(rows: DataFrame, numbers: list[str]) -> list[list[float]]:
    """Where each number may be split: between all its values if they are few, else at quantiles."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(c).cast("double").alias("v")) for k, c in enumerate(numbers)])).alias("x"))
    first = Window.partitionBy("k").orderBy("v")
    few = values.select("x.*").distinct().withColumn("at", F.row_number().over(first)).where(F.col("at") <= MAX_BINS + 1).collect()
    found = [sorted(r.v for r in few if r.k == k) for k in range(len(numbers))]
    many = [c for c, own in zip(numbers, found) if len(own) > MAX_BINS]
    quantiles = dict(zip(many, rows.approxQuantile(many, [k / MAX_BINS for k in range(1, MAX_BINS)], 0.001))) if many else {}
    return [sorted(set(quantiles[c])) if c in quantiles else [(a + b) / 2 for a, b in zip(own, own[1:])] for c, own in zip(numbers, found)]


# How often a row is drawn, by the first 12 bits of its random number; -1 where these do not decide it.
_CELLS = np.searchsorted(DRAWS, np.arange(4097) / 4096, side="right")
DRAWN = np.where(_CELLS[:-1] == _CELLS[1:], _CELLS[:-1], -1).astype(np.int8)


def _weights(draw: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is drawn for ``tree``, from its own random number."""
    z = draw + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    drawn = DRAWN[z >> np.uint64(52)]
    unsure = np.flatnonzero(drawn < 0)
    drawn[unsure] = np.searchsorted(DRAWS, (z[unsure] >> np.uint64(11)) * 2.0**-53, side="right")
    return drawn.astype(float)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _gain(n, s, right_n, right_s):
    """Variance that a split takes away, with the sums of the node and of its right side."""
    left_n = n - right_n
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = (s - right_s) / left_n - right_s / right_n
        return np.where((left_n > 0) & (right_n > 0), left_n * right_n / (n * n) * apart * apart, 0.0)


def _name_cells(node, code, sums, parts, ends):
    """Sums by node and name: of the names in ``ends``, and of the best other name per node.

    The rows are in order of their codes, ``parts`` are what is summed.
    """
    order = np.argsort(node.astype(np.uint16) if len(sums) <= 1 << 16 else node, kind="stable")
    node, code = node[order], code[order]
    new = np.r_[True, (node[1:] != node[:-1]) | (code[1:] != code[:-1])]
    starts, name = np.flatnonzero(new), np.cumsum(new) - 1
    n, s, ss = (np.bincount(name, v.take(order)) for v in parts)
    node, code = node[starts], code[starts]
    shared = (code == ends[0]) | (code == ends[1])
    gain = np.where(shared, -1.0, _gain(sums[node, 0], sums[node, 1], n, s))
    nodes = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    top = np.repeat(np.maximum.reduceat(gain, nodes), np.diff(np.r_[nodes, len(node)]))
    best = np.flatnonzero((gain == top) & (gain > 0))
    best = best[np.r_[True, node[best][1:] != node[best][:-1]]] if len(best) else best
    kept = np.r_[np.flatnonzero(shared), best]
    return node[kept], code[kept], n[kept], s[kept], ss[kept]


def _number_cells(node, bins, parts, nodes):
    """Sums by node and bin of one number."""
    key = node * MAX_BINS + bins
    n, s, ss = (np.bincount(key, v, nodes * MAX_BINS) for v in parts)
    kept = np.flatnonzero(n)
    return kept // MAX_BINS, kept % MAX_BINS, n[kept], s[kept], ss[kept]


def _steps(tree: Tree, numbers: int) -> tuple[np.ndarray, ...]:
    """Where each node leads: right if the row's ``feature`` is at least ``first`` and at most ``span`` more, else left.

    Rows stay in a node without a split.
    """
    feature, value, left = np.array(tree.feature), np.array(tree.value), np.array(tree.left)
    number, inner = feature < numbers, feature >= 0
    first = np.where(inner, value + number, 1 << 40)
    return np.maximum(feature, 0), first, np.where(number & inner, 1 << 30, 0), np.where(inner, left, np.arange(len(feature)))


def _level_cells(trees, numbers, names, cuts, sorted_by, with_numbers, level):
    """A function for ``mapInArrow``: sums of the open nodes' rows by bin and by name.

    The open nodes are ``level`` splits below the roots.
    """
    tables = [(_steps(t, len(numbers)), np.array(t.sums), t.first_open) for t in trees]
    own = len(numbers) + names.index(sorted_by)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # ROWS_PER_PARTITION rows or so
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches)
        rows = rows.take(np.argsort(_column(rows, sorted_by), kind="stable"))
        x = np.stack([np.searchsorted(cut, _column(rows, c)) for c, cut in zip(numbers, cuts)]
                     + [_column(rows, c) for c in names]).astype(np.int64)
        flat, size = x.ravel(), x.shape[1]
        label, draw, ends = _column(rows, "label"), _column(rows, "draw").view(np.uint64), (x[own][0], x[own][-1])
        for tree, ((feature, first, span, left), sums, first_open) in enumerate(tables):
            if first_open == len(feature):
                continue
            weight, start = _weights(draw, tree), feature * size
            row = np.flatnonzero(weight > 0)
            node = np.zeros(len(row), np.int64)
            for _ in range(level):
                # All places are valid; without a check for that, taking them is twice as fast.
                past = flat.take(start.take(node, mode="clip") + row, mode="clip") - first.take(node, mode="clip")
                node = left.take(node, mode="clip") + ((past >= 0) & (past <= span.take(node, mode="clip")))
            going = np.flatnonzero(node >= first_open)
            row, node = row[going], node[going] - first_open
            if not len(row):
                continue
            w, y, found = weight[row], label[row], []
            parts = w, w * y, w * y * y
            if with_numbers:
                found += [(f, *_number_cells(node, x[f][row], parts, len(feature) - first_open)) for f in range(len(numbers))]
            code = x[own][row]
            named = np.searchsorted(code, 0, side="right")  # the first name has no indicator
            if named < len(code):
                found.append((own, *_name_cells(node[named:], code[named:], sums[first_open:], [v[named:] for v in parts], ends)))
            if found:
                columns = [np.concatenate([np.full(len(c[1]), c[0]) for c in found])] \
                    + [np.concatenate([c[k] for c in found]) for k in range(1, 6)]
                columns = [np.full(len(columns[0]), tree), columns[1] + first_open, columns[0], *columns[2:]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32 if k < 4 else np.float64)) for k, c in enumerate(columns)],
                                                 ["tree", "node", "feature", "value", *SUMS])
    return cells


def _root_sums(num_trees: int):
    """A function for ``mapInArrow``: the sums of each tree's sample."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            y, draw = b.column("label").to_numpy(), b.column("draw").to_numpy().view(np.uint64)
            w = [_weights(draw, t) for t in range(num_trees)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(num_trees, dtype=np.int32)), *(pa.array([float(v @ z) for v in w]) for z in (y * 0 + 1, y, y * y))],
                ["tree", *SUMS])
    return sums


def _best_splits(cells: DataFrame, numbers: int) -> DataFrame:
    """The split of each node that takes most variance away, with the sums of its right side."""
    node, upto = Window.partitionBy("tree", "node"), Window.partitionBy("tree", "node", "feature").orderBy("value")
    is_number = F.col("feature") < numbers
    # Dealt by node once, the cells need no other shuffle.
    added = cells.repartition("tree", "node").groupBy("tree", "node", "feature", "value").agg(*[F.sum(c).alias(c) for c in SUMS])
    # Every row of a node has a bin of the first number, so these sums are the node's.
    whole = added.withColumns({f"all_{c}": F.sum(F.when(F.col("feature") == 0, F.col(c))).over(node) for c in SUMS})
    sides = whole.withColumns({f"right_{c}": F.when(is_number, F.col(f"all_{c}") - F.sum(c).over(upto)).otherwise(F.col(c)) for c in SUMS})
    left_n = F.col("all_n") - F.col("right_n")
    apart = (F.col("all_s") - F.col("right_s")) / left_n - F.col("right_s") / F.col("right_n")
    gains = sides.where((left_n > 0) & (F.col("right_n") > 0)).withColumn(
        "gain", left_n * F.col("right_n") / (F.col("all_n") * F.col("all_n")) * apart * apart)
    split = F.struct("feature", "value", "gain", *[f"right_{c}" for c in SUMS])
    return (gains.where("gain > 0").groupBy("tree", "node")
            .agg(F.max_by(split, F.struct("gain", -F.col("feature"), -F.col("value"))).alias("split")).select("tree", "node", "split.*"))


def grow(rows: DataFrame, numbers: list[str], names: list[str], num_trees: int, max_depth: int,
         seed: int) -> tuple[list[Tree], list[list[float]]]:
    """Grow trees that consider every number and every name at each split.

    ``rows`` holds a ``label``, the numbers and the code of each name.  Returns the trees,
    whose features count through numbers and names, and the thresholds of the numbers.
    Each tree learns from its own bootstrap sample, drawn by a hash of the row.
    """
    rows = rows.select(*numbers, *names, "label", F.xxhash64(F.lit(seed), *rows.columns).alias("draw")).checkpoint()
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-count // ROWS_PER_PARTITION), min(cores, -(-count // MIN_ROWS_PER_PARTITION)), 1)
    roots = rows.mapInArrow(_root_sums(num_trees), "tree int, n double, s double, ss double") \
        .groupBy("tree").agg(*[F.sum(c).alias(c) for c in SUMS]).orderBy("tree")
    # All of these pass over the same stored rows and can do so at once.
    cuts, roots, *dealt = together(rows.sparkSession, lambda: thresholds(rows, numbers), roots.collect,
                                   *[rows.repartitionByRange(parts, c, "draw").checkpoint for c in names])
    by_name = dict(zip(names, dealt))
    trees = [Tree((r.n, r.s, r.ss)) for r in roots]
    for level in range(max_depth):
        cells = None
        for k, c in enumerate(names):
            part = by_name[c].mapInArrow(_level_cells(trees, numbers, names, cuts, c, k == 0, level), CELL)
            cells = part if cells is None else cells.unionByName(part)
        splits = sorted(_best_splits(cells, len(numbers)).collect(), key=lambda r: (r.tree, r.node))
        for t in trees:
            t.first_open = len(t.feature)
        for r in splits:
            trees[r.tree].split(r.node, r.feature, r.value, r.gain, (r.right_n, r.right_s, r.right_ss))
        if not splits:
            break
    return trees, cuts
