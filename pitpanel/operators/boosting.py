"""Boosted regression trees for many segments at once.

All segments grow their trees side by side, so a model for every league costs as many Spark jobs as
one model for all rows: one aggregate per tree level.  The inputs are binned once, at quantiles of
each segment's own training rows.  A level's job sums the residuals by (segment, node, input, bin);
the driver picks the best split of each node from these sums.  Residuals are added up as whole
numbers, so a model depends neither on the partitions nor on the segments fitted beside it.

A fit runs hundreds of short jobs over the same rows, one after the other.  The binned rows are
therefore kept as an RDD of NumPy blocks, which saves planning a query for every tree level; they are
written to the checkpoint folder first, so a lost block is read again.  No task keeps state: each job
rebuilds a row's node from the trees grown so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import materialize
from .modeling import TARGET, Preparation

ROUNDS = 300
LEARNING_RATE = 0.05
MAX_DEPTH = 5
MIN_LEAF = 20
L2 = 0.01
MAX_BINS = 64
UNIT = 1 << 24            # residuals are summed in steps of 1 / UNIT
ROUNDS_PER_BLOCK = 20     # rounds until the residuals in the blocks are brought up to date
ROWS_PER_TASK = 200_000
PREDICTION = "pred_log_market_value_eur"


@dataclass
class Trees:
    """Trees of all segments, node k having the children 2k + 1 and 2k + 2; input -1 marks a leaf."""

    inputs: np.ndarray   # round, segment, node
    cuts: np.ndarray     # rows with a bin up to the cut go to the first child
    values: np.ndarray

    @classmethod
    def empty(cls, rounds: int, segments: int, depth: int) -> Trees:
        shape = (rounds, segments, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.uint8), np.zeros(shape))

    def part(self, rounds: slice) -> Trees:
        return Trees(self.inputs[rounds], self.cuts[rounds], self.values[rounds])

    def nodes(self, tree: int, segment: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The node of one round's trees where each row ends."""
        rows, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
        for _ in range(int(np.log2(self.inputs.shape[2] + 1)) - 1):
            chosen = self.inputs[tree, segment, node]
            further = 2 * node + 1 + (bins[rows, chosen] > self.cuts[tree, segment, node])
            node = np.where(chosen < 0, node, further)
        return node

    def added(self, segment: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """What all rounds together add to the prediction of each row."""
        total = np.zeros(len(bins))
        for tree in range(len(self.inputs)):
            total += self.values[tree, segment, self.nodes(tree, segment, bins)]
        return total


def binned(x: np.ndarray, segment: np.ndarray, edges: list[list[np.ndarray]]) -> np.ndarray:
    """Bin of each input value; inputs without edges are indicators."""
    bins = (x > 0).astype(np.uint8)
    for s in np.unique(segment):
        own = np.flatnonzero(segment == s)
        for k, cuts in enumerate(edges[s]):
            bins[own, k] = np.searchsorted(cuts, x[own, k])
    return bins


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _numbers(names: pa.Array, segments: list[str]) -> np.ndarray:
    place = {name: k for k, name in enumerate(segments)}
    return np.array([place[name] for name in names.to_pylist()], np.int64)


@dataclass
class BoostedFit:
    """Fitted trees of every segment, and how to score rows with those of their own segment."""

    prep: Preparation
    segments: list[str]
    means: np.ndarray
    edges: list[list[np.ndarray]]
    trees: Trees

    def design(self, rows: DataFrame, segment: str = "segment") -> DataFrame:
        """The rows with their inputs, medians filled in, as an array ``_x``."""
        kept = rows.columns
        return self.prep.attach(rows, segment).select(*kept, F.array(*self.prep.design_exprs(scaled=False)).alias("_x"))

    def score(self, rows: DataFrame, segment: str = "segment") -> DataFrame:
        """Rows of the fitted segments with their prediction."""
        width, segments, means, edges, trees = len(self.prep.design_names), self.segments, self.means, self.edges, self.trees
        design = self.design(rows.where(F.col(segment).isin(self.segments)), segment)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _numbers(batch.column(segment), segments)
                found = means[own] + trees.added(own, binned(_matrix(batch.column("_x"), width), own, edges))
                yield pa.record_batch([*batch.columns[:-1], pa.array(found)], names=[*batch.schema.names[:-1], PREDICTION])

        return design.mapInArrow(predict, StructType([*design.schema.fields[:-1], StructField(PREDICTION, DoubleType())]))


def _level_sums(trees: Trees, open_nodes: np.ndarray):
    """Rows and residuals of a block by (segment, open node, input, bin), packed into one key, in order of the keys."""
    def sums(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment, residual, bins = block
        left, node = residual - trees.part(slice(0, -1)).added(segment, bins), trees.nodes(-1, segment, bins)
        held, width, found = open_nodes[segment, node], bins.shape[1], []
        place, own = np.unique(segment[held] * open_nodes.shape[1] + node[held], return_inverse=True)
        bins, left = bins[held], np.rint(left[held] * UNIT)
        for k in range(width):
            cell = own * MAX_BINS + bins[:, k]
            n, total = np.bincount(cell), np.bincount(cell, left)
            filled = np.flatnonzero(n)
            found.append(((place[filled // MAX_BINS] * width + k) * MAX_BINS + filled % MAX_BINS, n[filled], total[filled].astype(np.int64)))
        key, n, total = map(np.concatenate, zip(*found))
        order = np.argsort(key)
        return key[order], n[order], total[order]
    return sums


def added_sums(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Sums of two sets of blocks together."""
    key, n, total = map(np.concatenate, zip(a, b))
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return (key[order][starts], *(np.add.reduceat(x[order], starts) if len(starts) else x for x in (n, total)))


def best_splits(key: np.ndarray, n: np.ndarray, total: np.ndarray, width: int, min_leaf: int = MIN_LEAF) -> dict[str, np.ndarray]:
    """The split of each node that lowers the squared error most, where one lowers it: from sums in order of their keys."""
    run, place = key // MAX_BINS, key // MAX_BINS // width
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    sizes = np.diff(starts, append=len(run))
    before = lambda x: np.repeat(np.cumsum(x)[starts] - x[starts], sizes)
    n_left, left = np.cumsum(n) - before(n), np.cumsum(total) - before(total)
    n_all, everything = (np.repeat(np.add.reduceat(x, starts), sizes) for x in (n, total))
    square = lambda total, n: (total / UNIT) ** 2 / (n + L2)
    n_right = n_all - n_left
    gain = square(left, n_left) + square(everything - left, np.maximum(n_right, 1)) - square(everything, n_all)
    gain = np.where((n_left >= min_leaf) & (n_right >= min_leaf), gain, 0)
    firsts = np.flatnonzero(np.diff(place, prepend=-1))
    top = np.repeat(np.maximum.reduceat(gain, firsts), np.diff(firsts, append=len(place))) if len(firsts) else gain
    order = np.flatnonzero((gain == top) & (gain > 1e-9))
    order = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
    return {"place": place[order], "input": run[order] % width, "cut": key[order] % MAX_BINS, "n_left": n_left[order], "left": left[order],
            "n_right": n_right[order], "right": (everything - left)[order]}


def fit_boosting(rows: DataFrame, prep: Preparation, rounds: int = ROUNDS, learning_rate: float = LEARNING_RATE, depth: int = MAX_DEPTH,
                 min_leaf: int = MIN_LEAF, segment: str = "segment", role: str = "role", target: str = TARGET) -> BoostedFit:
    """One boosted model for each segment with training rows, all fitted in the same Spark jobs.

    A leaf holds at least ``min_leaf`` training rows; a segment too small to be split predicts its mean.
    """
    width, numeric = len(prep.design_names), len(prep.numeric)
    fit = BoostedFit(prep, [], np.zeros(0), [], Trees.empty(0, 0, depth))
    train = fit.design(rows.where(F.col(role) == "train"), segment).select(F.col(segment).alias("segment"), F.col(target).alias("residual"), "_x")
    shares = F.array(*(F.lit(k / MAX_BINS) for k in range(1, MAX_BINS)))
    stats = (train.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("residual") * UNIT).cast("decimal(38,0)")).cast("double").alias("total"),
                                          *(F.percentile_approx(F.col("_x")[k], shares, 10_000).alias(f"edges{k}") for k in range(numeric)))
             .orderBy("segment").collect())
    fit.segments, fit.means = [r.segment for r in stats], np.array([r.total / UNIT / r.n for r in stats])
    fit.edges = [[np.unique(r[f"edges{k}"]) for k in range(numeric)] for r in stats]
    fit.trees = trees = Trees.empty(rounds, len(stats), depth)
    if not stats:
        return fit

    segments, means, edges = fit.segments, fit.means, fit.edges

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _numbers(batch.column("segment"), segments)
            parts = own, batch.column("residual").to_numpy() - means[own], binned(_matrix(batch.column("_x"), width), own, edges)
            yield pa.record_batch([pa.array([part.tobytes()]) for part in parts], names=["segment", "residual", "bins"])

    def arrays(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row.segment, np.int64), np.frombuffer(row.residual), np.frombuffer(row.bins, np.uint8).reshape(-1, width)

    def updated(grown: Trees):
        return lambda block: (block[0], block[1] - grown.added(block[0], block[2]), block[2])

    tasks = -(-sum(r.n for r in stats) // ROWS_PER_TASK)
    stored = materialize(train.repartition(tasks).mapInArrow(blocks, "segment binary, residual binary, bins binary"), "binned")
    state, older, since = stored.rdd.coalesce(tasks).map(arrays).persist(), [], 0
    can_split = np.array([r.n >= 2 * min_leaf for r in stats])
    for tree in range(rounds):
        if tree - since == ROUNDS_PER_BLOCK:
            older.append(state)
            state, since = state.map(updated(trees.part(slice(since, tree)))).persist(), tree
        open_nodes = np.zeros(trees.inputs.shape[1:], bool)
        open_nodes[:, 0] = can_split
        for _ in range(depth):
            if not open_nodes.any():
                break
            sums = state.map(_level_sums(trees.part(slice(since, tree + 1)), open_nodes)).treeReduce(added_sums)
            best = best_splits(*sums, width, min_leaf)
            own, node = np.divmod(best["place"], trees.inputs.shape[2])
            trees.inputs[tree, own, node], trees.cuts[tree, own, node] = best["input"], best["cut"]
            open_nodes[:] = False
            for child, side in ((1, "left"), (2, "right")):
                trees.values[tree, own, 2 * node + child] = learning_rate * best[side] / UNIT / (best[f"n_{side}"] + L2)
                open_nodes[own, 2 * node + child] = best[f"n_{side}"] >= 2 * min_leaf
        while older:
            older.pop().unpersist()
    state.unpersist()
    return fit
