"""Sums of products of all pairs of design columns, for every segment in one aggregate.

A row has few numbers and one category per categorical input, however many categories there are.  Only
the products that are not zero are added up, first in each task with NumPy and then by Spark, so neither
the plan nor the work grows with the square of the number of categories.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Products:
    """Sums of one segment over its rows: of each pair among 1, the design columns and the target."""

    segment: str
    total: np.ndarray

    @property
    def mean_target(self) -> float:
        return float(self.total[0, -1] / self.total[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.total[0, 1:-1] / self.total[0, 0]

    def centred(self) -> np.ndarray:
        """Products of the deviations from the mean, the target last."""
        return self.total[1:, 1:] - np.outer(self.total[0, 1:], self.total[0, 1:]) / self.total[0, 0]


def _task_sums(categories: list[list[str]], numeric: int):
    firsts = np.cumsum([1 + numeric, *map(len, categories)])
    places = [*range(1 + numeric), int(firsts[-1])]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column("segment").dictionary_encode()
            segment, found = named.indices.to_numpy().astype(np.int64), []
            x = batch.column("x").flatten().to_numpy().reshape(-1, numeric + 1).T
            dense = [np.ones(batch.num_rows), *x]
            codes = [pc.fill_null(pc.index_in(batch.column(f"c{k}"), pa.array(known, pa.string())), -1).to_numpy().astype(np.int64) for k, known in enumerate(categories)]

            def add(i, j, owner, total) -> None:
                found.append((owner, np.broadcast_to(i, len(owner)), np.broadcast_to(j, len(owner)), total))

            for a, b in combinations_with_replacement(range(len(dense)), 2):
                add(places[a], places[b], np.arange(len(named.dictionary)), np.bincount(segment, dense[a] * dense[b], len(named.dictionary)))
            for first, code, known in zip(firsts, codes, categories):
                held = code >= 0
                cells, own = np.unique(segment[held] * len(known) + code[held], return_inverse=True)
                owner, column = np.divmod(cells, max(1, len(known)))
                for place, values in zip(places, dense):
                    add(place, first + column, owner, np.bincount(own, values[held], len(cells)))
                add(first + column, first + column, owner, np.bincount(own, minlength=len(cells)))
            for a, b in combinations(range(len(codes)), 2):
                held, width = (codes[a] >= 0) & (codes[b] >= 0), max(1, len(categories[b]))
                cells, n = np.unique((segment[held] * len(categories[a]) + codes[a][held]) * width + codes[b][held], return_counts=True)
                both, right = np.divmod(cells, width)
                owner, left = np.divmod(both, max(1, len(categories[a])))
                add(firsts[a] + left, firsts[b] + right, owner, n)
            owner, i, j, total = map(np.concatenate, zip(*found))
            yield pa.record_batch([named.dictionary.take(pa.array(owner)), pa.array(i.astype(np.int64)), pa.array(j.astype(np.int64)), pa.array(total.astype(float))], names=["segment", "i", "j", "total"])

    return sums


def cross_products(rows: DataFrame, categories: list[list[str]], numeric: int) -> list[Products]:
    """The sums of each segment, from rows with ``segment``, ``x`` and the categories ``c0``, ``c1``, ...

    ``x`` holds the numeric inputs and then the target.  The driver gets the sums only.
    """
    partial = rows.mapInArrow(_task_sums(categories, numeric), "segment string, i long, j long, total double")
    table = partial.groupBy("segment", "i", "j").agg(F.sum("total").alias("total")).toArrow()
    named = table.column("segment").combine_chunks().dictionary_encode()
    i, j, total = (table.column(c).to_numpy() for c in ("i", "j", "total"))
    size, order = 2 + numeric + sum(map(len, categories)), np.argsort(named.indices.to_numpy(), kind="stable")
    cuts = np.searchsorted(named.indices.to_numpy()[order], np.arange(len(named.dictionary) + 1))
    found = []
    for name, a, b in zip(named.dictionary.to_pylist(), cuts[:-1], cuts[1:]):
        own, matrix = order[a:b], np.zeros((size, size))
        matrix[i[own], j[own]] = matrix[j[own], i[own]] = total[own]
        found.append(Products(name, matrix))
    return sorted(found, key=lambda p: p.segment)
