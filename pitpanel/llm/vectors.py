"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared within their label only.  Each vector lives in the cell of its nearest
centre.  A pair over the similarity bound may lie on both sides of a border.  Its unit vectors are
at most ``chord`` apart, so one of them is at most half of that from the plane between the two
centres.  So each vector also visits the cells whose border is that near, and no link is lost,
however the centres fell.  A pair that meets in both cells counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.frames import written
from pitpanel.llm.graph import components, in_blocks

_SLACK = 1e-9  # for rounding at the borders


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centres of spherical k-means over the unit vectors of ``sample``."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _assign(centres, bound: float):
    """Vectors to one row per cell they live in or visit.  Other lengths than the centres' share a cell each."""
    reach = math.sqrt(2 - 2 * bound) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = centres.value
        # Distances of unit vectors from their products, rounded up: too near a border costs a visit, too far a link.
        apart = np.sqrt(np.maximum(2 - 2 * (middle @ middle.T), 0) + 1e-14)
        for batch in batches:
            lists = batch.column("embedding")
            lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
            fits = lengths == middle.shape[1]
            rows, cells, own, near = np.flatnonzero(~fits), -lengths[~fits], -lengths, np.zeros((len(lists), 0), bool)
            if fits.any():
                closeness = _unit(_matrix(lists.filter(pa.array(fits)))) @ middle.T
                own[fits] = np.argmax(closeness, axis=1)
                lead = closeness[np.arange(len(closeness)), own[fits]][:, None] - closeness
                near = np.zeros((len(lists), len(middle)), bool)
                near[fits] = lead <= reach * apart[own[fits]] + _SLACK
                r, c = np.nonzero(near)
                rows, cells = np.concatenate([rows, r]), np.concatenate([cells, c])
            part = batch.take(pa.array(rows))
            masks = pa.array([x.tobytes() for x in np.packbits(near, axis=1)[rows]], pa.binary())
            yield pa.record_batch([*part.columns, pa.array(cells), pa.array(own[rows]), masks], names=[*part.schema.names, "cell", "own", "cells"])
    return assign


def _compare(bound: float):
    """Links of the vectors of two blocks of a cell: how many, and the smallest id each is connected with."""
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, own, block = (table.column(c).to_numpy() for c in ("same", "copies", "own", "block"))
        vectors, cell = _unit(_matrix(table.column("embedding").combine_chunks())), table.column("cell")[0].as_py()
        left, right = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("left", "right"))
        linked = vectors[left] @ vectors[right].T >= bound
        linked &= ids[left][:, None] != ids[right][None]
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        a, b, linked = left[rows], right[columns], linked[np.ix_(rows, columns)]
        counted = linked.copy()
        if cell >= 0 and len(rows):
            cells = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in table.column("cells").to_pylist()]), axis=1).astype(bool)
            at_home = own == cell
            # A pair of a resident and a visitor also meets in the visitor's cell if the resident visits that.
            elsewhere = np.where(at_home[a][:, None], cells[a][:, own[b]] & (own[b] < cell)[None], cells[b][:, own[a]].T & (own[a] < cell)[:, None])
            counted &= (at_home[a][:, None] | at_home[b][None]) & ((own[a][:, None] == own[b][None]) | ~elsewhere)
        counts = np.zeros(len(ids), np.int64)
        counts[a] = counted @ copies[b]
        if block[left[0]] != block[right[0]]:
            counts[b] = counted.T @ copies[a]
        root = ids.copy()
        before = None
        while len(rows) and not np.array_equal(before, root):
            before = root.copy()
            root[a] = np.minimum(root[a], np.where(linked, root[b][None], root[a][:, None]).min(axis=1))
            root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], root[b][None]).min(axis=0))
        found = (counts > 0) | (root != ids)
        return pa.table({"a": ids[found], "b": root[found], "n": counts[found]})
    return compare


def near_vectors(vectors: DataFrame, bound: float = 0.98, sample_rows: int = 20_000, block_rows: int = 2000,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Two vectors link when their labels are equal and not null and their cosine is ``bound`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the one vector to keep of each group.  Vectors that are null,
    empty or zero, or hold null, NaN or infinite parts, link with nothing.  Equal vectors are
    compared once and counted as often as they occur, rows that repeat an id included.

    The centres are fitted on ``sample_rows`` vectors, those with the smallest hashes of their ids; their
    number grows with the square root of the number of vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    single = written(rows.where(usable & F.col("id").isNotNull()).groupBy("label", "embedding").agg(F.min("id").alias("same"), F.count("*").alias("copies")), "vectors")

    n = single.count()
    sample = single.orderBy(F.xxhash64("same"), "same").limit(sample_rows).select("embedding").toPandas()["embedding"]
    length = int(sample.map(len).mode().max()) if n else 1
    sample = _unit(np.stack([x for x in sample if len(x) == length])) if n else np.ones((1, 1))
    centres = spark.sparkContext.broadcast(cell_centres(sample, math.ceil(math.sqrt(n) / 16) or 1))

    types = dict(single.dtypes)
    dealt = single.mapInArrow(_assign(centres, bound), f"label {types['label']}, embedding {types['embedding']}, same {types['same']}, copies long, cell long, own long, cells binary")
    dealt = in_blocks(written(dealt, "cells"), ["label", "cell"], "same", block_rows)
    links = written(dealt.groupBy("label", "cell", "left", "right").applyInArrow(_compare(bound), "a long, b long, n long"), "near")

    counts = links.groupBy(F.col("a").alias("same")).agg(F.sum("n").alias("n"))
    groups = single.join(counts, "same", "left").join(components(links.select("a", "b").where("a <> b")).withColumnRenamed("node", "same"), "same", "left")
    groups = groups.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "same").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return (rows.join(groups, ["label", "embedding"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
