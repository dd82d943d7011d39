"""Ranked lexical search over an index stratified by document length.

The score of a term in a document depends on how often the document has it (tf) and on the
document's length normaliser m, a whole number.  Documents of equal m form a stratum, and within a
stratum a term's postings are grouped by tf, so each impact is computed once per group.  The first
group of a term has its highest impact in the stratum; their weighted sum over a query's terms
bounds every score there.  A query visits strata by falling bound and stops at the first that
cannot reach its k-th best score.  All scores are whole numbers, equal on every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitpanel.llm.frames import release_shuffles, written
from pitpanel.llm.words import by_bytes, word_hashes

SLICE_BYTES, INDEX_POSTINGS, BLOCK_TERMS = 4 << 20, 2_000_000, 1_000_000
# ASCII digits and letters (in lower case) and all bytes of longer characters belong to terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in a row, and the bounds of each text among them; null has none."""
    parts = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    hashes, starts = word_hashes(b" ".join(parts).translate(_TERM_BYTES))
    return hashes, np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in parts]))


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one unit of weight adds to the score of a document that has the term ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of all pairs, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class StratifiedIndex:
    """Postings of some documents by term, stratum and falling tf."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        self.ids = ids
        norms, stratum = np.unique(m, return_inverse=True)
        self.strata = len(norms)
        doc = np.repeat(np.arange(len(ids)), sizes)
        run = terms.astype(np.int64) * self.strata + stratum[doc]
        order = np.lexsort((-tf, run))
        self.doc, run, tf = doc[order], run[order], tf[order].astype(np.int64)
        new_run = np.diff(run, prepend=-1) != 0
        groups = np.flatnonzero(new_run | (np.diff(tf, prepend=0) != 0))
        impacts = impact(tf[groups], norms[run[groups] % self.strata])
        self.impact = np.repeat(impacts, np.diff(groups, append=len(run))).astype(float)
        self.starts = np.flatnonzero(new_run)
        self.sizes = np.diff(self.starts, append=len(run))
        self.stratum, self.highest = run[self.starts] % self.strata, self.impact[self.starts]
        self.first = np.searchsorted(run[self.starts], np.arange(n_terms + 1) * self.strata)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents whose score is at least ``least`` and above 0."""
        counts = self.first[terms + 1] - self.first[terms]
        runs, weight = ranges(self.first[terms], counts), np.repeat(weights, counts)
        bounds = np.bincount(self.stratum[runs], weight * self.highest[runs], self.strata)
        order, scores, at, step = np.argsort(-bounds), np.zeros(len(self.ids)), 0, 1
        while at < self.strata and bounds[order[at]] >= max(least, 1):
            visited = np.zeros(self.strata, bool)
            visited[order[at:at + step]] = True
            own = visited[self.stratum[runs]]
            postings = ranges(self.starts[runs[own]], self.sizes[runs[own]])
            scores += np.bincount(self.doc[postings], np.repeat(weight[own], self.sizes[runs[own]]) * self.impact[postings], len(scores))
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
            at, step = at + step, step * 2
        found = np.flatnonzero(scores >= max(least, 1))
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def _postings(vocabulary):
    """Length of each document in terms, and which terms of the vocabulary it has how often."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for part in by_bytes(batches, "text", SLICE_BYTES):
            hashes, bounds = term_hashes(part.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            held = known[place] == hashes
            doc = np.repeat(np.arange(part.num_rows), np.diff(bounds))[held]
            keys, tf = np.unique(doc * len(known) + place[held], return_counts=True)
            cuts = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * len(known)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (keys % len(known), tf)]
            yield pa.record_batch([part.column("id"), pa.array(np.diff(bounds)), *lists], names=["id", "length", "terms", "tf"])
    return postings


def _search(queries, n_terms: int, k: int):
    """The best documents of the task for each query, from rows sorted by m; equal rows in a row count once."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.value)

        def add(rows: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(rows).combine_chunks()
            lists = [table.column(c).combine_chunks() for c in ("terms", "tf")]
            sizes = lists[0].value_lengths().to_numpy()
            index = StratifiedIndex(*(table.column(c).to_numpy() for c in ("id", "m")), sizes, *(x.flatten().to_numpy() for x in lists), n_terms)
            for q, (_, terms, weights) in enumerate(queries.value):
                ids, scores = best[q]
                more = index.best(terms, weights, k, scores[-1] if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]

        rows, held, last = [], 0, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("m", "id", "spread")], axis=1)
            fresh = np.append(last is None or (keys[:1] != last).any(), (keys[1:] != keys[:-1]).any(axis=1))
            batch, last = batch.filter(pa.array(fresh)), keys[-1]
            rows.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= INDEX_POSTINGS:
                add(rows)
                rows, held = [], 0
        if rows:
            add(rows)
        for (item, *_), (ids, scores) in zip(queries.value, best):
            yield pa.record_batch([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores.astype(np.int64))], names=["item", "id", "score"])
    return search


def _item_blocks(items: DataFrame, most: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their term hashes, in lists that hold about ``most`` terms."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append((row.item, term_hashes(pa.array([row.text], pa.string()))[0]))
        held += len(block[-1][1])
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def _ranked_block(docs: DataFrame, block: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    if not len(vocabulary):
        return spark.createDataFrame([], "item long, id long, score long")
    postings = written(docs.mapInArrow(_postings(spark.sparkContext.broadcast(vocabulary)), "id long, length long, terms array<int>, tf array<int>"), "postings")
    n, total = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(vocabulary))
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held])
    queries = []
    for item, terms in block:
        places, repeats = np.unique(np.searchsorted(vocabulary, terms), return_counts=True)
        queries.append((item, places, (repeats * weight[places]).astype(float)))

    m = F.expr(f"25 + (75 * length * {n}L) div {max(total, 1)}L")
    found = postings.where("id is not null and size(terms) > 0").withColumn("m", m).withColumn("spread", F.xxhash64("id", "terms", "tf"))
    strata = found.drop("length").repartitionByRange("m", "spread").sortWithinPartitions("m", "id", "spread")
    return strata.mapInArrow(_search(spark.sparkContext.broadcast(queries), len(vocabulary), k), "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS,
                     id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The ``k`` documents that match each item best: (item_id, rank, doc_id, score), equal scores by ascending id.

    Terms are runs of ASCII letters (in lower case), ASCII digits and all other characters beyond ASCII; whole
    texts count, and null has none.  A document matches with a score above 0.  Documents without an id count for
    the statistics only.  Rows that repeat an id and its text are found once; an item that comes twice counts
    with its first text in order.  Items without an id or without terms match nothing.  The driver holds the
    terms of about ``block_terms`` words of items at a time, and each such block reads the documents once.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text")).where("item is not null")
    found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for block in _item_blocks(asked.groupBy("item").agg(F.min("text").alias("text")), block_terms):
        found = found.union(written(_ranked_block(texts, block, k), "ranked"))
        release_shuffles(docs.sparkSession)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
