"""Quality scores of documents: random-indexing word vectors and a small network.

Every word has one of ``SLOTS`` context vectors: the sum of the fixed random vectors of the
words found near it in any document, labelled or not.  A document is described by the mean and spread of the vectors of all its
words, how far they point the same way, how often a word follows itself, and its length.  A
network with one hidden layer turns that into a probability, and a temperature fitted on rows
that the network has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.frames import written
from pitpanel.llm.words import by_bytes, hashed_texts

SLOTS, SIZE, HIDDEN = 1 << 15, 32, 32
SLICE_BYTES = 4 << 20
_PARTS = [f"part{k}" for k in range(SIZE)]


def _random_vectors() -> np.ndarray:
    rng = np.random.default_rng(7)
    return (rng.integers(-1, 2, (SLOTS, SIZE)) * (rng.random((SLOTS, SIZE)) < 0.4)).astype(np.int8)


def _documents(texts: pa.Array) -> list[np.ndarray]:
    hashes, bounds = hashed_texts(texts)
    slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
    return [slots[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the random vectors of the words up to two places away: one row per slot that the task's texts fill."""
    # Slot SLOTS stands for no word: two of them between documents keep their words apart.
    vectors, gap = np.concatenate([_random_vectors(), np.zeros((1, SIZE), np.int8)]), np.full(2, SLOTS)
    total = np.zeros((SLOTS + 1, SIZE), np.int64)
    for part in by_bytes(batches, "text", SLICE_BYTES):
        words = np.concatenate([gap, *(x for found in _documents(part.column("text")) for x in (found, gap))]).astype(np.uint16)
        for at in range(2, len(words) - 2, 1 << 16):
            end = min(at + (1 << 16), len(words) - 2)
            near = sum(vectors[words[at + k:end + k]] for k in (-2, -1, 1, 2))
            order = np.argsort(words[at:end], kind="stable")
            slots, firsts = np.unique(words[at:end][order], return_index=True)
            total[slots] += np.add.reduceat(near[order], firsts, axis=0, dtype=np.int64)
    filled = np.flatnonzero(total[:SLOTS].any(axis=1))
    yield pa.record_batch([pa.array(filled), *map(pa.array, total[filled].T)], names=["slot", *_PARTS])


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Context vector of each slot over all ``docs``, of length 1, or 0 for slots without context.

    The sums are whole numbers, so the order in which they are added up does not matter.
    """
    sums = docs.select(F.col(text_column).alias("text")).mapInArrow(_contexts, ", ".join(f"{c} long" for c in ["slot", *_PARTS]))
    sums = sums.groupBy("slot").agg(*(F.sum(c).alias(c) for c in _PARTS)).toPandas()
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    found = sums[_PARTS].to_numpy(np.float64)
    vectors[sums["slot"].to_numpy(np.int64)] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)
    return vectors


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Description of one document by the vectors of all its words; zeros without words."""
    total, squares = np.zeros(SIZE), np.zeros(SIZE)
    for at in range(0, len(words), 1 << 16):
        found = vectors[words[at:at + (1 << 16)]]
        total += found.sum(axis=0)
        squares += np.einsum("ij,ij->j", found, found)
    n = max(1, len(words))
    mean = total / n
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n
    return np.concatenate([mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), [np.linalg.norm(mean), repeats, np.log1p(len(words)) / 10]])


class Network:
    """Two-layer network on standardised inputs, trained with Adam on the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, seed: int = 0):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        fit, rest = order[len(x) // 5:], order[:len(x) // 5]
        self.middle, self.spread, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        width = x.shape[1]
        self.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        means, squares, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        z = (x - self.middle) / self.spread
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(fit), -(-len(fit) // 256)):
                step += 1
                for k, g in enumerate(self._gradients(z[rows], y[rows])):
                    means[k] = 0.9 * means[k] + 0.1 * g
                    squares[k] = 0.999 * squares[k] + 0.001 * g**2
                    self.weights[k] = self.weights[k] - 0.01 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
        choices = np.geomspace(0.25, 8, 61)
        logits = self._logits(z[rest])
        losses = [np.logaddexp(0, np.where(y[rest] == 1, -logits, logits) / t).sum() for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def _logits(self, z: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(z @ a + b, 0) @ c + d

    def _gradients(self, z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        a, b, c, d = self.weights
        hidden = np.maximum(z @ a + b, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y) / len(y)
        back = np.outer(error, c) * (hidden > 0)
        return z.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits((x - self.middle) / self.spread) / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000, label_column: str = "quality",
                id_column: str = "doc_id", text_column: str = "text") -> tuple[np.ndarray, Network | None]:
    """Word vectors of all ``docs``, and a network that learned from at most ``most`` labelled ones.

    The labelled documents are those with the smallest hashes of their ids.  Rows with a null id or label
    are left out.  With no labelled document at all, the network is None.
    """
    spark = docs.sparkSession
    chosen = (labels.select(F.col(id_column).alias("doc"), F.col(label_column).cast("double").alias("label")).where("doc is not null and label is not null")
              .orderBy(F.xxhash64("doc"), "doc", "label").limit(most).dropDuplicates(["doc"]))
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    sample = written(texts.join(chosen, "doc"), "labelled").coalesce(4)
    vectors = word_vectors(docs, text_column)
    shared = spark.sparkContext.broadcast(vectors)
    rows = sample.mapInArrow(_pool(shared, ["doc", "label"]), "doc long, label double, pooled array<double>").orderBy(F.xxhash64("doc"), "doc").toPandas()
    if not len(rows):
        return vectors, None
    return vectors, Network(np.stack(rows["pooled"]), rows["label"].to_numpy())


def _pool(vectors, kept: list[str]):
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            found = [pooled(words, vectors.value) for words in _documents(part.column("text"))]
            yield pa.record_batch([*(part.column(c) for c in kept), pa.array(found, pa.list_(pa.float64()))], names=[*kept, "pooled"])
    return pool


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, Network | None], text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts get the score of a document without words.  A model that saw no label
    scores 0.5 throughout.  An input column called ``score`` is replaced.
    """
    vectors, network = model
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text_column, SLICE_BYTES):
            found = np.stack([pooled(words, shared.value) for words in _documents(part.column(text_column))])
            scores = network.scores(found) if network else np.full(len(found), 0.5)
            yield pa.record_batch([*(part.column(c) for c in kept), pa.array(scores)], names=[*kept, "score"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c in kept)
    return docs.mapInArrow(score, f"{schema}, score double")
