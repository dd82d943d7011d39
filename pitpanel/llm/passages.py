"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document.  A word goes when a
window covers it whose word sequence also starts in a document with a smaller
id; all windows are judged on the input texts.

Consecutive windows that share a minimiser (their smallest hashed word pair)
travel together as one packed string of word codes to the bucket of that
minimiser, so each word is sent about three times instead of thirteen.  Equal
windows have equal minimisers and so meet in one bucket, where sorting puts them
side by side.  Before anything is sent, each slice of the input settles the
windows that repeat inside it: a passage that a third of all documents hold
reaches its bucket once per slice, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.frames import release_shuffles, spare, written
from pitpanel.llm.words import by_bytes, hashed_texts, sequences

SLICE_BYTES = 6 << 20
_LAST = np.iinfo(np.int64).max
_PACKED = "bucket int, docs binary, checks binary, firsts binary, counts binary, words binary"
_SPANS = "doc long, check long, first long, last long"


def _starts_earlier(codes: np.ndarray, at: np.ndarray, docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the windows that begin at ``at``: is the same word sequence in a window of a
    smaller document, and does the window belong to the smallest such document?"""
    keys = sequences(codes.astype(np.uint64), window)[at]
    by_doc = np.argsort(docs, kind="stable")
    order = by_doc[np.argsort(keys[by_doc], kind="stable")]
    new = np.ones(len(at), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    same = np.flatnonzero(~new)
    a, b = at[order[same]], at[order[same - 1]]
    if any((codes[a + k] != codes[b + k]).any() for k in range(window)):  # two sequences share a key
        order = np.lexsort((docs, *(codes[at + k] for k in range(window))))
        new[1:] = np.any([codes[at[order[1:]] + k] != codes[at[order[:-1]] + k] for k in range(window)], axis=0)
    first = docs[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    repeated = np.zeros(len(at), bool)
    repeated[order] = docs[order] > first
    return repeated, ~repeated


def _runs(chosen: np.ndarray, *changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of chosen windows in which nothing changes."""
    new = chosen.copy()
    new[1:] &= np.any([~chosen[:-1], *(c[1:] != c[:-1] for c in changes)], axis=0)
    firsts = np.flatnonzero(new)
    return firsts, np.bincount(np.cumsum(new)[chosen] - 1, minlength=len(firsts)) if len(firsts) else firsts


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling the span."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _pack(window: int, buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            hashes, bounds = hashed_texts(part.column("text"))
            codes = hashes.astype(np.uint32)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(row[window - 1:] == row[:len(row) - window + 1]) if len(row) >= window else np.zeros(0, int)
            if not len(at):
                continue
            docs, checks = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "check"))
            row = row[at]
            repeated, sent = _starts_earlier(codes, at, docs[row], window)
            pairs = sequences(codes.astype(np.uint64), 2)
            least = _smallest(pairs, window - 1)[at]

            def columns(firsts, counts):
                r = row[firsts]
                return docs[r], checks[r], at[firsts] - bounds[r], counts

            firsts, counts = _runs(repeated, row)
            if len(firsts):
                found = [x.astype(np.int64).tobytes() for x in columns(firsts, counts)]
                yield pa.record_batch([pa.array([int(docs[0] % buckets)], pa.int32()), *([x] for x in found), pa.array([None], pa.binary())], names=_names(_PACKED))
            firsts, counts = _runs(sent, row, least)
            bucket = (least[firsts] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            firsts, counts, bucket = firsts[order], counts[order], bucket[order]
            lengths = counts + window - 1
            ends = np.cumsum(lengths)
            words = codes[np.repeat(at[firsts] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends, kept = np.concatenate([[0], ends]), columns(firsts, counts)
            rows = [(int(bucket[a]), *(x[a:b].astype(t).tobytes() for x, t in zip(kept, (np.int64, np.uint32, np.int32, np.int32))), words[ends[a]:ends[b]].tobytes())
                    for a, b in zip(cuts, [*cuts[1:], len(bucket)])]
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)], names=_names(_PACKED))
    return pack


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _judge(window: int):
    def joined(table: pa.Table, column: str, kind) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in table.column(column).to_pylist())])

    def spans(docs, checks, firsts, counts) -> pa.Table:
        return pa.table([pa.array(x.astype(np.int64)) for x in (docs, checks, firsts, firsts + counts + window - 2)], names=_names(_SPANS))

    def judge(table: pa.Table) -> pa.Table:
        travelled = pc.is_valid(table.column("words"))
        done, table = table.filter(pc.invert(travelled)), table.filter(travelled)
        settled = spans(*(joined(done, c, np.int64) for c in ("docs", "checks", "firsts", "counts")))
        docs, checks = joined(table, "docs", np.int64), joined(table, "checks", np.uint32)
        firsts, counts, codes = joined(table, "firsts", np.int32), joined(table, "counts", np.int32), joined(table, "words", np.uint32)
        if not len(docs):
            return settled
        before = np.cumsum(counts) - counts
        run = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(run)) - before[run]
        at = inside + (before + np.arange(len(counts)) * (window - 1))[run]
        repeated, _ = _starts_earlier(codes, at, docs[run], window)
        new, n = _runs(repeated, run)
        r = run[new]
        return pa.concat_tables([settled, spans(docs[r], checks[r], firsts[r] + inside[new], n)])
    return judge


def repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word spans that an earlier document holds: (doc, check, first, last), both ends included.

    ``check`` is the CRC-32 of the text the span lies in.  Spans of one document may overlap.
    A null id counts as the largest one; null texts have no words.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(_LAST))).alias("doc"),
                        F.crc32(text_column).alias("check"), F.col(text_column).alias("text")).where("text is not null")
    return texts.mapInArrow(_pack(window, buckets), _PACKED).groupBy("bucket").applyInArrow(_judge(window), _SPANS)


def _cut(text_column: str, firsts: str, lasts: str, kept: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text_column, SLICE_BYTES):
            texts, n_words, n_removed = [], [], []
            columns = (part.column(c).to_pylist() for c in (firsts, lasts))
            for text, a, b in zip(part.column(text_column).cast(pa.large_binary()).to_pylist(), *columns):
                words = (text or b"").split()
                n_words.append(len(words))
                if a:
                    covered = np.zeros(len(words) + 1, np.int32)
                    np.add.at(covered, a, 1)
                    np.subtract.at(covered, np.add(b, 1), 1)
                    words = [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]
                n_removed.append(n_words[-1] - len(words))
                texts.append(None if text is None else b" ".join(words))
            new = {text_column: pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.record_batch([new[c] if c in new else part.column(c) for c in kept], names=kept)
    return cut


def without_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each text cut down to the words it does not repeat, joined by one space.

    Adds ``n_words`` and ``n_removed`` (input columns of these names are replaced).  A null
    text stays null with 0 words; a text may become empty.  Rows that repeat an id do not
    take words from each other; a null id counts as larger than every other.
    """
    spans = written(repeated_passages(docs, window, id_column, text_column), "passages")
    release_shuffles(docs.sparkSession)
    doc, check, firsts, lasts = (spare(docs, c) for c in ("at_doc", "at_check", "firsts", "lasts"))
    spans = spans.groupBy(F.col("doc").alias(doc), F.col("check").alias(check)).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    spans = spans.select(doc, check, F.col("spans.first").alias(firsts), F.col("spans.last").alias(lasts))
    same = (F.coalesce(docs[id_column].cast("long"), F.lit(int(_LAST))) == spans[doc]) & (F.crc32(docs[text_column]) == spans[check])
    joined = docs.drop("n_words", "n_removed").join(spans, same, "left").drop(doc, check)
    kept = [c for c in joined.columns if c not in (firsts, lasts)] + ["n_words", "n_removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name in kept)
    return joined.mapInArrow(_cut(text_column, firsts, lasts, kept), f"{schema}, n_words long, n_removed long")
