"""Groups of documents whose sets of word shingles are similar (Jaccard join).

Every document is a set of hashed shingles.  Two sets of similarity t differ in
few members, so their smallest hashes (a prefix of each set) must largely agree:

* Equal sets are joined by a hash of the whole set; only one of each goes on.
* Each set lists a prefix that is longer than the usual prefix filter asks, by
  ``_spare_length``.  A pair then shares several listed shingles, not just one.
* Shingles that at most ``rare`` sets list are indexed alone; a pair is a candidate
  only if it shares as many of them as the longer prefix guarantees.
* Sets that list so many frequent shingles (long copied passages, large groups of near
  copies) that rare ones may not suffice are extended to all their shingles and indexed
  by combinations: the shingles are dealt into more parts than two similar sets
  can have differences, so some part holds the same combination in both.
* Candidates are compared on their whole sets, inside their group of candidates
  and in blocks.  Every link counts, as often as its sets have equals.

The bounds hold for every pair, so no link is lost, whatever the group sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.frames import release_shuffles, written
from pitpanel.llm.graph import components, in_blocks
from pitpanel.llm.words import by_bytes, hashed_texts, mixed, sequences

SLICE_BYTES = 4 << 20
_BIT_BYTES = 32 << 20
_CLASS = 1.3  # sizes of similar sets lie in one class or in neighbouring ones, as 1 / 0.8 < 1.3
_POSTINGS = "bucket int, kind int, tokens binary, docs binary, sizes binary, counts binary"


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``length``-word shingles of each text, A-Z in lower case.

    A shorter text has its whole word sequence as its one shingle; a text without words has none.
    """
    hashes, bounds = hashed_texts(texts, lower=True)
    runs, sets = sequences(hashes, length), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = runs[a:b - length + 1] if b - a >= length else sequences(hashes[a:b], b - a)[:b > a] + np.uint64(b - a)
        found = np.sort(found)
        sets.append(found[np.diff(found, prepend=~found[:1]) != 0])
    return sets


def _misses(n: int, percent: int) -> int:
    """How many members of a set of ``n`` a similar set can lack."""
    return n - -(-percent * n // 100)


def _spare_length(n: int, percent: int) -> int:
    return max(2, (_misses(n, percent) + 1) // 2)


def _sets(length: int, percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            found = shingle_sets(part.column("text"), length)
            keys = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in found]
            # A set of up to three has no similar set but its equals.
            prefixes = [x[:_misses(len(x), percent) + 1 + _spare_length(len(x), percent)].tobytes() if len(x) > 3 else None for x in found]
            yield pa.record_batch([part.column("doc"), pa.array([len(x) for x in found], pa.int64()), pa.array(keys, pa.binary()), pa.array(prefixes, pa.binary())],
                                  names=["doc", "n_shingles", "set_key", "prefix"])
    return sets


def _post(buckets: int, rare: int):
    """Prefixes to packed postings by bucket of their shingle; kind 1: known to be frequent."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x, np.uint64) for x in batch.column("prefix").to_pylist()]
            if not prefixes:
                continue
            n = [len(x) for x in prefixes]
            tokens = np.concatenate(prefixes)
            docs, sizes = (np.repeat(batch.column(c).to_numpy(), n) for c in ("doc", "n_shingles"))
            order = np.argsort(tokens)
            tokens, docs, sizes = tokens[order], docs[order], sizes[order].astype(np.int32)
            firsts = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
            counts = np.diff(firsts, append=len(tokens))
            frequent = np.repeat(counts > rare, counts)
            if frequent.any():
                yield _row(int(tokens[0] % np.uint64(buckets)), 1, tokens[frequent], docs[frequent], sizes[frequent], np.zeros(0, np.int32))
            # One posting stands for those of a shingle that is frequent here already, so that its bucket knows.
            sent = ~frequent
            sent[firsts] = True
            weights = np.ones(len(tokens), np.int32)
            weights[firsts] = np.where(counts > rare, counts, 1)
            tokens, docs, sizes, weights = (x[sent] for x in (tokens, docs, sizes, weights))
            bucket = (mixed(tokens) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, tokens, docs, sizes, weights = (x[order] for x in (bucket, tokens, docs, sizes, weights))
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
                yield _row(int(bucket[a]), 0, tokens[a:b], docs[a:b], sizes[a:b], weights[a:b])
    return post


def _row(bucket: int, kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([bucket], pa.int32()), pa.array([kind], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in columns)],
                           names=[x.split()[0] for x in _POSTINGS.split(", ")])


def _meet(rare: int, percent: int):
    """Postings of a bucket to pairs that share rare shingles (a, b, their sizes, how many), and to
    the sets that list frequent ones (a, null, its size, null, how many)."""
    def meet(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()

        def column(name, dtype, k):
            return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x.as_py(), dtype) for x, y in zip(table.column(name), kind) if y == k)])

        tokens, docs, sizes, weights = (column(c, t, 0) for c, t in (("tokens", np.uint64), ("docs", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        order = np.argsort(tokens)
        tokens, docs, sizes, weights = (x[order] for x in (tokens, docs, sizes, weights))
        run = np.cumsum(np.diff(tokens, prepend=~tokens[:1]) != 0) - 1
        total = np.bincount(run, weights)[run] if len(run) else run
        listed = (total > rare) & (weights == 1)
        frequent = np.concatenate([np.stack([docs, sizes], axis=1)[listed], np.stack([column("docs", np.int64, 1), column("sizes", np.int32, 1)], axis=1)])
        frequent, often = np.unique(frequent, axis=0, return_counts=True)
        several = (total > 1) & (total <= rare)
        run, docs, sizes = run[several], docs[several], sizes[several].astype(np.int64)
        pairs = [np.zeros((0, 4), np.int64)]
        for k in range(1, rare):
            i = np.flatnonzero(run[k:] == run[:-k])
            if not len(i):
                break
            # Texts that share an id are a pair too, ordered by size.
            a, b = np.where((docs[i] < docs[i + k]) | (docs[i] == docs[i + k]) & (sizes[i] < sizes[i + k]), (i, i + k), (i + k, i))
            close = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
            pairs.append(np.stack([docs[a], docs[b], sizes[a], sizes[b]], axis=1)[close])
        pairs = np.concatenate(pairs)
        pairs = pairs[np.lexsort(pairs.T)]
        firsts = np.flatnonzero(np.any(np.diff(pairs, axis=0, prepend=-1 - pairs[:1]) != 0, axis=1))
        shared = np.diff(firsts, append=len(pairs))
        names, none = ["a", "b", "size_a", "size_b", "shared"], pa.nulls(len(frequent), pa.int64())
        return pa.concat_tables([pa.table([*map(pa.array, pairs[firsts].T), pa.array(shared)], names=names),
                                 pa.table([pa.array(frequent[:, 0]), none, pa.array(frequent[:, 1]), none, pa.array(often)], names=names)])
    return meet


def part_combinations(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the shingles of each part; similar sets have one of them in common.

    The number of parts follows the size class, and so each set is dealt out for its own
    class and the next one.  A part may be empty; that says something only if so many are
    that two similar sets could differ in all others.
    """
    found, own = [], int(math.log(len(shingles), _CLASS))
    for size_class in (own, own + 1):
        most = int(2 * _CLASS ** (size_class + 1) * (100 - percent) / (100 + percent))
        part = (mixed(shingles + np.uint64(size_class)) % np.uint64(most + 2 + most // 8)).astype(np.int64)
        sums = mixed(np.arange(most + 2 + most // 8, dtype=np.uint64) + np.uint64(size_class << 32))
        np.add.at(sums, part, mixed(shingles))
        filled = np.bincount(part, minlength=len(sums)) > 0
        found.append(sums[filled] if filled.sum() > most else sums)
    return np.unique(np.concatenate(found)).view(np.int64)


def _combine(percent: int):
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part_combinations(np.frombuffer(x, np.uint64), percent) for x in batch.column("shingles").to_pylist()]
            if found:
                docs = np.repeat(batch.column("doc").to_numpy(), [len(x) for x in found])
                yield pa.record_batch([pa.array(np.concatenate(found)), pa.array(docs)], names=["combination", "doc"])
    return combine


def shared_members(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """How many members the two sets of each pair have in common; ``pairs`` are sorted by their first set.

    Members are numbered by the first set that holds them and kept as bits, so those of one set fill few words.
    """
    shared = np.zeros(len(pairs), np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, firsts, member, held = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    several = np.flatnonzero(held > 1)
    number = np.full(len(held), -1)
    number[several[np.argsort(firsts[several])]] = np.arange(len(several))
    member = number[member]
    owner, member = owner[member >= 0], member[member >= 0]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    cuts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
    runs = list(zip(pairs[cuts, 0].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(pairs)]))
    width = max(64, _BIT_BYTES // len(sets) // 64 * 64)
    for at in range(0, len(several), width):
        here = slice(*np.searchsorted(member, [at, at + width]))
        held = np.zeros((len(sets), min(width, -(-(len(several) - at) // 64) * 64)), bool)
        held[owner[here], member[here] - at] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for i, a, b in runs:
            filled = np.flatnonzero(bits[i])
            if len(filled):
                shared[a:b] += np.bitwise_count(bits[pairs[a:b, 1, None], filled] & bits[i, filled]).sum(axis=1, dtype=np.int64)
    return shared


def linked_sets(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest index that each set is connected with, by similar pairs of a left and a right set, and
    its number of links, each counted as often as the other set has ``copies``.

    The parity of a set's hashes in 1,024 slots bounds from below how many members two sets do not
    share, which rules out most pairs at once; all others are compared.
    """
    sizes = np.array([len(x) for x in sets])
    slots = np.stack([np.packbits((np.bincount((x & np.uint64(1023)).astype(np.int64), minlength=1024) & 1).astype(np.uint8)) for x in sets]).view(np.uint64)
    rights = np.flatnonzero(right)
    near_pairs = [np.zeros((0, 2), np.int64)]
    for at in np.array_split(np.flatnonzero(left), max(1, int(left.sum()) // 32)):
        apart = np.bitwise_count(slots[at][:, None] ^ slots[rights][None]).sum(axis=2, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[at][:, None] + sizes[rights][None])
        i, j = np.nonzero(near & (at[:, None] != rights[None]))
        near_pairs.append(np.stack([at[i], rights[j]], axis=1))
    pairs = np.concatenate(near_pairs)
    pairs = pairs[(pairs[:, 0] < pairs[:, 1]) | ~(left & right)[pairs].all(axis=1)]
    shared = shared_members(sets, pairs)
    a, b = pairs[100 * shared >= percent * (sizes[pairs].sum(axis=1) - shared)].T
    links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
    group, before = np.arange(len(sets)), None
    while not np.array_equal(before, group):
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
    return group, links.astype(np.int64)


def _verify(percent: int):
    def verify(table: pa.Table) -> pa.Table:
        # A text that occurs twice under one id is here twice.
        keys = table.column("set_key").to_pylist()
        table = table.take(pa.array(list({key: k for k, key in enumerate(keys)}.values())))
        docs, block, copies = (table.column(c).to_numpy() for c in ("doc", "block", "copies"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        group, links = linked_sets(sets, copies, block == table.column("left")[0].as_py(), block == table.column("right")[0].as_py(), percent)
        found = links > 0
        return pa.table({"a": docs[found], "b": docs[group[found]], "set_key": table.column("set_key").filter(pa.array(found)), "n": links[found]})
    return verify


def _whole_sets(length: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            sets = [x.tobytes() for x in shingle_sets(part.column("text"), length)]
            yield pa.record_batch([part.column("doc"), part.column("combine"), pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())],
                                  names=["doc", "combine", "set_key", "shingles"])
    return whole


def _spare(size: Column, percent: int) -> Column:
    """``_spare_length`` as a column."""
    return F.greatest(F.lit(2), F.floor((size - F.ceil(size * percent / 100) + 1) / 2))


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80, rare: int = 20, block_rows: int = 2000,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, n_shingles, component_id, n_links), for links of ``percent`` similarity or more.

    Two documents link when ``100 * shared shingles >= percent * all shingles`` of both; ``percent`` is
    at least 77.  ``component_id`` is the smallest id reachable by links, ``n_links`` counts the other rows
    with an id that are linked directly.  Documents without words link with nothing.  Rows that repeat an id
    share a component, as one document with several texts, but have their own links; a row without an id
    takes component and links of its equals, else null.  Other columns are ignored.
    """
    if not 77 <= percent <= 100:
        raise ValueError("percent must lie between 77 and 100")
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sets = written(texts.mapInArrow(_sets(length, percent), "doc long, n_shingles long, set_key binary, prefix binary"), "sets")
    equal = written(sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc").alias("same"), F.count("doc").alias("copies")), "equal")

    single = sets.where("prefix is not null").join(equal.select("set_key", F.col("same").alias("doc")), ["set_key", "doc"], "left_semi")
    met = written(single.select("doc", "n_shingles", "prefix").mapInArrow(_post(buckets, rare), _POSTINGS).groupBy("bucket")
                  .applyInArrow(_meet(rare, percent), "a long, b long, size_a long, size_b long, shared long"), "shared")
    release_shuffles(spark)
    # A similar pair shares more listed shingles than there are spare ones.  At least half of them are
    # rare, or else both sets list more than half as many frequent ones.
    least = 1 + F.ceil(_spare(F.least("size_a", "size_b"), percent) / 2)
    pairs = written(met.where("b is not null").groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= least).select("a", "b"), "pairs")
    many = met.where("b is null").groupBy("a", "size_a").agg(F.sum("shared").alias("n"))
    many = many.where(F.col("n") > F.floor(_spare(F.floor(F.col("size_a") * percent / 100), percent) / 2))
    wanted = many.select("a", F.lit(True).alias("combine")).union(pairs.select("a", F.lit(False))).union(pairs.select("b", F.lit(False)))
    wanted = wanted.groupBy(F.col("a").alias("doc")).agg(F.max("combine").alias("combine"))
    whole = written(texts.join(wanted, "doc").mapInArrow(_whole_sets(length), "doc long, combine boolean, set_key binary, shingles binary"), "whole")

    combined = written(whole.where("combine").mapInArrow(_combine(percent), "combination long, doc long"), "combinations")
    stars = combined.groupBy("combination").agg(F.min("doc").alias("b"), F.max("doc").alias("last"), F.count("*").alias("n")).where("n > 1")
    stars = combined.join(stars, "combination").where("doc <> b or b = last").select(F.col("doc").alias("a"), "b").distinct()

    candidates = components(pairs.union(stars)).withColumnRenamed("node", "doc").join(equal.withColumnRenamed("same", "doc"), "doc")
    dealt = written(in_blocks(candidates, ["component"], "doc", block_rows), "blocks")
    # Large groups need many copies of their sets.  Each turn makes about as many as there are sets.
    turns = max(1, -(-dealt.count() // max(1, whole.count())))
    turn, found = F.pmod(F.xxhash64("component", "left", "right"), F.lit(turns)), []
    for k in range(turns):
        compared = whole.drop("combine").join(dealt.where(turn == k), ["doc", "set_key"])
        found.append(written(compared.groupBy("component", "left", "right").applyInArrow(_verify(percent), "a long, b long, set_key binary, n long"), "similar"))
        release_shuffles(spark)
    links = reduce(DataFrame.union, found)
    groups = equal.join(links.groupBy("set_key").agg(F.sum("n").alias("n")), "set_key", "left").join(components(links.select("a", "b").where("a <> b")).withColumnRenamed("node", "same"), "same", "left")
    groups = groups.select("set_key", F.coalesce("component", "same").alias("component"), F.when(F.col("same").isNotNull(), F.coalesce("n", F.lit(0)) + F.col("copies")).alias("n"))
    own = F.col("doc").isNotNull().cast("long")
    return (sets.select("doc", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select(F.col("doc").alias(id_column), "n_shingles", F.coalesce("component", "doc").alias("component_id"), F.when(F.col("set_key").isNull(), F.lit(0)).otherwise(F.col("n") - own).cast("long").alias("n_links")))
