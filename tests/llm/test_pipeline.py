"""Stages of the corpus pipeline on invented documents with planted copies and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(99, 20)
    texts = {1: prose(1), 2: prose(1), 3: prose(1) + " more", 4: prose(4) + " " + shared, 5: prose(5) + " " + shared, 6: "", 7: None, 8: "junk# " * 60}
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in texts.items()]
    rows += [rows[0], (None, prose(1), None, None, 0), (None, None, None, None, None)]
    rows += [(k, prose(k) if k % 2 else "junk# " * (50 + k % 7), "en", "ab"[k % 2], 1) for k in range(100, 300)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_one_document_of_each_group_stays(spark, docs):
    got = Counter(r.doc_id for r in pipeline.one_of_each_group(spark, docs.where("doc_id < 9 or doc_id is null"), "").collect())
    assert got == {1: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, None: 2}


def test_passages_of_earlier_documents_go(spark, docs):
    got = {r.doc_id: r for r in pipeline.own_passages(spark, docs.where("doc_id in (4, 5, 6, 7)"), "").collect()}
    assert got[4].text == prose(4) + " " + prose(99, 20) and got[5].text == prose(5) and got[5].n_chars == len(prose(5))
    assert (got[6].text or "") == (got[7].text or "") == ""


def test_mix_and_ids(spark, docs):
    some = docs.where("doc_id between 101 and 300 and doc_id % 2 = 1 or doc_id = 4")
    mixed = pipeline.weighted_mix(spark, some, "")
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(times.values()) <= 2 and len(times) > 50
    ids = pipeline.token_ids(spark, docs, "")
    assert ids.count() == docs.count() and ids.columns == ["doc_id", "lang", "source", "ids"]


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(100, 300)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert len(kept & set(range(101, 300, 2))) > 60 and not kept & set(range(100, 300, 2)) and not kept & {2, 3, 8}
    empty = tmp_path / "empty"
    docs.where("false").write.parquet(str(empty / "documents.parquet"))
    labels.where("false").write.parquet(str(empty / "labels.parquet"))
    assert pipeline.run(spark, str(empty)).count() == 0
