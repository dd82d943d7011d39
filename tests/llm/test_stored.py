"""What large inputs store: each document's terms once, and the copies of a large group in turns."""

from __future__ import annotations

from pitpanel.llm import jaccard


def _names(monkeypatch, module):
    names, written = [], module.written
    monkeypatch.setattr(module, "written", lambda df, name: names.append(name) or written(df, name))
    return names


def test_large_groups_are_compared_in_turns(spark, monkeypatch):
    names = _names(monkeypatch, jaccard)
    texts = [" ".join([*(f"w{k}" for k in range(80)), f"end{i}"]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard.similar_documents(docs, block_rows=5).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 29)}
    assert names.count("similar") > 1
