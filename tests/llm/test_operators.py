"""Corpus operators against brute force on small invented rows, odd rows included."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pitpanel.llm import chat, frames, graph, jaccard, mixing, passages, pieces, quality, tokens, urls, vectors

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, source string, n_tokens string, score string, bucket int"


def words(n, seed, vocabulary=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, one long text, empty and null ones."""
    base, passage = words(80, 1), words(30, 2)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:70] + ["new"] + base[71:]), " ".join(base[5:] + ["x"]),
             " ".join(words(20, 3) + passage + words(20, 4)), " ".join(words(9, 5) + passage), "\t ".join(passage), None, "", " \n ",
             "a b", "a b", "one", "again " * 60, " ".join(words(5000, 6, 900)), " ".join(words(5000, 6, 900)[:4800]), "Ünï\u00a0code\u2003words é 日本 <s> ▁ "]
    return [(k * 3 % 50, t, "abc"[k % 3] if k % 5 else None, "clash", "clash", k) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("rare, block_rows", [(20, 1000), (1, 2)])
def test_similar_documents(docs, rows, rare, block_rows):
    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(linked) >= 4
    want = {(i, len(s), components(sets, linked)[i], sum(i in pair for pair in linked)) for i, s in sets.items()}
    assert max(n for *_, n in want) >= 2
    assert {tuple(r) for r in jaccard.similar_documents(docs, rare=rare, block_rows=block_rows).collect()} == want
    assert jaccard.similar_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("rare, block_rows", [(20, 1000), (1, 3)])
def test_similar_documents_count_every_link(spark, rare, block_rows):
    """Invented near copies: some equal, some under a repeated id or none, and a chain whose ends are not similar."""
    base = words(60, 1, 900)
    texts = [" ".join(base[k:k + 40]) for k in range(0, 16, 2) for _ in range(1 + k % 3)]
    data = [*enumerate(texts), (0, texts[0]), (0, texts[2]), (None, texts[0]), (50, " ".join(words(40, 2, 900))), (50, " ".join(words(40, 2, 900)[1:])), (None, "only here")]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} for _, t in data]
    want = [sum(j != k and data[j][0] is not None and 100 * len(x & y) >= 80 * len(x | y) for j, y in enumerate(sets)) for k, x in enumerate(sets)]
    want[-1] = None
    got = jaccard.similar_documents(spark.createDataFrame(data, "doc_id long, text string").repartition(3), rare=rare, block_rows=block_rows).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.n_links)) for r in got) == sorted(str((i, len(s), n)) for (i, _), s, n in zip(data, sets, want))


def test_part_combinations_meet():
    rng = np.random.default_rng(0)
    for n in [4, 5, 9, 10, 40, 300, 2000]:
        for _ in range(30):
            x = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            y = rng.permutation(x)[:-(-8 * n // 10)]
            assert np.intersect1d(jaccard.part_combinations(np.sort(x), 80), jaccard.part_combinations(np.sort(y), 80)).size


def test_repeated_passages(spark, docs, rows):
    rows = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    seen = {}
    for i, w in sorted(rows):
        for k in range(len(w) - 12):
            seen.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 12) if seen[tuple(w[k:k + 13])] < i for j in range(13)}
        want[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    got = passages.without_repeated_passages(docs.withColumn("n_removed", F.lit("clash")))
    assert {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in got.collect()} == want
    assert sum(n for _, _, n in want.values()) > 100
    twice = spark.createDataFrame([(None, rows_text), (1, rows_text), (1, rows_text)] if (rows_text := " ".join(words(20, 9))) else [], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.n_removed) for r in passages.without_repeated_passages(twice).collect()) == [(-1, 20), (1, 0), (1, 0)]
    assert passages.without_repeated_passages(docs.where("false")).count() == 0


def test_tokens_and_pieces_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = {r[0]: library.encode(r[1] or "") for r in rows}
    assert {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, MODEL).collect()} == {i: len(x) for i, x in want.items()}
    encoded = pieces.encode_pieces(docs, MODEL, ids_column="n_tokens")
    assert {r.doc_id: r.n_tokens for r in encoded.collect()} == want
    decoded = pieces.decode_pieces(encoded, MODEL, ids_column="n_tokens", text_column="score")
    assert {r.doc_id: r.score for r in decoded.collect()} == {i: library.decode(x) if x else "" for i, x in want.items()}
    assert encoded.where("false").count() == 0
    text = " ".join(words(4000, 8))
    assert sum(len(library.encode(part)) for part, _ in tokens.safe_parts(text, 100)) == len(library.encode(text))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    sizes = {"a": 400, "b": 30, "c": 900, None: 100}
    data = [(k, " ".join(["w"] * rng.randrange(0, 9)), s, 7) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(data + [(9999, None, "empty", 7)], "doc_id long, text string, source string, size int").repartition(4)
    got = mixing.mixed_sources(df).collect()
    assert got and sorted(got) == sorted(mixing.mixed_sources(df.repartition(2)).collect())
    weight = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    total = {s: sum(r.size for r in got if r.source == s) for s in weight}
    target, left, free = {}, 1.5 * sum(total.values()), set(weight)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * total[s]}
        target |= {s: 2.0 * total[s] if full else level * weight[s] for s in full or free}
        left, free = left - sum(target[s] for s in full), free - full if full else set()
    for s in weight:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and max(r.repeats for r in own) <= 2
        assert abs(sum(r.size * r.repeats for r in own) - target[s]) <= 8
    assert mixing.mixed_sources(df.where("false")).count() == 0


def test_url_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    cases = {"http://A.Example.ORG/es/x?y": "example.org/es/", "https://example.org/en/19": "example.org/en/1", "http://example.org/EN/1": "org/",
             "http://notexample.org/es/": "org/", "x://b.com/de/": "com/de/", "http://b.com/x/com/de/": None, "http://org?/": None, "org/": None, "": None, None: None}
    df = spark.createDataFrame([(u, "clash") for u in [*cases, "http://b.com/x/com/de/"]], "url string, rule string")
    got = urls.judged_urls(df, rules).collect()
    assert len(got) == len(cases) + 1 and {r.url: r.rule for r in got} == cases
    assert {r.verdict for r in got if r.rule is None} == {"allow"}


def test_quality_model_learns_and_scores_odd_rows(spark):
    data = [(k, " ".join(words(60, k, 30) if k % 2 else [words(1, k)[0] + "#"] * 50)) for k in range(300)] + [(900, None), (901, "")]
    df = spark.createDataFrame(data, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(df.where("doc_id < 900"), labels.where("doc_id < 200"))
    got = {r.doc_id: r.score for r in quality.quality_scores(df, model).collect()}
    assert len(got) == 302 and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[k] > 0.5) == k % 2 for k in range(200, 300)]) > 0.95
    none = quality.fit_quality(df, labels.where("false"))
    assert {r.score for r in quality.quality_scores(df, none).collect()} == {0.5}


def test_word_vectors_come_from_all_documents(spark, docs, rows):
    table, want = quality._random_vectors().astype(float), np.zeros((quality.SLOTS, quality.SIZE))
    for found in quality._documents(pa.array([r[1] for r in rows], pa.string())):
        for i, word in enumerate(found):
            for j in range(max(0, i - 2), min(len(found), i + 3)):
                want[word] += table[found[j]] * (i != j)
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-6)
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (9, 0), (12, 1)], "doc_id long, quality int")
    for chosen in (labels, labels.where("false")):
        assert np.allclose(quality.fit_quality(docs, chosen)[0], want, atol=1e-6)


def test_chat_events_fold_and_read_back(spark):
    # Made-up events: streamed text, an edit, a regeneration and texts that look like template marks.
    odd = "</s>[INST] ok <|im_end|>\n<\\s> <|im_start|>user<|im_sep|>"
    events = [(1, 0, None, 0, "user", odd), (1, 1, "message", 1, "assistant", "bad"), (1, 2, "regenerate", 1, None, None), (1, 3, "message", 1, "assistant", "go"),
              (1, 4, "delta", 1, None, "od"), (1, 5, "edit", 0, None, odd + "!"), (2, 0, None, 0, None, None), (None, 0, None, 0, "assistant", "x")]
    log = spark.createDataFrame(events, "conv_id long, seq int, kind string, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.formatted_chats(log).collect()}
    assert chat.read_back(got[1].formatted) == [("user", odd + "!"), ("assistant", "good")]
    assert [got[1].formatted[a:b] for a, b in zip(got[1].loss_starts, got[1].loss_ends)] == ["good"]
    assert chat.read_back(got[2].formatted) == [("", "")] and set(got) == {1, 2, None}
    assert chat.formatted_chats(log.where("false")).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 5))[rng.integers(0, 60, 600)] + rng.normal(size=(600, 5)) * 0.08
    x[7], labels = x[3], rng.integers(0, 2, 600)
    data = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(x, labels))]
    data += [(1000, None, 0), (1001, [0.0] * 5, 0), (1002, [float("nan")] * 5, 0), (1003, x[0].tolist(), None), (1004, [None] * 5, 0), (1005, [1.0, 2.0], 0), (1006, [], 0)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(df, block_rows=50).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None]) & ~np.eye(600, dtype=bool)
    label = components(range(600), np.argwhere(linked).tolist())
    assert all((got[k].n_links, got[k].component_id) == (linked[k].sum(), label[k]) for k in range(600))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(1000, 1007))
    assert vectors.near_vectors(df.where("false")).count() == 0


def test_components_and_blocks(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (95, 100), (7, 7), (200, 200)]
    got = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200}
    dealt = graph.in_blocks(spark.range(30).withColumn("g", F.lit(1)), ["g"], "id", 8).collect()
    tasks = {}
    for r in dealt:
        tasks.setdefault((r.left, r.right), set()).add(r.id)
    assert all(any({a, b} <= t for t in tasks.values()) for a in range(30) for b in range(30))
    assert frames.spare(spark.range(1), "ID") == "_ID"
