"""Secret scans on invented texts: patterns, learned tags, exact Viterbi paths and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from pitpanel.llm import credentials

SCHEMA = "doc_id long, text string, secrets int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "model", "of", "Berlin", "cœur,", "page", "2024", "12345678901", "x.y@mail7.org", "and", "ran."]) for _ in range(n))


def key(seed, letters="0123456789abcdef", n=40):
    return "".join(random.Random(seed).choices(letters, k=n))


@pytest.fixture(scope="module")
def tagger(spark):
    # Made-up hex tokens of several lengths behind an assignment in every third text.
    data = [(k, words(30, k) + (f' token = "{key(k, n=24 + k % 30)}" ' if k % 3 == 0 else " ") + words(30, -k), 1) for k in range(600)]
    return credentials.fit_secret_tagger(spark.createDataFrame(data, SCHEMA).repartition(3))


def test_patterns_and_tags(spark, tagger):
    # All secrets here are made up.
    new = key(5, "0123456789abcdefghijklmnopqrstuvwxyz", 36)
    texts = ["é API_KEY: 'abc.12' x", "secret: token : abcdef", "token=short", "AKIA" + "A1" * 8 + " AKIA" + "B" * 15, "x" + "ab" * 12, "Åpasſword=abcdefgh",
             f"{words(20, 1)} {new} {words(20, 2)}", words(3000, 3), "", None, None]
    got = credentials.found_secrets(spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], SCHEMA).repartition(2), tagger).collect()
    spans = {r.doc_id: [tuple(s) for s in r.secrets] for r in got}
    assert len(got) == len(texts) and got[0].asDict().keys() == {"doc_id", "text", "secrets"}
    base = {k: [s for s in found if s[0] != "tagged"] for k, found in spans.items()}
    assert base[0] == [("assign", 2, 18)] and base[3] == [("access", 0, 20)] and base[4] == [("hex", 1, 25)]
    assert not any(base[k] for k in (1, 2, 5, 6, 7, 8, 9, 10))
    start = texts[6].index(new)
    assert spans[6] == [("tagged", start, start + 36)]
    assert not any(spans[k] for k in (7, 8, 9, 10))


def test_tagger_needs_examples(spark):
    docs = spark.createDataFrame([(1, "nothing here", 1), (None, None, 1)], SCHEMA)
    for frame in (docs, docs.where("false")):
        assert credentials.fit_secret_tagger(frame) is None
        assert credentials.found_secrets(frame, None).count() == frame.count()


def test_tags_are_the_best_path():
    rng = np.random.default_rng(2)
    field = object.__new__(credentials.TagField)
    for _ in range(40):
        field.weights, field.pairs = rng.normal(0, 3, (50, 3)), rng.normal(0, 1, (3, 3))
        field.weights[:25, 0] += 9
        features, bounds = rng.integers(0, 50, (12, 1)), np.array([0, 5, 5, 12])
        got = field.tags(features, bounds)
        for a, b in ((0, 5), (5, 12)):
            def score(path):
                line = [0, *path, 0]
                return sum(field.weights[features[a + k, 0], t] for k, t in enumerate(path)) + sum(field.pairs[x, y] for x, y in zip(line, line[1:]))
            assert score(got[a:b]) == pytest.approx(max(map(score, itertools.product(range(3), repeat=b - a))))


def test_expected_tags_equal_enumeration():
    rng = np.random.default_rng(3)
    field = object.__new__(credentials.TagField)
    field.weights, field.pairs = rng.normal(0, 1, (9, 3)), rng.normal(0, 1, (3, 3))
    field.weights[0] = 0
    features = rng.integers(1, 9, (1, 4, 1))
    tag, pair = field._expected(features, features[:, :, 0] > 0)
    want, pairs, total = np.zeros((4, 3)), np.zeros((3, 3)), 0
    for path in itertools.product(range(3), repeat=4):
        line = [0, *path, 0]
        p = np.exp(sum(field.weights[features[0, k, 0], t] for k, t in enumerate(path)) + sum(field.pairs[x, y] for x, y in zip(line, line[1:])))
        total += p
        want[range(4), path] += p
        np.add.at(pairs, (line[:-1], line[1:]), p)
    assert np.allclose(tag[0], want / total) and np.allclose(pair, pairs / total)
