"""Correlations, payload screening, ordering, search and export on small invented rows."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitpanel.operators import evaluation, ordering
from pitpanel.sources import csv_io, payloads


@pytest.mark.parametrize("payload, reason", [
    ('{"a":1}', None), ('{"a":1}]', "invalid_json"), ('{"a":1}] junk', "invalid_json"), ('{"a":1}} junk', "invalid_json"),
    ('{"a":1}, {"b":2}', "invalid_json"), ("[1]", None), ("[]", "empty_value"), (" ", "blank"), ('1, "b": 2', "invalid_json"),
])
def test_payload_is_exactly_one_value(spark, payload, reason):
    docs = spark.createDataFrame([("1.json", payload)], "file_name string, payload string").withColumn("fetched_at", F.lit("2025-03-01").cast("timestamp_ntz"))
    assert payloads.payload_screen(docs).first().reason == reason


def test_search_ignores_case_of_accented_letters(spark):
    rows = spark.createDataFrame([("Émile", "21/22", "r1"), ("Emil", "21/22", "r2")], "player string, season string, row_id string")
    assert [r.row_id for r in evaluation.prediction_search(rows, "é").collect()] == ["r1"]


def test_positions_are_dense_for_sparse_and_text_keys(spark):
    keys = [10**k for k in range(12)] + list(range(5, 300, 7))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = ordering.with_position(df, [F.col("k")], "n").orderBy("n").collect()
    assert [(r.k, r.n) for r in got] == [(k, i + 1) for i, k in enumerate(sorted(keys))]
    assert ordering.with_position(df.where("false"), [F.col("k")], "n").count() == 0


def test_export_has_one_header_line(spark, tmp_path):
    path = str(tmp_path / "export")
    df = spark.createDataFrame([("a,\"b\"\nc", 1.5), (None, None), ("x", 2.0)], "x string, y double").repartition(3)
    csv_io.write_table_csv(df, path, ["x", "y"])
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert text.startswith("x,y\n") and text.count("x,y") == 1
    got = csv_io.read_table_csv(spark, path, ["x", "y"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("a,\"b\"\nc", "1.5"), (None, None), ("x", "2.0")], key=str)
