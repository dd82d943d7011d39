"""Boosted trees on planted data: as good as MLlib's, the same alone or beside other segments, and odd segments."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pitpanel.operators import boosting, modeling

SCHEMA = "id int, a double, b double, kind string, y double, role string, segment string"
ROUNDS = 25


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x, kind = rng.normal(size=(900, 2)), rng.integers(0, 3, 900)
    y = 10 + np.sin(2 * x[:, 0]) + 2 * (x[:, 1] > 0.3) * x[:, 0] + (kind == 1) + rng.normal(size=900) * 0.1
    data = [(k, None if k % 50 == 7 else float(x[k, 0]), float(x[k, 1]), "pqr"[kind[k]], float(y[k]), "train" if k % 4 else "test", "all") for k in range(900)]
    return spark.createDataFrame(data, SCHEMA).repartition(3).persist()


def scores(rows, **options):
    prep = modeling.fit_preparation(rows, numeric=["a", "b"], categorical=["kind"])
    fit = boosting.fit_boosting(rows, prep, ROUNDS, 0.2, target="y", **options)
    return {(r.segment, r.id): r[boosting.PREDICTION] for r in fit.score(rows).collect()}


def test_as_good_as_mllib(rows):
    got = scores(rows)
    inputs = [F.coalesce("a", F.lit(0.0)).alias("a"), "b", *((F.col("kind") == k).cast("double").alias(k) for k in "pqr")]
    design = VectorAssembler(inputCols=["a", "b", "p", "q", "r"], outputCol="x").transform(rows.select("id", "y", "role", *inputs)).coalesce(1).persist()
    other = GBTRegressor(featuresCol="x", labelCol="y", maxIter=ROUNDS, stepSize=0.2, maxDepth=5, minInstancesPerNode=20, maxBins=64).fit(design.where("role = 'train'")).transform(design)
    held = [(r.y - got["all", r.id], r.y - r.prediction, r.y) for r in other.where("role = 'test'").collect()]
    ours, theirs, plain = np.array(held).T.std(axis=1)
    assert ours <= theirs * 1.02 and ours < plain / 2


def test_segments_do_not_change_each_other(rows):
    small = rows.where("role = 'train'").limit(15).withColumn("segment", F.lit("small"))
    part = rows.where("kind = 'p'").withColumn("segment", F.lit("part"))
    together, alone = scores(rows.union(small).union(part).repartition(5)), scores(rows)
    assert all(together[key] == pytest.approx(value, abs=1e-9) for key, value in alone.items())
    # Too few rows for a split: the mean of the training rows.
    assert {round(v, 6) for (segment, _), v in together.items() if segment == "small"} == {round(small.agg(F.avg("y")).first()[0], 6)}
    assert scores(rows.where("false")) == {}


def test_test_rows_do_not_matter(rows):
    changed = rows.withColumn("y", F.when(F.col("role") == "test", F.lit(-100.0)).otherwise(F.col("y")))
    assert scores(changed) == scores(rows)
