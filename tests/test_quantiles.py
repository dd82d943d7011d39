"""Quantiles by rank equal Spark's exact percentiles, with ties, single values and NULL keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitpanel.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("ranges", [3, 100])
def test_equal_to_exact_percentiles(spark, ranges):
    rng = random.Random(6)
    rows = [("big", "a", rng.gauss(0, 1)) for _ in range(3000)] + [("ties", None, float(rng.randrange(4))) for _ in range(500)]
    rows += [("one", "a", 7.0), ("two", "a", 1.0), ("two", "a", 2.0), (None, None, 3.0), (None, None, -3.0), ("none", "a", None), ("big", "a", None)]
    df = spark.createDataFrame(rows, "g string, h string, x double").repartition(5)
    want = df.where("x is not null").groupBy("g", "h").agg(F.count("x"), F.percentile("x", SHARES)).collect()
    got = {(r.g, r.h): (r.n, r.quantiles) for r in exact_quantiles(df, ["g", "h"], SHARES, ranges).collect()}
    assert len(got) == 5 and got == {(g, h): (n, pytest.approx(q, abs=1e-12)) for g, h, n, q in want}
    assert exact_quantiles(df.where("false"), ["g"], [0.5]).count() == 0
