"""Bootstrap bounds against an exact resampling bootstrap computed with NumPy."""

from __future__ import annotations

import numpy as np

from pitpanel.operators import evaluation


def test_bounds_close_to_exact_bootstrap(spark):
    rng = np.random.default_rng(3)
    r = rng.standard_t(5, size=400) * 0.7  # invented residuals with heavy tails
    rows = spark.createDataFrame([(f"r{i}", float(x)) for i, x in enumerate(r)], "row_id string, residual_log double")
    out = {row["metric"]: row for row in evaluation.bootstrap_intervals(rows, resamples=500, seed=42).collect()}

    draws = rng.integers(0, len(r), size=(20000, len(r)))
    exact = {
        "rmse_log": np.sqrt((r[draws] ** 2).mean(axis=1)),
        "mae_log": np.abs(r[draws]).mean(axis=1),
    }
    full = {"rmse_log": np.sqrt((r ** 2).mean()), "mae_log": np.abs(r).mean()}
    for metric, values in exact.items():
        lo, hi = np.quantile(values, [0.025, 0.975])
        got = out[metric]
        assert abs(got["estimate"] - full[metric]) < 1e-9
        assert got["lower"] <= got["estimate"] <= got["upper"]
        assert abs(got["lower"] - lo) / lo < 0.05 and abs(got["upper"] - hi) / hi < 0.05, (metric, got, lo, hi)
        assert got["resamples"] == 500


def test_same_draws_on_any_partitioning(spark):
    rows = spark.createDataFrame([(f"r{i}", float(i % 7) - 3.0) for i in range(300)], "row_id string, residual_log double")
    a = evaluation.bootstrap_intervals(rows.repartition(1), resamples=50).orderBy("metric").collect()
    b = evaluation.bootstrap_intervals(rows.repartition(7), resamples=50).orderBy("metric").collect()
    assert a == b


def test_empty_input_gives_no_rows(spark):
    rows = spark.createDataFrame([], "row_id string, residual_log double")
    assert evaluation.bootstrap_intervals(rows, resamples=10).count() == 0
