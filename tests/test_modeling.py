"""Linear fits against NumPy closed forms on an invented design with a
rank-deficient indicator block and a category seen only in test."""

from __future__ import annotations

import numpy as np

from pitpanel.operators import modeling


def _rows(spark):
    rng = np.random.default_rng(7)
    data = []
    for i in range(60):
        x1 = float(rng.normal())
        x2 = None if i % 11 == 0 else float(rng.normal() * 3)
        cat = ["a", "b", "c"][i % 3]
        role = "train" if i < 45 else "test"
        if role == "test" and i % 5 == 0:
            cat = "d"
        y = 1.5 * x1 - 0.5 * (x2 or 0.0) + {"a": 0.0, "b": 1.0, "c": -1.0, "d": 2.0}[cat] + float(rng.normal() * 0.1)
        data.append((f"r{i:02d}", "global", role, x1, x2, cat, y))
    return spark.createDataFrame(data, "row_id string, segment string, role string, x1 double, x2 double, cat string, y double")


def _numpy_design(pdf, train):
    med = train["x2"].median()
    x = pdf[["x1", "x2"]].copy()
    x["x2"] = x["x2"].fillna(med)
    tx = train[["x1", "x2"]].copy()
    tx["x2"] = tx["x2"].fillna(med)
    mean, sd = tx.mean(), tx.std(ddof=0)
    num = ((x - mean) / sd).to_numpy()
    cats = sorted(train["cat"].unique())
    ind = np.stack([(pdf["cat"] == c).astype(float).to_numpy() for c in cats], axis=1)
    return np.hstack([num, ind])


def test_least_squares_and_ridge_match_closed_forms(spark):
    rows = _rows(spark)
    prep = modeling.fit_preparation(rows, numeric=["x1", "x2"], categorical=["cat"])
    fits = {f.model: f for f in modeling.fit_linear(rows, prep, {"ols": None, "ridge": 1.0}, target="y")}
    pdf = rows.toPandas().sort_values("row_id").reset_index(drop=True)
    train = pdf[pdf["role"] == "train"]
    X = _numpy_design(pdf, train)
    Xt, yt = X[pdf["role"] == "train"], train["y"].to_numpy()
    xm, ym = Xt.mean(axis=0), yt.mean()
    w_ols = np.linalg.pinv(Xt - xm) @ (yt - ym)
    w_ridge = np.linalg.solve((Xt - xm).T @ (Xt - xm) + np.eye(X.shape[1]), (Xt - xm).T @ (yt - ym))
    for name, w in (("ols", w_ols), ("ridge", w_ridge)):
        assert np.allclose(fits[name].weights, w, atol=1e-6), name
        assert abs(fits[name].intercept - (ym - xm @ w)) < 1e-6

    table = modeling.fits_frame(spark, list(fits.values()))
    scored = modeling.score_linear(rows, prep, table).where("model = 'ridge'").toPandas().sort_values("row_id")
    expected = fits["ridge"].intercept + X @ w_ridge
    assert np.allclose(scored["pred_log_market_value_eur"].to_numpy(), expected, atol=1e-6)


def test_test_rows_do_not_move_statistics(spark):
    rows = _rows(spark)
    a = modeling.fit_linear(rows, modeling.fit_preparation(rows, ["x1", "x2"], ["cat"]), {"ridge": 1.0}, target="y")
    shifted = rows.selectExpr("row_id", "segment", "role",
                              "CASE WHEN role = 'test' THEN x1 * 100 ELSE x1 END AS x1", "x2", "cat", "y")
    b = modeling.fit_linear(shifted, modeling.fit_preparation(shifted, ["x1", "x2"], ["cat"]), {"ridge": 1.0}, target="y")
    assert np.allclose(a[0].weights, b[0].weights) and abs(a[0].intercept - b[0].intercept) < 1e-12
