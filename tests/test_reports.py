"""Profiles and error reports on small invented rows with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from pitpanel.operators import evaluation


@pytest.fixture(scope="module")
def predictions(spark):
    """Two models on two test rows each, with log values 1 and 3."""
    rows = [(f"r{k}", "GK" if k else "DF", "L", "24/25", "global", model, "test", math.expm1(y), y, y - error)
            for model, errors in {"ridge": (0.5, -0.5), "mean_baseline": (-1.0, 1.0)}.items() for k, (y, error) in enumerate(zip((1.0, 3.0), errors))]
    schema = ("row_id string, position_group string, cleaned_comp string, season string, scope string, model string, split string, "
              "market_value_eur double, log_market_value_eur double, pred_log_market_value_eur double")
    return evaluation.residual_columns(spark.createDataFrame(rows, schema))


def test_residuals_and_metrics(predictions):
    one = predictions.where("model = 'ridge' and row_id = 'r0'").first()
    assert (one.residual_log, one.abs_error_log) == (0.5, 0.5)
    assert one.residual_eur == pytest.approx(math.e - math.exp(0.5))
    got = {r.model: r for r in evaluation.regression_metrics(predictions).collect()}
    assert (got["ridge"].rows, got["ridge"].rmse_log, got["ridge"].mae_log, got["ridge"].r2) == (2, 0.5, 0.5, 0.75)
    assert (got["mean_baseline"].rmse_log, got["mean_baseline"].r2) == (1.0, 0.0)
    errors = math.e - math.exp(0.5), math.exp(3.5) - math.exp(3)
    assert got["ridge"].mae_eur == pytest.approx(sum(errors) / 2)
    assert got["ridge"].rmse_eur == pytest.approx(math.hypot(*errors) / math.sqrt(2))
    assert got["ridge"].position_group is None and got["ridge"].cleaned_comp is None


def test_best_model_and_its_errors(predictions):
    board = evaluation.leaderboard(evaluation.regression_metrics(predictions))
    assert [(r.model, r.rank, r.is_best, r.improvement) for r in board.orderBy("rank").collect()] == [("ridge", 1, True, 0.5), ("mean_baseline", 2, False, 0.5)]
    best = evaluation.best_model_rows(predictions, board)
    assert {r.model for r in best.collect()} == {"ridge"}
    groups = {(r.group_column, r.value): (r.rows, r.mae_log, r.rmse_log) for r in evaluation.error_by_group(best).collect()}
    assert groups == {("cleaned_comp", "L"): (2, 0.5, 0.5), ("season", "24/25"): (2, 0.5, 0.5), ("position_group", "DF"): (1, 0.5, 0.5), ("position_group", "GK"): (1, 0.5, 0.5)}
    share = evaluation.percentage_errors(best).first()
    actual, errors = (math.expm1(1), math.expm1(3)), (math.e - math.exp(0.5), math.exp(3.5) - math.exp(3))
    assert share.mape == pytest.approx(50 * sum(e / a for e, a in zip(errors, actual)))
    assert share.mae_pct_of_mean == pytest.approx(100 * sum(errors) / sum(actual))
