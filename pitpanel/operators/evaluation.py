"""Prediction tables, error metrics and model diagnostics.

One long predictions table (row x scope x model) feeds every error report:
metrics, leaderboard, grouped errors, percentage errors, bootstrap intervals
and the prediction search are all aggregates or filters of it.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .modeling import RAW_TARGET, TARGET

IDENTITY = ["row_id", "player", "position_group", "cleaned_comp", "season"]
PREDICTION_COLUMNS = [
    "row_id", "player", "position_group", "cleaned_comp", "season", "scope", "model", "split",
    "minutes", "market_value_eur", "log_market_value_eur", "pred_log_market_value_eur",
    "pred_market_value_eur", "residual_log", "residual_eur", "abs_error_log", "abs_error_eur",
]
ERROR_GROUP_COLUMNS = ["cleaned_comp", "position_group", "season"]


def residual_columns(df: DataFrame) -> DataFrame:
    p = F.col("pred_log_market_value_eur")
    pred_eur = F.greatest(F.expm1(p), F.lit(0.0))
    return (
        df.withColumn("pred_market_value_eur", pred_eur)
        .withColumn("residual_log", F.col(TARGET) - p)
        .withColumn("residual_eur", F.col(RAW_TARGET) - F.col("pred_market_value_eur"))
        .withColumn("abs_error_log", F.abs("residual_log"))
        .withColumn("abs_error_eur", F.abs("residual_eur"))
    )


def metric_aggregates() -> list[Column]:
    r = F.col("residual_log")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse_log"),
        F.avg(F.abs(r)).alias("mae_log"),
        (F.lit(1.0) - F.try_divide(F.avg(r * r), F.var_pop(TARGET))).alias("r2"),
        F.sqrt(F.avg(F.col("residual_eur") * F.col("residual_eur"))).alias("rmse_eur"),
        F.avg(F.abs("residual_eur")).alias("mae_eur"),
    ]


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Per (scope, segment values, model, split) metrics; segment columns NULL for 'global'."""
    seg_pos = F.when(F.col("scope") == "position_group", F.col("position_group"))
    seg_comp = F.when(F.col("scope") == "cleaned_comp", F.col("cleaned_comp"))
    return (
        predictions.withColumn("_pg", seg_pos).withColumn("_cc", seg_comp)
        .groupBy("scope", "_pg", "_cc", "model", "split")
        .agg(*metric_aggregates())
        .select("scope", F.col("_pg").alias("position_group"), F.col("_cc").alias("cleaned_comp"),
                "model", "split", F.col("rows").cast("long"), "rmse_log", "mae_log", "r2", "rmse_eur", "mae_eur")
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Test log RMSE ranking per scope, the best model and its gain over the mean baseline."""
    test = metrics.where(F.col("split") == "test")
    keys = ["scope", "position_group", "cleaned_comp"]
    w = Window.partitionBy(*keys).orderBy("rmse_log", "model")
    scope_w = Window.partitionBy(*keys)
    ranked = test.withColumn("rank", F.row_number().over(w).cast("int"))
    best = F.max(F.when(F.col("rank") == 1, F.col("rmse_log"))).over(scope_w)
    base = F.max(F.when(F.col("model") == "mean_baseline", F.col("rmse_log"))).over(scope_w)
    return ranked.select(
        *keys, "model", "rmse_log", "rank", (F.col("rank") == 1).alias("is_best"),
        (F.lit(1.0) - F.try_divide(best, F.when(base != 0, base))).alias("improvement"),
    )


def best_model_rows(predictions: DataFrame, board: DataFrame, scope: str = "global") -> DataFrame:
    """Test rows of the scope's rank-1 model (a one-row broadcast semi-join)."""
    best = board.where((F.col("scope") == scope) & F.col("is_best")).select("model")
    return predictions.where((F.col("scope") == scope) & (F.col("split") == "test")).join(
        F.broadcast(best), "model", "left_semi"
    ).select(*predictions.columns)


def error_by_group(rows: DataFrame, columns: list[str] = ERROR_GROUP_COLUMNS) -> DataFrame:
    long = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("g"),
        "residual_log", "residual_eur",
    ).select("g.group_column", "g.value", "residual_log", "residual_eur")
    return long.groupBy("group_column", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs("residual_log")).alias("mae_log"),
        F.sqrt(F.avg(F.col("residual_log") * F.col("residual_log"))).alias("rmse_log"),
        F.avg(F.abs("residual_eur")).alias("mae_eur"),
    )


def percentage_errors(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(F.try_divide(F.col("abs_error_eur"), F.col(RAW_TARGET))) * 100).alias("mape"),
        F.avg(RAW_TARGET).alias("mean_actual"),
        F.avg("abs_error_eur").alias("mae_eur"),
    ).withColumn("mae_pct_of_mean", F.try_divide(F.col("mae_eur"), F.col("mean_actual")) * 100)


def prediction_search(rows: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose player or row_id contains a case-insensitive regex match; blank finds nothing."""
    if pattern is None or not pattern.strip():
        return rows.where(F.lit(False))
    rx = "(?iu)" + pattern
    hit = F.coalesce(F.col("player").rlike(rx), F.lit(False)) | F.coalesce(F.col("row_id").rlike(rx), F.lit(False))
    return rows.where(hit).orderBy("player", "season", "row_id")


# Cumulative probabilities of Poisson(1) at 0..7; a draw past the last is 8.
POISSON1_CDF = list(accumulate(math.exp(-1.0) / math.factorial(k) for k in range(8)))


def poisson1_weight(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting the CDF."""
    w = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        w = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def bootstrap_intervals(rows: DataFrame, resamples: int = 500, seed: int = 42,
                        lower_q: float = 0.025, upper_q: float = 0.975) -> DataFrame:
    """Percentile bootstrap of test RMSE and MAE of the log residuals.

    Each resample weights every row by a Poisson(1) count drawn from a seeded
    hash of (seed, resample, row_id): the large-n form of drawing n rows with
    replacement, with the same draws serving both metrics.  Rows are exploded
    over the resamples and reduced per resample with partial aggregation, so
    the shuffle carries one row per resample and task whatever the row count,
    and the draws do not depend on partitioning.
    """
    spark = rows.sparkSession
    base = rows.select("row_id", F.col("residual_log").alias("r"))
    estimate = base.agg(
        F.sqrt(F.avg(F.col("r") ** 2)).alias("rmse_log"),
        F.avg(F.abs("r")).alias("mae_log"),
        F.count(F.lit(1)).alias("n"),
    )
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("rep"), F.col("row_id")), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    weighted = base.select("row_id", "r", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("rep")).withColumn(
        "w", poisson1_weight(u))
    per_rep = weighted.groupBy("rep").agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("r") ** 2).alias("s2"),
        F.sum(F.col("w") * F.abs("r")).alias("s1"),
    ).where(F.col("sw") > 0).select(
        F.sqrt(F.col("s2") / F.col("sw")).alias("rmse_log"), (F.col("s1") / F.col("sw")).alias("mae_log"))
    bounds = per_rep.agg(
        F.percentile("rmse_log", [lower_q, upper_q]).alias("b_rmse"),
        F.percentile("mae_log", [lower_q, upper_q]).alias("b_mae"),
    )
    joined = estimate.where(F.col("n") > 0).join(bounds, how="inner")
    return joined.select(F.explode(F.array(
        F.struct(F.lit("rmse_log").alias("metric"), F.col("rmse_log").alias("estimate"),
                 F.col("b_rmse")[0].alias("lower"), F.col("b_rmse")[1].alias("upper")),
        F.struct(F.lit("mae_log").alias("metric"), F.col("mae_log").alias("estimate"),
                 F.col("b_mae")[0].alias("lower"), F.col("b_mae")[1].alias("upper")),
    )).alias("m")).select("m.*", F.lit(resamples).alias("resamples"))
