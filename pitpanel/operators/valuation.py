"""Valuing player seasons with a stored model, and checking values against later transfer fees.

The stored model is a small table with one row per term: the intercept, each
numeric input (with its median, mean and scale) and each known category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import modeling
from .events import EVENT_KEY
from .modeling import CATEGORICAL_INPUTS, NUMERIC_INPUTS, RAW_TARGET, TARGET, UNKNOWN

MODEL_SCHEMA = "input string, category string, median double, mean double, scale double, weight double"
INTERCEPT = "intercept"
FEE_DAYS = 365


def fit_valuation(cohort: DataFrame) -> DataFrame:
    """Ridge model of the log market value with every statistic taken from all rows of ``cohort``."""
    rows = cohort.withColumn("segment", F.lit("all")).withColumn("role", F.lit("train"))
    prep = modeling.fit_preparation(rows)
    fit = modeling.fit_linear(rows, prep, {"ridge": modeling.RIDGE_ALPHA})[0]
    stats = prep.params.first()
    weights = iter(float(w) for w in fit.weights)
    terms = [(INTERCEPT, None, None, None, None, float(fit.intercept))]
    terms += [(c, None, stats[f"_med_{i}"], stats[f"_mean_{i}"], stats[f"_scale_{i}"], next(weights))
              for i, c in enumerate(prep.numeric)]
    terms += [(f, v, None, None, None, next(weights)) for f in prep.categorical for v in prep.categories[f]]
    return cohort.sparkSession.createDataFrame(terms, MODEL_SCHEMA)


def value_seasons(analytics: DataFrame, model: DataFrame) -> DataFrame:
    """Value every row of the analytics table.

    NULL numbers take the stored medians, NULL categories count as 'Unknown' and a
    category that the model does not know adds nothing.
    """
    numeric = {r["input"]: r for r in model.where(F.col("category").isNull()).collect()}
    value = F.lit(numeric[INTERCEPT]["weight"])
    for c in NUMERIC_INPUTS:
        term = numeric[c]
        if term["median"] is not None:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(term["median"]))
            value = value + (filled - term["mean"]) / term["scale"] * term["weight"]
    rows = analytics.withColumn("_in", F.coalesce(modeling.cohort_filter(), F.lit(False)).cast("int"))
    for c in CATEGORICAL_INPUTS:
        known = model.where((F.col("input") == c) & F.col("category").isNotNull()).select(
            F.col("category").alias(f"_of_{c}"), F.col("weight").alias(f"_w_{c}"))
        rows = rows.join(known, F.coalesce(F.col(c), F.lit(UNKNOWN)) == F.col(f"_of_{c}"), "left")
        value = value + F.coalesce(F.col(f"_w_{c}"), F.lit(0.0))
    p = F.col("pred_log_market_value_eur")
    return rows.withColumn("pred_log_market_value_eur", value).select(
        "row_id", "player", "season", F.col("_in").alias("in_training"), F.col(RAW_TARGET).cast("long").alias(RAW_TARGET),
        p, F.greatest(F.expm1(p), F.lit(0.0)).alias("pred_market_value_eur"), (F.col(TARGET) - p).alias("gap_log"))


def fee_comparison(events: DataFrame, valued: DataFrame) -> DataFrame:
    """Paid transfers in the year after a valuation, with the log errors of market value and model.

    ``valued`` has one row per valued player season.  It is first reduced to one row per
    player and valuation date (most minutes, then smallest row ID), so a player ID with
    many events and many seasons never multiplies them.
    """
    best = F.struct((-F.col("minutes")).alias("fewer"), "row_id", "valuation_date", RAW_TARGET, "pred_market_value_eur")
    players = valued.groupBy("trmrkt_player_id", F.col("valuation_date").alias("valued_on")).agg(F.min(best).alias("v"))
    paid = events.where("is_pending = 0 AND is_loan = 0 AND fee_eur > 0 AND transfer_date IS NOT NULL")
    days = F.date_diff("transfer_date", "valued_on")
    matched = (
        paid.join(players, "trmrkt_player_id").where(days.between(1, FEE_DAYS))
        .groupBy(*EVENT_KEY, "trmrkt_player_id", "transfer_date", "fee_eur").agg(F.min("v").alias("v"))
    )
    fee = F.log1p(F.col("fee_eur"))
    return matched.select(
        *EVENT_KEY, "trmrkt_player_id", "v.row_id", "transfer_date", "fee_eur", f"v.{RAW_TARGET}",
        "v.pred_market_value_eur", (fee - F.log1p(f"v.{RAW_TARGET}")).alias("error_market"),
        (fee - F.log1p("v.pred_market_value_eur")).alias("error_model"))


def fee_error_summary(transfers: DataFrame) -> DataFrame:
    """Number of transfers and mean, mean absolute and root mean square error per source."""
    errors = transfers.select(F.explode(F.create_map(
        F.lit("market"), F.col("error_market"), F.lit("model"), F.col("error_model"))).alias("source", "error"))
    return errors.groupBy("source").agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rms_error"))
