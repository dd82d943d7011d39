"""Cohort, chronological split, feature preparation and linear model fitting.

Every statistic is fitted on training rows only and separately per *segment*
(the global model, a position or league segment, a backtest fold or a cohort
variant are all segments).  Rows carry a ``segment`` and a ``role``
('train'/'test') column; one grouped aggregate per stage fits all segments at
once:

1. medians of the numeric inputs (exact) per segment;
2. mean and population deviation of the median-filled inputs per segment;
3. the training categories of each categorical input per segment;
4. the sufficient statistics n, sum(x), sum(y), X'X and X'y of the design per
   segment, from which the driver solves one small p x p system per segment
   (least squares with the minimum-norm weights, or ridge).

Only these per-segment statistics reach the driver; rows stay distributed.
Design columns are the union over segments: an indicator whose category a
segment never saw in training is all zero there, and a numeric input that is
all NULL in a segment's training rows is zeroed, so both get weight 0, which
is the same model as leaving them out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .products import Products, cross_products
from .quantiles import exact_quantiles

NUMERIC_INPUTS = [
    "age", "age_squared", "minutes", "starts", "nineties",
    "goals_per90", "assists_per90", "shots_per90", "shots_on_target_per90",
    "crosses_per90", "interceptions_per90", "tackles_won_per90", "fouls_per90", "fouled_per90",
    "contract_years_remaining", "contract_expired", "contract_missing",
    "days_since_last_transfer", "transfer_count_before_valuation", "loan_count_before_valuation",
]
CATEGORICAL_INPUTS = ["position_group", "cleaned_comp", "season"]
CONTRACT_TRANSFER_FEATURES = [
    "contract_years_remaining", "contract_expired", "contract_missing",
    "days_since_last_transfer", "transfer_count_before_valuation", "loan_count_before_valuation",
]
TARGET = "log_market_value_eur"
RAW_TARGET = "market_value_eur"
TRAIN_SEASONS = ["21/22", "22/23"]
TEST_SEASONS = ["23/24"]
MIN_MINUTES = 300
MAX_LABEL_GAP_DAYS = 120
RIDGE_ALPHA = 1.0
UNKNOWN = "Unknown"
# Relative eigenvalue cut-off below which a direction of the centred Gram
# matrix counts as null space (rank-deficient indicator blocks).
RANK_TOLERANCE = 1e-10

COHORT_COLUMNS = ["row_id", "player", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS, RAW_TARGET, TARGET]


class EmptySplitError(ValueError):
    pass


def cohort_filter(min_minutes: float = MIN_MINUTES, in_window_only: bool = False,
                  seasons: list[str] = TRAIN_SEASONS + TEST_SEASONS) -> Column:
    cond = (
        (F.coalesce(F.col("market_value_stale"), F.lit(0)) == 0)
        & (F.col("market_value_days_from_valuation").isNull()
           | (F.col("market_value_days_from_valuation") <= MAX_LABEL_GAP_DAYS))
        & F.col(RAW_TARGET).isNotNull() & F.col(TARGET).isNotNull()
        & F.col("season").isin(*seasons)
        & (F.coalesce(F.col("minutes"), F.lit(0.0)) >= min_minutes)
    )
    if in_window_only:
        cond = cond & (F.coalesce(F.col("market_value_in_window"), F.lit(0)) == 1)
    return cond


def modeling_cohort(analytics: DataFrame, min_minutes: float = MIN_MINUTES, in_window_only: bool = False,
                    seasons: list[str] = TRAIN_SEASONS + TEST_SEASONS, extra: list[Column] = ()) -> DataFrame:
    """Rows fit for modelling with the 20 numeric inputs as double and categories filled.

    ``extra`` columns of the analytics table are carried along after the targets.
    """
    kept = analytics.where(cohort_filter(min_minutes, in_window_only, seasons))
    return kept.select(
        "row_id", "player",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_INPUTS],
        F.col(RAW_TARGET).cast("double").alias(RAW_TARGET),
        F.col(TARGET).cast("double").alias(TARGET),
        *extra,
    )


def assign_split(cohort: DataFrame, train: list[str] = TRAIN_SEASONS, test: list[str] = TEST_SEASONS) -> DataFrame:
    """Cohort rows of listed seasons with ``split`` 'train' or 'test'."""
    split = F.when(F.col("season").isin(*train), "train").when(F.col("season").isin(*test), "test")
    return cohort.withColumn("split", split).where(F.col("split").isNotNull())


def require_both_sides(split_rows: DataFrame, role: str = "split") -> None:
    counts = split_rows.agg(
        F.count_if(F.col(role) == "train").alias("train"), F.count_if(F.col(role) == "test").alias("test")
    ).first()
    if not counts["train"] or not counts["test"]:
        raise EmptySplitError(f"empty split: {counts['train']} train rows, {counts['test']} test rows")


# ---------------------------------------------------------------- preparation

@dataclass
class Preparation:
    """Fitted per-segment statistics plus the union design layout."""

    numeric: list[str]
    categorical: list[str]
    params: DataFrame                      # segment, _med_i, _mean_i, _scale_i
    categories: dict[str, list[str]]       # union of training categories per input
    segment_categories: list[tuple] = field(default_factory=list)  # (segment, feature, category)
    disabled: dict[str, list[str]] = field(default_factory=dict)   # segment -> inputs left out

    @property
    def design_names(self) -> list[str]:
        return [f"num__{c}" for c in self.numeric] + [
            f"cat__{f}_{v}" for f in self.categorical for v in self.categories[f]
        ]

    def numeric_expr(self, i: int, scaled: bool) -> Column:
        x = F.col(self.numeric[i]).cast("double")
        med = F.col(f"_med_{i}")
        filled = F.coalesce(x, med)
        if scaled:
            filled = (filled - F.col(f"_mean_{i}")) / F.col(f"_scale_{i}")
        return F.when(med.isNotNull(), filled).otherwise(F.lit(0.0))

    def design_exprs(self, scaled: bool = True) -> list[Column]:
        exprs = [self.numeric_expr(i, scaled) for i in range(len(self.numeric))]
        for f in self.categorical:
            for v in self.categories[f]:
                exprs.append(F.when(F.col(f) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return exprs

    def attach(self, rows: DataFrame, segment: str = "segment") -> DataFrame:
        """Join the fitted statistics (one row per segment) to the rows."""
        return rows.join(self.params, segment)


def fit_preparation(rows: DataFrame, numeric: list[str] = NUMERIC_INPUTS,
                    categorical: list[str] = CATEGORICAL_INPUTS, segment: str = "segment",
                    role: str = "role", disabled: dict[str, list[str]] | None = None) -> Preparation:
    """Medians, means, deviations and categories of each segment's training rows.

    ``disabled`` maps a segment to inputs it must not use (their median is
    forced to NULL, which zeroes the design column).
    """
    disabled = disabled or {}
    train = rows.where(F.col(role) == "train")
    inputs = F.posexplode(F.array(*[F.col(c).cast("double") for c in numeric])).alias("input", "x")
    medians = exact_quantiles(train.select(F.col(segment).alias("_of"), inputs), ["_of", "input"], [0.5]).groupBy("_of").agg(
        *[F.max(F.when(F.col("input") == i, F.col("quantiles")[0])).alias(f"_med_{i}") for i in range(len(numeric))])
    med = materialize(train.select(segment).distinct().join(medians, F.col(segment) == F.col("_of"), "left").drop("_of"), "medians")
    for seg, cols in disabled.items():
        for c in cols:
            i = numeric.index(c)
            med = med.withColumn(f"_med_{i}", F.when(F.col(segment) != F.lit(seg), F.col(f"_med_{i}")))
    filled = train.join(med, segment)
    moments = filled.groupBy(segment).agg(
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.col(f"_med_{i}"))).alias(f"_mean_{i}")
          for i, c in enumerate(numeric)],
        *[F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.col(f"_med_{i}"))).alias(f"_sd_{i}")
          for i, c in enumerate(numeric)],
    )
    moments = moments.select(
        segment,
        *[F.coalesce(F.col(f"_mean_{i}"), F.lit(0.0)).alias(f"_mean_{i}") for i in range(len(numeric))],
        *[F.when(F.coalesce(F.col(f"_sd_{i}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{i}")).alias(f"_scale_{i}")
          for i in range(len(numeric))],
    )
    params = med.join(moments, segment)
    cats = (
        train.select(segment, F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in categorical
        ])).alias("c"))
        .select(segment, "c.feature", "c.category")
        .where(F.col("category").isNotNull())
        .distinct()
        .collect()
    )
    seg_cats = sorted((r[segment], r["feature"], r["category"]) for r in cats)
    union = {f: sorted({c for _, ff, c in seg_cats if ff == f}) for f in categorical}
    return Preparation(list(numeric), list(categorical), params, union, seg_cats, disabled)


# ---------------------------------------------------------------- linear fits

@dataclass
class LinearFit:
    segment: str
    model: str
    intercept: float
    weights: np.ndarray


def least_norm(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smallest weights that solve the normal equations, also when columns are redundant."""
    vals, vecs = np.linalg.eigh(gram)
    top = max(vals.max(), 0.0)
    keep = vals > RANK_TOLERANCE * top if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ target))


def solve_linear(sums: Products, alpha: float | None) -> tuple[float, np.ndarray]:
    """Intercept and weights of one segment; ``alpha`` None is plain least squares."""
    centred = sums.centred()
    gram, cross = centred[:-1, :-1], centred[:-1, -1]
    w = least_norm(gram, cross) if alpha is None else np.linalg.solve(gram + alpha * np.eye(len(gram)), cross)
    return sums.mean_target - float(sums.means @ w), w


def design_products(rows: DataFrame, prep: Preparation, segment: str = "segment", role: str = "role",
                    target: str = TARGET) -> list[Products]:
    """Sums of the design columns' products over the training rows of each segment."""
    train = prep.attach(rows.where(F.col(role) == "train"), segment)
    numeric = [prep.numeric_expr(i, True) for i in range(len(prep.numeric))]
    inputs = train.select(F.col(segment).alias("segment"), F.array(*numeric, F.col(target)).alias("x"),
                          *(F.col(f).cast("string").alias(f"c{k}") for k, f in enumerate(prep.categorical)))
    return cross_products(inputs, [prep.categories[f] for f in prep.categorical], len(prep.numeric))


def fit_linear(rows: DataFrame, prep: Preparation, models: dict[str, float | None],
               segment: str = "segment", role: str = "role", target: str = TARGET) -> list[LinearFit]:
    """Least-squares (alpha None, minimum-norm weights) and ridge fits per segment.

    The baseline model name 'mean_baseline' fits only the training mean.
    """
    fits = []
    for sums in design_products(rows, prep, segment, role, target):
        for name, alpha in models.items():
            if name == "mean_baseline":
                fits.append(LinearFit(sums.segment, name, sums.mean_target, np.zeros(len(sums.means))))
            else:
                fits.append(LinearFit(sums.segment, name, *solve_linear(sums, alpha)))
    return fits


def fits_frame(spark, fits: list[LinearFit], segment: str = "segment") -> DataFrame:
    """Fitted weights as a small table: segment, model, intercept, weights."""
    data = [(f.segment, f.model, float(f.intercept), [float(v) for v in f.weights]) for f in fits]
    return spark.createDataFrame(data, f"{segment} string, model string, intercept double, weights array<double>")


def score_linear(rows: DataFrame, prep: Preparation, fits: DataFrame, segment: str = "segment") -> DataFrame:
    """One row per (input row, model) with ``pred_log_market_value_eur``.

    The fitted weights (one row per segment and model) are broadcast; the
    prediction is a plain arithmetic expression, evaluated in generated code.
    """
    xs = prep.design_exprs(scaled=True)
    withp = prep.attach(rows, segment).join(fits, segment)
    pred = F.col("intercept")
    for i, x in enumerate(xs):
        pred = pred + F.col("weights")[i] * x
    params = [c for c in prep.params.columns if c != segment]
    return withp.withColumn("pred_log_market_value_eur", pred).drop("intercept", "weights", *params)


LINEAR_MODELS = {"mean_baseline": None, "linear_regression": None, "ridge": RIDGE_ALPHA}


def linear_suite(rows: DataFrame, models: dict[str, float | None] = LINEAR_MODELS,
                 disabled: dict[str, list[str]] | None = None, numeric: list[str] = NUMERIC_INPUTS):
    """Fit preparation and every listed linear model per segment; returns (prep, fits table, scored rows)."""
    prep = fit_preparation(rows, numeric=numeric, disabled=disabled)
    fits = fit_linear(rows, prep, models)
    table = fits_frame(rows.sparkSession, fits)
    return prep, fits, score_linear(rows, prep, table)
