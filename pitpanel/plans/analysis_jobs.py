"""Jobs of the profiling and modelling stages, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import boosting, evaluation, modeling, profiling
from ..operators.modeling import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TARGET
from ..session import materialize
from .build import Build

GLOBAL = "global"
SEGMENT_POSITIONS = ["DF", "MF", "FW"]
PERMUTATION_ROWS = 1000
PERMUTATION_REPEATS = 8
SEED = 42


class Analysis:
    """Cohort, split and fitted models of one run, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, base_dir: str, min_minutes: float = modeling.MIN_MINUTES,
                 in_window_only: bool = False, rounds: int = boosting.ROUNDS,
                 analytics: DataFrame | None = None):
        self.spark = spark
        self.build = Build(spark, base_dir)
        self.min_minutes = min_minutes
        self.in_window_only = in_window_only
        self.rounds = rounds
        self._analytics = analytics

    @property
    def analytics(self) -> DataFrame:
        """The analytics table: a written one when given, else the lazily built one."""
        return self._analytics if self._analytics is not None else self.build.analytics

    @cached_property
    def cohort(self) -> DataFrame:
        """The modelling cohort, written once to the checkpoint folder: every
        preparation statistic, fit and score reads it again."""
        return materialize(modeling.modeling_cohort(self.analytics, self.min_minutes, self.in_window_only),
                           "modeling-cohort")

    @cached_property
    def split_rows(self) -> DataFrame:
        rows = modeling.assign_split(self.cohort)
        modeling.require_both_sides(rows)
        return rows

    @cached_property
    def global_rows(self) -> DataFrame:
        return self.split_rows.withColumn("segment", F.lit(GLOBAL)).withColumn("role", F.col("split"))

    @cached_property
    def linear(self):
        return modeling.linear_suite(self.global_rows)

    @property
    def prep(self) -> modeling.Preparation:
        return self.linear[0]

    @cached_property
    def predictions(self) -> DataFrame:
        scored = self.linear[2]
        return prediction_table(scored, F.lit(GLOBAL))

    @cached_property
    def metrics(self) -> DataFrame:
        return evaluation.regression_metrics(self.predictions)

    @cached_property
    def board(self) -> DataFrame:
        return evaluation.leaderboard(self.metrics)

    @cached_property
    def best_rows(self) -> DataFrame:
        return evaluation.best_model_rows(self.predictions, self.board)

    @cached_property
    def boosted(self) -> boosting.BoostedFit:
        return boosting.fit_boosting(self.global_rows, self.prep, rounds=self.rounds)

    @cached_property
    def boosted_predictions(self) -> DataFrame:
        scored = self.boosted.score(self.global_rows).withColumn("model", F.lit("gradient_boosting"))
        return prediction_table(scored, F.lit(GLOBAL))


def prediction_table(scored: DataFrame, scope, *kept: str) -> DataFrame:
    """The long predictions table, with the columns ``kept`` in addition."""
    return evaluation.residual_columns(
        scored.withColumn("scope", scope).select(
            "row_id", "player", "position_group", "cleaned_comp", "season", "scope", "model", "split",
            "minutes", "market_value_eur", "log_market_value_eur", "pred_log_market_value_eur", *kept,
        )
    ).select(*evaluation.PREDICTION_COLUMNS, *kept)


# ------------------------------------------------------------------ profiling

def missingness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missingness(Build(spark, base_dir).analytics)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_counts(Build(spark, base_dir).analytics)


def target_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.target_by_group(Build(spark, base_dir).analytics)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation_matrix(Build(spark, base_dir).analytics)


def target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.target_correlations(profiling.correlation_matrix(Build(spark, base_dir).analytics))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.dataset_overview(Build(spark, base_dir).analytics)


def target_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(Build(spark, base_dir).analytics)


def group_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.group_box_stats(Build(spark, base_dir).analytics)


def residual_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the best model values players too high or too low: box-plot statistics of its test residuals."""
    return residual_boxes(Analysis(spark, base_dir).best_rows)


def residual_boxes(best_rows: DataFrame) -> DataFrame:
    """Spread of the log residuals by league and by position, positive where the market is above the model."""
    spread = profiling.group_box_stats(best_rows, "residual_log").drop("league_order")
    named = spread.crossJoin(best_rows.agg(F.first("model").alias("model")))
    return named.select("group_column", "value", "model", *spread.columns[2:])


def seeded_sample(spark: SparkSession, base_dir: str, n: int = 2500, seed: int = SEED) -> DataFrame:
    return profiling.seeded_sample(Build(spark, base_dir).analytics, n, seed)


def approx_target_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_quantiles(Build(spark, base_dir).analytics)


def stage_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage: resolution, events, labels and contracts, cohort and split."""
    a = Analysis(spark, base_dir)
    b = a.build
    st = F.col("_match_status")
    resolution_counts = b.matched.agg(
        F.count_if(st == "matched").alias("matched_rows"),
        F.count_if(st == "unmatched_name").alias("unmatched_rows"),
        F.count_if(st == "ambiguous_name").alias("ambiguous_rows"),
    )
    parts = [
        _stack("resolution", resolution_counts, ["matched_rows", "unmatched_rows", "ambiguous_rows"]),
        _stack("resolution", b.dictionary.agg(F.count_if(F.col("status") == "ambiguous").alias("ambiguous_names")), ["ambiguous_names"]),
        _stack("resolution", b.resolved.agg(F.count_distinct("trmrkt_player_id").alias("distinct_ids")), ["distinct_ids"]),
        _stack("events", b.events.agg(F.count(F.lit(1)).alias("rows")), ["rows"]),
        _stack("analytics", b.analytics.agg(
            F.count_if(F.col("market_value_missing") == 1).alias("missing_labels"),
            F.count_if(F.col("contract_missing") == 1).alias("missing_contracts"),
        ), ["missing_labels", "missing_contracts"]),
        _stack("cohort", a.cohort.agg(F.count(F.lit(1)).alias("rows")), ["rows"]),
        _stack("cohort", a.split_rows.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        ), ["train_rows", "test_rows"]),
        a.cohort.groupBy("position_group").count().select(
            F.lit("cohort").alias("stage"),
            F.concat(F.lit("cohort_position_"), F.col("position_group")).alias("metric"),
            F.col("count").cast("long").alias("rows"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(stage: str, one_row: DataFrame, metrics: list[str]) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(m).alias("metric"), F.col(m).cast("long").alias("rows"))
        for m in metrics
    ])).alias("s")).select("s.*")


# ------------------------------------------------------------------ cohort and preparation

def modeling_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).cohort.select(*modeling.COHORT_COLUMNS)


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).split_rows.select("row_id", "season", "split")


def _params_long(prep: modeling.Preparation, kinds: list[str]) -> DataFrame:
    rows = prep.params.where(F.col("segment") == GLOBAL)
    cells = [
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("ord"),
                 *[F.col(f"_{k}_{i}").alias(k) for k in ["med"] + kinds])
        for i, c in enumerate(prep.numeric)
    ]
    return rows.select(F.explode(F.array(*cells)).alias("p")).select("p.*").where(F.col("med").isNotNull())


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = Analysis(spark, base_dir).prep
    return _params_long(prep, []).orderBy("ord").select("feature", F.col("med").alias("median"))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = Analysis(spark, base_dir).prep
    return _params_long(prep, ["mean", "scale"]).orderBy("ord").select("feature", "mean", "scale")


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    train = Analysis(spark, base_dir).split_rows.where(F.col("split") == "train")
    modes = train.agg(*[F.mode(c, True).alias(c) for c in CATEGORICAL_INPUTS])
    return modes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mode")) for c in CATEGORICAL_INPUTS
    ])).alias("m")).select("m.*")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = Analysis(spark, base_dir).prep
    rows = [(f, v, i, f"cat__{f}_{v}") for f in prep.categorical for i, v in enumerate(prep.categories[f])]
    return spark.createDataFrame(rows, "feature string, category string, position int, indicator string")


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form design of every split row in the linear (scaled) and tree (unscaled) forms."""
    a = Analysis(spark, base_dir)
    prep = a.prep
    kept_numeric = {f"num__{c}" for c in _kept_numeric(prep)}
    dropped = set(prep.design_names[: len(prep.numeric)]) - kept_numeric
    cells = []
    for form, scaled in (("linear", True), ("tree", False)):
        kept = [(name, x) for name, x in zip(prep.design_names, prep.design_exprs(scaled)) if name not in dropped]
        cells += [F.struct(F.lit(form).alias("form"), F.lit(name).alias("name"), F.lit(i).alias("ordinal"), x.alias("value"))
                  for i, (name, x) in enumerate(kept)]
    return prep.attach(a.global_rows).select("row_id", F.explode(F.array(*cells)).alias("d")).select(
        "d.form", "row_id", "d.name", "d.ordinal", "d.value")


def _kept_numeric(prep: modeling.Preparation) -> list[str]:
    kept = _params_long(prep, []).select("feature").collect()
    return [r["feature"] for r in kept]


# ------------------------------------------------------------------ fits and predictions

def _model_predictions(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    preds = Analysis(spark, base_dir).predictions
    return preds.where(F.col("model") == model).select("row_id", "split", "pred_log_market_value_eur")


def mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_predictions(spark, base_dir, "mean_baseline")


def linear_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_predictions(spark, base_dir, "linear_regression")


def ridge_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_predictions(spark, base_dir, "ridge")


def gradient_boosting_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).boosted_predictions.select("row_id", "split", "pred_log_market_value_eur")


def prediction_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).predictions


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).metrics


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return Analysis(spark, base_dir).board.select("scope", "model", "rmse_log", "rank", "is_best", "improvement")


def error_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.error_by_group(Analysis(spark, base_dir).best_rows)


def percentage_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.percentage_errors(Analysis(spark, base_dir).best_rows)


def prediction_search(spark: SparkSession, base_dir: str, pattern: str | None = "an") -> DataFrame:
    return evaluation.prediction_search(Analysis(spark, base_dir).best_rows, pattern)


def bootstrap_intervals(spark: SparkSession, base_dir: str, resamples: int = 500, seed: int = SEED) -> DataFrame:
    return evaluation.bootstrap_intervals(Analysis(spark, base_dir).best_rows, resamples, seed)


def ridge_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return coefficient_table(Analysis(spark, base_dir))


def coefficient_table(a: Analysis) -> DataFrame:
    """Weights of the global ridge model, ranked by absolute value."""
    prep, fits = a.linear[0], a.linear[1]
    ridge = next(f for f in fits if f.model == "ridge" and f.segment == GLOBAL)
    kept = set(f"num__{c}" for c in _kept_numeric(prep)) | {n for n in prep.design_names if n.startswith("cat__")}
    rows = [(n, float(w)) for n, w in zip(prep.design_names, ridge.weights) if n in kept]
    df = a.spark.createDataFrame(rows, "name string, coefficient double")
    df = df.withColumn("abs_coefficient", F.abs("coefficient"))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("abs_coefficient"), "name")).cast("int"))


# ------------------------------------------------------------------ segments, folds and variants

def _segment_rows(split_rows: DataFrame) -> DataFrame:
    """Each split row once per segment it belongs to: its position (DF/MF/FW) and its league."""
    pos = split_rows.where(F.col("position_group").isin(*SEGMENT_POSITIONS)).select(
        "*", F.lit("position_group").alias("segment_type"), F.col("position_group").alias("segment_value"))
    league = split_rows.select("*", F.lit("cleaned_comp").alias("segment_type"), F.col("cleaned_comp").alias("segment_value"))
    both = pos.unionByName(league)
    return both.withColumn("segment", F.concat_ws("=", "segment_type", "segment_value")).withColumn("role", F.col("split"))


def _complete_segments(rows: DataFrame) -> DataFrame:
    """Segments holding both train and test rows."""
    sides = rows.groupBy("segment").agg(
        F.count_if(F.col("role") == "train").alias("tr"), F.count_if(F.col("role") == "test").alias("te"))
    return sides.where((F.col("tr") > 0) & (F.col("te") > 0)).select("segment")


def specialized_vs_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment-fitted ridge against the global ridge on each segment's test rows."""
    return segment_comparison(Analysis(spark, base_dir))


def segment_comparison(a: Analysis) -> DataFrame:
    seg_rows = _segment_rows(a.split_rows)
    seg_rows = seg_rows.join(_complete_segments(seg_rows), "segment", "left_semi")
    _, _, seg_scored = modeling.linear_suite(seg_rows, {"ridge": modeling.RIDGE_ALPHA})
    seg_test = seg_scored.where(F.col("role") == "test").select(
        "segment_type", "segment_value", "row_id", (F.col(TARGET) - F.col("pred_log_market_value_eur")).alias("r_s"))
    glob = a.predictions.where((F.col("model") == "ridge") & (F.col("split") == "test")).select(
        "row_id", F.col("residual_log").alias("r_g"))
    joined = seg_test.join(glob, "row_id")
    return joined.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.col("r_s") ** 2)).alias("rmse_specialized"),
        F.sqrt(F.avg(F.col("r_g") ** 2)).alias("rmse_global"),
        F.avg(F.abs("r_s")).alias("mae_specialized"),
        F.avg(F.abs("r_g")).alias("mae_global"),
    ).select(
        "segment_type", F.col("segment_value").alias("segment"), F.lit("ridge").alias("model"), "rows",
        "rmse_specialized", "rmse_global", "mae_specialized", "mae_global",
        (F.col("rmse_specialized") - F.col("rmse_global")).alias("delta_rmse"),
        (F.col("mae_specialized") - F.col("mae_global")).alias("delta_mae"),
    )


FOLD_SEASONS = ["21/22", "22/23", "23/24"]


def rolling_season_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding-window folds: each later season tested on a model of all earlier seasons."""
    return season_folds(Analysis(spark, base_dir).cohort)


def fold_rows(cohort: DataFrame) -> DataFrame:
    """Each cohort row once per backtest fold it serves, the fold named by its test season."""
    folds = []
    for k in range(1, len(FOLD_SEASONS)):
        test_season, train_seasons = FOLD_SEASONS[k], FOLD_SEASONS[:k]
        folds.append((test_season, ", ".join(train_seasons), train_seasons))
    rows = None
    for test_season, label, train_seasons in folds:
        role = F.when(F.col("season").isin(*train_seasons), "train").when(F.col("season") == test_season, "test")
        part = cohort.withColumn("role", role).where(F.col("role").isNotNull()).withColumn(
            "segment", F.lit(test_season)).withColumn("train_seasons", F.lit(label))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def season_folds(cohort: DataFrame) -> DataFrame:
    _, _, scored = modeling.linear_suite(fold_rows(cohort))
    test = scored.where(F.col("role") == "test").withColumn(
        "residual_log", F.col(TARGET) - F.col("pred_log_market_value_eur"))
    r = F.col("residual_log")
    return test.groupBy(F.col("segment").alias("test_season"), "model", "train_seasons").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse_log"),
        F.avg(F.abs(r)).alias("mae_log"),
        (F.lit(1.0) - F.try_divide(F.avg(r * r), F.var_pop(TARGET))).alias("r2"),
    ).select("test_season", "model", "train_seasons", "rows", "rmse_log", "mae_log", "r2")


VARIANTS = ["base", "no_contract_transfer_features", "in_window_labels_only", "min_900_minutes"]


def sensitivity_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of the linear models on four cohort variants, fitted in one grouped pass."""
    return cohort_variants(Build(spark, base_dir).analytics)


VARIANT_WITHOUT = {"no_contract_transfer_features": modeling.CONTRACT_TRANSFER_FEATURES}


def variant_rows(analytics: DataFrame) -> DataFrame:
    """Each cohort row once per cohort variant it belongs to; variants without train or test rows are left out."""
    flags = [
        (F.coalesce(F.col("market_value_in_window"), F.lit(0)) == 1).alias("_inw"),
        (F.coalesce(F.col("minutes"), F.lit(0.0)) >= 900).alias("_m900"),
    ]
    wide = materialize(modeling.modeling_cohort(analytics, extra=flags), "sensitivity-cohort")
    rows = modeling.assign_split(wide)
    variant = F.explode(F.array(
        F.lit("base"), F.lit("no_contract_transfer_features"),
        F.when(F.col("_inw"), F.lit("in_window_labels_only")),
        F.when(F.col("_m900"), F.lit("min_900_minutes")),
    ))
    rows = rows.select("*", variant.alias("segment")).where(F.col("segment").isNotNull()).withColumn("role", F.col("split"))
    return rows.join(_complete_segments(rows), "segment", "left_semi")


def cohort_variants(analytics: DataFrame) -> DataFrame:
    _, _, scored = modeling.linear_suite(variant_rows(analytics), disabled=VARIANT_WITHOUT)
    test = scored.where(F.col("role") == "test").withColumn("residual_log", F.col(TARGET) - F.col("pred_log_market_value_eur"))
    r = F.col("residual_log")
    return test.groupBy(F.col("segment").alias("variant"), "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse_log"),
        F.avg(F.abs(r)).alias("mae_log"),
        (F.lit(1.0) - F.try_divide(F.avg(r * r), F.var_pop(TARGET))).alias("r2"),
    )
