"""Whole-run jobs: the analysis stage and the end-to-end run of all stages.

Each stage publishes its tables below an output folder and the next stage reads what was stored, so a
check always sees the stored rows, and a run that stops leaves the tables of the run before it readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting, evaluation, events, profiling, quality, resolution
from ..session import materialize, scratch_path
from ..sources.versions import Version, publish, stored_version
from .analysis_jobs import GLOBAL, Analysis, coefficient_table, cohort_variants, residual_boxes, season_folds, segment_comparison
from .build import Build
from .feature_jobs import check_ids
from .model_jobs import boosted_verdicts, fitted_suites, setting_errors, shuffle_importance

SUMMARY_SCHEMA = "stage string, table string, path string, rows long, status string"
WRITTEN = "written"


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def profile_tables(a: Analysis) -> dict[str, DataFrame]:
    """Profiles of the analytics table, the modelling dataset and the reports of the linear models."""
    analytics = a.analytics
    matrix = materialize(profiling.correlation_matrix(analytics), "correlations")
    return {
        "missingness_profile": profiling.missingness(analytics),
        "category_counts": profiling.category_counts(analytics),
        "target_by_group": profiling.target_by_group(analytics),
        "correlation_matrix": matrix,
        "target_correlations": profiling.target_correlations(matrix),
        "dataset_overview": profiling.dataset_overview(analytics),
        "target_histogram": profiling.histogram(analytics),
        "group_box_stats": profiling.group_box_stats(analytics),
        "modeling_dataset": a.cohort,
        "ridge_coefficients": coefficient_table(a),
        "specialized_vs_global": segment_comparison(a),
        "rolling_season_backtest": season_folds(a.cohort),
        "sensitivity_analysis": cohort_variants(analytics),
    }


def model_tables(a: Analysis, rounds: int) -> dict[str, DataFrame]:
    """Reports of all models, global, per segment and in other settings, from one written predictions table."""
    suites = fitted_suites(a, rounds, with_global=True, with_settings=True)
    stored = materialize(suites.predictions, "predictions")
    settings = F.col("scope").isin("season_backtest", "cohort_variant")
    all_preds = stored.where(~settings).drop("segment")
    metrics = evaluation.regression_metrics(all_preds)
    board = evaluation.leaderboard(metrics)
    best = evaluation.best_model_rows(all_preds.where(F.col("scope") == GLOBAL), board)
    return {
        "predictions": all_preds,
        "regression_metrics": metrics,
        "model_leaderboard": board,
        "error_by_group": evaluation.error_by_group(best),
        "percentage_errors": evaluation.percentage_errors(best),
        "bootstrap_intervals": evaluation.bootstrap_intervals(best),
        "residual_box_stats": residual_boxes(best),
        "boosted_robustness": setting_errors(stored.where(settings & (F.col("model") == "gradient_boosting"))),
        "specialization_verdicts": boosted_verdicts(all_preds),
        "permutation_importance": shuffle_importance(a, suites.boosted),
    }


def run_analysis(spark: SparkSession, base_dir: str, out_dir: str, analytics: DataFrame | None = None,
                 rounds: int = boosting.ROUNDS) -> list[tuple]:
    """Write every diagnostic table below ``out_dir``, those that need no boosted model first.

    Without a written analytics table the built one is written once first, so
    the profiles and the cohort all scan the same stored copy.
    """
    if analytics is None:
        analytics = materialize(Build(spark, base_dir).analytics, "season-analytics")
    a = Analysis(spark, base_dir, rounds=rounds, analytics=analytics)
    written = []
    for tables in (lambda: profile_tables(a), lambda: model_tables(a, rounds)):
        for name, df in tables().items():
            path = os.path.join(out_dir, name)
            written.append(("analysis", name, path, publish(df, path).count(), WRITTEN))
    return written


def season_model_evaluation(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            rounds: int = boosting.ROUNDS) -> DataFrame:
    """Profile the analytics table, fit and score all models globally and per
    segment, and write every diagnostic table; returns the list of written tables."""
    out_dir = out_dir or scratch_path(spark, "season-model-evaluation")
    return _summary(spark, run_analysis(spark, base_dir, out_dir, rounds=rounds))


class StageError(RuntimeError):
    """A stage of the whole run failed; the message names it."""


STAGES = ["resolve_ids", "check_ids", "build_features", "check_quality", "analysis"]


def reproduce_all(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  rounds: int = boosting.ROUNDS) -> DataFrame:
    """Resolve IDs, check them, build the features, check their quality and run the whole analysis.

    Returns the rows of each of the five stages.  The first stage that fails ends the run with a
    ``StageError``.  Lines that repeat a player's season, squad and league are set aside before the
    features are built, in a table of their own (``repeated_lines``); the first of them stays.
    """
    out_dir = out_dir or scratch_path(spark, "reproduce-all")
    b, at = Build(spark, base_dir), lambda *names: os.path.join(out_dir, *names)
    stored: dict[str, DataFrame | Version] = {}

    def resolve_ids() -> int:
        stored["resolved"] = stored_version(b.resolved, at("resolution", "resolved"))
        for status, name in ((resolution.AMBIGUOUS_NAME, "ambiguous_review_queue"), (resolution.UNMATCHED_NAME, "unmatched_review_queue")):
            publish(b.review_queue(status), at("resolution", name))
        return stored["resolved"].table.count()

    def check_stored_ids() -> int:
        check_ids(stored["resolved"].table)
        return stored["resolved"].publish().count()

    def build_features() -> int:
        kept, repeated = resolution.first_of_repeated(stored["resolved"].table)
        publish(repeated, at("features", "repeated_lines"))
        b.resolved = publish(kept, at("features", "season_lines"))
        publish(b.events.select(*events.EVENT_COLUMNS), at("features", "transfer_events"))
        stored["analytics"] = stored_version(b.analytics, at("features", "season_analytics"), ("season",))
        return stored["analytics"].table.count()

    def check_quality() -> int:
        quality.enforce(publish(quality.quality_checks(stored["analytics"].table, b.dictionary), at("features", "quality")))
        return stored["analytics"].publish().count()

    def analysis() -> int:
        tables = run_analysis(spark, base_dir, at("analysis"), stored["analytics"].table, rounds)
        return next(rows for _, name, _, rows, _ in tables if name == "modeling_dataset")

    done = []
    for step, (name, stage) in enumerate(zip(STAGES, (resolve_ids, check_stored_ids, build_features, check_quality, analysis)), 1):
        try:
            done.append((step, name, stage()))
        except Exception as failure:
            raise StageError(f"stage {name} failed: {failure}") from failure
    return spark.createDataFrame(done, "step int, stage string, rows long")
