"""Jobs that value player seasons and test the values, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clubs, effects, modeling, ranges, suggestions, valuation
from ..operators.resolution import UNMATCHED_NAME
from ..session import materialize, scratch_path
from ..sources.versions import publish
from .analysis_jobs import Analysis
from .build import Build


def player_valuation_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the valuation model on the cohort, store it, and value every player season with the stored copy."""
    out_dir = out_dir or scratch_path(spark, "valuation")
    analytics = materialize(Build(spark, base_dir).analytics, "season-analytics")
    cohort = materialize(modeling.modeling_cohort(analytics), "modeling-cohort")
    model = publish(valuation.fit_valuation(cohort), os.path.join(out_dir, "model"))
    return publish(valuation.value_seasons(analytics, model), os.path.join(out_dir, "valuations"))


def transfer_fee_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fees of later transfers against market value and out-of-sample prediction; also writes a summary."""
    out_dir = out_dir or scratch_path(spark, "fee-validation")
    a = Analysis(spark, base_dir, analytics=materialize(Build(spark, base_dir).analytics, "season-analytics"))
    predicted = a.predictions.where("model = 'ridge' AND split = 'test'").select(
        "row_id", "minutes", "market_value_eur", "pred_market_value_eur")
    valued = predicted.join(a.analytics.select("row_id", "trmrkt_player_id", "valuation_date"), "row_id")
    transfers = publish(valuation.fee_comparison(a.build.classified_events, valued), os.path.join(out_dir, "transfers"))
    publish(valuation.fee_error_summary(transfers), os.path.join(out_dir, "summary"))
    return transfers


def contract_expiry_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How contract length and expiry move market value, overall and per position, with 95% intervals."""
    cohort = modeling.modeling_cohort(Build(spark, base_dir).analytics, extra=[F.col("trmrkt_player_id")])
    return effects.clustered_effects(materialize(cohort, "modeling-cohort"), "trmrkt_player_id")


def unmatched_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player IDs whose names nearly equal those of unmatched lines."""
    b = Build(spark, base_dir)
    return suggestions.name_suggestions(b.review_queue(UNMATCHED_NAME), b.dictionary)


def valuation_ranges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A value range for each player of the latest season; also publishes how many market values the ranges hold."""
    out_dir = out_dir or scratch_path(spark, "valuation-ranges")
    found = materialize(ranges.value_ranges(Analysis(spark, base_dir).cohort), "ranges")
    publish(ranges.coverage(found), os.path.join(out_dir, "coverage"))
    return publish(found.drop("cleaned_comp", "position_group"), os.path.join(out_dir, "ranges"))


def club_trading_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer spending, income and profit on resold players per club and season."""
    return clubs.trading_record(Build(spark, base_dir).classified_events)
