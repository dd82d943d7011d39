"""Value ranges that should hold the market value nine times in ten.

The model learns from one season, the next season shows how far it is off, and that distance around
the model's value gives each player of the latest season a range.  No market value of the latest season
has a part in its ranges, so they can be checked against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import modeling
from .modeling import RAW_TARGET, TARGET
from .quantiles import exact_quantiles

FIT_SEASON, MEASURE_SEASON, VALUED_SEASON = "21/22", "22/23", "23/24"
TENTHS = 9


def value_ranges(cohort: DataFrame, tenths: int = TENTHS) -> DataFrame:
    """One range per row of the latest season, as wide for every player on the log scale.

    The half width is the k-th smallest absolute log residual of the n rows of the season before, with
    k = tenths (n + 1) / 10 rounded up.  Fails with too few rows there, or none to learn from.
    """
    role = F.when(F.col("season") == FIT_SEASON, "train").otherwise("test")
    rows = cohort.withColumn("segment", F.lit("all")).withColumn("role", role)
    _, fits, scored = modeling.linear_suite(rows, {"ridge": modeling.RIDGE_ALPHA})
    if not fits:
        raise modeling.EmptySplitError(f"no rows of season {FIT_SEASON} to fit on")
    p, off = F.col("pred_log_market_value_eur"), F.abs(F.col(TARGET) - F.col("pred_log_market_value_eur"))
    measured = scored.where(F.col("season") == MEASURE_SEASON).select("segment", off.alias("x"))
    n = measured.count()
    k = -(-tenths * (n + 1) // 10)
    if k > n:
        raise modeling.EmptySplitError(f"{n} rows of season {MEASURE_SEASON} are too few to measure a range")
    width = F.lit(exact_quantiles(measured, ["segment"], [(k - 1) / max(1, n - 1)]).first()["quantiles"][0])
    euros = lambda value: F.greatest(F.expm1(value), F.lit(0.0))
    return scored.where(F.col("season") == VALUED_SEASON).select(
        "row_id", "cleaned_comp", "position_group", RAW_TARGET, euros(p).alias("pred_market_value_eur"), euros(p - width).alias("low_eur"),
        euros(p + width).alias("high_eur"), width.alias("half_width"), (off <= width).cast("int").alias("covered"))


def coverage(ranges: DataFrame) -> DataFrame:
    """Rows and share of covered market values: overall, per league and per position."""
    groups = F.explode(F.create_map(F.lit("ALL"), F.lit("ALL"), F.lit("cleaned_comp"), F.col("cleaned_comp"), F.lit("position_group"), F.col("position_group")))
    return ranges.select(groups.alias("group_column", "value"), "covered").groupBy("group_column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("covered").alias("share_covered"))
