"""Effect of single inputs on the log market value with all other inputs held equal.

The coefficient of a term in a least-squares fit equals the slope of the target on
the part of the term that the other columns do not explain.  That part is a plain
expression per row, so player-clustered errors need one sum per player and no
matrix per player.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import modeling
from .modeling import TARGET
from .products import Products

CONTRACT_TERMS = ["contract_years_remaining", "contract_expired", "contract_missing"]
GROUPS = ["ALL", "DF", "MF", "FW"]
# A term counts as determined by the others when they leave less than this share of its variance.
UNEXPLAINED = 1e-9
NORMAL_95 = 1.96


def _own_parts(sums: Products, names: list[str], terms: list[str]) -> list[tuple]:
    """Per term: its slopes on all columns, so that row · slopes − shift is the part only it explains."""
    gram, means = sums.centred()[:-1, :-1], sums.means
    parts = []
    for term in terms:
        t = names.index(f"num__{term}")
        others = [i for i in range(len(names)) if i != t]
        slopes = np.zeros(len(names))
        slopes[t] = 1.0
        slopes[others] = -modeling.least_norm(gram[np.ix_(others, others)], gram[others, t])
        own = float(slopes @ gram @ slopes)
        if own > UNEXPLAINED * gram[t, t] and gram[t, t] > 0:
            parts.append((sums.segment, term, t, [float(v) for v in slopes], float(slopes @ means), own))
    return parts


def clustered_effects(cohort: DataFrame, cluster: str, terms: list[str] = CONTRACT_TERMS,
                      groups: list[str] = GROUPS) -> DataFrame:
    """Coefficient, clustered standard error and 95% interval per group and term.

    ``cohort`` holds modelling rows and a ``cluster`` column.  The group 'ALL' has every
    row, each other group the rows of that position.  Results are NULL where the other
    columns determine the term; a group without rows has count 0.
    """
    spark = cohort.sparkSession
    group = F.explode(F.array_distinct(F.array(F.lit("ALL"), F.col("position_group")))).alias("segment")
    rows = cohort.select("*", group).where(F.col("segment").isin(*groups)).withColumn("role", F.lit("train"))
    prep = modeling.fit_preparation(rows)
    names, xs = prep.design_names, prep.design_exprs(scaled=True)
    products = modeling.design_products(rows, prep)
    fits = [modeling.LinearFit(sums.segment, "least_squares", *modeling.solve_linear(sums, None)) for sums in products]
    parts = [p for sums in products for p in _own_parts(sums, names, terms)]
    own = spark.createDataFrame(parts, "segment string, term string, at int, slopes array<double>, shift double, own double")
    scales = F.array(*[F.col(f"_scale_{i}") for i in range(len(prep.numeric))])
    residuals = modeling.score_linear(rows, prep, modeling.fits_frame(spark, fits)).withColumn(
        "residual", F.col(TARGET) - F.col("pred_log_market_value_eur"))
    part = -F.col("shift")
    for i, x in enumerate(xs):
        part = part + F.col("slopes")[i] * x
    scored = prep.attach(residuals).join(own, "segment").select(
        "segment", "term", cluster, TARGET, "residual", (part / F.col("own") / F.get(scales, "at")).alias("lever"))
    per_player = scored.groupBy("segment", "term", cluster).agg(
        F.sum(F.col("lever") * F.col(TARGET)).alias("slope"), F.sum(F.col("lever") * F.col("residual")).alias("score"))
    effects = per_player.groupBy("segment", "term").agg(
        F.sum("slope").alias("coefficient"), F.sqrt(F.sum(F.col("score") ** 2)).alias("std_error"))
    counts = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(cluster).alias("players"))
    wanted = spark.createDataFrame([(g, t) for g in groups for t in terms], "segment string, term string")
    margin = NORMAL_95 * F.col("std_error")
    return wanted.join(counts, "segment", "left").join(effects, ["segment", "term"], "left").select(
        F.col("segment").alias("group"), "term", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("players", F.lit(0)).alias("players"), "coefficient", "std_error",
        (F.col("coefficient") - margin).alias("ci_low"), (F.col("coefficient") + margin).alias("ci_high"))
