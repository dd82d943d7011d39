"""Exact quantiles of groups, found by rank.

No task holds all values of a group.  Approximate quantiles cut each group into value ranges, and the
rows in each range are counted exactly.  That tells which ranges hold the wanted ranks; only the
distinct values inside those few ranges are then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

RANGES = 100


def exact_quantiles(values: DataFrame, keys: list[str], shares: list[float], ranges: int = RANGES) -> DataFrame:
    """Per group of ``keys``: the number ``n`` of its values ``x`` and their linearly interpolated ``quantiles``.

    NULL values are left out, and a group without any other has no row.  NULL keys are equal.
    """
    rows = materialize(values.where(F.col("x").isNotNull()).select(F.struct(*keys).alias("key"), F.col("x").cast("double").alias("x")), "values")
    grid = F.array(*(F.lit(k / ranges) for k in range(1, ranges)))
    edges = materialize(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.array_distinct(F.percentile_approx("x", grid, 100 * ranges)).alias("edges")), "ranges")
    placed = rows.join(edges, "key").select("key", "n", "x", F.size(F.filter("edges", lambda e: e < F.col("x"))).alias("range"))

    places = [(F.col("n") - 1) * F.lit(float(share)) for share in shares]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]

    def holds(rank):
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("rows"))

    def counted(table: DataFrame, *by: str) -> DataFrame:
        """Rows per value of the last column of ``by``, and those before it among the others."""
        before = F.sum("rows").over(Window.partitionBy(*by[:-1]).orderBy(by[-1])) - F.col("rows")
        return table.groupBy(*by, "n").agg(F.count(F.lit(1)).alias("rows")).withColumn("before", before)

    wanted = counted(placed, "key", "range").where(F.array_contains(F.array(*map(holds, ranks)), True))
    wanted = materialize(wanted.select("key", "range", F.col("before").alias("earlier")), "wanted-ranges")
    inside = counted(placed.join(wanted, ["key", "range"]), "key", "range", "earlier", "x").withColumn("before", F.col("before") + F.col("earlier"))
    found = inside.groupBy("key", "n").agg(*(F.max(F.when(holds(rank), F.col("x"))).alias(f"x{k}") for k, rank in enumerate(ranks)))
    between = [F.when(F.floor(place) == F.ceil(place), F.col(f"x{2 * k}")).otherwise(
        (F.ceil(place) - place) * F.col(f"x{2 * k}") + (place - F.floor(place)) * F.col(f"x{2 * k + 1}")) for k, place in enumerate(places)]
    return found.select("key.*", "n", F.array(*between).alias("quantiles"))
