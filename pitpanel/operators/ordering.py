"""Dense 1-based positions in a global order without a single-partition window.

A global ``row_number()`` sorts every row in one task.  Here the rows are range
partitioned by the order itself, sorted inside their partition and written once;
each row's position is its place in its partition plus the rows of the
partitions before it, a sum over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# monotonically_increasing_id() holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, a total order on the rows."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered").withColumn("_part", F.shiftright("_place", PLACE_BITS))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return placed.join(offsets, "_part").withColumn(name, position.cast("long")).drop("_part", "_place", "_before")
