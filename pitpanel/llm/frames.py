"""Small helpers of the corpus operators for columns and written intermediate tables."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from pitpanel.session import materialize


def spare(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return materialize(df, name)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that no plan needs any more.

    Spark deletes them when the driver's JVM collects the plan that made them,
    which may take half an hour on an idle driver.  An operator that has just
    written an intermediate table asks for it, so that the files of one step do
    not pile up on those of the next.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
