"""Groups of linked rows: connected components, and comparing large groups in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): one row (node, component).

    ``component`` is the smallest node of the component.  In each round every
    node moves to the smallest label among its neighbours, then to that label's
    own new label, so long chains halve; edges whose ends have met disappear.
    The labels and the edges left are written between the rounds, so a lost
    executor costs one round at most.  Self-links only list their node.
    """
    links = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a is not null and b is not null")
    links = materialize(links.distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.min("b").alias("to")).where("to < a")
        further = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = materialize(step.join(further, "to", "left").select("a", F.coalesce("next", "to").alias("to")), "steps")
        labels = materialize(_moved(labels, step, "component"), "labels")
        links = _moved(_moved(links, step, "a"), step, "b").where("a <> b")
        links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels


def _moved(df: DataFrame, step: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by where ``step`` sends it, if anywhere."""
    to = step.select(F.col("a").alias("_at"), F.col("to").alias("_to"))
    return df.join(to, df[column] == F.col("_at"), "left").withColumn(column, F.coalesce("_to", column)).drop("_at", "_to")


def in_blocks(df: DataFrame, groups: list[str], row: str, block_rows: int) -> DataFrame:
    """Deal each group into blocks and copy its rows to one task per pair of blocks.

    Adds ``block``, and ``left`` and ``right`` (left <= right), the pair of blocks
    the copy is for.  Within a group every two rows meet: those of one block
    where left = right, those of two blocks in their common pair.  So a group of
    any size is compared in tasks of at most about ``2 * block_rows`` rows.
    """
    sizes = df.groupBy(*groups).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    dealt = df.join(sizes, groups).withColumn("block", F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (dealt.withColumn("left", F.least("block", "_other")).withColumn("right", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
