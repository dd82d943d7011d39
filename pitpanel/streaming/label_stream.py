"""Streaming labels: keep each player season's market-value label current while
value observations arrive.

The season panel is static.  Each arriving observation of a panel player is
paired with the season anchors, and each micro-batch is reduced per
(player, anchor) with the same window-first priority as the batch label join.
The written picks are the state per player and anchor, however late an
observation's date or arrival.  Every micro-batch compares its picks with those
already written and writes only those that differ, under its batch number.
Reducing all written picks again with the same priority gives the current
label of every row, equal to the batch labels once the whole table has
arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, temporal
from ..plans.build import Build
from ..session import path_exists, scratch_path
from ..sources import tables

PICK_KEY = ["trmrkt_player_id", "valuation_date"]


def best_picks(paired: DataFrame) -> DataFrame:
    """Per (player, anchor) the pick with the smallest priority struct."""
    return paired.groupBy(*PICK_KEY).agg(F.min_by(F.struct("order", "pick"), "order").alias("best")).select(
        *PICK_KEY, F.col("best.order").alias("order"), F.col("best.pick").alias("pick"))


def run_label_stream(spark: SparkSession, base_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every observation line available in ``base_dir`` and stop (restartable)."""
    b = Build(spark, base_dir)
    ids = b.panel.select("trmrkt_player_id").where(F.col("trmrkt_player_id").isNotNull()).distinct()
    stream = tables.stream_table(spark, base_dir, "market_values", max_files_per_trigger)
    picks_dir = os.path.join(state_dir, "picks")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        observations = temporal.valid_observations(cleaning.parse_value_observations(batch))
        relevant = observations.join(ids, "trmrkt_player_id", "left_semi")
        changed = picks = best_picks(temporal.observation_candidates(relevant, b.calendar))
        if path_exists(spark, picks_dir):
            # A run that stopped after this batch was written, but before it was committed, runs it again.
            schema = ", ".join(f"`{c}` {t}" for c, t in picks.dtypes)
            earlier = spark.read.schema(f"{schema}, batch_id long").parquet(picks_dir).where(F.col("batch_id") != batch_id)
            changed = picks.join(best_picks(earlier.drop("batch_id")), PICK_KEY + ["order"], "left_anti")
        changed.write.mode("overwrite").parquet(os.path.join(picks_dir, f"batch_id={batch_id}"))

    query = (
        stream.writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_labels(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    picks = best_picks(spark.read.parquet(os.path.join(state_dir, "picks")).drop("batch_id"))
    return temporal.market_value_labels(Build(spark, base_dir).panel, picks.select(*PICK_KEY, "pick"))


def market_value_labels_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``market_values`` into the label picks and return the current labels.

    Pass the same ``state_dir`` again to resume after a stop; without it a new
    folder below the session's checkpoint root is used.
    """
    state_dir = state_dir or scratch_path(spark, "label-stream")
    run_label_stream(spark, base_dir, state_dir)
    return current_labels(spark, base_dir, state_dir)
