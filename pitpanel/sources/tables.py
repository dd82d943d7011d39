"""Typed scans of the raw input tables.

Every source is read with an explicit schema, so a drifted file fails at the
scan instead of deep inside a job, and Catalyst can prune columns and push
filters into the Parquet reader.  All statistics arrive as text; typing is the
cleaning jobs' business.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAT_TEXT_COLUMNS = [
    "player", "nation", "pos", "squad", "comp", "season",
    "age", "minutes", "starts", "nineties",
    "goals", "assists", "shots", "shots_on_target", "crosses", "interceptions",
    "tackles_won", "fouls", "fouled",
    "born", "matches_played", "goals_assists", "non_penalty_goals", "penalty_goals",
    "penalty_attempts", "yellow_cards", "red_cards", "second_yellow_cards", "offsides",
    "own_goals",
    "listed_goals_per90", "listed_assists_per90", "listed_goals_assists_per90",
    "listed_non_penalty_goals_per90", "listed_non_penalty_goals_assists_per90",
    "listed_shots_on_target_pct", "listed_shots_per90", "listed_shots_on_target_per90",
    "listed_goals_per_shot", "listed_goals_per_shot_on_target",
    "penalties_won", "penalties_conceded",
]

# The text columns that describe the line rather than count something.
STAT_LABEL_COLUMNS = ["player", "nation", "pos", "squad", "comp", "season"]
STAT_NUMERIC_COLUMNS = [c for c in STAT_TEXT_COLUMNS if c not in STAT_LABEL_COLUMNS]

PLAYER_SEASONS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in STAT_TEXT_COLUMNS]
)

MARKET_VALUES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("player_id", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("date_unix", T.StringType()),
    T.StructField("value", T.StringType()),
])

HISTORY_DOCS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("payload", T.StringType(), False),
])

SEASON_ANCHORS_SCHEMA = T.StructType([
    T.StructField("season", T.StringType(), False),
    T.StructField("valuation_date", T.DateType(), False),
])

SCHEMAS = {
    "player_seasons": PLAYER_SEASONS_SCHEMA,
    "market_values": MARKET_VALUES_SCHEMA,
    "history_docs": HISTORY_DOCS_SCHEMA,
    "season_anchors": SEASON_ANCHORS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table: ``<name>.parquet`` as a single file or as a
    folder of part files, new files being picked up as they arrive."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def player_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_seasons")


def market_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_values")


def history_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_docs")


def season_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "season_anchors")
