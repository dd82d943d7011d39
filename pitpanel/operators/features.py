"""The season panel: resolved lines with a stable row ID, anchor and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import cleaned_comp, cleaned_nation, position_group
from ..functions.numbers import parse_double
from ..functions.text import clean_text
from .ordering import with_position

# Counts turned into per-90-minute rates.
RATE_COUNTS = [
    "goals", "assists", "shots", "shots_on_target", "crosses",
    "interceptions", "tackles_won", "fouls", "fouled",
]
# Minutes thresholds: bucket edges and the low-exposure flag.
MINUTES_EDGES = (450, 900, 1800)
LOW_MINUTES = 900


def attach_anchor(df: DataFrame, anchors: DataFrame, season_col: str = "season") -> DataFrame:
    """Cleaned season plus ``valuation_date`` and ``season_end_year``; unknown seasons keep NULLs.

    The calendar has one row per season; callers pass it through a size-checked
    broadcast.
    """
    calendar = anchors.select(
        F.col("season").alias("_anchor_season"),
        "valuation_date",
        F.year("valuation_date").cast("int").alias("season_end_year"),
    )
    cleaned = df.withColumn(season_col, clean_text(season_col))
    return cleaned.join(calendar, F.col(season_col) == F.col("_anchor_season"), "left").drop("_anchor_season")


def exposure_columns(age: str = "age", minutes: str = "minutes") -> dict:
    a, m = F.col(age), F.col(minutes)
    lo, mid, hi = MINUTES_EDGES
    return {
        "age_squared": F.bround(a * a, 4),
        "low_minutes_flag": F.when(m < LOW_MINUTES, 1).otherwise(0).cast("int"),
        "minutes_bucket": (
            F.when(m < lo, "under_450").when(m < mid, "450_to_899")
            .when(m < hi, "900_to_1799").when(m.isNotNull(), "1800_plus")
        ),
    }


def rate_columns(nineties: str = "nineties", counts: list[str] = RATE_COUNTS) -> dict:
    d = F.col(nineties)
    return {
        f"{c}_per90": F.when((d > 0) & F.col(c).isNotNull(), F.bround(F.col(c) / d, 6))
        for c in counts
    }


def exposure_features(stats: DataFrame) -> DataFrame:
    typed = stats.select("line_no", parse_double("age").alias("age"), parse_double("minutes").alias("minutes"))
    cols = exposure_columns()
    return typed.select("line_no", *[v.alias(k) for k, v in cols.items()])


def per90_rates(stats: DataFrame) -> DataFrame:
    typed = stats.select(
        "line_no", parse_double("nineties").alias("nineties"),
        *[parse_double(c).alias(c) for c in RATE_COUNTS],
    )
    return typed.select("line_no", *[v.alias(k) for k, v in rate_columns().items()])


def _row_id_part(c: str):
    return F.coalesce(F.translate(clean_text(c), "/\\ ,", "--_"), F.lit(""))


PANEL_COLUMNS = [
    "row_id", "line_no", "trmrkt_player_id", "player", "nation", "cleaned_nation",
    "pos", "position_group", "squad", "comp", "cleaned_comp", "season",
    "season_end_year", "valuation_date", "age", "minutes", "starts", "nineties",
    "age_squared", "low_minutes_flag", "minutes_bucket",
] + [f"{c}_per90" for c in RATE_COUNTS]


def season_panel(resolved: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row per resolved line with ``row_id`` = ID_season_squad_comp_n.

    n is the 1-based rank of line_no among all resolved lines, computed per
    line-number range so no single task sorts the whole table.
    """
    numbers = ["age", "minutes", "starts", "nineties"] + RATE_COUNTS
    read = resolved.select("line_no", "trmrkt_player_id", "player", "nation", "pos", "squad", "comp", "season", *numbers)
    # The ranked rows are written, so only what the panel reads goes there.
    ranked = with_position(read, [F.col("line_no")], "_n")
    typed = ranked.select("*", *[parse_double(c).alias(f"_{c}") for c in numbers])
    row_id = F.concat_ws(
        "_",
        F.coalesce(clean_text("trmrkt_player_id"), F.lit("")),
        F.coalesce(clean_text("season"), F.lit("")),
        _row_id_part("squad"),
        _row_id_part("comp"),
        F.col("_n").cast("string"),
    )
    panel = typed.select(
        row_id.alias("row_id"),
        "line_no",
        "trmrkt_player_id", "player", "nation",
        cleaned_nation("nation").alias("cleaned_nation"),
        "pos", position_group("pos").alias("position_group"),
        "squad", "comp", cleaned_comp("comp").alias("cleaned_comp"),
        "season",
        *[F.col(f"_{c}").alias(c) for c in ["age", "minutes", "starts", "nineties"]],
        *[F.col(f"_{c}").alias(c) for c in RATE_COUNTS],
    )
    panel = attach_anchor(panel, anchors)
    feats = {**exposure_columns(), **rate_columns()}
    return panel.select("*", *[v.alias(k) for k, v in feats.items()]).select(*PANEL_COLUMNS)


def season_anchor_lookup(stats: DataFrame, anchors: DataFrame) -> DataFrame:
    return attach_anchor(stats.select("line_no", "season"), anchors).select(
        "line_no", "season", "valuation_date", "season_end_year"
    )
