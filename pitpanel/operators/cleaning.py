"""Table-level cleaning jobs over the raw statistics and value observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_observation_date
from ..functions.labels import cleaned_comp, cleaned_nation, position_group
from ..functions.numbers import parse_double, parse_long
from ..functions.text import clean_text, match_key, trimmed_or_null
from ..sources.tables import STAT_NUMERIC_COLUMNS


def coerce_numeric_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``line_no`` plus each listed numeric text column typed as double (absent ones skipped)."""
    columns = [c for c in (columns or STAT_NUMERIC_COLUMNS) if c in df.columns]
    return df.select("line_no", *[parse_double(c).alias(c) for c in columns])


def parse_value_observations(values: DataFrame) -> DataFrame:
    """``line_no, player_id_clean, observation_date, value_eur`` for every observation line."""
    parsed = F.struct(
        "line_no",
        trimmed_or_null("player_id").alias("player_id_clean"),
        parse_observation_date("date_unix").alias("observation_date"),
        parse_long("value").alias("value_eur"),
    )
    # A later filter on the columns of a generated row reads them instead of parsing the text again.
    # The row is built in a step of its own, which Spark compiles; what stands inside a generator it interprets.
    return values.select(parsed.alias("_row")).select(F.inline(F.array("_row")))


def normalize_names(stats: DataFrame, values: DataFrame) -> DataFrame:
    """Display form and match key of every name in both sources, keyed by (source, line_no)."""
    def forms(df: DataFrame, source: str, name_col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "line_no",
            clean_text(name_col).alias("display_name"),
            match_key(name_col).alias("match_key"),
        )

    return forms(stats, "player_seasons", "player").unionByName(
        forms(values, "market_values", "player_name")
    )


def league_nation_codes(stats: DataFrame) -> DataFrame:
    return stats.select(
        "line_no",
        cleaned_comp("comp").alias("cleaned_comp"),
        cleaned_nation("nation").alias("cleaned_nation"),
    )


def position_groups(stats: DataFrame) -> DataFrame:
    return stats.select("line_no", position_group("pos").alias("position_group"))
