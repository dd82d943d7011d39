"""Cleaning expressions on small invented rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitpanel.functions.dates import parse_observation_date, written_date
from pitpanel.functions.labels import cleaned_comp, cleaned_nation, position_group
from pitpanel.functions.numbers import parse_double, parse_long
from pitpanel.functions.text import WS_CHARS, clean_text, match_key, trim_ws
from pitpanel.operators.cleaning import parse_value_observations
from pitpanel.operators.temporal import valid_observations
from pitpanel.sources.tables import MARKET_VALUES_SCHEMA


def _one_column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def _apply(spark, values, expr):
    rows = _one_column(spark, values).select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_numbers(spark):
    values = ["12.9", "-12.9", "1,234", "24-123", "", None, " 1.25e6 ", "NaN", "inf", "1e999", ".5"]
    assert _apply(spark, values, parse_double) == [12.9, -12.9, None, None, None, None, 1250000.0, None, None, None, 0.5]
    assert _apply(spark, values, parse_long) == [12, -12, None, None, None, None, 1250000, None, None, None, 0]


def test_observation_dates(spark):
    values = ["6/1/2022", "2022-6-1", " 2022-06-01 ", "2/30/2022", "1654041600", "", None, "2022/06/01"]
    d = dt.date(2022, 6, 1)
    assert _apply(spark, values, parse_observation_date) == [d, d, d, None, None, None, None, None]


def test_written_date_ignores_offset(spark):
    values = ["2023-07-01T00:00:00+02:00", "2023-07-01", "garbage", None]
    assert _apply(spark, values, written_date) == [dt.date(2023, 7, 1), dt.date(2023, 7, 1), None, None]


def test_name_forms(spark):
    values = ["  Ada   Vale\t", " ADA VALE ", "   ", None, "Émile  Sorn"]
    assert _apply(spark, values, clean_text) == ["Ada Vale", "ADA VALE", None, None, "Émile Sorn"]
    assert _apply(spark, values, match_key) == ["ada   vale", "ada vale", "", None, "émile  sorn"]


def test_league_and_nation(spark):
    comps = ["xb Liga Prima", "Liga Prima", "Bundesliga", "  xb  Serie Nord ", None]
    assert _apply(spark, comps, cleaned_comp) == ["Liga Prima", "Prima", "Bundesliga", "Serie Nord", None]
    assert _apply(spark, ["eng ENG", "ENG", None, " fr  FRA "], cleaned_nation) == ["ENG", "ENG", None, "FRA"]


def test_position_groups(spark):
    values = ["MF, FW", "GK,DF", "DF,MF", "mf", "WB", "", None, "FW"]
    assert _apply(spark, values, position_group) == ["FW", "GK", "MF", "mf", "WB", None, None, "FW"]


def test_filters_do_not_parse_observations_again(spark):
    lines = spark.createDataFrame([(1, "7", "6/1/2022", "5")], "line_no long, player_id string, date_unix string, value string")
    valid = valid_observations(parse_value_observations(lines))
    assert valid.count() == 1
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("M/d/yyyy") == 1


def test_all_white_space_is_cleaned_without_a_character_class(spark):
    values = [f"{w}a{w}{w}b{w}" for w in WS_CHARS] + ["a\u00a0 \tb", " \u00a0", "", None]
    assert _apply(spark, values, clean_text) == ["a b"] * (len(WS_CHARS) + 1) + [None] * 3
    plan = _one_column(spark, ["a"]).select(clean_text("v"))._jdf.queryExecution().analyzed().toString()
    assert r"\x{2028}" not in plan


def test_trim_reads_both_ends(spark):
    values = ["a ", "　a", "a b", " é\t", "é", "", " ", None]
    assert _apply(spark, values, trim_ws) == ["a", "a", "a b", "é", "é", "", "", None]


def test_observations_are_parsed_before_the_generator(spark):
    values = spark.createDataFrame([(1, "7", "Ada", "6/1/2022", "100")], MARKET_VALUES_SCHEMA)
    plan = parse_value_observations(values)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline(array(_row" in plan
