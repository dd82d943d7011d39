"""Name resolution on an invented dictionary: unique, ambiguous and unmatched names."""

from __future__ import annotations

from pitpanel.operators import resolution
from pitpanel.sources.tables import MARKET_VALUES_SCHEMA, PLAYER_SEASONS_SCHEMA, STAT_TEXT_COLUMNS

# Invented names and IDs.
VALUES = [
    (1, "7", "Ada Vale", "6/1/2022", "100"),
    (2, " 7 ", "Ada Vale", "6/2/2022", "100"),
    (3, "10", "Bo Renn", "6/1/2022", "100"),
    (4, "9", "Bo Renn", "6/1/2022", "100"),
    (5, "x1", "bo renn", "6/1/2022", "100"),
    (6, "3", "Émile Sorn", "6/1/2022", "100"),
    (7, "", "Cy Blank", "6/1/2022", "100"),
    (8, "4", "   ", "6/1/2022", "100"),
]
NAMES = [" ADA VALE ", "Bo Renn", "Emile Sorn", "Ada  Vale", None, "Ada Vale"]


def _stats(spark):
    rows = []
    for i, name in enumerate(NAMES):
        rows.append((100 + i, name, *[None] * (len(STAT_TEXT_COLUMNS) - 1)))
    return spark.createDataFrame(rows, PLAYER_SEASONS_SCHEMA)


def test_dictionary(spark):
    d = resolution.name_dictionary(spark.createDataFrame(VALUES, MARKET_VALUES_SCHEMA))
    got = {r["name_key"]: (r["candidate_ids"], r["status"]) for r in d.collect()}
    assert got == {
        "ada vale": (["7"], "unique"),
        "bo renn": (["9", "10", "x1"], "ambiguous"),
        "émile sorn": (["3"], "unique"),
    }


def test_every_line_lands_once(spark):
    d = resolution.name_dictionary(spark.createDataFrame(VALUES, MARKET_VALUES_SCHEMA))
    matched = resolution.match_lines(_stats(spark), d)
    resolved = {r["line_no"]: r["trmrkt_player_id"] for r in resolution.resolved_lines(matched).collect()}
    ambiguous = {r["line_no"]: r["candidate_transfermarkt_ids"]
                 for r in resolution.review_queue(matched, resolution.AMBIGUOUS_NAME).collect()}
    unmatched = {r["line_no"] for r in resolution.review_queue(matched, resolution.UNMATCHED_NAME).collect()}
    assert resolved == {100: "7", 105: "7"}
    assert ambiguous == {101: "9;10;x1"}
    assert unmatched == {102, 103, 104}


def test_each_spelling_is_cleaned_once(spark):
    d = resolution.name_dictionary(spark.createDataFrame(VALUES, MARKET_VALUES_SCHEMA))
    plan = d._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [player_name#" in plan and plan.count("lower(") == 1
