"""Events of invented history documents, and the cohort and split of invented seasons."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from pitpanel.operators import events, modeling


def test_events_of_both_lists_are_flattened(spark):
    moved = {"id": 5, "typeDetails": {"type": "STANDARD"}, "relativeUrl": "/t/5",
             "details": {"date": "2021-07-01T00:00:00+02:00", "seasonId": 2021, "season": {"display": "21/22"}, "age": 0,
                         "contractUntilDate": "2024-06-30", "marketValue": {"value": 900000}, "fee": {"value": 0, "compact": {"content": "Free transfer"}}},
             "transferSource": {"clubId": "1", "competitionId": "L1", "countryId": 40}, "transferDestination": {"clubId": "2"}}
    docs = [("7.json", {"data": {"playerId": "70", "history": {"terminated": [moved, {"id": 6, "details": {"playerId": "71", "isPending": True}}], "pending": [{"id": 8}]}}}),
            ("9.json", {"data": {"history": {"pending": [{"id": 9}]}}}), ("10.json", {"data": {"history": {}}})]
    df = spark.createDataFrame([(n, json.dumps(d)) for n, d in docs], "file_name string, payload string")
    got = {r.transfer_id: r for r in events.flatten_documents(df.select("file_name", F.parse_json("payload").alias("doc"))).collect()}
    assert {k: (r.event_bucket, r.trmrkt_player_id, r.is_pending) for k, r in got.items()} == {
        "5": ("terminated", "70", 0), "6": ("terminated", "71", 1), "8": ("pending", "70", 1), "9": ("pending", "9", 1)}
    r = got["5"]
    assert (r.transfer_date, r.contract_until_date, r.season_id, r.season_display) == (date(2021, 7, 1), date(2024, 6, 30), 2021, "21/22")
    assert (r.age_at_transfer, r.market_value_eur_at_transfer, r.fee_eur, r.fee_text) == (None, 900000, None, "Free transfer")
    assert (r.source_club_id, r.source_country_id, r.destination_club_id, r.destination_country_id) == ("1", 40, "2", None)
    assert got["6"].event_position - r.event_position == 1


def test_mistyped_fields_are_null_and_keep_their_event(spark):
    # Invented events: texts for numbers, a number for a text, and values that are no event at all.
    listed = [{"id": 5, "details": {"age": "12", "seasonId": "x", "fee": {"value": "1000"}}}, None, "text", {"id": "6", "details": "none", "transferSource": [1]}]
    df = spark.createDataFrame([("7.json", json.dumps({"data": {"history": {"terminated": listed, "pending": "none"}}}))], "file_name string, payload string")
    flat = events.flatten_documents(df.select("file_name", F.parse_json("payload").alias("doc")))
    got = sorted((r.event_position, r.transfer_id, r.age_at_transfer, r.season_id, r.fee_eur, r.source_club_id) for r in flat.collect())
    assert got == [(0, "5", 12, None, 1000, None), (1, None, None, None, None, None), (2, None, None, None, None, None), (3, "6", None, None, None, None)]
    # All fields are read by one pass over the document.
    assert flat._jdf.queryExecution().optimizedPlan().toString().lower().count("variant_get") == 1


def test_loans_and_free_transfers(spark):
    rows = [("LOAN", "-", None), ("STANDARD", "End of loan", 5), ("STANDARD", " Free Transfer ", None), ("STANDARD", "?", 0), (None, None, None)]
    df = spark.createDataFrame(rows, "transfer_type string, fee_text string, fee_eur long")
    assert [(r.is_loan, r.is_free) for r in events.classify_events(df).collect()] == [(1, 0), (1, 0), (0, 1), (0, 1), (0, 0)]


def test_cohort_keeps_fresh_labels_and_enough_minutes(spark):
    train, test = modeling.TRAIN_SEASONS[0], modeling.TEST_SEASONS[0]
    good = dict(row_id="good", season=train, minutes=300.0, market_value_stale=0, market_value_days_from_valuation=120, market_value_in_window=0, market_value_eur=4.0, log_market_value_eur=1.6)
    rows = [good, good | {"row_id": "late", "season": test, "market_value_in_window": 1}, good | {"row_id": "short", "minutes": 299.0}, good | {"row_id": "stale", "market_value_stale": 1},
            good | {"row_id": "old", "market_value_days_from_valuation": 121}, good | {"row_id": "no target", "log_market_value_eur": None},
            good | {"row_id": "other season", "season": "1899/00"}, good | {"row_id": "no minutes", "minutes": None}]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "row_id string, season string, minutes double, market_value_stale int, "
                               "market_value_days_from_valuation int, market_value_in_window int, market_value_eur double, log_market_value_eur double")
    kept = modeling.assign_split(df.where(modeling.cohort_filter()))
    assert {(r.row_id, r.split) for r in kept.collect()} == {("good", "train"), ("late", "test")}
    assert [r.row_id for r in df.where(modeling.cohort_filter(in_window_only=True)).collect()] == ["late"]
    modeling.require_both_sides(kept)
    with pytest.raises(modeling.EmptySplitError):
        modeling.require_both_sides(kept.where("split = 'train'"))
