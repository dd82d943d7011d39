"""Point-in-time joins on invented histories: window-first labels, staleness,
as-of event picks and leakage."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pitpanel.operators import temporal

ANCHOR = dt.date(2022, 6, 30)
PANEL_SCHEMA = "row_id string, trmrkt_player_id string, season string, squad string, comp string, valuation_date date"
OBS_SCHEMA = "line_no long, trmrkt_player_id string, observation_date date, value_eur long"
EVENT_SCHEMA = ("file_name string, event_bucket string, event_position int, trmrkt_player_id string, "
                "transfer_id string, transfer_date date, transfer_type string, contract_until_date date, "
                "market_value_eur_at_transfer long, fee_eur long, fee_text string, is_loan int, is_free int")


def _panel(spark):
    rows = [("r1", "1", "21/22", "A", "L", ANCHOR), ("r2", "2", "21/22", "A", "L", ANCHOR),
            ("r3", "3", "21/22", "A", "L", ANCHOR), ("r4", "1", "xx", "A", "L", None)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _calendar(spark):
    return spark.createDataFrame([(ANCHOR,)], "valuation_date date")


def test_window_beats_nearer_outside_and_stale_keeps_date(spark):
    obs = spark.createDataFrame([
        (1, "1", dt.date(2022, 5, 14), 100),   # 47 days before, outside the window
        (2, "1", dt.date(2022, 8, 31), 200),   # 62 days after, inside the window
        (3, "2", dt.date(2021, 1, 1), 300),    # the only one, far away: stale
        (4, "2", dt.date(2021, 1, 1), 301),    # same date, later line: loses the tie
    ], OBS_SCHEMA)
    picks = temporal.nearest_observation_picks(obs, _calendar(spark))
    labels = {r["row_id"]: r for r in temporal.market_value_labels(_panel(spark), picks).collect()}
    assert labels["r1"]["market_value_eur"] == 200 and labels["r1"]["market_value_in_window"] == 1
    assert labels["r1"]["market_value_days_from_valuation"] == 62
    r2 = labels["r2"]
    assert r2["market_value_eur"] is None and r2["log_market_value_eur"] is None
    assert r2["market_value_date"] == dt.date(2021, 1, 1)
    assert (r2["market_value_stale"], r2["market_value_missing"]) == (1, 1)
    for rid in ("r3", "r4"):
        r = labels[rid]
        assert r["market_value_date"] is None
        assert (r["market_value_in_window"], r["market_value_stale"], r["market_value_missing"]) == (0, 0, 1)


def _events(spark, extra=()):
    rows = [
        ("1.json", "terminated", 0, "1", "t0", dt.date(2020, 7, 1), "STANDARD", dt.date(2023, 6, 30), 5, 7, "1m", 0, 0),
        ("1.json", "pending", 0, "1", "p0", dt.date(2022, 1, 1), "STANDARD", None, None, None, None, 0, 0),
        ("1.json", "terminated", 1, "1", "t1", dt.date(2021, 8, 1), "ACTIVE_LOAN_TRANSFER", None, None, None,
         "Loan fee: 1m", 1, 0),
        ("1.json", "terminated", 2, "1", "t2", None, "STANDARD", None, None, None, None, 0, 0),
    ]
    return spark.createDataFrame(rows + list(extra), EVENT_SCHEMA)


def _contracts(spark, events):
    picks = temporal.asof_event_picks(events, _calendar(spark))
    return {r["row_id"]: r for r in temporal.contract_features(_panel(spark), picks).collect()}


def test_asof_prefers_completed_and_counts_pending(spark):
    c = _contracts(spark, _events(spark))["r1"]
    # The latest completed event wins over a later pending one, and its missing
    # contract date does not fall back to an older event.
    assert c["latest_transfer_id_before_valuation"] == "t1"
    assert c["contract_missing"] == 1 and c["contract_until_date"] is None
    assert c["last_transfer_was_loan"] == 1
    assert c["transfer_count_before_valuation"] == 3 and c["loan_count_before_valuation"] == 1
    assert c["days_since_last_transfer"] == (ANCHOR - dt.date(2021, 8, 1)).days


def test_future_event_changes_nothing(spark):
    future = [("1.json", "terminated", 3, "1", "t9", dt.date(2022, 7, 1), "STANDARD", dt.date(2026, 6, 30),
               1, 1, "1m", 0, 0)]
    before = _contracts(spark, _events(spark))
    after = _contracts(spark, _events(spark, future))
    assert before == after


def test_no_events_gives_zero_counts(spark):
    c = _contracts(spark, _events(spark))["r2"]
    assert c["transfer_count_before_valuation"] == 0 and c["last_transfer_was_free"] == 0
    assert c["latest_transfer_id_before_valuation"] is None and c["contract_missing"] == 1


def _many_anchors(spark):
    """Anchors inside and outside their own windows, some of them a day apart."""
    dates = [dt.date(2021, 6, 30), dt.date(2022, 6, 30), dt.date(2022, 7, 1), dt.date(2022, 12, 31), dt.date(2023, 5, 15)]
    return [(d,) for d in dates], spark.createDataFrame([(d,) for d in dates], "valuation_date date")


def test_nearest_observations_equal_comparing_every_pair(spark):
    draw = random.Random(5)
    anchors, calendar = _many_anchors(spark)
    edges = [d + dt.timedelta(n) for (d,) in anchors for n in (-1, 0, 1)] + [dt.date(2022, m, d) for m, d in ((5, 14), (5, 15), (8, 31), (9, 1))]
    rows = [(line, str(draw.randrange(60)), draw.choice([draw.choice(edges), dt.date(2019, 1, 1) + dt.timedelta(draw.randrange(2200))]), line * 10)
            for line in draw.sample(range(1, 9000), 700)]
    rows.append((2**62, "0", dt.date(9999, 12, 31), 7))
    got = {(r.trmrkt_player_id, r.valuation_date): tuple(r.pick)
           for r in temporal.nearest_observation_picks(spark.createDataFrame(rows, OBS_SCHEMA), calendar).collect()}
    want = {}
    for (anchor,) in anchors:
        start, end = dt.date(anchor.year, 5, 15), dt.date(anchor.year, 8, 31)
        for player in {r[1] for r in rows}:
            outside, gap, date, _, value = min((not start <= d <= end, abs((d - anchor).days), d, line, v) for line, p, d, v in rows if p == player)
            want[player, anchor] = (date, value, gap, int(not outside))
    assert got == want


def test_events_as_of_many_anchors_equal_comparing_every_pair(spark):
    draw = random.Random(6)
    anchors, calendar = _many_anchors(spark)
    rows = []
    for n in range(500):
        player, bucket = str(draw.randrange(50)), draw.choice(["terminated", "pending"])
        day = draw.choice([draw.choice(anchors)[0], dt.date(2020, 1, 1) + dt.timedelta(draw.randrange(1500))])
        rows.append((f"{player}.json", bucket, n, player, f"t{n}", day, "STANDARD", None, None, None, None, n % 2, 0))
    got = {(r.trmrkt_player_id, r.valuation_date): (r.event.transfer_id, r.transfer_count, r.loan_count)
           for r in temporal.asof_event_picks(spark.createDataFrame(rows, EVENT_SCHEMA), calendar).collect()}
    want = {}
    for (anchor,) in anchors:
        for player in {r[3] for r in rows}:
            known = [r for r in rows if r[3] == player and r[5] <= anchor]
            if known:
                latest = max(known, key=lambda r: (r[1] == "terminated", r[5], r[1] == "pending", r[2]))
                want[player, anchor] = (latest[4], len(known), sum(r[11] for r in known))
    assert got == want


def test_labels_keep_panel_grain(spark, sf0001):
    from pitpanel.plans import feature_jobs as J

    panel = J.season_panel(spark, sf0001)
    analytics = J.season_analytics(spark, sf0001)
    assert analytics.count() == panel.count()
    assert analytics.select("row_id").distinct().count() == panel.count()
    leaks = analytics.where(F.col("latest_transfer_date_before_valuation") > F.col("valuation_date")).count()
    assert leaks == 0
