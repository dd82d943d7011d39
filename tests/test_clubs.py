"""Trading records of clubs on invented transfers, with results worked out by hand."""

from __future__ import annotations

from datetime import date

from pitpanel.operators import clubs

SCHEMA = ("file_name string, event_position int, transfer_id string, trmrkt_player_id string, transfer_date date, season_id int, source_club_id string, "
          "destination_club_id string, fee_eur long, is_pending int, is_loan int, is_free int")


def test_trading_record(spark):
    def move(n, transfer, player, day, season, source, target, fee, pending=0, loan=0, free=0):
        return ("f.json", n, transfer, player, day and date(2022, 1, day), season, source, target, fee, pending, loan, free)

    events = [
        move(1, "a", "p", 1, 21, "X", "Y", 100), move(2, "a", "p", 1, 21, "X", "Y", 999),    # one transfer, listed twice
        move(3, "b", "p", 5, 21, "Y", "X", None, free=1), move(4, "c", "p", 9, 22, "X", "Y", 70),
        move(5, "d", "p", 12, 22, "Y", "Z", 250),                                             # bought for 70 on the 9th
        move(6, "e", "q", 3, 22, "Z", "Y", 10), move(7, "f", "q", 3, 22, "Y", "Z", 40),       # same day: no resale
        move(8, None, "r", None, None, None, "Y", None), move(9, None, "r", None, None, "Y", None, 5),
        move(10, "g", "s", 2, 22, "Y", "Z", 1, pending=1), move(11, "h", "s", 2, 22, "Y", "Z", 1, loan=1),
    ]
    got = {(r.club_id, r.season_id): tuple(r)[2:] for r in clubs.trading_record(spark.createDataFrame(events, SCHEMA).repartition(3)).collect()}
    assert got == {
        ("X", 21): (1, 1, 0, 100, -100, 0, 0), ("Y", 21): (1, 1, 100, 0, 100, 1, -100), ("X", 22): (0, 1, 0, 70, -70, 1, 70),
        ("Y", 22): (2, 2, 80, 290, -210, 1, 180), ("Z", 22): (2, 1, 290, 10, 280, 0, 0), ("Y", None): (1, 1, 0, 5, -5, 0, 0)}
