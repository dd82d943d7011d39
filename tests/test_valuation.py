"""Valuation, fee comparison, contract effects and name suggestions on invented rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from pitpanel.operators import effects, modeling, ranges, suggestions, valuation


@pytest.fixture(scope="module")
def cohort(spark):
    """Invented modelling rows: one input is never filled and each player has up to four rows."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        numbers = [float(v) for v in rng.normal(size=len(modeling.NUMERIC_INPUTS))]
        numbers[3] = None
        if i % 7 == 0:
            numbers[0] = None
        place, league, season = ["DF", "MF"][i % 2], ["a", "b", "c"][i % 3], ["21/22", "22/23", "23/24"][i % 5 % 3]
        y = 14 + 0.5 * numbers[14] - 0.3 * numbers[15] + float(rng.normal() * 0.4)
        rows.append((f"r{i:03d}", f"n{i}", *numbers, place, league, season, math.expm1(y), y, f"p{i // 4}"))
    numeric = ", ".join(f"{c} double" for c in modeling.NUMERIC_INPUTS)
    return spark.createDataFrame(rows, f"row_id string, player string, {numeric}, position_group string, "
                                       "cleaned_comp string, season string, market_value_eur double, "
                                       "log_market_value_eur double, trmrkt_player_id string").cache()


def _design(pdf):
    x = pdf[modeling.NUMERIC_INPUTS].dropna(axis=1, how="all").astype(float)
    x = x.fillna(x.median())
    dummies = [(pdf[c] == v).astype(float).rename(f"{c}={v}") for c in modeling.CATEGORICAL_INPUTS for v in sorted(pdf[c].unique())]
    return x, np.column_stack(dummies)


def test_clustered_effects_match_numpy(cohort):
    pdf = cohort.toPandas()
    got = {(r.group, r.term): r for r in effects.clustered_effects(cohort, "trmrkt_player_id").collect()}
    assert len(got) == 12 and got["FW", "contract_expired"].rows == 0 and got["FW", "contract_expired"].coefficient is None
    for group in ("ALL", "DF", "MF"):
        part = pdf if group == "ALL" else pdf[pdf.position_group == group]
        x, dummies = _design(part)
        design = np.column_stack([x, np.ones(len(part)), dummies])
        inverse = np.linalg.pinv(design.T @ design)
        y = part.log_market_value_eur.to_numpy()
        weights = inverse @ design.T @ y
        scores = design * (y - design @ weights)[:, None]
        sums = np.array([scores[(part.trmrkt_player_id == p).to_numpy()].sum(axis=0) for p in part.trmrkt_player_id.unique()])
        covariance = inverse @ (sums.T @ sums) @ inverse
        for term in effects.CONTRACT_TERMS:
            at, r = list(x.columns).index(term), got[group, term]
            assert (r.rows, r.players) == (len(part), part.trmrkt_player_id.nunique())
            assert r.coefficient == pytest.approx(weights[at], abs=1e-8)
            assert r.std_error == pytest.approx(math.sqrt(covariance[at, at]), abs=1e-8)


def test_value_ranges_match_numpy(spark, cohort):
    pdf = cohort.toPandas()
    season, y = pdf.season.to_numpy(), pdf.log_market_value_eur.to_numpy()
    fit = season == "21/22"
    x = pdf[modeling.NUMERIC_INPUTS].dropna(axis=1, how="all").astype(float)
    x = x.fillna(x[fit].median())
    x = (x - x[fit].mean()) / x[fit].std(ddof=0)
    dummies = [(pdf[c] == v).astype(float) for c in modeling.CATEGORICAL_INPUTS for v in sorted(pdf[c][fit].unique())]
    design = np.column_stack([x, *dummies])
    centred = design[fit] - design[fit].mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(design.shape[1]), centred.T @ (y[fit] - y[fit].mean()))
    p = y[fit].mean() + (design - design[fit].mean(axis=0)) @ weights
    off = np.sort(np.abs(y - p)[season == "22/23"])
    width = off[math.ceil(0.9 * (len(off) + 1)) - 1]
    got = {r.row_id: r for r in ranges.value_ranges(cohort).collect()}
    assert set(got) == set(pdf.row_id[season == "23/24"])
    for name, value, actual in zip(pdf.row_id, p, y):
        if name in got:
            r = got[name]
            assert (r.half_width, r.low_eur, r.high_eur) == pytest.approx((width, math.expm1(value - width), math.expm1(value + width)), rel=1e-6)
            assert r.covered == (abs(actual - value) <= width)
    summary = {(r.group_column, r.value): r for r in ranges.coverage(ranges.value_ranges(cohort)).collect()}
    assert summary["ALL", "ALL"].rows == len(got) and len(summary) == 6
    for season in ("21/22", "22/23"):
        with pytest.raises(modeling.EmptySplitError):
            ranges.value_ranges(cohort.where(cohort.season != season))


def test_determined_term_has_no_effect(cohort):
    same = cohort.withColumn("contract_missing", cohort.contract_expired * 2 + 1)
    rows = {(r.group, r.term): r.coefficient for r in effects.clustered_effects(same, "trmrkt_player_id").collect()}
    assert rows["ALL", "contract_missing"] is None and rows["ALL", "contract_expired"] is None
    assert rows["ALL", "contract_years_remaining"] is not None


def test_values_of_all_rows_match_numpy(spark, cohort):
    pdf = cohort.toPandas()
    x, dummies = _design(pdf)
    design = np.column_stack([(x - x.mean()) / x.std(ddof=0), dummies])
    y = pdf.log_market_value_eur.to_numpy()
    centred = design - design.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(design.shape[1]), centred.T @ (y - y.mean()))
    want = dict(zip(pdf.row_id, y.mean() + centred @ weights))
    model = valuation.fit_valuation(cohort)
    table = cohort.selectExpr("*", "0 AS market_value_stale", "0 AS market_value_days_from_valuation")
    stranger = table.where("row_id = 'r001'").selectExpr(
        "* EXCEPT (row_id, cleaned_comp, log_market_value_eur)", "'new' AS row_id", "'other' AS cleaned_comp",
        "CAST(NULL AS double) AS log_market_value_eur")
    got = {r.row_id: r for r in valuation.value_seasons(table.unionByName(stranger), model).collect()}
    assert len(got) == 161
    assert all(got[k].pred_log_market_value_eur == pytest.approx(v, abs=1e-8) for k, v in want.items())
    league = model.where("input = 'cleaned_comp' AND category = 'b'").first().weight
    assert got["new"].pred_log_market_value_eur == pytest.approx(want["r001"] - league, abs=1e-8)
    assert got["new"].gap_log is None and got["new"].in_training == 0


def test_fee_comparison_takes_the_row_with_most_minutes(spark):
    day = dt.date(2024, 3, 1)
    valued = spark.createDataFrame(
        [("b", 900.0, 100.0, 50.0, "1", day), ("a", 900.0, 200.0, 60.0, "1", day), ("c", 400.0, 300.0, 70.0, "1", day)],
        "row_id string, minutes double, market_value_eur double, pred_market_value_eur double, trmrkt_player_id string, valuation_date date")
    moves = [(0, 0, 500, 1), (0, 0, 500, 365), (0, 0, 500, 0), (0, 0, 500, 366), (1, 0, 500, 9), (0, 1, 500, 9), (0, 0, 0, 9)]
    events = spark.createDataFrame(
        [("f", "terminated", i, "1", p, loan, fee, day + dt.timedelta(days)) for i, (p, loan, fee, days) in enumerate(moves)],
        "file_name string, event_bucket string, event_position int, trmrkt_player_id string, is_pending int, is_loan int, fee_eur long, transfer_date date")
    rows = valuation.fee_comparison(events, valued)
    assert {(r.event_position, r.row_id) for r in rows.collect()} == {(0, "a"), (1, "a")}
    summary = {r.source: r for r in valuation.fee_error_summary(rows).collect()}
    assert summary["market"].transfers == 2
    assert summary["model"].rms_error == pytest.approx(math.log(501 / 61))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_brute_force(spark):
    rng = np.random.default_rng(5)
    names = sorted({"".join(rng.choice(list("ab "), size=rng.integers(1, 7))).strip() or "a" for _ in range(120)})
    known, wanted = names[::2], names[1::2] + ["Émile  Sorn", None, " "]
    dictionary = spark.createDataFrame([(n, [f"id{i % 20}"]) for i, n in enumerate([*known, "emile sorn"])],
                                       "name_key string, candidate_ids array<string>")
    ids = {n: f"id{i % 20}" for i, n in enumerate([*known, "emile sorn"])}
    queue = spark.createDataFrame([(n,) for n in wanted + wanted[:1]], "player string")
    got = {tuple(r) for r in suggestions.name_suggestions(queue, dictionary).collect()}
    want = {("émile  sorn", ids["emile sorn"], 0, 1)}
    for n in names[1::2]:
        distance = {k: _edits(" ".join(n.split()), " ".join(k.split())) for k in known}
        least = min(distance.values())
        if least <= 2:
            want |= {(n, ids[k], least, 2 if n == wanted[0] else 1) for k, d in distance.items() if d == least}
    assert got == want
