"""Payload screening on invented fetches, truncated and empty ones included."""

from __future__ import annotations

import datetime as dt

from pitpanel.sources import payloads
from pitpanel.sources.tables import HISTORY_DOCS_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
CASES = {
    "a.json": ("", "blank"),
    "b.json": ("  \n ", "blank"),
    "c.json": ("{}", "empty_value"),
    "d.json": ("[ ]", "empty_value"),
    "e.json": ("null", "empty_value"),
    "f.json": ('""', "empty_value"),
    "g.json": ('{"data": {"playerId": "1"', "invalid_json"),
    "h.json": ('{"a": 1} trailing', "invalid_json"),
    "i.json": ("[1]", None),
    "j.json": ('{"data": {}}', None),
    "k.json.part": ('{"data": {}}', None),
}


def test_reasons(spark):
    rows = [(name, T0, text) for name, (text, _) in CASES.items()]
    rows.append(("j.json", T0, '{"data": {}}'))  # an identical repeated fetch counts once
    out = payloads.payload_screen(spark.createDataFrame(rows, HISTORY_DOCS_SCHEMA)).collect()
    assert len(out) == len(CASES)
    got = {r["file_name"]: (r["reason"], r["usable"], r["is_document"]) for r in out}
    for name, (_, reason) in CASES.items():
        assert got[name] == (reason, reason is None, name.endswith(".json")), name


def test_payloads_are_parsed_once(spark):
    docs = spark.createDataFrame([("a.json", T0, '{"a": 1}')], HISTORY_DOCS_SCHEMA)
    plan = payloads.latest_usable_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.lower().count("parsejson") == 1


def test_payloads_do_not_leave_the_scan(spark):
    docs = spark.createDataFrame([("a.json", T0, '{"a": 1}')], HISTORY_DOCS_SCHEMA)
    for screened in (payloads.payload_screen(docs), payloads.latest_usable_documents(docs)):
        plan = screened._jdf.queryExecution().optimizedPlan().toString()
        assert "payload" not in next(line for line in plan.splitlines() if "Aggregate" in line)
