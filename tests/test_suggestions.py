"""Near-equal names: no side of the join of shortened names is collected."""

from __future__ import annotations

from pitpanel.operators.suggestions import name_suggestions


def test_shortened_names_meet_in_a_shuffled_join(spark):
    queue = spark.createDataFrame([("Ada Vale",)], "player string")
    known = spark.createDataFrame([("ada vael", ["7"])], "name_key string, candidate_ids array<string>")
    found = name_suggestions(queue, known)
    assert [tuple(r) for r in found.collect()] == [("ada vale", "7", 2, 1)]
    assert any("Join" in line and "_form" in line and "SortMergeJoin" in line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines())
