"""Stored tables: what readers see while runs write, fail and run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_repeated_lines_are_set_aside(spark):
    from pitpanel.operators.resolution import first_of_repeated

    lines = [(1, "7", "21/22", "S", None), (2, "7", " 21/22 ", "S", None), (3, "7", "21/22", "s", None), (4, "8", None, "S", "C"), (5, "8", "", "S", "C")]
    kept, repeated = first_of_repeated(spark.createDataFrame(lines, "line_no long, trmrkt_player_id string, season string, squad string, comp string").withColumn("goals", F.rand()))
    assert sorted(r.line_no for r in kept.collect()) == [1, 3, 4] and sorted(r.line_no for r in repeated.collect()) == [2, 5]
