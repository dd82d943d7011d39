"""Tables that the feature build writes: those that many jobs read, and the ordered season lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitpanel.operators.features import season_panel
from pitpanel.plans.build import Build
from pitpanel.sources.tables import STAT_TEXT_COLUMNS


def test_events_and_analytics_are_stored(spark, sf0001):
    b = Build(spark, sf0001)
    for table, name in ((b.events, "/events-"), (b.analytics, "/analytics-")):
        assert table.inputFiles() and all(name in file for file in table.inputFiles())


def test_the_panel_orders_only_what_it_reads(spark):
    resolved = spark.range(1).select(F.lit(1).cast("long").alias("line_no"), F.lit("7").alias("trmrkt_player_id"), *[F.lit("1").alias(c) for c in STAT_TEXT_COLUMNS])
    anchors = spark.sql("select '1' season, date'2022-06-30' valuation_date")
    panel = season_panel(resolved, anchors)
    ordered = [file for file in panel.inputFiles() if "/ordered-" in file]
    assert ordered and not {"born", "offsides"} & set(spark.read.parquet(*ordered).columns)
    assert [(r.row_id, r.minutes, r.season_end_year) for r in panel.collect()] == [("7_1_1_1_1", 1.0, 2022)]
