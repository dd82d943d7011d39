"""The feature build over the four raw tables.

``Build`` names every intermediate once.  The events and the analytics table,
which many jobs read several times, are written once when first asked for; all
others are lazy plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, events, features, resolution, temporal
from ..session import materialize
from ..sources import payloads, tables


class Build:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    # raw scans
    @cached_property
    def stats(self) -> DataFrame:
        return tables.player_seasons(self.spark, self.base_dir)

    @cached_property
    def values(self) -> DataFrame:
        return tables.market_values(self.spark, self.base_dir)

    @cached_property
    def docs(self) -> DataFrame:
        return tables.history_docs(self.spark, self.base_dir)

    @cached_property
    def anchors(self) -> DataFrame:
        return tables.season_anchors(self.spark, self.base_dir)

    @cached_property
    def calendar(self) -> DataFrame:
        return temporal.anchor_dates(tables.season_anchors(self.spark, self.base_dir))

    # resolution
    @cached_property
    def dictionary(self) -> DataFrame:
        return resolution.name_dictionary(self.values)

    @cached_property
    def matched(self) -> DataFrame:
        return resolution.match_lines(self.stats, self.dictionary)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolution.resolved_lines(self.matched)

    def review_queue(self, status: str) -> DataFrame:
        return resolution.review_queue(self.matched, status)

    @cached_property
    def worklist(self) -> DataFrame:
        return resolution.fetch_worklist(self.resolved)

    # documents
    @cached_property
    def screened(self) -> DataFrame:
        return payloads.payload_screen(self.docs)

    @cached_property
    def events(self) -> DataFrame:
        """All events, written once: parsing the documents costs more than all that is done with their events."""
        return materialize(events.transfer_events(self.docs), "events")

    @cached_property
    def classified_events(self) -> DataFrame:
        return events.classify_events(self.events)

    # panel and point-in-time features
    @cached_property
    def panel(self) -> DataFrame:
        return features.season_panel(self.resolved, self.anchors)

    @cached_property
    def parsed_values(self) -> DataFrame:
        return cleaning.parse_value_observations(self.values)

    @cached_property
    def label_picks(self) -> DataFrame:
        return temporal.nearest_observation_picks(
            temporal.valid_observations(self.parsed_values), self.calendar
        )

    @cached_property
    def event_picks(self) -> DataFrame:
        return temporal.asof_event_picks(self.classified_events, self.calendar)

    @cached_property
    def labels(self) -> DataFrame:
        return temporal.market_value_labels(self.panel, self.label_picks)

    @cached_property
    def contracts(self) -> DataFrame:
        return temporal.contract_features(self.panel, self.event_picks)

    @cached_property
    def analytics(self) -> DataFrame:
        """The analytics table, written once: many profiles read it several times."""
        return materialize(temporal.analytics_table(self.panel, self.label_picks, self.event_picks), "analytics")
