"""Point-in-time joins of the season panel to value observations and events.

Both joins are keyed by (player, anchor date).  Anchors come from the season
calendar, one row per season.  The calendar cuts time into spans within which
no date changes its standing towards any anchor.  Each history row falls into
one span, and each player's rows of a span are reduced, map-side first, to the
few values an anchor can ask for.  So a history row is never copied per anchor,
and a player who owns a third of all rows sends one row per span and partition
across the network.  One pass over a player's spans then serves all anchors.
The picks are joined to the panel on (player, anchor); the grain of the panel
never changes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .events import is_free_expr, is_loan_expr

# Preferred label window around an anchor: 15 May to 31 August of the anchor
# year, inclusive.  A label older or newer than 120 days is stale.
WINDOW_START = (5, 15)
WINDOW_END = (8, 31)
MAX_LABEL_GAP_DAYS = 120
DAYS_PER_YEAR = 365.25
# More than any line number, so that a day and a line number fit side by side in one decimal.
LINES = Decimal(10**19)
EXPIRY_HORIZONS = (365, 730)

KEY_COLUMNS = ["row_id", "trmrkt_player_id", "season", "squad", "comp", "valuation_date"]


def anchor_dates(anchors: DataFrame) -> DataFrame:
    return anchors.select("valuation_date").where(F.col("valuation_date").isNotNull()).distinct()


def valid_observations(parsed: DataFrame) -> DataFrame:
    """Observations with a real date and a positive whole-euro value."""
    return parsed.where(
        F.col("player_id_clean").isNotNull()
        & F.col("observation_date").isNotNull()
        & (F.col("value_eur") > 0)
    ).select(
        "line_no",
        F.col("player_id_clean").alias("trmrkt_player_id"),
        "observation_date",
        "value_eur",
    )


def relevant_observations(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """Valid observations of players present in the panel (semi-join on the ID)."""
    ids = panel.select("trmrkt_player_id").where(F.col("trmrkt_player_id").isNotNull())
    return valid_observations(parsed).join(ids, "trmrkt_player_id", "left_semi").select(
        "line_no", "trmrkt_player_id", "observation_date", "value_eur"
    )


def _window(anchor: Column) -> tuple[Column, Column]:
    """First and last day of the label window of ``anchor``."""
    return tuple(F.make_date(F.year(anchor), F.lit(month), F.lit(day)) for month, day in (WINDOW_START, WINDOW_END))


def _in_window(date: Column, anchor: Column) -> Column:
    return date.between(*_window(anchor))


def _by_span(history: DataFrame, date: str, calendar: DataFrame, cuts: list[Column]) -> DataFrame:
    """``history`` with ``span``, the first day (as a number) of the span between two ``cuts`` that holds ``date``.

    ``cuts`` are day numbers computed from each anchor; each row gets exactly one span.
    """
    days = calendar.select(F.explode(F.array(F.lit(-2**31), *cuts)).alias("span")).distinct()
    spans = days.withColumn("_next", F.lead("span", 1, 2**31 - 1).over(Window.orderBy("span")))
    day = F.unix_date(date)
    return history.join(spans, (day >= F.col("span")) & (day < F.col("_next"))).drop("_next")


def observation_candidates(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every observation paired with every anchor, with its priority ``order`` and ``pick``.

    ``order`` ranks candidates of one (player, anchor): inside the window
    first, then the smallest day gap, then the earlier date, then the smaller
    line number.  There is no distance limit.
    """
    paired = observations.join(calendar, how="inner")
    in_window = _in_window(F.col("observation_date"), F.col("valuation_date"))
    gap = F.abs(F.datediff("observation_date", "valuation_date"))
    order = F.struct(
        F.when(in_window, 0).otherwise(1).alias("outside"),
        gap.alias("gap"),
        F.col("observation_date").alias("date"),
        F.col("line_no").alias("line_no"),
    )
    pick = F.struct(
        F.col("observation_date").alias("date"),
        F.col("value_eur").alias("value"),
        gap.cast("int").alias("gap"),
        F.when(in_window, 1).otherwise(0).alias("in_window"),
    )
    return paired.select("trmrkt_player_id", "valuation_date", order.alias("order"), pick.alias("pick"))


def nearest_observation_picks(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (player, anchor): the best candidate of ``observation_candidates``, without forming the candidates.

    A span lies on one side of each anchor and inside or outside its window, so only its
    first and its last observation can be the nearest.  Of equal dates the smaller line number counts.
    """
    start, end = _window(F.col("valuation_date"))
    cuts = [F.unix_date("valuation_date"), F.unix_date(start), F.unix_date(end) + 1]
    day, line = F.unix_date("observation_date").cast("decimal(8,0)") * F.lit(LINES), F.coalesce("line_no", F.lit(0)).cast("decimal(19,0)")
    ends = _by_span(observations, "observation_date", calendar, cuts).groupBy("trmrkt_player_id", "span").agg(
        F.min("observation_date").alias("first"), F.min_by("value_eur", day + line).alias("first_value"),
        F.max("observation_date").alias("last"), F.max_by("value_eur", day - line).alias("last_value"))
    timelines = ends.groupBy("trmrkt_player_id").agg(F.collect_list(F.struct("span", "first", "first_value", "last", "last_value")).alias("spans"))

    def candidate(span: Column) -> Column:
        after = span["span"] >= F.unix_date("valuation_date")
        date = F.when(after, span["first"]).otherwise(span["last"])
        return F.struct(
            F.when(_in_window(date, F.col("valuation_date")), 0).otherwise(1).alias("outside"),
            F.abs(F.datediff(date, "valuation_date")).alias("gap"), date.alias("date"),
            F.when(after, span["first_value"]).otherwise(span["last_value"]).alias("value"))

    best = timelines.join(calendar).withColumn("best", F.array_min(F.transform("spans", candidate)))
    return best.select("trmrkt_player_id", "valuation_date", F.struct(
        "best.date", "best.value", "best.gap", (1 - F.col("best.outside")).alias("in_window")).alias("pick"))


def label_columns(pick: Column, max_gap: int = MAX_LABEL_GAP_DAYS) -> dict:
    stale = pick["gap"] > max_gap
    fresh_value = F.when(~stale, pick["value"])
    return {
        "market_value_eur": fresh_value.cast("long"),
        "market_value_date": pick["date"],
        "market_value_days_from_valuation": pick["gap"].cast("int"),
        "log_market_value_eur": F.bround(F.log1p(fresh_value.cast("double")), 8),
        "market_value_in_window": F.coalesce(pick["in_window"], F.lit(0)).cast("int"),
        "market_value_stale": F.when(stale, 1).otherwise(0).cast("int"),
        "market_value_missing": F.when(pick.isNull() | stale, 1).otherwise(0).cast("int"),
    }


LABEL_COLUMNS = [
    "market_value_eur", "market_value_date", "market_value_days_from_valuation",
    "log_market_value_eur", "market_value_in_window", "market_value_stale", "market_value_missing",
]


def market_value_labels(panel: DataFrame, picks: DataFrame) -> DataFrame:
    """One label row per panel row; rows without an anchor or a pick are missing."""
    joined = panel.select(*KEY_COLUMNS).join(picks, ["trmrkt_player_id", "valuation_date"], "left")
    cols = label_columns(F.col("pick"))
    return joined.select(*KEY_COLUMNS, *[v.alias(k) for k, v in cols.items()])


def asof_event_picks(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (player, anchor): counts of events dated on or before the anchor and the
    picked event: completed before pending, then latest date, then last by
    (file, bucket, position)."""
    dated = events.where(F.col("transfer_date").isNotNull() & F.col("trmrkt_player_id").isNotNull())
    terminated = F.col("event_bucket") == "terminated"
    order = F.struct(
        F.when(terminated, 1).otherwise(0).alias("completed"),
        F.col("transfer_date").alias("date"),
        F.col("file_name").alias("file"),
        F.when(terminated, 0).otherwise(1).alias("bucket_order"),
        F.col("event_position").alias("position"),
    )
    pick = F.struct(
        "transfer_id", "transfer_date", "transfer_type", "contract_until_date",
        "market_value_eur_at_transfer", "fee_eur", "fee_text", "is_loan", "is_free",
    )
    spans = _by_span(dated, "transfer_date", calendar, [F.unix_date("valuation_date") + 1]).groupBy("trmrkt_player_id", "span").agg(
        F.max_by(F.struct(order.alias("order"), pick.alias("event")), order).alias("latest"),
        F.count(F.lit(1)).alias("transfers"), F.sum("is_loan").alias("loans"))
    timelines = spans.groupBy("trmrkt_player_id").agg(F.collect_list(F.struct("latest", "span", "transfers", "loans")).alias("spans"))
    known = timelines.join(calendar).withColumn("spans", F.filter("spans", lambda s: s["span"] <= F.unix_date("valuation_date"))).where(F.size("spans") > 0)

    def total(field: str) -> Column:
        return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + F.coalesce(s[field], F.lit(0)))

    return known.select("trmrkt_player_id", "valuation_date", F.array_max("spans")["latest"]["event"].alias("event"),
                        total("transfers").alias("transfer_count"), total("loans").alias("loan_count"))


def contract_columns(event: Column, anchor: Column) -> dict:
    until = event["contract_until_date"]
    days = F.datediff(until, anchor)
    raw_years = F.bround(days / F.lit(DAYS_PER_YEAR), 4)
    one, two = EXPIRY_HORIZONS
    return {
        "latest_transfer_id_before_valuation": event["transfer_id"],
        "latest_transfer_date_before_valuation": event["transfer_date"],
        "latest_transfer_type_before_valuation": event["transfer_type"],
        "contract_until_date": until,
        "contract_days_remaining": days.cast("int"),
        "contract_years_remaining_raw": raw_years,
        "contract_years_remaining": F.when(raw_years.isNotNull(), F.greatest(raw_years, F.lit(0.0))),
        "contract_expired": F.when(days.isNotNull(), F.when(days < 0, 1).otherwise(0)).cast("int"),
        "contract_expiring_within_1y": F.when(days.isNotNull(), F.when(days.between(0, one), 1).otherwise(0)).cast("int"),
        "contract_expiring_within_2y": F.when(days.isNotNull(), F.when(days.between(0, two), 1).otherwise(0)).cast("int"),
        "contract_missing": F.when(days.isNull(), 1).otherwise(0).cast("int"),
        "days_since_last_transfer": F.datediff(anchor, event["transfer_date"]).cast("int"),
        "last_transfer_market_value_eur": event["market_value_eur_at_transfer"],
        "last_transfer_fee_eur": event["fee_eur"],
        "last_transfer_fee_text": event["fee_text"],
        "last_transfer_was_loan": F.coalesce(event["is_loan"], F.lit(0)).cast("int"),
        "last_transfer_was_free": F.coalesce(event["is_free"], F.lit(0)).cast("int"),
        "transfer_count_before_valuation": F.coalesce(F.col("transfer_count"), F.lit(0)).cast("int"),
        "loan_count_before_valuation": F.coalesce(F.col("loan_count"), F.lit(0)).cast("int"),
    }


CONTRACT_COLUMNS = [
    "latest_transfer_id_before_valuation", "latest_transfer_date_before_valuation",
    "latest_transfer_type_before_valuation", "contract_until_date", "contract_days_remaining",
    "contract_years_remaining_raw", "contract_years_remaining", "contract_expired",
    "contract_expiring_within_1y", "contract_expiring_within_2y", "contract_missing",
    "days_since_last_transfer", "last_transfer_market_value_eur", "last_transfer_fee_eur",
    "last_transfer_fee_text", "last_transfer_was_loan", "last_transfer_was_free",
    "transfer_count_before_valuation", "loan_count_before_valuation",
]


def contract_features(panel: DataFrame, picks: DataFrame) -> DataFrame:
    joined = panel.select(*KEY_COLUMNS).join(picks, ["trmrkt_player_id", "valuation_date"], "left")
    cols = contract_columns(F.col("event"), F.col("valuation_date"))
    return joined.select(*KEY_COLUMNS, *[v.alias(k) for k, v in cols.items()])


def transfer_counts(panel: DataFrame, picks: DataFrame) -> DataFrame:
    joined = panel.select("row_id", "trmrkt_player_id", "valuation_date").join(
        picks, ["trmrkt_player_id", "valuation_date"], "left"
    )
    return joined.select(
        "row_id",
        F.coalesce("transfer_count", F.lit(0)).cast("int").alias("transfer_count"),
        F.coalesce("loan_count", F.lit(0)).cast("int").alias("loan_count"),
    )


def analytics_table(panel: DataFrame, label_picks: DataFrame, event_picks: DataFrame) -> DataFrame:
    """Panel columns, then label and contract columns, one row per panel row.

    Both pick tables are keyed and partitioned by (player, anchor), so the two
    joins share one exchange of the panel.
    """
    joined = (
        panel.join(label_picks, ["trmrkt_player_id", "valuation_date"], "left")
        .join(event_picks, ["trmrkt_player_id", "valuation_date"], "left")
    )
    labels = label_columns(F.col("pick"))
    contracts = contract_columns(F.col("event"), F.col("valuation_date"))
    return joined.select(
        *panel.columns,
        *[v.alias(k) for k, v in labels.items()],
        *[v.alias(k) for k, v in contracts.items()],
    )
