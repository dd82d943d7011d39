"""Jobs of the resolution and feature-build stages, each ``(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs with an ``out_dir`` publish
their tables below it (see ``sources.versions``) and return the stored rows; without one they use a new
folder below the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, events, features, quality, resolution, temporal
from ..sources import csv_io, payloads
from ..sources.versions import publish
from ..session import materialize, scratch_path
from .build import Build


def resolve_player_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season lines whose name key maps to exactly one ID, with that ID attached.

    Publishes both review queues too; invalid IDs in the stored table fail the job before it is published.
    """
    return publish_resolution(Build(spark, base_dir), out_dir or scratch_path(spark, "resolution"))


def publish_resolution(b: Build, out_dir: str) -> DataFrame:
    for status, name in ((resolution.AMBIGUOUS_NAME, "ambiguous_review_queue"), (resolution.UNMATCHED_NAME, "unmatched_review_queue")):
        publish(b.review_queue(status), os.path.join(out_dir, name))
    return publish(b.resolved, os.path.join(out_dir, "resolved"), check_ids)


def check_ids(resolved: DataFrame) -> None:
    resolution.require_valid_ids(resolution.invalid_id_report(resolved))


def name_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each normalised name with its candidate IDs and unique/ambiguous status."""
    return Build(spark, base_dir).dictionary


def ambiguous_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season lines whose name maps to several IDs, with the candidates."""
    return Build(spark, base_dir).review_queue(resolution.AMBIGUOUS_NAME)


def unmatched_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season lines whose name is blank or unknown to the dictionary."""
    return Build(spark, base_dir).review_queue(resolution.UNMATCHED_NAME)


def invalid_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 25 resolved rows with a missing, blank or zero ID, plus the total count; fails if there is any."""
    report = materialize(resolution.invalid_id_report(Build(spark, base_dir).resolved), "invalid-ids")
    resolution.require_valid_ids(report)
    return report


def history_fetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct resolved IDs in fetch order."""
    return Build(spark, base_dir).worklist


def history_refetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist IDs still lacking a usable history document."""
    b = Build(spark, base_dir)
    return resolution.refetch_worklist(b.worklist, b.screened)


def payload_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable or rejected (with reason) for each distinct fetch."""
    return payloads.payload_screen(Build(spark, base_dir).docs)


def transfer_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per transfer event of each file's latest usable fetch."""
    out_dir = out_dir or scratch_path(spark, "features")
    return publish(Build(spark, base_dir).events.select(*events.EVENT_COLUMNS), os.path.join(out_dir, "transfer_events"))


def event_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan and free-transfer flags of each event."""
    return Build(spark, base_dir).classified_events.select(*events.EVENT_KEY, "is_loan", "is_free")


def season_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved season rows with row ID, anchor and exposure and per-90 features."""
    return Build(spark, base_dir).panel


def numeric_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric statistics column typed as double."""
    return cleaning.coerce_numeric_columns(Build(spark, base_dir).stats)


def value_date_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation dates and whole-euro values of the value lines."""
    return Build(spark, base_dir).parsed_values


def name_text_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display form and match key of each name in both sources."""
    b = Build(spark, base_dir)
    return cleaning.normalize_names(b.stats, b.values)


def league_nation_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.league_nation_codes(Build(spark, base_dir).stats)


def position_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.position_groups(Build(spark, base_dir).stats)


def season_anchor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return features.season_anchor_lookup(b.stats, b.anchors)


def exposure_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.exposure_features(Build(spark, base_dir).stats)


def per90_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.per90_rates(Build(spark, base_dir).stats)


def relevant_value_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return temporal.relevant_observations(b.parsed_values, b.panel)


def market_value_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nearest-observation label per player season, window first, with freshness flags."""
    out_dir = out_dir or scratch_path(spark, "features")
    return publish(Build(spark, base_dir).labels, os.path.join(out_dir, "market_value_labels"))


def contract_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """As-of contract and last-transfer features per player season."""
    out_dir = out_dir or scratch_path(spark, "features")
    return publish(Build(spark, base_dir).contracts, os.path.join(out_dir, "contract_features"))


def transfer_counts_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return temporal.transfer_counts(b.panel, b.event_picks)


def season_analytics(spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """The wide point-in-time analytics table, stored by season.

    The quality checks run on the stored table, and their report is published beside it as ``quality``.  With
    ``strict``, a failed check leaves the table unpublished and fails the job.
    """
    out_dir, b = out_dir or scratch_path(spark, "features"), Build(spark, base_dir)

    def check(stored: DataFrame) -> None:
        report = publish(quality.quality_checks(stored, b.dictionary), os.path.join(out_dir, "quality"))
        if strict:
            quality.enforce(report)

    return publish(b.analytics, os.path.join(out_dir, "season_analytics"), check, ("season",))


def data_quality_gate(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Violation count of every data-quality check on the analytics table; ``strict`` fails if any is above 0."""
    b = Build(spark, base_dir)
    report = quality.quality_checks(b.analytics, b.dictionary)
    if strict:
        report = materialize(report, "quality")
        quality.enforce(report)
    return report


def label_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: in-window, fresh outside-window, stale and missing labels."""
    labels = Build(spark, base_dir).labels
    inw, stale, miss = (F.col(c) for c in ("market_value_in_window", "market_value_stale", "market_value_missing"))
    return labels.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(inw == 1).alias("in_window"),
        F.count_if((inw == 0) & (stale == 0) & (miss == 0)).alias("fresh_outside"),
        F.count_if(stale == 1).alias("stale"),
        F.count_if((miss == 1) & (stale == 0)).alias("no_observation"),
    )


EXPORT_COLUMNS = ["row_id", "player", "season", "market_value_eur", "contract_years_remaining"]


def table_export_csv(spark: SparkSession, base_dir: str, columns: list[str] = EXPORT_COLUMNS,
                     target: str | None = None) -> DataFrame:
    """Export the analytics table as header CSV and return the rows read back as text."""
    target = target or scratch_path(spark, "analytics-export")
    csv_io.write_table_csv(Build(spark, base_dir).analytics, target, columns)
    return csv_io.read_table_csv(spark, target, columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered under their own
# names.  Each statement computes the same rows as the job of the same name,
# written independently of the DataFrame code, so tests can compare the two.

def _sql_trim(x: str) -> str:
    ws = r"[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"


def _sql_clean(x: str) -> str:
    ws = r"[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"NULLIF(regexp_replace({_sql_trim(f'replace({x}, chr(160), chr(32))')}, '{ws}+', ' ', 'g'), '')"


def _sql_number(x: str) -> str:
    t = _sql_trim(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf({d}) THEN {d} END")


_SQL_DICTIONARY = f"""
dictionary AS (
  SELECT name_key,
         list(candidate_id ORDER BY NOT regexp_full_match(candidate_id, '[0-9]+'),
              CASE WHEN regexp_full_match(candidate_id, '[0-9]+') THEN TRY_CAST(candidate_id AS DECIMAL(38,0)) END,
              candidate_id) AS candidate_ids,
         count(*) AS n_ids
  FROM (SELECT DISTINCT lower({_sql_trim('player_name')}) AS name_key, {_sql_trim('player_id')} AS candidate_id
        FROM market_values)
  WHERE name_key <> '' AND candidate_id <> ''
  GROUP BY name_key
)"""

_SQL_MATCHED = f"""
matched AS (
  SELECT s.*, d.candidate_ids, d.n_ids
  FROM player_seasons s
  LEFT JOIN dictionary d ON d.name_key = NULLIF(lower({_sql_trim('s.player')}), '')
)"""

_SQL_RAW = ", ".join([
    "player", "nation", "pos", "squad", "comp", "season", "age", "minutes", "starts", "nineties",
    "goals", "assists", "shots", "shots_on_target", "crosses", "interceptions", "tackles_won", "fouls",
    "fouled", "born", "matches_played", "goals_assists", "non_penalty_goals", "penalty_goals",
    "penalty_attempts", "yellow_cards", "red_cards", "second_yellow_cards", "offsides", "own_goals",
    "listed_goals_per90", "listed_assists_per90", "listed_goals_assists_per90",
    "listed_non_penalty_goals_per90", "listed_non_penalty_goals_assists_per90",
    "listed_shots_on_target_pct", "listed_shots_per90", "listed_shots_on_target_per90",
    "listed_goals_per_shot", "listed_goals_per_shot_on_target", "penalties_won", "penalties_conceded",
])

NAME_DICTIONARY_SQL = f"""
WITH {_SQL_DICTIONARY}
SELECT name_key, candidate_ids, CAST(n_ids AS INTEGER) AS n_ids,
       CASE WHEN n_ids = 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM dictionary
"""

RESOLVED_LINES_SQL = f"""
WITH {_SQL_DICTIONARY}, {_SQL_MATCHED}
SELECT line_no, candidate_ids[1] AS trmrkt_player_id, {_SQL_RAW}
FROM matched WHERE n_ids = 1
"""

AMBIGUOUS_LINES_SQL = f"""
WITH {_SQL_DICTIONARY}, {_SQL_MATCHED}
SELECT line_no, {_SQL_RAW}, 'ambiguous_name' AS match_status,
       array_to_string(candidate_ids, ';') AS candidate_transfermarkt_ids
FROM matched WHERE n_ids > 1
"""

UNMATCHED_LINES_SQL = f"""
WITH {_SQL_DICTIONARY}, {_SQL_MATCHED}
SELECT line_no, {_SQL_RAW}, 'unmatched_name' AS match_status,
       CAST(NULL AS VARCHAR) AS candidate_transfermarkt_ids
FROM matched WHERE n_ids IS NULL
"""

FETCH_WORKLIST_SQL = f"""
WITH {_SQL_DICTIONARY}, {_SQL_MATCHED},
ids AS (
  SELECT DISTINCT {_sql_trim('candidate_ids[1]')} AS player_id FROM matched WHERE n_ids = 1
)
SELECT player_id,
       row_number() OVER (ORDER BY NOT regexp_full_match(player_id, '[0-9]+'),
                          CASE WHEN regexp_full_match(player_id, '[0-9]+') THEN TRY_CAST(player_id AS DECIMAL(38,0)) END,
                          player_id) AS fetch_order
FROM ids WHERE player_id NOT IN ('', '0')
"""

NUMERIC_COLUMNS_SQL = "SELECT line_no, " + ", ".join(
    f"{_sql_number(c)} AS {c}" for c in _SQL_RAW.split(", ")[6:]
) + " FROM player_seasons"

OBSERVATION_PARSING_SQL = f"""
SELECT line_no,
       NULLIF({_sql_trim('player_id')}, '') AS player_id_clean,
       CASE WHEN regexp_full_match({_sql_trim('date_unix')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN CAST(try_strptime({_sql_trim('date_unix')}, '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match({_sql_trim('date_unix')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 THEN CAST(try_strptime({_sql_trim('date_unix')}, '%Y-%m-%d') AS DATE) END AS observation_date,
       CASE WHEN abs({_sql_number('value')}) < 9.2e18 THEN CAST(trunc({_sql_number('value')}) AS BIGINT) END AS value_eur
FROM market_values
"""

LEAGUE_NATION_SQL = f"""
SELECT line_no,
       CASE WHEN regexp_full_match({_sql_clean('comp')}, '[^ ]{{1,5}} .+')
            THEN regexp_replace({_sql_clean('comp')}, '^[^ ]{{1,5}} ', '') ELSE {_sql_clean('comp')} END AS cleaned_comp,
       string_split({_sql_clean('nation')}, ' ')[-1] AS cleaned_nation
FROM player_seasons
"""

POSITION_GROUP_SQL = f"""
WITH p AS (
  SELECT line_no, {_sql_clean('pos')} AS cleaned,
         list_transform(string_split({_sql_clean('pos')}, ','), lambda x: {_sql_trim('x')}) AS parts
  FROM player_seasons
)
SELECT line_no,
       CASE WHEN cleaned IS NULL THEN NULL
            WHEN list_contains(parts, 'GK') THEN 'GK' WHEN list_contains(parts, 'FW') THEN 'FW'
            WHEN list_contains(parts, 'MF') THEN 'MF' WHEN list_contains(parts, 'DF') THEN 'DF'
            ELSE cleaned END AS position_group
FROM p
"""

EXPOSURE_SQL = f"""
WITH t AS (SELECT line_no, {_sql_number('age')} AS age, {_sql_number('minutes')} AS minutes FROM player_seasons)
SELECT line_no, round_even(age * age, 4) AS age_squared,
       CAST(CASE WHEN minutes < 900 THEN 1 ELSE 0 END AS INTEGER) AS low_minutes_flag,
       CASE WHEN minutes < 450 THEN 'under_450' WHEN minutes < 900 THEN '450_to_899'
            WHEN minutes < 1800 THEN '900_to_1799' WHEN minutes IS NOT NULL THEN '1800_plus' END AS minutes_bucket
FROM t
"""

_RATE_COUNTS = ["goals", "assists", "shots", "shots_on_target", "crosses", "interceptions",
                "tackles_won", "fouls", "fouled"]

PER90_SQL = (
    "WITH t AS (SELECT line_no, " + _sql_number("nineties") + " AS d, "
    + ", ".join(f"{_sql_number(c)} AS {c}" for c in _RATE_COUNTS)
    + " FROM player_seasons) SELECT line_no, "
    + ", ".join(f"CASE WHEN d > 0 THEN round_even({c} / d, 6) END AS {c}_per90" for c in _RATE_COUNTS)
    + " FROM t"
)

ANCHOR_LOOKUP_SQL = f"""
SELECT s.line_no, {_sql_clean('s.season')} AS season, a.valuation_date,
       CAST(year(a.valuation_date) AS INTEGER) AS season_end_year
FROM player_seasons s LEFT JOIN season_anchors a ON a.season = {_sql_clean('s.season')}
"""

_SQL_PANEL = f"""
panel AS (
  SELECT concat_ws('_', coalesce({_sql_clean('trmrkt_player_id')}, ''), coalesce({_sql_clean('r.season')}, ''),
                   coalesce(translate({_sql_clean('squad')}, '/\\ ,', '--_'), ''),
                   coalesce(translate({_sql_clean('comp')}, '/\\ ,', '--_'), ''),
                   CAST(row_number() OVER (ORDER BY line_no) AS VARCHAR)) AS row_id,
         trmrkt_player_id, {_sql_clean('r.season')} AS season, squad, comp, a.valuation_date
  FROM resolved r LEFT JOIN season_anchors a ON a.season = {_sql_clean('r.season')}
)"""

_SQL_OBSERVATIONS = f"""
observations AS (
  SELECT o.line_no, o.player_id_clean AS trmrkt_player_id, o.observation_date, o.value_eur
  FROM ({OBSERVATION_PARSING_SQL}) o
  WHERE o.observation_date IS NOT NULL AND o.value_eur > 0
    AND o.player_id_clean IN (SELECT trmrkt_player_id FROM panel)
)"""

RELEVANT_OBSERVATIONS_SQL = f"""
WITH resolved AS ({RESOLVED_LINES_SQL}), {_SQL_PANEL}, {_SQL_OBSERVATIONS}
SELECT line_no, trmrkt_player_id, observation_date, value_eur FROM observations
"""

MARKET_VALUE_LABELS_SQL = f"""
WITH resolved AS ({RESOLVED_LINES_SQL}), {_SQL_PANEL}, {_SQL_OBSERVATIONS},
ranked AS (
  SELECT p.row_id, o.observation_date, o.value_eur,
         abs(date_diff('day', p.valuation_date, o.observation_date)) AS gap,
         o.observation_date BETWEEN make_date(year(p.valuation_date), 5, 15)
                                AND make_date(year(p.valuation_date), 8, 31) AS inside,
         row_number() OVER (PARTITION BY p.row_id
                            ORDER BY (o.observation_date BETWEEN make_date(year(p.valuation_date), 5, 15)
                                      AND make_date(year(p.valuation_date), 8, 31)) DESC,
                                     abs(date_diff('day', p.valuation_date, o.observation_date)),
                                     o.observation_date, o.line_no) AS rk
  FROM panel p JOIN observations o ON o.trmrkt_player_id = p.trmrkt_player_id
  WHERE p.valuation_date IS NOT NULL
),
pick AS (SELECT * FROM ranked WHERE rk = 1)
SELECT p.row_id, p.trmrkt_player_id, p.season, p.squad, p.comp, p.valuation_date,
       CASE WHEN k.gap <= 120 THEN k.value_eur END AS market_value_eur,
       k.observation_date AS market_value_date,
       CAST(k.gap AS INTEGER) AS market_value_days_from_valuation,
       CASE WHEN k.gap <= 120 THEN round_even(ln(1 + CAST(k.value_eur AS DOUBLE)), 8) END AS log_market_value_eur,
       CAST(CASE WHEN k.inside THEN 1 ELSE 0 END AS INTEGER) AS market_value_in_window,
       CAST(CASE WHEN k.gap > 120 THEN 1 ELSE 0 END AS INTEGER) AS market_value_stale,
       CAST(CASE WHEN k.row_id IS NULL OR k.gap > 120 THEN 1 ELSE 0 END AS INTEGER) AS market_value_missing
FROM panel p LEFT JOIN pick k ON k.row_id = p.row_id
"""

LABEL_STATUS_SQL = f"""
WITH labels AS ({MARKET_VALUE_LABELS_SQL})
SELECT season, count(*) AS rows,
       count(*) FILTER (WHERE market_value_in_window = 1) AS in_window,
       count(*) FILTER (WHERE market_value_in_window = 0 AND market_value_stale = 0 AND market_value_missing = 0) AS fresh_outside,
       count(*) FILTER (WHERE market_value_stale = 1) AS stale,
       count(*) FILTER (WHERE market_value_missing = 1 AND market_value_stale = 0) AS no_observation
FROM labels GROUP BY season
"""

NAME_FORMS_SQL = f"""
SELECT 'player_seasons' AS source, line_no, {_sql_clean('player')} AS display_name,
       lower({_sql_trim('player')}) AS match_key FROM player_seasons
UNION ALL
SELECT 'market_values', line_no, {_sql_clean('player_name')}, lower({_sql_trim('player_name')}) FROM market_values
"""
