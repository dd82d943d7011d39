"""Entity resolution: attach player IDs to statistics lines by exact name key.

The name dictionary maps each match key to its set of distinct IDs.  Lines
whose key has exactly one ID are resolved; keys with several IDs go to the
ambiguous review queue with their candidates; unknown or blank names go to
the unmatched queue.  Every input line lands in exactly one of the three
outputs, and lines never multiply because the dictionary has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, id_sort_key, match_key, trim_ws, trimmed_or_null
from .ordering import with_position

UNIQUE = "unique"
AMBIGUOUS = "ambiguous"
MATCHED = "matched"
AMBIGUOUS_NAME = "ambiguous_name"
UNMATCHED_NAME = "unmatched_name"


def name_dictionary(
    values: DataFrame, name_col: str = "player_name", id_col: str = "player_id"
) -> DataFrame:
    """One row per match key: ``name_key, candidate_ids, n_ids, status``.

    Distinct (key, id) pairs are formed first, which the map side combines, so
    a name that fills a third of the input costs one row per ID after the
    partial aggregation, not one per line.  The pairs are first reduced as
    written, so each spelling is cleaned once and not on every line.
    """
    cleaned = F.struct(match_key(name_col).alias("name_key"), trimmed_or_null(id_col).alias("candidate_id"))
    pairs = (
        values.select(name_col, id_col).distinct()
        # The filter reads the columns of a generated row; else it would clean every line below the reduction.
        .select(cleaned.alias("_row")).select(F.inline(F.array("_row")))
        .where((F.col("name_key") != "") & F.col("candidate_id").isNotNull())
        .distinct()
    )
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct(id_sort_key("candidate_id").alias("k"),
                                             F.col("candidate_id").alias("v")))),
        lambda s: s["v"],
    )
    return (
        pairs.groupBy("name_key")
        .agg(ordered.alias("candidate_ids"))
        .withColumn("n_ids", F.size("candidate_ids").cast("int"))
        .withColumn("status", F.when(F.col("n_ids") == 1, F.lit(UNIQUE)).otherwise(F.lit(AMBIGUOUS)))
    )


def match_lines(
    stats: DataFrame, dictionary: DataFrame, name_col: str = "player"
) -> DataFrame:
    """Left join of the lines to the dictionary with a ``_match_status`` column.

    Blank or NULL names never match.  The join is on the dictionary key, so
    each line meets at most one dictionary row.
    """
    keyed = stats.withColumn("_name_key", match_key(name_col))
    keyed = keyed.withColumn("_name_key", F.when(F.col("_name_key") != "", F.col("_name_key")))
    joined = keyed.join(
        dictionary.select(
            F.col("name_key").alias("_name_key"),
            F.col("candidate_ids").alias("_candidates"),
            F.col("status").alias("_status"),
        ),
        "_name_key",
        "left",
    )
    status = (
        F.when(F.col("_status") == UNIQUE, F.lit(MATCHED))
        .when(F.col("_status") == AMBIGUOUS, F.lit(AMBIGUOUS_NAME))
        .otherwise(F.lit(UNMATCHED_NAME))
    )
    return joined.withColumn("_match_status", status).drop("_name_key", "_status")


def resolved_lines(matched: DataFrame, id_col: str = "trmrkt_player_id") -> DataFrame:
    """Lines with a unique key, the ID set (an existing ID column is overwritten)."""
    raw = [c for c in matched.columns if c not in ("line_no", id_col, "_candidates", "_match_status")]
    return matched.where(F.col("_match_status") == MATCHED).select(
        "line_no", F.element_at("_candidates", 1).alias(id_col), *raw
    )


def review_queue(matched: DataFrame, status: str, id_col: str = "trmrkt_player_id") -> DataFrame:
    """Ambiguous or unmatched lines, raw columns unchanged, with status and candidates."""
    raw = [c for c in matched.columns if c not in (id_col, "_candidates", "_match_status")]
    candidates = (
        F.array_join("_candidates", ";") if status == AMBIGUOUS_NAME else F.lit(None).cast("string")
    )
    return matched.where(F.col("_match_status") == status).select(
        *raw,
        F.lit(status).alias("match_status"),
        candidates.alias("candidate_transfermarkt_ids"),
    )


def invalid_id_report(resolved: DataFrame, id_col: str = "trmrkt_player_id", first: int = 25) -> DataFrame:
    """The first ``first`` rows (by line_no) whose ID is NULL, blank or '0', with the total count."""
    cleaned = trim_ws(id_col)
    invalid = resolved.where(F.col(id_col).isNull() | cleaned.isin("", "0"))
    total = invalid.agg(F.count(F.lit(1)).alias("invalid_count"))
    head = invalid.select("line_no", "player", id_col).orderBy("line_no").limit(first)
    return head.join(F.broadcast(total), how="inner")


class InvalidIdError(ValueError):
    pass


def require_valid_ids(report: DataFrame) -> None:
    """Fail the run when the invalid-ID report holds any row."""
    bad = report.limit(1).collect()
    if bad:
        raise InvalidIdError(f"invalid player IDs: {bad[0]['invalid_count']} rows, first line {bad[0]['line_no']}")


def first_of_repeated(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first line of each player, season, squad and league, and all other lines; NULLs are equal."""
    season = clean_text("season").alias("season")
    firsts = resolved.groupBy("trmrkt_player_id", season, "squad", "comp").agg(F.min("line_no").alias("line_no")).select("line_no")
    return resolved.join(firsts, "line_no", "left_semi"), resolved.join(firsts, "line_no", "left_anti")


def fetch_worklist(resolved: DataFrame, id_col: str = "trmrkt_player_id", limit: int | None = None) -> DataFrame:
    """Distinct usable IDs with ``fetch_order``: digit IDs by value first, then the rest by text."""
    ids = (
        resolved.select(trimmed_or_null(id_col).alias("player_id"))
        .where(F.col("player_id").isNotNull() & (F.col("player_id") != "0"))
        .distinct()
    )
    key = id_sort_key("player_id")
    ordered = with_position(ids, [key], "fetch_order")
    if limit is not None:
        ordered = ordered.where(F.col("fetch_order") <= limit)
    return ordered.select("player_id", "fetch_order")


def refetch_worklist(worklist: DataFrame, screened_docs: DataFrame) -> DataFrame:
    """Worklist IDs that still lack a usable '<id>.json' document."""
    done = (
        screened_docs.where(F.col("usable") & F.col("is_document"))
        .select(F.regexp_replace("file_name", r"\.json$", "").alias("player_id"))
        .distinct()
    )
    return worklist.join(done, "player_id", "left_anti").select("player_id", "fetch_order")
