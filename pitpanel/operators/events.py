"""Flattening of transfer-history documents into one typed row per event.

A document holds two event arrays, ``terminated`` and ``pending``.  Both are
tagged with their bucket and 0-based position, concatenated and exploded once.
Fields are read from the parsed variant by name, so absent or mistyped fields
become NULL instead of failing the job.  Money and count fields use zero for
"unknown", so zero becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import written_date
from ..functions.text import once, trim_ws
from ..sources.payloads import latest_usable_documents

EVENT_COLUMNS = [
    "file_name", "event_bucket", "event_position", "trmrkt_player_id", "transfer_id",
    "is_pending", "transfer_type", "transfer_date", "season_id", "season_display",
    "contract_until_date", "remaining_contract_period_raw", "age_at_transfer",
    "market_value_eur_at_transfer", "fee_eur", "fee_text", "source_club_id",
    "source_competition_id", "source_country_id", "destination_club_id",
    "destination_competition_id", "destination_country_id", "relative_url",
]
EVENT_KEY = ["file_name", "event_bucket", "event_position"]
EMPTY_JSON = ["{}", "[]", "null", '""']


CLUB = "struct<clubId:string,competitionId:string,countryId:int>"
EVENT = f"""struct<
    id:string, relativeUrl:string, typeDetails:struct<type:string>, transferSource:{CLUB}, transferDestination:{CLUB},
    details:struct<playerId:string, date:string, contractUntilDate:string, seasonId:int, isPending:boolean, age:int,
        season:struct<display:string>, marketValue:struct<value:bigint>, fee:struct<value:bigint, compact:struct<content:string>>,
        remainingContractPeriod:variant>>"""
HISTORY = f"struct<playerId:string, history:struct<terminated:array<{EVENT}>, pending:array<{EVENT}>>>"


def read_history(doc: Column, path: str = "$") -> Column:
    """Player and typed events of the document at ``path`` of the variant ``doc``, all fields read in one pass."""
    return F.try_variant_get(doc, f"{path}.data", HISTORY)


def _text(t: Column) -> Column:
    return F.nullif(t, F.lit(""))


def _nonzero(n: Column) -> Column:
    return F.nullif(n, F.lit(0))


def _tagged(bucket: str) -> Column:
    tagged = F.transform(
        F.col("history.history")[bucket],
        lambda e, i: F.struct(F.lit(bucket).alias("bucket"), i.alias("position"), e.alias("event")),
    )
    return F.coalesce(tagged, F.array())


def flatten_histories(histories: DataFrame, *keep: str) -> DataFrame:
    """One row per event of each document (``file_name``, ``history`` as read by ``read_history``), after the columns ``keep``."""
    entity = F.coalesce(_text(F.col("history.playerId")), F.regexp_replace("file_name", r"\.json$", ""))
    exploded = histories.select(
        "file_name", *keep, entity.alias("_entity"), F.explode(F.concat(_tagged("terminated"), _tagged("pending"))).alias("_e")
    )
    e = F.col("_e.event")
    details, source, destination = e["details"], e["transferSource"], e["transferDestination"]
    remaining = F.to_json(details["remainingContractPeriod"])
    return exploded.select(
        *keep,
        "file_name",
        F.col("_e.bucket").alias("event_bucket"),
        F.col("_e.position").cast("int").alias("event_position"),
        F.coalesce(_text(details["playerId"]), F.col("_entity")).alias("trmrkt_player_id"),
        _text(e["id"]).alias("transfer_id"),
        F.when((F.col("_e.bucket") == "pending") | F.coalesce(details["isPending"], F.lit(False)), 1)
        .otherwise(0).cast("int").alias("is_pending"),
        _text(e["typeDetails"]["type"]).alias("transfer_type"),
        written_date(details["date"]).alias("transfer_date"),
        _nonzero(details["seasonId"]).alias("season_id"),
        _text(details["season"]["display"]).alias("season_display"),
        written_date(details["contractUntilDate"]).alias("contract_until_date"),
        once(remaining, lambda r: F.when(~r.isin(*EMPTY_JSON), r)).alias("remaining_contract_period_raw"),
        _nonzero(details["age"]).alias("age_at_transfer"),
        _nonzero(details["marketValue"]["value"]).alias("market_value_eur_at_transfer"),
        _nonzero(details["fee"]["value"]).alias("fee_eur"),
        _text(details["fee"]["compact"]["content"]).alias("fee_text"),
        _text(source["clubId"]).alias("source_club_id"),
        _text(source["competitionId"]).alias("source_competition_id"),
        _nonzero(source["countryId"]).alias("source_country_id"),
        _text(destination["clubId"]).alias("destination_club_id"),
        _text(destination["competitionId"]).alias("destination_competition_id"),
        _nonzero(destination["countryId"]).alias("destination_country_id"),
        _text(e["relativeUrl"]).alias("relative_url"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """One row per event of each document (``file_name``, parsed ``doc``)."""
    return flatten_histories(documents.select("file_name", read_history(F.col("doc")).alias("history")))


def transfer_events(docs: DataFrame) -> DataFrame:
    """Events of each file's latest usable object fetch."""
    return flatten_histories(latest_usable_documents(docs, history=read_history))


def is_loan_expr(transfer_type: Column, fee_text: Column) -> Column:
    """Loan move: type or fee text mentions 'loan' in any case (loan returns count)."""
    hit = F.lower(transfer_type).contains("loan") | F.lower(fee_text).contains("loan")
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).cast("int")


def is_free_expr(fee_text: Column, fee_eur: Column) -> Column:
    """Free transfer: fee text is 'free transfer' (any case, outer blanks ignored) or fee 0."""
    hit = (F.lower(trim_ws(fee_text)) == "free transfer") | (fee_eur == 0)
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).cast("int")


def classify_events(events: DataFrame) -> DataFrame:
    """Add ``is_loan`` and ``is_free`` to each event row."""
    return events.withColumn(
        "is_loan", is_loan_expr(F.col("transfer_type"), F.col("fee_text"))
    ).withColumn("is_free", is_free_expr(F.col("fee_text"), F.col("fee_eur")))
