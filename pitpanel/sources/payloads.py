"""Screening of fetched history payloads.

A fetch is usable when its trimmed text is one complete JSON value with
nothing after it and that value is not ``{}``, ``[]``, ``null`` or ``""``.
Spark's ``try_parse_json`` tolerates trailing text after the first value, so
the payload is parsed as the first element of an array whose second one is a hash
of the payload.  Text after the value takes the place of the hash or cuts it off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import once, trim_long

EMPTY_VALUE_PATTERN = r'^(\{[ \t\r\n]*\}|\[[ \t\r\n]*\]|null|"")$'


def marked_payload(text: Column) -> Column:
    """Variant array of the JSON value in ``text`` and a hash of ``text``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _is_single(marked: Column, text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; never NULL."""
    return F.coalesce(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def parsed_payload(text: Column) -> Column:
    """Variant of the single JSON value in ``text``, NULL when it is not exactly one value."""
    return once(marked_payload(text), lambda v: F.when(_is_single(v, text), F.try_variant_get(v, "$[0]", "variant")))


def screen_fetches(docs: DataFrame, **values: Callable[[Column, str], Column]) -> DataFrame:
    """``file_name`` and ``fetched_at`` of every fetch with ``usable``, ``reason``, ``is_document`` and ``is_object``.

    Each of ``values`` is a further column, read from the parsed payload: a function of a variant and of
    the path at which the payload's value stands in it.  So only what is read leaves the scan, not the text.
    """
    def screened(text: Column, marked: Column) -> Column:
        reason = (
            F.when(text == "", F.lit("blank"))
            .when(~_is_single(marked, text), F.lit("invalid_json"))
            .when(text.rlike(EMPTY_VALUE_PATTERN), F.lit("empty_value"))
        )
        return F.struct(reason.alias("reason"), text.startswith("{").alias("_braced"),
                        *[read(marked, "$[0]").alias(name) for name, read in values.items()])

    fetch = once(trim_long(F.col("payload")), lambda text: once(marked_payload(text), lambda marked: screened(text, marked)))
    # A later filter reads the columns of a generated row instead of parsing the text again.
    return docs.select("file_name", "fetched_at", F.inline(F.array(fetch))).select(
        "file_name", "fetched_at", F.col("reason").isNull().alias("usable"), "reason",
        F.col("file_name").endswith(".json").alias("is_document"),
        (F.col("reason").isNull() & F.col("_braced")).alias("is_object"), *values)


def payload_screen(docs: DataFrame) -> DataFrame:
    """Usable or rejected, with the reason, for each distinct fetch.

    Rows equal in (file_name, fetched_at) are copies of each other, so the
    de-duplication compares only those two columns.
    """
    return screen_fetches(docs).drop("is_object").dropDuplicates(["file_name", "fetched_at"])


def latest_usable_documents(docs: DataFrame, **values: Callable[[Column, str], Column]) -> DataFrame:
    """Per document file ('<id>.json'), the time of its latest usable object fetch and the ``values`` read from it.

    The reduction is a ``max_by`` so that each partition keeps one candidate per
    file before the shuffle.
    """
    usable = screen_fetches(docs, **values).where(F.col("is_document") & F.col("is_object"))
    return usable.groupBy("file_name").agg(
        F.max("fetched_at").alias("fetched_at"), *[F.max_by(name, "fetched_at").alias(name) for name in values])
