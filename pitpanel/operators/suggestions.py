"""Near-equal names for the manual review of unmatched lines.

Two texts within two edits of each other share a text that each gives by deleting at
most two characters.  Those shortened forms are nearly whole names, so joining on them
meets few candidates however common a first name is; the edit distance then decides.
The forms of a name grow with the square of its length.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import RUN_PATTERN, match_key, trim_ws

MAX_EDITS = 2


@F.pandas_udf(StringType())
def without_marks(names: pd.Series) -> pd.Series:
    """Lower case, canonically decomposed, combining marks removed."""
    def plain(name):
        if name is None:
            return None
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
    return names.map(plain)


def relaxed_form(key: Column) -> Column:
    return trim_ws(F.regexp_replace(without_marks(key), RUN_PATTERN, " "))


def _shortened(text: Column) -> Column:
    """``text`` and every form of it with one character deleted."""
    cuts = F.transform(F.sequence(F.lit(1), F.char_length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.when(text == "", F.array(text)).otherwise(F.array_append(cuts, text))


def _with_forms(names: DataFrame, name: str) -> DataFrame:
    forms = names.select(name, F.explode(F.array_distinct(_shortened(F.col(name)))).alias("_once"))
    return forms.select(name, F.explode(_shortened(F.col("_once"))).alias("_form")).select(
        name, F.xxhash64("_form").alias("_form")).distinct()


def name_suggestions(queue: DataFrame, dictionary: DataFrame, name_col: str = "player") -> DataFrame:
    """IDs of the dictionary names nearest to each unmatched name, at most two edits away.

    One row per match key and candidate ID, with the distance and the key's queue lines.
    """
    keys = queue.groupBy(match_key(name_col).alias("name_key")).agg(F.count(F.lit(1)).alias("lines"))
    keys = keys.where(F.col("name_key") != "").withColumn("wanted", relaxed_form(F.col("name_key")))
    known = dictionary.select(relaxed_form(F.col("name_key")).alias("known"), "candidate_ids")
    # Spark takes the forms for as few as the names and would collect one side of them, so the join says how.
    pairs = _with_forms(keys.select("wanted").distinct(), "wanted").join(
        _with_forms(known.select("known").distinct(), "known").hint("merge"), "_form").select("wanted", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("wanted", "known")).where(F.col("distance") <= MAX_EDITS)
    nearest = near.groupBy("wanted").agg(F.min("distance").alias("distance"))
    return (
        keys.join(near.join(nearest, ["wanted", "distance"]), "wanted").join(known, "known")
        .select("name_key", F.explode("candidate_ids").alias("candidate_id"), "distance", "lines").distinct()
    )
