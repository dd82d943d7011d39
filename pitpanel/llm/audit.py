"""How filters interact: what each removes in every order they could run in.

A document is described by the set of filters it fails, a mask of five bits.  A mask stands for one
wide whole number with a field for each order of the filters and each step in it (600 fields); the
field is 1 where that step removes the document.  Adding up these numbers over the documents of a
part counts all steps at once.  Fields are as wide as the largest possible count, so no sum runs
over into the next field, and all other counts follow from the removals.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.frames import written

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
FIELD_BITS = 64
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: str | Column) -> dict[str, Column]:
    """Whether a text fails each of the filters that look at one text alone; null counts as empty.

    A: under 50 words.  B: under 65% of the words are distinct.  C: over 5% of the characters are A-Z.
    D: one of ``#$%&*|`` occurs.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size, distinct = F.size(words), F.size(F.array_distinct(words))
    return {"A": size < 50, "B": distinct * F.lit(100) < size * F.lit(65),
            "C": F.regexp_count(text, F.lit("[A-Z]")) * F.lit(100) > F.length(text) * F.lit(5), "D": text.rlike(r"[#$%&*|]")}


def wide_removals(mask: int) -> int:
    """The number whose field ``5 * order + step`` is 1 where that step removes documents of this mask."""
    wide = 0
    for k, order in enumerate(ORDERS):
        step = next((s for s, f in enumerate(order) if mask >> FILTERS.index(f) & 1), None)
        if step is not None:
            wide |= 1 << FIELD_BITS * (len(FILTERS) * k + step)
    return wide


def fields(wide: int) -> list[list[int]]:
    """The sums in a wide number, a list of steps for each order."""
    size = FIELD_BITS // 8
    data = wide.to_bytes(size * len(FILTERS) * len(ORDERS), "little")
    flat = [int.from_bytes(data[at:at + size], "little") for at in range(0, len(data), size)]
    return [flat[at:at + len(FILTERS)] for at in range(0, len(flat), len(FILTERS))]


def _audit(groups: pa.Table) -> pa.Table:
    """All rows of one part from its counts per mask, at most four for each of the 32 masks."""
    removed = good = toxic = total = 0
    fails, only = dict.fromkeys(FILTERS, 0), dict.fromkeys(FILTERS, 0)
    for mask, is_good, is_toxic, n in zip(*(groups.column(c).to_pylist() for c in ("mask", "good", "toxic", "n"))):
        wide = n * wide_removals(mask)
        removed, good, toxic, total = removed + wide, good + wide * is_good, toxic + wide * is_toxic, total + n
        for k, f in enumerate(FILTERS):
            fails[f] += n * (mask >> k & 1)
            only[f] += n * (mask == 1 << k)
    removed, good, toxic = fields(removed), fields(good), fields(toxic)
    shapley = {f: sum(steps[order.index(f)] for order, steps in zip(ORDERS, removed)) for f in FILTERS}
    rows = [(order, s + 1, total - sum(removed[k][:s + 1]), removed[k][s], fails[f] - removed[k][s], only[f], good[k][s], toxic[k][s], shapley[f])
            for k, order in enumerate(ORDERS) for s, f in enumerate(order)]
    part = pa.array([groups.column("part")[0].as_py()] * len(rows), pa.string())
    order, step, *counts = zip(*rows)
    return pa.table([part, pa.array(order), pa.array(step, pa.int32()), *(pa.array(c, pa.int64()) for c in counts)], names=["part", "filter_order", "step", *COUNTS])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """What each filter removes at each step of all 120 orders, for every part: 600 rows a part.

    Besides the filters of ``failed_filters`` there is E: a row with a smaller id has the same text, whether
    or not a filter removed that row.  Counts per part: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fails the filter but was removed before), ``unique_fails`` (fails this filter only), ``good_lost`` and
    ``toxic_lost`` (removed by the step, with ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley``, what
    the filter removes in all orders together.  A null part counts as ''.  Rows without an id never fail E and
    make no other row fail it.  A document with several label rows is good or toxic if one of them says so.
    An empty table gives no rows.
    """
    failed = failed_filters("text")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(part_column), F.lit("")).alias("part"))
    mask = sum((F.when(failed[f], 1 << k).otherwise(0) for k, f in enumerate(FILTERS) if f in failed), F.lit(0))
    judged = written(texts.select("id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest")), "masks")

    firsts = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    flags = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    copies = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    counts = (judged.join(firsts, ["digest", "id"], "left").join(flags, "id", "left")
              .groupBy("part", (F.col("mask") + copies).alias("mask"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))).agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("part").applyInArrow(_audit, ", ".join(["part string, filter_order string, step int", *(f"{c} long" for c in COUNTS)]))
