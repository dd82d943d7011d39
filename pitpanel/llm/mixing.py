"""Mixing sources to target weights, by repeating whole documents.

The targets come from capped water-filling: sources share the wanted size by weight, no
source gives more than ``epochs`` times its own size, and what a full source cannot take
is shared by the others.  Each document is then repeated as often as its source needs in
whole passes; the fraction left is a sample of documents, those with the smallest seeded
hashes, so that a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitpanel.llm.frames import spare, written
from pitpanel.llm.words import WORD

BINS = 4096


def word_count(text: str | Column) -> Column:
    """Words of the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """``sources`` (source, weight, source_size) with the ``target`` size of each.

    The level is the size per unit of weight.  In order of the level at which they are full, the
    sources before the cut are full and the rest share what is left; the cut is the first place
    where the next source is not full at the level so reached.  One row per source is sorted here.
    """
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(epochs))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = (sources.withColumn("_cap", cap).withColumn("_full", F.col("_cap") / F.col("weight")).withColumn("_level", left / weights)
              .withColumn("_level", F.first(F.when(F.col("_level") <= F.col("_full"), F.col("_level")), ignorenulls=True).over(everything)))
    target = F.least("_cap", F.coalesce("_level", "_full") * F.col("weight"))
    return levels.withColumn("target", target).select("source", "weight", "source_size", "target")


def mixed_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0, seed: int = 42,
                  id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``, the times the mix takes the document.

    Sizes are words.  The sources, by code point and null last, get the weights in turn, over
    and over; together they give ``share`` times the size of all documents, at most ``epochs``
    times any source's own size.  Null texts have size 0, and null is a source of its own.  Rows
    that repeat an id are taken or left together.  Input columns with the names added are replaced.
    """
    bin_of, hashed = (spare(docs, c) for c in ("bin", "hashed"))
    docs = docs.drop("size", "source_size", "target", "repeats")
    docs = docs.withColumn(hashed, F.xxhash64(F.lit(seed), id_column)).withColumn(bin_of, F.pmod(hashed, F.lit(BINS)).cast("int"))
    source = F.col(source_column).alias("source")
    bins = written(docs.groupBy(source, F.col(bin_of).alias("bin")).agg(F.sum(word_count(text_column)).alias("words")), "bins")

    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    targets = water_fill(bins.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weight), share, epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # The sample of a source ends inside one bin; only that bin's documents are put in order.
    full = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    at_end = (bins.withColumn("until", full).join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("until") >= F.col("rest")) & (F.col("until") - F.col("words") < F.col("rest")))
              .groupBy("source").agg(F.min("bin").alias("bin"), F.min_by(F.col("rest") - F.col("until") + F.col("words"), "bin").alias("wanted")))
    # Written first, so that Spark knows how small it is and does not shuffle the texts to meet it.
    at_end = written(at_end.select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "wanted"), "ends")
    last = docs.select(source, F.col(bin_of).alias("bin"), F.col(hashed).alias("hash"), F.col(text_column).alias("text"))
    last = last.join(at_end, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin"))).withColumn("words", word_count("text"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("hash"))
    # A document on the edge is taken when that brings the sum nearer to what is wanted.
    last_hash = last.withColumn("so_far", so_far).where(F.col("so_far") - F.col("words") / 2 <= F.col("wanted")).groupBy("source").agg(F.max("hash").alias("last_hash"))
    ends = at_end.join(last_hash, F.col("of").eqNullSafe(F.col("source")), "left").select(F.col("of").alias("ends_of"), "last_bin", "last_hash")

    plan = written(targets.join(ends, F.col("source").eqNullSafe(F.col("ends_of")), "left")
                   .select(F.struct("source", "source_size", "target", "passes", "last_bin", "last_hash").alias("_plan")), "mix")
    name = spare(docs, "_plan")
    plan = plan.withColumnRenamed("_plan", name)
    get = lambda field: F.col(f"{name}.{field}")
    sampled = (F.col(bin_of) < get("last_bin")) | ((F.col(bin_of) == get("last_bin")) & (F.col(hashed) <= get("last_hash")))
    return (docs.join(plan, docs[source_column].eqNullSafe(get("source")))
            .withColumns({"size": word_count(text_column), "source_size": get("source_size"), "target": get("target"),
                          "repeats": (get("passes") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int")})
            .drop(name, bin_of, hashed))
