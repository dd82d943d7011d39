"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, base_dir) and works on all rows the one before it kept.  All but
the last return the columns of ``documents``.  ``run`` writes every stage's result as Parquet
below the shared checkpoint folder, and the next stage reads it from there, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitpanel.llm.frames import release_shuffles, written
from pitpanel.llm.jaccard import similar_documents
from pitpanel.llm.jobs import QUALITY_BOUND, held_out, piece_model
from pitpanel.llm.mixing import mixed_sources
from pitpanel.llm.passages import without_repeated_passages
from pitpanel.llm.pieces import encode_pieces
from pitpanel.llm.quality import fit_quality, quality_scores


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score reaches the bound; the model learns from the labels in ``base_dir``."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    scored = quality_scores(docs, fit_quality(docs, labels))
    return scored.where(F.col("score") >= QUALITY_BOUND).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id; rows without an id stay.

    Of rows that repeat both id and text, one stays.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        repeated = written(repeated, "repeated_ids")
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def own_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; a text may end up empty."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target sizes."""
    return mixed_sources(docs).withColumn("again", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Id, language, source and SentencePiece ids of each document of the mix."""
    return encode_pieces(docs, piece_model()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("passages", own_passages),
    ("mix", weighted_mix),
    ("pieces", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
        release_shuffles(spark)
    return docs
