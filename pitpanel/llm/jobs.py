"""The corpus jobs: each reads whole tables of a folder and returns one row per record.

``base_dir`` holds the tables as ``<name>.parquet``.  Tokenizer files are read from ``tokenizer_dir``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitpanel.llm.audit import filter_interactions
from pitpanel.llm.credentials import TAGGED, fit_secret_tagger, found_secrets
from pitpanel.llm.jaccard import similar_documents
from pitpanel.llm.mixing import mixed_sources
from pitpanel.llm.passages import without_repeated_passages
from pitpanel.llm.pieces import decode_pieces, encode_pieces
from pitpanel.llm.quality import fit_quality, quality_scores
from pitpanel.llm.ranking import ranked_documents
from pitpanel.llm.search import top_matches
from pitpanel.llm.tokens import token_counts
from pitpanel.llm.urls import judged_urls
from pitpanel.llm.vectors import near_vectors

PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_BOUND = 0.3
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """File of the SentencePiece model."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def held_out(id_column: str = "doc_id"):
    """The fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, and the one to keep."""
    return near_vectors(_read(spark, base_dir, "embeddings"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts(_read(spark, base_dir, "documents"), piece_model(tokenizer_dir))


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = piece_model(tokenizer_dir)
    encoded = encode_pieces(_read(spark, base_dir, "documents").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded.drop("text"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixed_sources(_read(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    return judged_urls(_read(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, from a model that learned from the other documents' labels only."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _read(spark, base_dir, "labels").where(~held_out()))
    scored = quality_scores(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_BOUND).cast("int").alias("predicted"))


def document_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each hundredth one, searched with its whole text."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return top_matches(docs, docs.where("doc_id % 100 = 0"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by five-word shingles."""
    return similar_documents(_read(spark, base_dir, "documents"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier document holds."""
    cut = without_repeated_passages(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test passages in the corpus."""
    return ranked_documents(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order they could run in."""
    return filter_interactions(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: numbers by pattern, a digest of the pattern matches, and all spans."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    found = found_secrets(docs, fit_secret_tagger(docs)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(listed(F.filter("secrets", lambda s: s.kind != TAGGED)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
