"""Corpus jobs over the tables of a data folder, each returning one row per document, page, vector or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.exact_duplicates import exact_duplicates
from panelforge.llm.exact_search import top_k
from panelforge.llm.language import fit_language, held_out, predict_language
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_duplicates import near_duplicates
from panelforge.llm.near_vectors import near_vectors
from panelforge.llm.personal_data import KINDS, find_personal_data, fit_tagger
from panelforge.llm.piece_counts import count_pieces
from panelforge.llm.pieces import encode_texts, model_bytes
from panelforge.llm.quality import score_quality
from panelforge.llm.source_divergence import source_divergence
from panelforge.llm.token_alignment import align_tokens, vocabulary
from panelforge.llm.web_archives import read_archives, write_archives
from panelforge.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of SentencePiece ids of every document, and digests of the ids and of the text they decode to."""
    return encode_texts(_table(spark, data_dir, "documents"), model_bytes(), texts=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    return score_quality(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document and the one of each class that is kept."""
    return near_duplicates(_table(spark, data_dir, "documents")).drop("row")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in compressed web archives says after writing and reading them."""
    path = new_run_dir(spark, "web-archives")
    write_archives(_table(spark, data_dir, "pages"), path, "2024-01-01T00:00:00Z")
    return read_archives(spark, path, payloads=False).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what patterns find, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_tagger(docs))
    counts = [F.expr(f"cast(size(filter(patterns, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("patterns"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes of every document."""
    return mix_sources(_table(spark, data_dir, "documents")).drop("copies")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return top_k(_table(spark, data_dir, "embeddings"), "id % 50 = 0")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of greedy word pieces of every document."""
    return count_pieces(_table(spark, data_dir, "documents"), model_bytes())


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and the one of each group that is kept."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return source_divergence(_table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return align_tokens(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), model_bytes())
