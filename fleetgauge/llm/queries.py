"""The operators applied to whole tables: ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``, each ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import contamination, divergence, filter_audit, html_text, language, mixing, paragraphs, quality, simhash, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """Deals documents out to ``parts`` folds by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources are mixed 3 : 1 : 2."""
    return mixing.mixture(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in an earlier document too."""
    return paragraphs.repeated_passages(table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four folds of five."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(5) == 0
    known = language.learn_dictionaries(docs, ~held_out)
    judged = language.classify(docs.select("doc_id", "text"), known)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings at a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from two folds of three."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(3) == 1
    ranking = quality.learn_ranking(docs, table(spark, folder, "labels"), ~held_out)
    return quality.score_quality(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that copy a benchmark item."""
    return contamination.find_copies(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is near enough to its language."""
    docs = table(spark, folder, "documents")
    judged = divergence.judge_quality(docs, divergence.learn_references(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove at each step of all their orders, per language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("lang"))
