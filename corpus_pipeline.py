"""From raw documents to a training mix, in five stages.

Documents in no clear language go, then near copies of others, passages that
repeat, and documents that hold a benchmark item; sources are mixed last.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import contamination, language, mixing, paragraphs, simhash
from fleetgauge.llm.graph import stage
from fleetgauge.llm.queries import table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return language.keep_recognised(docs, language.learn_dictionaries(docs, F.lit(True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of the least id."""
    return simhash.one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage in one place."""
    return paragraphs.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that copy no benchmark item."""
    return contamination.without_copies(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, a row per copy taken."""
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_copies", drop_benchmark_copies),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
