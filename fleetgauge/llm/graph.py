"""What the text operators share: staged tables, rows filtered by their text,
and connected components, over a distributed edge table and within one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: later steps survive the loss of any executor without
    repeating the work, and several readers share one computation.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_texts(docs: DataFrame, judge: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``docs``, in all their columns, whose ``text`` passes a test.

    ``judge`` makes the test, once per task.  Rows leave in small slices, so a
    task holds its texts about once.
    """
    at = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                yield part.filter(pa.array([passes(t.as_py()) for t in part.column(at)], pa.bool_()))

    return docs.mapInArrow(each, docs.schema)


def _from_hub(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node next to it.

    With ``keep_larger`` the neighbours above the node move, otherwise those
    below it and the node itself.  The minimum is a pre-aggregated reduction
    and the join splits where one node has very many neighbours.
    """
    if keep_larger:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        both = both.toDF("node", "near")
    else:
        both = edges.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select(F.col("node").alias("hub"), F.least("node", "least").alias("least"))
    moved = both.join(least, F.col("node") == F.col("hub"))
    if keep_larger:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("hi"), F.col("least").alias("lo"))
    else:
        moved = moved.select(F.col("near").alias("hi"), F.col("least").alias("lo")).union(
            least.select(F.col("hub").alias("hi"), F.col("least").alias("lo"))
        )
    return moved.where(F.col("hi") != F.col("lo")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label each node of the two-column ``edges`` with its component's least node.

    Returns ``node, component``.  Nodes without an edge to another node and
    null ends do not appear.  Alternates the large-star and small-star steps
    until every component is a star around its least node; the number of
    rounds grows with the logarithm of the component size.  Each round is
    written to the shared folder; only a row count and a checksum reach the
    driver.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    seen = None
    while True:
        edges = stage(_from_hub(_from_hub(edges, True), False), "components")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % F.lit(1 << 31))).first()
        if found == seen:
            break
        seen = found
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select("lo", "lo").distinct())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position linked to each of ``n`` positions by the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        ends = label[a], label[b]
        least = np.minimum(*ends)
        new = label.copy()
        for end in ends:
            np.minimum.at(new, end, least)
        while not np.array_equal(hop := new[new], new):
            new = hop
        if np.array_equal(new, label):
            return label
        label = new
