"""Mix document sources to target weights, measured in words.

Each source is put in a random but repeatable order by a hash of the document
id.  A range sort with prefix sums gives every document its place in that
order, in words, and the source is cut exactly where its budget ends.  A
source whose budget exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str = "text") -> Column:
    """Words of a text, ended by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float, repeats: float) -> list[float]:
    """Split ``budget`` by weight, none above ``repeats`` times its size; what
    a full source can't take is shared again by weight among the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = min(budget, repeats * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per input row: ``doc_id, source, size, source_size,
    target`` (words wanted of its source) and ``taken``.  Sources in code
    point order, null last, take ``weights`` in turn and share ``share`` times
    all words; a target stops at ``repeats`` times its source's size.  Only
    the last document taken of a source is taken in part.  The driver sees one
    row per source.  Documents without words are taken with 0 words.
    """
    sized = stage(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row.source_size for row in totals]
    wanted = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), repeats)
    targets = docs.sparkSession.createDataFrame(
        [(row.source, row.source_size, target) for row, target in zip(totals, wanted)],
        "name string, source_size bigint, target double",
    )

    # Only ids and sizes are sorted.  The partition number is written with the
    # rows, so a repeated task can't move a row to another place.
    order = ["draw", "doc_id", "size"]
    ranked = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = ranked.repartitionByRange("source", *order).withColumn("part", F.spark_partition_id())
    ranked = stage(ranked, "mix-order")
    parts = ranked.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead")
    )
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranked.withColumn("upto", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
    )
    before = F.col("ahead") + F.col("upto") - F.col("size")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + cut).cast("bigint").alias("taken")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: a row per copy taken, in the columns of ``docs`` plus
    ``copy`` (1 for the first) and ``words``.

    Input columns with those two names are replaced.  A document that the
    budget cuts keeps its first words, joined by spaces.  Settings are those
    of :func:`mixture`.  Rows with repeated ids are told apart by source, size
    and a hash of their text; documents without words are left out.
    """
    same = ["doc_id", "source", "size"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy(F.xxhash64("row.text")))
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row")).where("size > 0").withColumn("nth", nth)
    nth_taken = F.row_number().over(Window.partitionBy(*same).orderBy(F.desc("taken")))
    takes = mixture(docs, **settings).where("taken > 0").select(F.struct(*same, nth_taken.alias("nth")).alias("take"), "taken")
    rows = rows.join(takes, F.struct(*same, "nth") == F.col("take"))
    copies = rows.withColumn("copy", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    copies = copies.withColumn("words", F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row.text"))
    kept = [(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("copy", "words")]
    return copies.select(*kept, "copy", "words")
