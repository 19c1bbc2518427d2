"""How filters of documents interact, in every order they could run in.

Each document fails some set of filters.  Counts of these sets are a tensor
with one axis of length two per filter, pass and fail.  What a filter removes
after others have run is a contraction of that tensor: earlier filters select
``pass`` on their axis, the filter itself ``fail``, later ones everything.  So the
documents are read once, however many orders there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PASS, _FAIL, _ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
_UPPER = bytes(range(65, 91))
_WITHIN_CHARACTER = bytes(range(0x80, 0xC0))
_MARKS = b"#$%&*|"


def text_failures(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Fewer than 200 words; under half of them distinct; over 3 % capital
    letters A to Z; a character of ``#$%&*|``.

    Words are separated by ASCII white space and compared case by case.
    """
    words = text.split()
    chars = len(text.translate(None, _WITHIN_CHARACTER))
    capitals = len(text) - len(text.translate(None, _UPPER))
    return (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * chars,
        len(text.translate(None, _MARKS)) < len(text),
    )


def _measured(docs: DataFrame, part: Column) -> DataFrame:
    """``doc_id, part, failed, digest``: bit i of ``failed`` is set if the text
    fails test i; ``digest`` stands for the text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for text in batch.column(2).cast(pa.binary()):
                raw = text.as_py() or b""
                failed.append(sum(bad << i for i, bad in enumerate(text_failures(raw))))
                digests.append(hashlib.blake2b(raw, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"]
            )

    rows = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail.

    The last filter fails documents whose text a smaller ``doc_id`` holds too,
    in any part.  Copies are counted before they meet, so a text with very many
    copies is a few rows by then.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("of"))
    marks = marks.agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = _measured(docs, part).join(marks, F.col("doc_id") == F.col("of"), "left")
    cell = ["digest", "part", "failed", "good", "toxic"]
    rows = rows.select("doc_id", *cell[:3], *(F.coalesce(c, F.lit(False)).alias(c) for c in cell[3:]))
    rows = rows.groupBy("doc_id", *cell).agg(F.count("*").alias("n"))
    # Ids do not repeat as a rule; rows that share the least one all count as first.
    texts = rows.groupBy(*cell).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("firsts", F.when(F.col("least.doc_id").eqNullSafe(first), F.col("least.n")).otherwise(0))
    copy_bit = 1 << 4
    both = F.explode(
        F.array(
            F.struct(F.col("failed"), F.col("firsts").alias("n")),
            F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
        )
    )
    split = texts.select("part", "good", "toxic", both.alias("c")).select("part", "good", "toxic", "c.*")
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0)).cast("bigint")
    return split.groupBy("part", "failed").agg(count(F.lit(True)).alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))


def contract_orders(counts: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step in it.

    ``counts`` has three tensors, of all, good and toxic documents, with an
    axis per filter.  ``shapley`` is what the step's filter removes, summed over
    all orders: the sets of earlier filters weighted by how many orders have
    them.
    """
    size = len(names)
    axes = "abcdefghijklm"[:size]
    rule = f"z{axes},{','.join(axes)}->z"

    def select(choice: Sequence[np.ndarray]) -> np.ndarray:
        return np.einsum(rule, counts, *choice)

    removed: dict[tuple[frozenset[int], int], np.ndarray] = {}
    kept: dict[frozenset[int], int] = {}
    alone, whole, shapley = [], [], [0] * size
    for place in range(size):
        alone.append(int(select([_FAIL if i == place else _PASS for i in range(size)])[0]))
        whole.append(int(select([_FAIL if i == place else _ALL for i in range(size)])[0]))
    for mask in range(1 << size):
        before = frozenset(i for i in range(size) if mask >> i & 1)
        kept[before] = int(select([_PASS if i in before else _ALL for i in range(size)])[0])
        for place in set(range(size)) - before:
            removed[before, place] = select([_PASS if i in before else _FAIL if i == place else _ALL for i in range(size)])
            shapley[place] += factorial(len(before)) * factorial(size - 1 - len(before)) * int(removed[before, place][0])

    rows = []
    for order in permutations(range(size)):
        label = "".join(names[i] for i in order)
        for step, place in enumerate(order):
            before = frozenset(order[:step])
            n, good, toxic = map(int, removed[before, place])
            rows.append((label, step + 1, kept[before | {place}], n, whole[place] - n, alone[place], good, toxic, shapley[place]))
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, names: str = "ABCDE") -> DataFrame:
    """What each of five filters does at each step of all 120 orders, per part.

    The filters are those of :func:`text_failures`, then exact copies of a text
    that a smaller ``doc_id`` holds; ``names`` has a letter for each.  Returns
    ``part, filter_order, step`` (from 1) and counts of documents: ``kept`` after
    the step, ``removed`` in it, ``redundant`` (its filter fails them, but an
    earlier one had removed them), ``unique_fails`` (only its filter fails them),
    ``good_lost`` and ``toxic_lost`` (removed here with label ``quality`` or
    ``toxic`` 1) and ``shapley`` (what its filter removes, summed over all orders).

    A null text counts as empty, a null part as the empty string.  Every row of
    ``docs`` counts, repeated ids too.  A document with several labels is good,
    or toxic, if one of them says so.  Without documents there are no rows.
    """

    def contract(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 1 << len(names)), np.int64)
        counts[:, rows["failed"]] = rows[["n", "good", "toxic"]].to_numpy().T
        # The first filter is the lowest bit, so its axis comes last: turn them round.
        tensor = counts.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        out = contract_orders(tensor, names)
        out.insert(0, "part", rows["part"].iloc[0])
        return out

    counted = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    fields = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counted)
    return failure_counts(docs, labels, part).groupBy("part").applyInPandas(contract, fields)
