"""The mix meets its budgets exactly, whatever the order of the rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.mixing import mix, mixture, share_budget

SCHEMA = "doc_id bigint, source string, text string, copy string, size string, part int"


def made_up_docs(spark):
    rows = []
    for i in range(900):
        source = "web" if i % 3 else ["books", "code", None, "tiny"][i // 3 % 4]
        words = 2 if source == "tiny" else i % 37
        rows.append((i, source, "\t ".join(f"w{i}-{k}" for k in range(words)), "x", "y", 1))
    rows += [(1, "web", "w1-0", "x", "y", 1), (None, "web", "a b c", "x", "y", 1), (5_000, "web", None, "x", "y", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_targets(sizes, weights, budget, repeats):
    """Pour the budget in small drops, by weight, until every source is full."""
    level = [0.0] * len(sizes)
    low, high = 0.0, 1e9
    for _ in range(200):
        unit = (low + high) / 2
        level = [min(unit * w, repeats * s) for s, w in zip(sizes, weights)]
        low, high = (unit, high) if sum(level) < budget else (low, unit)
    return level


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1_000, 10, 10, 500], [5, 0, 90_000], [7]])
def test_budget_is_shared_by_weight(sizes):
    weights = [3.0, 1.0, 2.0, 3.0][: len(sizes)]
    assert share_budget(sizes, weights, 1.5 * sum(sizes), 2.0) == pytest.approx(plain_targets(sizes, weights, 1.5 * sum(sizes), 2.0), abs=1e-6)


def test_each_source_is_cut_at_its_budget(spark):
    docs = made_up_docs(spark)
    rows = mixture(docs).collect()
    assert len(rows) == docs.count()
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = plain_targets([sizes[s] for s in order], [3.0, 1.0, 2.0, 3.0, 1.0], 1.5 * sum(sizes.values()), 2.0)
    for source, target in zip(order, wanted):
        assert targets[source] == pytest.approx(target, abs=1e-6)
        assert abs(taken[source] - target) <= 1
    again = mixture(docs.orderBy(F.desc("text")).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = made_up_docs(spark)
    wanted = {s: n for s, n in mixture(docs).groupBy("source").agg(F.sum("taken")).collect() if n}
    mixed = mix(docs)
    assert mixed.columns == ["doc_id", "source", "text", "size", "part", "copy", "words"]
    found = defaultdict(int)
    for r in mixed.collect():
        assert len(r.text.split()) == r.words > 0 and r.size == "y"
        found[r.source] += r.words
    assert found == wanted


def test_no_rows_and_no_words(spark):
    assert mixture(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
    silent = spark.createDataFrame([(1, None, None, "", "", 0), (2, "a", "", "", "", 0)], SCHEMA)
    assert [r.taken for r in mixture(silent).collect()] == [0, 0]
