"""Filter audits against a loop over every order, on texts made up for the test."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from fleetgauge.llm.filter_audit import audit_filters, text_failures

DOCS = "doc_id bigint, text string, lang string, extra string"
LABELS = "doc_id bigint, quality int, toxic int"

LONG = " ".join(f"word{i}" for i in range(250))
ROWS = [
    (1, LONG, "en", "x"),
    (2, LONG, "de", "x"),
    (3, LONG, "en", "x"),
    (4, None, "en", "x"),
    (5, "", "en", "x"),
    (6, "a b " * 200, "en", None),
    (7, "LOUD $ " + LONG, None, "x"),
    (8, "SHOUTING TEXT #1", None, "x"),
    (9, "short", "de", "x"),
    (9, "short", "de", "x"),
    (10, "short", "de", "x"),
    (11, "É é\x1c|" * 3, "fr", "x"),
]
MARKS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, None), (6, 1, 0), (6, 0, 1), (8, 0, 1), (9, 1, 0), (99, 1, 1)]


def brute(rows, marks):
    """Apply the filters one after the other, in all orders."""
    good = {m[0] for m in marks if m[1] == 1}
    toxic = {m[0] for m in marks if m[2] == 1}
    fails = []
    for doc_id, text, lang, _ in rows:
        copied = any((other or "") == (text or "") and at < doc_id for at, other, *_ in rows)
        fails.append((lang or "", doc_id, [*text_failures((text or "").encode()), copied]))
    out, totals = {}, {}
    for part in {f[0] for f in fails}:
        for order in permutations(range(5)):
            left = [f for f in fails if f[0] == part]
            everyone = left
            for step, at in enumerate(order, 1):
                gone = [f for f in left if f[2][at]]
                left = [f for f in left if not f[2][at]]
                failing = [f for f in everyone if f[2][at]]
                totals[part, at] = totals.get((part, at), 0) + len(gone)
                out[part, "".join("ABCDE"[i] for i in order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f[2]) == 1 for f in failing),
                    sum(f[1] in good for f in gone), sum(f[1] in toxic for f in gone),
                )
    return {k: (*v, totals[k[0], "ABCDE".index(k[1][k[2] - 1])]) for k, v in out.items()}


def test_every_order_equals_filtering_one_by_one(spark):
    docs, labels = spark.createDataFrame(ROWS, DOCS), spark.createDataFrame(MARKS, LABELS)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels, F.col("lang")).collect()}
    assert found == brute(ROWS, MARKS)
    assert len(found) == 4 * 600


def test_limits_of_single_filters():
    words = [f"w{i}" for i in range(200)]
    assert text_failures(" ".join(words).encode()) == (False, False, False, False)
    assert text_failures(" ".join(words[:199]).encode())[0]
    assert not text_failures(" ".join(words[:100] * 2).encode())[1]
    assert text_failures(" ".join([*words[:99] * 2, *words[:2]]).encode())[1]
    assert not text_failures(("A" * 3 + "é" * 97).encode())[2]
    assert text_failures(("A" * 4 + "é" * 96).encode())[2]


def test_no_documents_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels, F.col("lang")).count() == 0
