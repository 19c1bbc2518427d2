"""Languages made up from letter habits of their own, told apart on held-out texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetgauge.llm.language import classify, keep_recognised, learn_dictionaries

DRAW = random.Random(2)
SYLLABLES = {
    "aa": ["ta", "ki", "mo", "ru", "se", "na"], "bb": ["schl", "ung", "ein", "acht", "ver", "ß"], "cc": ["при", "вет", "ost", "ов", "ка", "ние"],
}
VOCABULARY = {lang: ["".join(DRAW.choices(parts, k=DRAW.randrange(1, 4))) for _ in range(300)] for lang, parts in SYLLABLES.items()}
SCHEMA = "doc_id bigint, text string, lang string, score string"


def made_up_docs(spark):
    rows = []
    for i in range(600):
        lang = "aabbcc"[i % 3 * 2 :][:2]
        text = " ".join(DRAW.choices(VOCABULARY[lang], k=DRAW.choice([8, 30, 400])))
        rows.append((i, text.upper() if i % 10 == 0 else text, lang if i % 7 else None, "x"))
    rows += [(600, None, "aa", "x"), (601, "", "bb", "x"), (602, "12 + 30 = ?!", "cc", "x"), (None, "ta ki mo " * 20_000, None, "x"), (5, rows[5][1], None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_texts_are_recognised(spark):
    docs = made_up_docs(spark)
    known = learn_dictionaries(docs, F.col("doc_id") % 2 == 0)
    assert list(known) == ["aa", "bb", "cc"] and all(known.values())
    found = classify(docs.select("doc_id", "text"), known).collect()
    assert len(found) == docs.count()
    odd = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2]
    right = sum(r.lang_pred == "aabbcc"[r.doc_id % 3 * 2 :][:2] for r in odd)
    assert right >= 0.98 * len(odd)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (600, 601, 602)} == {("und", 0.0)}
    assert [r.lang_pred for r in found if r.doc_id is None] == ["aa"]
    assert all(0 <= r.score <= 1 for r in found)


def test_unclear_texts_go_with_all_other_columns_kept(spark):
    docs = made_up_docs(spark)
    left = keep_recognised(docs, learn_dictionaries(docs, F.lit(True)))
    assert left.columns == docs.columns
    rows = left.collect()
    assert not {600, 601, 602} & {r.doc_id for r in rows} and {r.score for r in rows} == {"x"}
    assert len(rows) >= 0.98 * 600


def test_junk_and_unseen_languages_go(spark):
    docs = made_up_docs(spark)
    known = learn_dictionaries(docs.where("lang != 'cc'"), F.lit(True))
    # Random letters, made up for the test.
    junk = [(1000 + i, "".join(DRAW.choices("abcdefghijklmnopqrstuvwxyz    ", k=DRAW.choice([60, 200, 1500]))), None, "x") for i in range(300)]
    left = [r.doc_id for r in keep_recognised(docs.where("doc_id < 600 and lang is not null").union(spark.createDataFrame(junk, SCHEMA)), known).collect()]
    assert sum(i >= 1000 for i in left) <= 0.05 * 300
    assert sum(i < 600 and i % 3 == 2 for i in left) <= 0.1 * 200
    assert sum(i < 600 and i % 3 < 2 for i in left) >= 0.98 * sum(i % 3 < 2 and i % 7 > 0 for i in range(600))


def test_nothing_to_learn_from(spark):
    docs = made_up_docs(spark)
    assert learn_dictionaries(docs.where("false"), F.lit(True)) == {}
    assert {r.lang_pred for r in classify(docs, {}).collect()} == {"und"}
    assert classify(docs.where("false"), {"aa": b"ta ki mo ru"}).collect() == []
