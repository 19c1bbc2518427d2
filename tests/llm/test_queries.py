"""The queries over whole tables, on small tables made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest

from fleetgauge.llm import queries

DRAW = random.Random(12)
COMMON = {"en": "the of and to in is that it was for".split(), "de": "der die und zu den das mit ist von im".split()}


def prose(lang, words):
    made = lambda: "".join(DRAW.choice("aeiou" if lang == "en" else "äeiüö") + DRAW.choice("rstlnm" if lang == "en" else "chkzgw") for _ in range(3))
    return " ".join(DRAW.choice(COMMON[lang]) if DRAW.random() < 0.5 else made() for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages; every third is shouted and labelled bad."""
    folder = tmp_path_factory.mktemp("tables")
    rows, labels = [], []
    for i in range(240):
        lang, bad = ("en", "de")[i % 2], i % 3 == 0
        text = prose(lang, 120)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, lang, f"s{i % 4}"))
        labels.append((i, int(not bad), 0))
    rows += [(500, None, "en", "s0"), (501, "", None, None), (502, "1 2 3", "de", "s1")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r[0]: r for r in rows}


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_languages_are_learnt_without_the_held_out_fold(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in queries.document_language(spark, path).collect()}
    assert set(found) == set(rows)
    assert all(r.held_out == (fold(i, 5) == 0) for i, r in found.items())
    held = [i for i, r in found.items() if r.held_out and i < 500]
    assert sum(found[i].lang_pred == rows[i][2] for i in held) >= 0.95 * len(held)
    assert {found[i].lang_pred for i in (500, 501, 502)} == {"und"}


def test_quality_is_learnt_without_the_held_out_fold(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in queries.document_quality(spark, path).collect()}
    assert set(found) == set(rows)
    assert all(r.held_out == (fold(i, 3) == 1) for i, r in found.items())
    held = [i for i, r in found.items() if r.held_out and i < 500]
    assert sum(found[i].predicted == int(i % 3 != 0) for i in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found.values())


def test_quality_rules_keep_plain_texts(spark, folder):
    path, rows = folder
    found = {r.doc_id: r.kept for r in queries.quality_rules(spark, path).collect()}
    assert {i: kept for i, kept in found.items()} == {i: i < 240 and i % 3 != 0 for i in rows}


def test_filters_are_audited_per_language(spark, folder):
    path, rows = folder
    found = queries.filter_interactions(spark, path).collect()
    assert len(found) == 3 * 600
    for part in ("en", "de", ""):
        inside = sum((r[2] or "") == part for r in rows.values())
        assert {r.kept + r.removed for r in found if r.part == part and r.step == 1} == {inside}
