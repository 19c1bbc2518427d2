"""Quality rules against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from fleetgauge.llm.divergence import judge_quality, js_distance, learn_references

DOCS = "doc_id bigint, text string, lang string, kept string, word string"
COMMON = {"en": "the of and to in is that it was for".split(), "de": "der die und zu den das mit ist von im".split()}
SPACE = r"[^\x20\x09-\x0D]+"


def prose(lang: str, words: int, seed: int) -> str:
    """Made-up text: half common words, half invented ones."""
    draw = random.Random(seed)
    made = lambda: "".join(draw.choice("aeiourstlnm") for _ in range(draw.randint(3, 9)))
    return " ".join(draw.choice(COMMON[lang]) if draw.random() < 0.5 else made() for _ in range(words))


def counts(text: str | None) -> tuple:
    """The counts of a text, each window compared with each other one."""
    text = text or ""
    words = re.findall(SPACE, text)
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


@pytest.fixture(scope="module")
def learnt(spark):
    rows = [(i, prose(lang, 300, i), lang, "a", "b") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100 + i, prose("en", 300, 0), "en", None, None) for i in range(15)]
    rows += [(200, None, "en", None, None), (201, "", "de", None, None), (202, "text without language", None, None, None)]
    return learn_references(spark.createDataFrame(rows, DOCS))


def judged(spark, learnt, texts):
    rows = [(i, text, None, "x", "y") for i, text in enumerate(texts)]
    return {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, DOCS), learnt).collect()}


def test_counts_equal_plain_counting(spark, learnt):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "one", "a\x1cb\x85c d", "é #|\n\né #|\n é #|", "x " * 7, "x " * 8, "x " * 9]
    texts += [" ".join(draw.choice("ab") + draw.choice(["", "\n", "é"]) for _ in range(n)) for n in range(8, 60, 3)]
    texts += [" ".join(map(str, range(20))) + " | " + " ".join(map(str, range(5, 18)))]
    found = judged(spark, learnt, texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_clean_texts_stay_and_junk_goes(spark, learnt):
    clean = [prose(lang, n, 900 + n) for lang in COMMON for n in (30, 120, 2_000)]
    rare = " ".join(prose("en", 1, i) + "x" for i in range(300))
    junk = [clean[1].upper(), clean[1].replace(" ", "$$$ "), rare, " ".join(f"{i}*{i}" for i in range(200))]
    found = judged(spark, learnt, clean + junk)
    assert [found[i].kept for i in range(len(clean))] == [True] * len(clean)
    assert [found[i].nearest_lang for i in range(1, len(clean))][:2] == ["en", "en"]
    assert [found[len(clean) + i].kept for i in range(len(junk))] == [False] * len(junk)


def test_copies_do_not_make_their_words_common(learnt):
    english = next(r for r in learnt if r.lang == "en")
    assert {w.decode() for w in english.words[:10]} == set(COMMON["en"])


def test_without_references_the_counts_decide(spark):
    empty = spark.createDataFrame([], DOCS)
    assert learn_references(empty) == []
    assert judge_quality(empty, []).count() == 0
    found = judged(spark, [], [prose("en", 50, 1), "few words"])
    assert found[0].kept and not found[1].kept


def test_distance_of_distributions():
    import numpy as np

    assert js_distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1
    assert js_distance(np.array([0.5, 0.5]), np.array([0.5, 0.5])) == 0
