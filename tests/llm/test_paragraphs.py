"""Passages planted in made-up documents are removed, and nothing else."""

from __future__ import annotations

import random

import pytest

from fleetgauge.llm.graph import components
from fleetgauge.llm.paragraphs import repeated_passages, without_repeats

SCHEMA = "doc_id bigint, text string, spans string, row string"
DRAW = random.Random(5)


def prose(words):
    return " ".join(f"{DRAW.choice('abcdefgh')}{DRAW.randrange(100_000)}" for _ in range(words))


@pytest.fixture(scope="module")
def planted(spark):
    """Documents 0-39 are clean, 40-59 hold one passage inside a line, 60-79
    near copies of one line, 80 on odd rows."""
    passage, line = prose(60), prose(120).split()
    texts = {i: "\n".join(prose(n) for n in (3, 200, 40)) for i in range(40)}
    texts |= {i: f"{prose(30)} {passage} {prose(30)}" for i in range(40, 60)}
    for i in range(60, 80):
        edited = list(line)
        edited[DRAW.randrange(120)] = "edited"
        texts[i] = f"{prose(25)}\n{' '.join(edited)}\n{prose(25)}"
    rows = [(i, t, "s", "r") for i, t in texts.items()]
    repeated = prose(50)
    rows += [(80, None, "s", "r"), (81, "", "s", "r"), (82, "\n \n", "s", "r"), (83, repeated, "s", "r"), (83, repeated, "s", "r")]
    rows += [(84, prose(20), "s", "r"), (84, f"{prose(300)} {passage}", "s", "r"), (None, passage + " " + prose(30), "s", "r"), (85, prose(100_000), "s", "r")]
    return rows, passage.split(), spark.createDataFrame(rows, SCHEMA)


def test_repeats_go_and_clean_texts_stay(planted):
    rows, passage, docs = planted
    left = without_repeats(docs)
    assert left.columns == docs.columns
    found = [(r.doc_id, r.text) for r in left.collect()]
    texts = dict(found)
    for i, text, *_ in rows:
        if i is not None and (i < 40 or i in (80, 81, 82, 83, 85)):
            assert texts[i] == text
    assert len(found) == len(rows)
    # The passage stays in one document, the first in order: that without an id.
    assert [i for i, text in found if " ".join(passage) in (text or "")] == [None]
    # It goes from all others up to its last word, and what surrounds it stays.
    for i, text, *_ in rows[40:60]:
        before, after = text.split(" ".join(passage))
        assert texts[i] == before + after
    # All near copies of the line but the first are gone as a whole.
    assert texts[60] == rows[60][1]
    for i, text, *_ in rows[61:80]:
        first, _, last = text.split("\n")
        assert texts[i].split() == [*first.split(), *last.split()]


def test_passages_name_the_copy_that_stays(planted):
    _, passage, docs = planted
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {*range(40, 60), *range(61, 80), 84}
    assert {r.kept_doc_id for r in found if 41 < r.doc_id < 60} <= {None, 40, 41}
    assert {r.kept_doc_id for r in found if 60 < r.doc_id < 80} == {60}
    assert all(r.end_word - r.first_word >= 18 for r in found)


def edited(words, kind):
    """A copy with one word changed, added or missing."""
    at = DRAW.randrange(8, len(words) - 8)
    return [*words[:at], *([] if kind == "missing" else ["edited"]), *words[at + (kind != "added") :]]


def test_edited_passages_inside_lines_go_with_their_ends(spark):
    rows, copies = [], {}
    for i in range(0, 400, 2):
        passage = prose(60).split()
        copy = edited(passage, ("changed", "added", "missing")[i % 3])
        before, after = prose(40), prose(40)
        rows += [(i, f"{prose(30)} {' '.join(passage)} {prose(30)}", "", ""), (i + 1, f"{before} {' '.join(copy)} {after}", "", "")]
        copies[i + 1] = (len(copy), f"{before} {after}".split())
    left = {r.doc_id: r.text.split() for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(left[i] == text.split() for i, text, *_ in rows if i % 2 == 0)
    shares = [1 - (len(left[i]) - len(around)) / size for i, (size, around) in copies.items()]
    assert sum(shares) / len(shares) >= 0.95
    assert sum(share >= 0.9 for share in shares) >= 0.95 * len(shares)
    assert all(set(around) <= set(left[i]) for i, (_, around) in copies.items())


def test_passages_equal_a_plain_search(spark):
    shared = [prose(n).split() for n in range(36, 76)]
    texts = []
    for _ in range(120):
        parts = [prose(DRAW.randrange(5, 60)).split() for _ in range(4)]
        for part in parts[:3]:
            part += DRAW.choice(shared)
        texts.append([w for part in parts for w in part])
    seen, expected = set(), set()
    for i, words in enumerate(texts):
        for at in range(len(words) - 17):
            run = tuple(words[at : at + 18])
            if run in seen:
                expected |= {(i, at + k) for k in range(18)}
            seen.add(run)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    found = {(r.doc_id, at) for r in repeated_passages(docs).collect() for at in range(r.first_word, r.end_word)}
    assert found <= expected
    assert len(found) >= 0.98 * len(expected)


def test_a_document_of_repeats_alone_goes(spark):
    text = prose(200)
    left = without_repeats(spark.createDataFrame([(2, text, "", ""), (1, text, "", "")], SCHEMA)).collect()
    assert [(r.doc_id, r.text) for r in left] == [(1, text)]


def test_a_passage_stays_somewhere_when_the_line_around_it_goes(spark):
    rows, passages = [], []
    for i in range(0, 60, 10):
        line, passage = prose(400).split(), prose(40)
        passages.append(passage.split())
        longer = " ".join([*line[:200], passage, *line[200:]])
        rows += [(i + 1, " ".join(line), "", ""), (i + 5, f"{prose(30)}\n{longer}", "", ""), (i + 7, f"{prose(300)} {passage} {prose(300)}", "", "")]
    left = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, passage in enumerate(passages):
        assert len(left[10 * i + 5].split()) == 30
        assert " ".join(passage) in left[10 * i + 7]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).collect() == [] == without_repeats(docs).collect()


def test_components_equal_a_plain_search(spark):
    edges = [(DRAW.randrange(400), DRAW.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7), (None, 3)]
    label = {n: n for e in edges if None not in e for n in e}
    for _ in range(100):
        for a, b in edges:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {n: label[n] for n in linked}
