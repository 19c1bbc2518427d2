"""SimHash fingerprints and groups against a plain all-pairs version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from fleetgauge.llm.simhash import _gray_rank, linked_codes, near_duplicates, one_per_group

SCHEMA = "doc_id bigint, text string, row string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes, most):
    """The smallest place linked to each place."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def made_up_texts():
    draw = random.Random(3)
    words = [f"w{i}É" if i % 9 == 0 else f"W{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40, 300]))) for _ in range(60)]
    for text in texts[:40]:
        changed = text.split()
        changed[draw.randrange(len(changed))] = "other"
        texts += [text, "\t".join(changed)]
    return [*texts, None, "", " \n\x0b", "x" * 200_000, "nbsp stays one word"]


def test_fingerprints_and_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    codes = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: pair for i, pair in enumerate(zip(codes, plain_groups(codes, 3)))}


def test_index_finds_every_link_in_a_bucket():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, size=40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, size=(3_000, 4), dtype=np.uint64)
    codes = np.unique(centres[draw.integers(40, size=3_000)] ^ np.bitwise_or.reduce(flips, axis=1))
    codes = codes[np.argsort(_gray_rank(codes))]
    found = linked_codes(codes, np.zeros(len(codes), dtype=int), 3)
    plain = np.array(plain_groups([int(c) for c in codes], 3))
    assert np.array_equal(found, plain)


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(80))
    rows = [
        (3, long, "copy"), (2, long, "first"), (2, long, "first"), (None, long, "copy"),
        (2, "the id of another text", "own"), (None, "no id here at all", "no id"), (None, "no id here at all", "no id"),
        (9, None, "empty"), (8, "", "empty"),
    ]
    left = one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.row) for r in left) == [(0, "no id"), (2, "first"), (2, "own"), (8, "empty")]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == [] == one_per_group(docs).collect()
