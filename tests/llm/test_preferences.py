"""Conversations made up for the test come back whole from their parts."""

from __future__ import annotations

from collections import defaultdict

from fleetgauge.llm.preferences import format_preferences

SCHEMA = "pair_id bigint, turn int, role string, text string, split string, nth int"


def rendered(rows):
    return "".join(f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in rows)


def test_parts_join_to_both_conversations(spark):
    start = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", "A long way?")]
    talks = {
        1: ([*start, ("assistant", "Yes, far.")], [*start, ("assistant", "No.")]),
        2: (start, start),
        3: (start, []),
        4: ([], [("user", None)]),
        5: ([(None, "x"), ("assistant", None)], [(None, "x"), ("assistant", ""), ("user", "More")]),
        6: ([("user", "a"), ("assistant", "same")], [("user", "b"), ("assistant", "same")]),
        7: ([("user", "long " * 100_000)], [("user", "long " * 100_000), ("assistant", "ok")]),
    }
    sides = []
    for k in range(2):
        rows = [(pair, turn, *t, "x", 0) for pair, talk in talks.items() for turn, t in enumerate(talk[k])]
        sides.append(spark.createDataFrame(rows + rows[:3] + [(None, 0, "user", "lost", "x", 0), (1, None, "user", "lost", "x", 0)], SCHEMA))
    parts = defaultdict(list)
    for r in format_preferences(*sides).orderBy("pair_id", "turn", "nth").collect():
        parts[r.pair_id, r.part].append(r)
    for pair, talk in talks.items():
        common = next((i for i, (a, b) in enumerate(zip(*talk)) if a != b), min(map(len, talk)))
        assert "".join(r.text for r in parts[pair, "prompt"]) == rendered(talk[0][:common])
        for name, side in zip(("chosen", "rejected"), talk):
            assert "".join(r.text for r in parts[pair, name]) == rendered(side[common:])
            trained = "".join(r.text[r.train_from :] for r in parts[pair, name] if r.train_from is not None)
            assert trained == "".join(f"{text or ''}<|im_end|>\n" for role, text in side[common:] if role == "assistant")
    assert not any(r.train_from for (_, part), rows in parts.items() if part == "prompt" for r in rows)


def test_repeated_turn_numbers_and_no_rows(spark):
    both = [(1, 0, "user", "a", "", 0), (1, 0, "user", "b", "", 0)]
    found = format_preferences(spark.createDataFrame(both, SCHEMA), spark.createDataFrame(both[:1], SCHEMA)).collect()
    assert {(r.part, r.nth) for r in found} == {("prompt", 1), ("chosen", 2)}
    none = spark.createDataFrame([], SCHEMA)
    assert format_preferences(none, none).collect() == []
