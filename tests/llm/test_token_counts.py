"""Token files written by the test, counted in blocks smaller than a document."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgauge.llm.token_counts import count_tokens

END = 60_000


@pytest.mark.parametrize("block_tokens", [1, 7, 1_000_000])
def test_counts_equal_the_documents_written(spark, tmp_path, block_tokens):
    draw = np.random.default_rng(2)
    wanted = {}
    for name, last_is_open in (("a b.bin", True), ("b.bin", False), ("c.bin", False)):
        sizes = [0, 0, 40, 1, *draw.integers(0, 12, size=8), 5] if name != "c.bin" else [3]
        ids = np.concatenate([np.r_[draw.integers(0, END, size=n), END] for n in sizes])
        (tmp_path / name).write_bytes(ids[: len(ids) - last_is_open].astype("<u2").tobytes())
        wanted |= {(name, i): n for i, n in enumerate(sizes)}
    (tmp_path / "empty.bin").write_bytes(b"")
    (tmp_path / "odd.bin").write_bytes(b"x")
    found = count_tokens(spark, str(tmp_path), END, block_tokens=block_tokens).collect()
    assert {(r.path.rsplit("/", 1)[1], r.ordinal): r.n_tokens for r in found} == wanted
    assert len(found) == len(wanted)


def test_wide_tokens(spark, tmp_path):
    np.array([70_000, 5, 100_000, 100_000, 9], dtype="<u4").tofile(tmp_path / "wide.bin")
    found = count_tokens(spark, str(tmp_path), 100_000, dtype="<u4").orderBy("ordinal").collect()
    assert [r.n_tokens for r in found] == [2, 0, 1]
