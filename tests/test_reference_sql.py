"""Every query with reference SQL returns exactly what its SQL states,
on the smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from fleetgauge.operators.reference_sql import REFERENCE_SQL
from fleetgauge.plans import batch, exports
from oracle import compare


def _plan(name):
    return getattr(batch, name, None) or getattr(exports, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    problems = compare(_plan(name)(spark, path), path, REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
