"""Links between made-up vectors against all exact cosines."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgauge.llm.vectors import MultiIndex, near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, node int"


def all_links(rows):
    """Links and smallest linked id of each vector, from every pair."""
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    label = ids.copy()
    for _ in range(len(ids)):
        new = np.where(near, label[None, :], ids.max()).min(axis=1)
        if (new == label).all():
            break
        label = new
    return {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), label)}


def test_links_and_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(150, 24))
    away = draw.normal(size=(1_500, 24)) * draw.uniform(0, 0.25, size=(1_500, 1))
    vectors = centres[draw.integers(150, size=1_500)] + away
    vectors = np.vstack([vectors, vectors[:50] * 3.5, np.repeat(vectors[:1], 200, axis=0)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    wanted = all_links(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    docs = spark.createDataFrame([(*r, 0) for r in rows] + [(5_000 + i, v, 0) for i, v in enumerate(odd)], SCHEMA)
    found = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all((found[5_000 + i].n_links, found[5_000 + i].component_id) == (0, 5_000 + i) for i in range(len(odd)))
    links = sum(n for n, _ in wanted.values())
    assert all(found[i].n_links <= n for i, (n, _) in wanted.items())
    assert sum(found[i].n_links for i in wanted) >= 0.99 * links
    assert sum(found[i].component_id == group for i, (_, group) in wanted.items()) >= 0.99 * len(wanted)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, 0.1 * i, 0.0, 2.0], 0) for i in range(10)] + [(20, [1.0, 2.0], 0), (21, [2.0, 4.0], 0), (22, [1.0], 0), (23, [5.0], 0), (24, [-1.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(20, 25)] == [(1, 20), (1, 20), (1, 22), (1, 22), (0, 24)]


@pytest.mark.parametrize("count", [2_000, 12_000])
def test_planted_neighbours_are_found_at_every_size(spark, count):
    """Made-up neighbours at a cosine just above the limit, among vectors without any."""
    draw = np.random.default_rng(count)
    vectors = draw.normal(size=(count, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    away = draw.normal(size=(500, 32))
    away -= (away * vectors[:500]).sum(1)[:, None] * vectors[:500]
    away /= np.linalg.norm(away, axis=1)[:, None]
    near = 0.952 * vectors[:500] + np.sqrt(1 - 0.952**2) * away
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack([vectors, near]))]
    found = {r.vec_id: r.component_id for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[count + i] == i for i in range(500)) >= 450


def test_cells_are_visited_from_the_nearest_on():
    draw = np.random.default_rng(9)
    index = MultiIndex(draw.normal(size=(6, 4)), draw.normal(size=(5, 4)), 3.0)
    for row in draw.normal(size=(20, 8)):
        one, two = (d[0] for d in index.halves(row[None]))
        cells = {i * 5 + j: one[i] + two[j] for i in range(6) for j in range(5)}
        visited = index.traverse((one, two))
        assert visited[0] == min(cells, key=cells.get)
        assert set(visited) == {c for c, far in cells.items() if far <= min(cells.values()) + 3.0}


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (None, [1.0, 0.0], 0)], [(4, [1.0], 0), (4, [2.0], 0), (None, [1.0], 0)]])
def test_few_or_no_vectors(spark, rows):
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(r.component_id == r.vec_id for r in found)
