"""Near-duplicate vectors by an inverted multi-index.

Each unit vector is cut in two halves with a codebook of their own; a pair of
codes is a cell of the product grid, so a few centres give very many cells.
A vector lies in the cell of its two nearest centres and visits further cells
in order of distance until the share of neighbours asked for is reached.  Each
candidate met there is verified by its exact cosine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import components, local_components, stage

_TILE = 4_096


def _unit(value: list[float | None] | None) -> np.ndarray | None:
    if value is None or not len(value) or any(x is None for x in value):
        return None
    vector = np.asarray(value, dtype=np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector = vector / top
    return vector / np.sqrt(vector @ vector)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, digest, unit``; the last two are null where nothing can link."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if (v := _unit(x.as_py())) is None else v.tobytes() for x in batch.column(1)]
            marks = [u and hashlib.blake2b(u, digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "digest", "unit"]
            )

    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(each, "vec_id bigint, digest binary, unit binary")


def _centres(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``rows`` by k-means, started from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(rounds):
        near = _distances(rows, centres).argmin(axis=1)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and how far beyond its own cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(rows[:, :half], self.first), _distances(rows[:, half:], self.second)

    def traverse(self, row: tuple[np.ndarray, np.ndarray]) -> list[int]:
        """Cells from the nearest on, up to ``reach`` beyond the own one.

        Both sequences of centres are sorted by distance; for each centre of
        the first, the cells within reach are a prefix of the second.
        """
        one, two = row
        order = np.argsort(one), np.argsort(two)
        left = one[order[0][0]] + two[order[1][0]] + self.reach - one[order[0]]
        ends = np.searchsorted(two[order[1]], left, side="right")
        return [int(i) * len(self.second) + int(j) for i, end in zip(order[0], ends) if end for j in order[1][:end]]


def fit_index(sample: np.ndarray, threshold: float, centres: int, recall: float, seed: int = 5) -> MultiIndex:
    """Codebooks from unit vectors, and the reach that finds ``recall`` of the
    hardest neighbours: vectors at exactly the ``threshold`` cosine, in random
    directions from those of the sample."""
    half = max(1, sample.shape[1] // 2)
    books = _centres(sample[:, :half], centres), _centres(sample[:, half:], centres)
    index = MultiIndex(*books, 0.0)
    draw = np.random.default_rng(seed)
    start = sample[draw.integers(len(sample), size=8_192)]
    away = draw.normal(size=start.shape)
    away -= (away * start).sum(1)[:, None] * start
    away /= np.linalg.norm(away, axis=1)[:, None] + 1e-300
    near = threshold * start + np.sqrt(1 - threshold**2) * away
    seen, cell = index.halves(start), [d.argmin(axis=1) for d in index.halves(near)]
    rows = np.arange(len(start))
    extra = sum(d[rows, c] - d.min(axis=1) for d, c in zip(seen, cell))
    return MultiIndex(*books, float(np.quantile(extra, recall)) + 1e-9)


def _visits(index: MultiIndex):
    """A row per vector for its own cell and for each later one it visits.

    Of two vectors in different cells only the one in the earlier cell looks
    for the other, so a pair is met at most once.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(2).to_pylist()
            dists = index.halves(np.frombuffer(b"".join(raw)).reshape(len(raw), -1)) if raw else ([], [])
            at, cells, own = [], [], []
            for i, row in enumerate(zip(*dists)):
                visited = index.traverse(row)
                visited = [visited[0], *(c for c in visited if c > visited[0])]
                at += [i] * len(visited)
                cells += visited
                own += [True] + [False] * (len(visited) - 1)
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(own), *rows.columns], ["cell", "own", "node", "copies", "unit"])

    return each


def _verify(threshold: float):
    """Compare the visitors of each tile with the vectors that lie in it."""

    def meet(home: list, guests: list) -> Iterator[pa.RecordBatch]:
        if not home or not guests:
            return
        nodes, copies, units = (np.array(x) if k < 2 else np.frombuffer(b"".join(x)).reshape(len(x), -1) for k, x in enumerate(zip(*home)))
        for at in range(0, len(guests), 1_024):
            own, who, many, rows = zip(*guests[at : at + 1_024])
            own, who, many = np.array(own), np.array(who), np.array(many)
            near = np.frombuffer(b"".join(rows)).reshape(len(rows), -1) @ units.T >= threshold
            # Within the own cell each pair is met from both sides: keep one.
            near &= ~own[:, None] | (who[:, None] < nodes[None, :])
            i, j = np.nonzero(near & (who[:, None] != nodes[None, :]))
            if len(i):
                ids, place = np.unique(np.concatenate([who[i], nodes[j]]), return_inverse=True)
                links = np.bincount(place, weights=np.concatenate([copies[j], many[i]]))
                label = local_components(len(ids), place[: len(i)], place[len(i) :])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(ids[label])], ["a", "links", "b"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, home, guests = None, [], []
        for batch in batches:
            for cell, part, guest, own, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (cell, part) != tile:
                    yield from meet(home, guests)
                    tile, home, guests = (cell, part), [], []
                if guest:
                    guests.append((own, *row))
                    if len(guests) == _TILE:
                        yield from meet(home, guests)
                        guests = []
                else:
                    home.append(tuple(row))
        yield from meet(home, guests)

    return each


def _links(distinct: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """``a, links, b``: what each pair of tiles adds to the links of ``a``, and a
    vector ``b`` it is connected with; all vectors are of one length."""
    # Cells with many vectors are cut into tiles; a visitor goes to each.
    visits = distinct.select("node", "copies", "unit").mapInArrow(
        _visits(index), "cell bigint, own boolean, node bigint, copies bigint, unit binary"
    )
    visits = stage(visits, "vector-visits")
    tiles = visits.where("own").groupBy(F.col("cell").alias("at")).agg(F.ceil(F.count("*") / _TILE).cast("int").alias("tiles"))
    visits = visits.join(tiles, F.col("cell") == F.col("at"))
    row = ["own", "node", "copies", "unit"]
    home = visits.where("own").select("cell", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("part"), F.lit(False).alias("guest"), *row)
    guests = visits.select("cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("part"), F.lit(True).alias("guest"), *row)
    met = (
        home.union(guests)
        .repartition("cell", "part")
        .sortWithinPartitions("cell", "part", "guest")
        .mapInArrow(_verify(threshold), "a bigint, links bigint, b bigint")
    )
    return stage(met, "vector-links")


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 50,
    recall: float = 0.99,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``threshold`` or more.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (true
    for that one).  Every link is verified; at least ``recall`` of the hardest
    ones is expected to be found.  The codebooks are fitted on a bounded
    sample of ``sample_rows`` vectors; all vectors are indexed.  The number of
    centres grows with the root of the number of vectors, so that a cell holds
    about ``cell_rows`` of them, up to a quarter of the sample.

    Equal vectors are compared once and counted as often as they occur.  Null,
    empty and zero vectors and those with null or non-finite parts link with
    nothing.  Vectors of different lengths are indexed apart.  Rows that share
    an id are one node; rows without an id link with nothing.
    """
    rows = stage(_unit_vectors(vectors), "vector-units")
    sized = rows.where("unit is not null and vec_id is not null")
    distinct = sized.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    distinct = stage(distinct, "vector-distinct")
    met = distinct.select(F.col("node").alias("a"), F.col("copies").alias("links"), F.col("node").alias("b")).limit(0)
    for width in distinct.groupBy(F.length("unit").alias("bytes")).count().orderBy("bytes").collect():
        own = distinct.where(F.length("unit") == width.bytes)
        sample = own.select("unit").orderBy(F.xxhash64("digest")).limit(sample_rows).collect()
        centres = max(1, min(round((width["count"] / cell_rows) ** 0.5), sample_rows // 4))
        index = fit_index(np.array([np.frombuffer(r.unit) for r in sample]), threshold, centres, recall)
        met = met.union(_links(own, index, threshold))
    links = met.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    groups = components(met.select("a", "b"))

    own = distinct.select(F.col("digest").alias("mark"), "node", "copies")
    labels = own.join(links, F.col("node") == F.col("linked"), "left").select("mark", F.col("node").alias("of"), "copies", "links")
    labels = labels.join(groups, F.col("of") == F.col("node"), "left").select(
        "mark", "copies", "links", F.coalesce("component", "of").alias("component")
    )
    out = rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("digest")).alias("digest"))
    out = out.join(labels, F.col("digest") == F.col("mark"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
