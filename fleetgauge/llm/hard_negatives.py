"""Hard negatives by exact search in an inverted multi-index.

For an anchor and each of its positives (near rows of the same label), hard
negatives are rows of other labels that score almost as high.  Rows are dealt
out to blocks.  In a block, vectors are cut in two halves with a codebook of
their own; a pair of centres is a cell.  An anchor's score with any vector of a
cell is at most the sum of two half scores, each of the centre plus the radius
around it.  A heap visits cells from the highest such bound on and stops when no
cell left can change the result, so nothing is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import stage

SCALE = 256
_LARGEST = 1 << 23  # beyond it, sums of products could leave 64 bits
_CELL_ROWS = 256
_BLOCK_ROWS = 1 << 19
_BLOCK_ANCHORS = 1 << 17


def _whole_numbers(vectors: DataFrame, anchor: Column) -> DataFrame:
    """``id, label, is_anchor, width, codes``: components times 256, rounded
    down; one row per id, that of the least label and vector."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column(3):
                values = np.array([np.nan if x is None else x for x in vector.as_py()], dtype=np.float64)
                values = np.floor(SCALE * values)
                usable = len(values) and np.isfinite(values).all() and np.abs(values).max() <= _LARGEST
                codes.append(values.astype("<i4").tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(codes, pa.binary())], ["id", "label", "is_anchor", "codes"])

    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.coalesce(anchor, F.lit(False)), F.col("embedding").cast("array<double>")
    ).toDF("id", "label", "is_anchor", "vector")
    rows = rows.where("id is not null and label is not null and vector is not null")
    rows = rows.mapInArrow(each, "id bigint, label string, is_anchor boolean, codes binary").where("codes is not null")
    one = rows.groupBy("id").agg(F.min(F.struct("label", "codes", "is_anchor")).alias("r"))
    return one.select("id", "r.label", "r.is_anchor", F.length("r.codes").alias("width"), "r.codes")


def _centres(rows: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``rows`` by k-means, learnt from at most 4096 evenly spaced ones."""
    rows = rows[np.linspace(0, len(rows) - 1, min(4_096, len(rows))).astype(int)]
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(rounds):
        near = _nearest(rows, centres)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(axis=1)


class Cells:
    """The vectors of one block, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        per_half = max(1, round((len(ids) / _CELL_ROWS) ** 0.5))
        half = (vectors.shape[1] + 1) // 2
        self.halves = slice(0, half), slice(half, None)
        self.books, self.radii, near = [], [], []
        for part in self.halves:
            rows = vectors[:, part].astype(np.float64)
            book = _centres(rows, per_half)
            own = _nearest(rows, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, own, np.sqrt(((rows - book[own]) ** 2).sum(1)))
            self.books.append(book), self.radii.append(radius), near.append(own)
        cell = near[0] * len(self.books[1]) + near[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))
        # Sums of products of doubles are exact up to 2**53.
        self.top = float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.doubles = self.vectors.astype(np.float64)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold vectors, with the highest score possible in them,
        from the highest on."""
        sides = []
        for part, book, radius in zip(self.halves, self.books, self.radii):
            own = anchor[part].astype(np.float64)
            bound = book @ own + radius * np.sqrt(own @ own)
            order = np.argsort(-bound)
            sides.append((order, bound[order] + 1e-9 * np.abs(bound).max(initial=0) + 1e-6))
        (one, high), (two, low) = sides
        heap, seen = [(-(high[0] + low[0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = one[i] * len(two) + two[j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield -bound, slice(self.ends[cell], self.ends[cell + 1])
            for at in ((i + 1, j), (i, j + 1)):
                if at[0] < len(one) and at[1] < len(two) and at not in seen:
                    seen.add(at)
                    heapq.heappush(heap, (-(high[at[0]] + low[at[1]]), *at))

    def scores(self, anchor: np.ndarray, cell: slice) -> np.ndarray:
        """Exact inner products."""
        if self.top * float(np.abs(anchor).max(initial=0)) < 2**53:
            return (self.doubles[cell] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[cell].astype(np.int64) @ anchor.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:most]


def nearest_alike(cells: Cells, anchor_id: int, label: str, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``most`` best other vectors of the same label."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for bound, cell in cells.visit(anchor):
        if len(ids) == most and bound < scores[-1]:
            break
        fits = np.flatnonzero((cells.labels[cell] == label) & (cells.ids[cell] != anchor_id))
        if len(fits):
            ids, scores = np.append(ids, cells.ids[cell][fits]), np.append(scores, cells.scores(anchor, cell)[fits])
            best = _best(scores, ids, most)
            ids, scores = ids[best], scores[best]
    return ids, scores


def best_in_windows(
    cells: Cells, label: str, anchor: np.ndarray, tops: list[int], window: tuple[int, int], most: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each positive score of ``tops``, the ``most`` best vectors of other
    labels that lie between the two percentages of it."""
    low, high = np.array([[x * top for top in tops] for x in window])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in tops]
    for bound, cell in cells.visit(anchor):
        # A window is settled when it is full, or its lower end reached.
        open_ = [
            i for i in range(len(tops))
            if low[i] <= high[i] and 100 * bound >= low[i] and not (len(found[i][0]) == most and bound < found[i][1][-1])
        ]
        if not open_:
            break
        scores = cells.scores(anchor, cell)
        near = np.flatnonzero((100 * scores >= low[open_].min()) & (100 * scores <= high[open_].max()) & (cells.labels[cell] != label))
        if not len(near):
            continue
        ids, scores = cells.ids[cell][near], scores[near]
        for i in open_:
            fits = (100 * scores >= low[i]) & (100 * scores <= high[i])
            both = np.append(found[i][0], ids[fits]), np.append(found[i][1], scores[fits])
            best = _best(both[1], both[0], most)
            found[i] = both[0][best], both[1][best]
    for top, (ids, scores) in zip(tops, found):
        yield top, ids, scores


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, find, fields: str) -> DataFrame:
    """Run ``find(cells, anchor row)`` for every anchor in every block of rows.

    Blocks of rows meet groups of anchors, each pair of them in one task's
    memory.  Vectors of different lengths never meet.
    """
    names = [f.split()[0] for f in fields.split(", ")]

    def meet(home: pa.Table, guests: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(home) and len(guests):
            width = home["width"][0].as_py() // 4
            vectors = np.frombuffer(b"".join(home["codes"].to_pylist()), "<i4").reshape(-1, width)
            cells = Cells(home["id"].to_numpy(), np.array(home["label"].to_pylist(), dtype=object), vectors)
            for guest in guests.to_pylist():
                out += find(cells, guest, np.frombuffer(guest["codes"], "<i4"))
        columns = list(zip(*out)) if out else [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    place = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    home = rows.select("width", place(blocks).alias("block"), every(groups).alias("group"), "id", "label", "codes")
    guests = anchors.withColumn("group", place(groups)).withColumn("block", every(blocks))
    guests = guests.toDF(*guests.columns)  # columns of their own: anchors stem from the same rows
    keys = ["width", "block", "group"]
    return home.groupBy(*keys).cogroup(guests.groupBy(*keys)).applyInArrow(meet, fields)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """Hard negatives of each row of ``vectors`` where ``anchor`` is true.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components count as
    whole numbers, 256 times their value rounded down, so that scores (inner
    products) are exact.  An anchor's positives are its ``positives`` best other
    rows of the same label.  For each, the ``negatives`` best rows of other labels
    are returned whose score is between the two percentages of the positive's:
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  Equal scores are ordered by the smaller id.

    Rows with a null id, label or vector take no part, nor do those with a null,
    non-finite or huge component (32768 or more) or without components.  Vectors
    of different lengths are not compared.  Rows that share an id count as one,
    that of the least label and vector.

    Every anchor is compared with every row, so work grows with the product of
    both.  The number of blocks grows with the root of the number of rows.
    """
    rows = stage(_whole_numbers(vectors, anchor), "negatives-rows")
    anchors = rows.where("is_anchor").select("id", "label", "width", "codes")
    n, asking = rows.count(), anchors.count()
    blocks = max(1, round(n**0.5 / 16), -(-n // _BLOCK_ROWS))
    groups = max(1, -(-asking // _BLOCK_ANCHORS))

    def alike(cells: Cells, row: dict, own: np.ndarray) -> list[tuple]:
        ids, scores = nearest_alike(cells, row["id"], row["label"], own, positives)
        return [(row["id"], int(i), int(s)) for i, s in zip(ids, scores)]

    def others(cells: Cells, row: dict, own: np.ndarray) -> list[tuple]:
        found = best_in_windows(cells, row["label"], own, row["tops"], window, negatives)
        return [(row["id"], top, int(i), int(s)) for top, ids, scores in found for i, s in zip(ids, scores)]

    def best(found: DataFrame, keys: list[str], ids: str, scores: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(scores), ids))
        return found.withColumn("rank", place).where(F.col("rank") <= most)

    near = _search(rows, anchors, blocks, groups, alike, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = stage(best(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "negatives-positives")
    tops = near.groupBy(F.col("anchor_id").alias("of")).agg(F.sort_array(F.collect_set("positive_score")).alias("tops"))
    asked = anchors.join(tops, F.col("id") == F.col("of")).drop("of")
    far = _search(rows, asked, blocks, groups, others, "of bigint, top bigint, negative_id bigint, negative_score bigint")
    far = best(far, ["of", "top"], "negative_id", "negative_score", negatives)
    joined = near.join(far, (F.col("anchor_id") == F.col("of")) & (F.col("positive_score") == F.col("top")))
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
