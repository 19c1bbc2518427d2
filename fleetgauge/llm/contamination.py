"""Find test items of a benchmark inside training documents.

Rare word n-grams of the items are the seeds: where a document holds one, its
words around that place are aligned with the item by Smith-Waterman, which
scores copies that were edited or paraphrased in part.  Rare is relative: in
every short run of an item's n-grams the one met least in the documents is
kept, so each stretch of an item has a seed, however often it was copied.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetgauge.llm.graph import keep_texts, stage

_MARKS = string.punctuation.encode()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MATCH, _MISS, _GAP = 2, -1, 1


def _words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, _MARKS).split()


class _Items:
    """A bounded block of items: their words as numbers, and their n-grams."""

    def __init__(self, rows: list[tuple[int, str | None]], gram: int):
        self.gram = gram
        self.ids = [row[0] for row in rows]
        self.numbers: dict[bytes, int] = {}
        self.words = [
            np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text)], dtype=np.uint64) for _, text in rows
        ]
        codes = [self._codes(w)[1] for w in self.words]
        self.item = np.repeat(np.arange(len(rows)), [len(c) for c in codes])
        self.place = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, dtype=int)])
        self.codes = np.concatenate(codes or [np.zeros(0, dtype=np.uint64)])
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.codes, kind="stable")
        self.codes, self.item, self.place = self.codes[order], self.item[order], self.place[order]

    def _codes(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places whose n-gram has only known words, and its code."""
        n = len(numbers) - self.gram + 1
        if n < 1:
            return np.zeros(0, dtype=int), np.zeros(0, dtype=np.uint64)
        parts = [numbers[i : i + n] for i in range(self.gram)]
        at = np.flatnonzero(reduce(np.logical_and, (p > 0 for p in parts)))
        return at, reduce(lambda code, p: (code ^ p[at]) * _MIX, parts, np.zeros(len(at), dtype=np.uint64))

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A text's words as numbers (0: in no item), the places of n-grams
        that occur in items, and the range of their rows here."""
        words = _words(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        at, codes = self._codes(numbers)
        low = np.searchsorted(self.codes, codes)
        known = low < len(self.codes)
        known[known] = self.codes[low[known]] == codes[known]
        at, codes, low = at[known], codes[known], low[known]
        return numbers, at, low, np.searchsorted(self.codes, codes, side="right")

    def keep_rare(self, counts: np.ndarray, run: int) -> None:
        """Of every ``run`` n-grams in a row of an item, keep the rarest."""
        kept = np.zeros(len(self.codes), dtype=bool)
        order = np.lexsort((self.place, self.item))
        for rows in np.split(order, np.flatnonzero(np.diff(self.item[order])) + 1):
            if len(rows):
                spans = np.lib.stride_tricks.sliding_window_view(counts[rows], min(run, len(rows)))
                kept[rows[np.arange(len(spans)) + spans.argmin(axis=1)]] = True
        self.codes, self.item, self.place = self.codes[kept], self.item[kept], self.place[kept]


def _scores(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment score, and the word it ends on in each sequence."""
    slope = np.arange(len(words) + 1) * _GAP
    row, best = np.zeros(len(words) + 1, dtype=np.int64), (0, -1, -1)
    for i, word in enumerate(item):
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(words == word, _MATCH, _MISS), row[1:] - _GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + slope) - slope, 0)
        if row.max() > best[0]:
            best = (int(row.max()), i, int(row.argmax()) - 1)
    return best


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the score as a share of a full match of the
    item, and the first and last word aligned."""
    score, i, end = _scores(item, words)
    if not score:
        return 0.0, 0, 0
    start = end - _scores(item[: i + 1][::-1], words[: end + 1][::-1])[2]
    return score / (_MATCH * len(item)), start, end


def _matches(items: _Items, text: str | None, least: float) -> Iterator[tuple[int, float, int, int]]:
    """Item, score, first and last word of each passage that copies an item."""
    numbers, at, low, high = items.read(text)
    if not len(at):
        return
    count = high - low
    rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item, begin = items.item[rows], np.repeat(at, count) - items.place[rows]
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    size = np.array([len(w) for w in items.words])[item]
    # Seeds whose surroundings overlap are aligned once.
    fresh = np.r_[True, (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > size[1:])]
    for rows in np.split(np.arange(len(item)), np.flatnonzero(fresh)[1:]):
        which, room = item[rows[0]], size[rows[0]] // 2 + 2
        stretches = [(max(0, begin[rows[0]] - room), min(len(numbers), begin[rows[-1]] + size[rows[0]] + room))]
        while stretches:
            start, end = stretches.pop()
            if end - start < least * size[rows[0]]:
                continue  # too few words to reach the least score
            score, first, last = align(items.words[which], numbers[start:end])
            if score >= least:
                yield which, score, int(start + first), int(start + last)
                # Further copies may stand before and after this one.
                stretches += [(start, start + first), (start + last + 1, end)]


def _seeded(
    texts: DataFrame, benchmark: DataFrame, gram: int, run: int, block_words: int
) -> Iterator[Broadcast[_Items]]:
    """The benchmark in blocks of about ``block_words`` words, each small enough
    for every task, with the seeds that are rare in ``texts``."""
    spark = texts.sparkSession
    known = benchmark.where("text is not null").select("item_id", F.col("text").cast("string")).distinct()
    total = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / 6 / block_words))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        items = _Items([tuple(r) for r in rows], gram)
        shared = spark.sparkContext.broadcast(items)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            counts = np.zeros(len(items.codes), dtype=np.int64)
            for batch in batches:
                for text in batch.column(0):
                    np.add.at(counts, items.read(text.as_py())[2], 1)
            met = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["row", "met"])

        counts = np.zeros(len(items.codes), dtype=np.int64)
        for r in texts.mapInArrow(count, "row bigint, met bigint").groupBy("row").agg(F.sum("met").alias("met")).collect():
            counts[r.row] = r.met
        shared.destroy()
        # Equal n-grams are counted on their first row.
        items.keep_rare(counts[np.searchsorted(items.codes, items.codes)], run)
        yield spark.sparkContext.broadcast(items)


def find_copies(
    docs: DataFrame, benchmark: DataFrame, gram: int = 4, run: int = 4, least: float = 0.5, block_words: int = 1_000_000
) -> DataFrame:
    """Passages of ``docs`` that copy an item of ``benchmark``.

    Returns one row per passage: ``doc_id, item_id, score`` (the alignment
    score as a share of a full match, at least ``least``), ``first_word`` and
    ``last_word`` (places among the document's words).  The benchmark is
    searched in blocks of about ``block_words`` words against all documents.
    A copy is sure to be found if ``gram + run - 1`` words in a row are as in
    the item; copies edited more closely than that mostly are.
    Null and empty texts match nothing; nor do items of fewer than ``gram``
    words, which any text may hold.  Repeated rows are reported each.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    kind = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "item_id": benchmark.schema["item_id"].dataType.simpleString()}
    schema = f"doc_id {kind['doc_id']}, item_id {kind['item_id']}, score double, first_word bigint, last_word bigint"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = []
    for seeds in _seeded(texts.select("text"), benchmark, gram, run, block_words):

        def search(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            items = seeds.value
            for batch in batches:
                hits = [(i, *m) for i, text in enumerate(batch.column(1)) for m in _matches(items, text.as_py(), least)]
                at, which, *rest = zip(*hits) if hits else [()] * 5
                columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array([items.ids[w] for w in which], item_type)]
                columns += [pa.array(c, t) for c, t in zip(rest, (pa.float64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "first_word", "last_word"])

        # One block of the benchmark is held at a time.
        found.append(stage(texts.mapInArrow(search, schema), "benchmark-copies"))
        seeds.destroy()
    return reduce(DataFrame.union, found)


def without_copies(
    docs: DataFrame, benchmark: DataFrame, gram: int = 4, run: int = 4, least: float = 0.5, block_words: int = 1_000_000
) -> DataFrame:
    """The rows of ``docs`` whose text copies no item, in all their columns.

    Settings are those of :func:`find_copies`.  Each row is judged by its own
    text where it is read, so ids may repeat or be null and no text is shuffled.
    Between two blocks of a large benchmark the rows are written once, so that
    tasks hold one block.
    """
    kept, last = docs, None
    for seeds in _seeded(docs.select(F.col("text").cast("string")), benchmark, gram, run, block_words):
        if last is not None:
            kept = stage(kept, "benchmark-kept")
            last.destroy()
        last = seeds
        kept = keep_texts(kept, lambda seeds=seeds: lambda text: next(_matches(seeds.value, text, least), None) is None)
    return kept
