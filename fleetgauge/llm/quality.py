"""Document quality as a Bradley-Terry ranking.

Scores are learnt from preference pairs: of two labelled documents, the good
one should win.  The model is a logistic loss on the difference of the two
documents' features, so it learns an order rather than a class.  A quantile
of the learnt scores then separates good from bad.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",
    "mean_word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_end_share",
    "repeated_next_share",
    "distinct_word_share",
    "lone_symbol_share",
    "distinct_line_share",
    "compression_ratio",
)
_SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")
_LETTERLESS = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")


def features(text: str | None) -> list[float]:
    """Shape of a text, from all of it; a null text counts as empty."""
    text = text or ""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    raw = text.encode("utf-8", "replace")
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n / 10,
        sum(map(str.isupper, text)) / chars,
        sum(map(str.isdigit, text)) / chars,
        len(_SYMBOL.findall(text)) / chars,
        sum(w[-1] in ".,!?" for w in words) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(words)) / n**0.9,
        len(_LETTERLESS.findall(text)) / n,
        len(set(lines)) / max(1, len(lines)),
        len(zlib.compress(raw, 1)) / max(16, len(raw)),
    ]


@dataclass(frozen=True)
class Ranking:
    """A linear score over standardised features; 0 is the cut between classes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, at least 0.5 above the cut."""
        raw = np.clip((rows - self.mean) / self.scale, -6, 6) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = 40_000, penalty: float = 1e-3, seed: int = 7) -> Ranking:
    """Fit on ``pairs`` random pairs of a good and a bad row by Newton's method."""
    both = np.vstack([good, bad])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-9
    if not len(good) or not len(bad):
        return Ranking(mean, scale, np.zeros(both.shape[1]), 0.0 if len(bad) == 0 else 1.0)
    draw = np.random.default_rng(seed)
    z = [np.clip((x - mean) / scale, -6, 6) for x in (good, bad)]
    gap = z[0][draw.integers(len(good), size=pairs)] - z[1][draw.integers(len(bad), size=pairs)]
    w = np.zeros(gap.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
        slope = -gap.T @ lost / pairs + penalty * w
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    # The cut is the score quantile at the bad rows' share.
    scores = np.concatenate([x @ w for x in z])
    return Ranking(mean, scale, w, float(np.quantile(scores, len(bad) / len(both))))


def _measured(rows: DataFrame, extra: str, kind: str) -> DataFrame:
    """``extra`` and the features of each row's text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [extra, "features"])

    return rows.select(extra, F.col("text").cast("string")).mapInArrow(each, f"{extra} {kind}, features array<double>")


def learn_ranking(docs: DataFrame, labels: DataFrame, training: Column, most_rows: int = 20_000) -> Ranking:
    """Learn from ``labels.quality`` of ``training`` rows.

    Fits on a bounded sample of at most about ``most_rows`` labelled rows,
    drawn by a hash of the id.  Labels other than 0 and 1 teach nothing.
    """
    known = labels.where(training & F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), "quality").distinct()
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id"))
    found = _measured(rows, "quality", "int").collect()
    parts = [np.array([r.features for r in found if r.quality == q], dtype=float).reshape(-1, len(FEATURES)) for q in (1, 0)]
    if not found:
        return Ranking(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES)), 0.0)
    return fit_pairs(*parts)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id, score, predicted`` of every row, judged by its whole text.

    ``score`` runs from 0 to 1, higher for better; ``predicted`` is 1 from 0.5
    on.  Null and empty texts are scored like any other.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t.as_py()) for t in batch.column(1)], dtype=float).reshape(-1, len(FEATURES))
            scores = ranking.score(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, f"doc_id {kind}, score double, predicted int")
