"""Quality rules by how far a text diverges from its language.

Every language of a corpus gets a reference: how often each class of characters
and each of its common words occurs in all of its texts.  A text's own
histograms are compared with the references by Jensen-Shannon distance, which
is 0 for equal and 1 for disjoint distributions.  Few words make a rough
histogram, so short texts are spared the comparison of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import stage

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_MOST_HELD = 200_000  # distinct words a task counts before it passes them on
_SLICE = 1 << 16

# The class of each byte of UTF-8 text; -1 for bytes that continue a character.
_CLASS = np.full(256, 6)
for _place, _members in enumerate((_SPACE, bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", _SYMBOLS)):
    _CLASS[list(_members)] = _place
_CLASS[0x80:0xC0] = -1
_CLASS[0xC0:0xE0] = 7
_CLASS[0xE0:] = 8
_IN_CLASS = (_CLASS[:, None] == np.arange(9)).astype(np.int64)
# Lower-case letters and non-ASCII bytes stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def _bytes_of(raw: bytes) -> np.ndarray:
    """How often each byte value occurs."""
    parts = (np.frombuffer(raw[i : i + _SLICE], np.uint8) for i in range(0, len(raw), _SLICE))
    return sum((np.bincount(part, minlength=256) for part in parts), np.zeros(256, np.int64))


def repeated_window_words(words: list[bytes], size: int = 8) -> int:
    """Words that lie in a window of ``size`` words found twice or more.

    ``size`` is a power of two: windows are numbered by pairs of numbered
    windows of half their length.
    """
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words])
    step = 1
    while step < size:
        _, codes, found = np.unique(codes[:-step] * len(words) + codes[step:], return_inverse=True, return_counts=True)
        if found.max() == 1:
            return 0
        step *= 2
    # +1 where a repeated window begins, -1 behind its end: covered while above 0.
    starts = np.flatnonzero(found[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((edges.cumsum() > 0).sum())


@dataclass(frozen=True)
class Reference:
    """Shares of character classes, and of common words with all others last."""

    lang: str
    classes: np.ndarray
    words: tuple[bytes, ...]
    shares: np.ndarray


def learn_references(docs: DataFrame, common_words: int = 32) -> list[Reference]:
    """A reference per value of ``lang``, counted over all texts that have one.

    A character class gets its median share over the texts, so that junk does
    not bend the reference.  The common words are those that most texts use:
    a text with very many copies cannot make its own words common.  Tasks count
    before anything is shuffled; the driver receives the counts of
    ``common_words`` words and of at most 1001 shares per class and language.
    Rows with a null text or language, or without a letter, teach nothing.
    """
    columns = ["lang", "word", "class", "share", "n", "texts"]
    kinds = [pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter = Counter()
        texts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = zip(*n) if n else [[]] * 4
            held = [*rows, n.values(), [texts[key] for key in n]]
            out = pa.RecordBatch.from_arrays([pa.array(list(x), k) for x, k in zip(held, kinds)], columns)
            n.clear(), texts.clear()
            return out

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                lang, raw = lang.as_py(), text.as_py()
                words = Counter(raw.translate(_LETTERS).split())
                if not words:
                    continue
                classes = _bytes_of(raw) @ _IN_CLASS
                texts.update((lang, None, place, round(1000 * x / classes.sum())) for place, x in enumerate(classes.tolist()))
                texts.update((lang, word, None, None) for word in words)
                n.update({(lang, word, None, None): x for word, x in words.items()})
                n.update((lang, None, place, round(1000 * x / classes.sum())) for place, x in enumerate(classes.tolist()))
                if len(n) > _MOST_HELD:
                    yield passed_on()
        yield passed_on()

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    fields = "lang string, word binary, class int, share int, n bigint, texts bigint"
    counts = known.mapInArrow(count, fields).groupBy("lang", "word", "class", "share").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    counts = stage(counts, "language-counts")
    total = counts.where("word is not null").groupBy("lang").agg(F.sum("n").alias("total"))
    totals = {r.lang: r.total for r in total.collect()}
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("texts"), F.desc("n"), "word"))
    common = counts.where("word is not null").withColumn("place", place).where(F.col("place") <= common_words).orderBy("lang", "place").collect()
    shares = counts.where("word is null").orderBy("lang", "class", "share").collect()

    out = []
    for lang in sorted(totals):
        middle = np.zeros(_IN_CLASS.shape[1])
        for i in range(len(middle)):
            own = [(r.share, r.texts) for r in shares if r.lang == lang and r["class"] == i]
            running = np.cumsum([texts for _, texts in own])
            middle[i] = own[int(np.searchsorted(running, running[-1] / 2))][0]
        words = [r for r in common if r.lang == lang]
        part = np.array([r.n / totals[lang] for r in words])
        out.append(Reference(lang, middle / middle.sum(), tuple(bytes(r.word) for r in words), np.append(part, max(0.0, 1 - part.sum()))))
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, from 0 to 1."""
    middle = (p + q) / 2
    parts = [np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (p, q)]
    return float(np.sqrt(min(1.0, max(0.0, sum(parts) / 2))))


@dataclass(frozen=True)
class Limits:
    """Where a text fails.

    ``judged_words`` and ``judged_chars`` guard against short texts: below them
    words, or characters, are not compared.
    """

    least_words: int = 20
    most_repeated: float = 0.3
    class_distance: float = 0.2
    word_distance: float = 0.4
    judged_words: int = 50
    judged_chars: int = 200


def _distances(raw: bytes, in_bytes: np.ndarray, references: list[Reference], limits: Limits) -> tuple[str | None, float, float]:
    """The language that fits best, and how far its characters and words are."""
    classes = in_bytes @ _IN_CLASS
    words = Counter(raw.translate(_LETTERS).split())
    total = sum(words.values())
    best: tuple[float, str | None, float, float] = (np.inf, None, 0.0, 0.0)
    for ref in references:
        far = js_distance(classes / classes.sum(), ref.classes) if classes.sum() >= limits.judged_chars else 0.0
        apart = 0.0
        if total >= limits.judged_words:
            own = np.array([words[w] for w in ref.words]) / total
            apart = js_distance(np.append(own, 1 - own.sum()), ref.shares)
        worst = max(far / limits.class_distance, apart / limits.word_distance)
        if worst < best[0]:
            best = worst, ref.lang, far, apart
    return best[1:]


def judge_quality(docs: DataFrame, references: list[Reference], limits: Limits = Limits()) -> DataFrame:
    """Measure every whole text of ``docs`` and say whether it is kept.

    Returns ``doc_id``; ``n_words``, runs of anything but ASCII white space;
    ``word_chars``, the characters in them; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in windows of eight words found twice or
    more; ``base_failed``, true for texts of fewer than ``least_words`` words
    or with too large a share of repeated ones; ``nearest_lang``,
    ``class_distance`` and ``word_distance`` of the reference that fits best;
    and ``kept``.

    A text is kept if it does not fail on these counts and some language is
    within both distances.  The text alone is judged, whatever its ``lang``.
    Without references, the counts decide.  A null text counts as empty;
    repeated rows are judged one by one.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "nearest_lang", "class_distance", "word_distance", "kept"]
    kinds = [*[pa.int64()] * 5, pa.bool_(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]

    def measure(raw: bytes) -> tuple:
        words, in_bytes = raw.split(), _bytes_of(raw)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        repeated = repeated_window_words(words)
        failed = len(words) < limits.least_words or repeated > limits.most_repeated * len(words)
        lang, far, apart = _distances(raw, in_bytes, references, limits)
        clear = far <= limits.class_distance and apart <= limits.word_distance
        chars = in_bytes @ _IN_CLASS
        return (
            len(words), int(chars[1:].sum()), int(in_bytes[list(_SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated,
            failed, lang, far, apart, not failed and clear,
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{n} bigint" for n in names[:5])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        each, f"doc_id {doc_id}, {counts}, base_failed boolean, nearest_lang string, class_distance double, word_distance double, kept boolean"
    )
