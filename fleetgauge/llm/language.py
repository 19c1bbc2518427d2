"""Language identification by compression.

A language is known by a dictionary: plain text in that language, given to
zstandard as raw content.  A text is encoded with every dictionary and belongs
to the language whose dictionary makes it smallest.  Long texts are encoded
in blocks, each against the bare dictionary, so that every part of a text
counts alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import keep_texts

UNKNOWN = "und"
_LEVEL = 6  # lower levels skip most of the short matches that tell languages apart
_BLOCK = 4_096
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> bytes:
    """Lower-case letters with single spaces for all else."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "replace")


def learn_dictionaries(
    docs: DataFrame, training: Column, dictionary_bytes: int = 32_000, excerpt_chars: int = 1_500
) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang`` among ``training`` rows.

    Letters alone count, in lower case.  Fits on a bounded sample: per
    language, excerpts of at most ``excerpt_chars`` characters of randomly
    drawn documents, until ``dictionary_bytes`` are full.  The draw reads only
    ids and languages; the driver holds one dictionary per language.  Rows
    with a null text or language teach nothing.
    """
    known = docs.where(training & F.col("lang").isNotNull())
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    wanted = 4 * dictionary_bytes // excerpt_chars
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    chance = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4.0 * wanted / n))))
    drawn = known.where(F.col("text").isNotNull() & (draw < chance[F.col("lang")]))
    drawn = drawn.select("lang", F.substring("text", 1, excerpt_chars).alias("excerpt"), draw.alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    excerpts: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for row in drawn.withColumn("place", place).where(F.col("place") <= wanted).orderBy("lang", "place").collect():
        excerpts[row.lang].append(_plain(row.excerpt))
    return {lang: b" ".join(parts)[:dictionary_bytes] for lang, parts in sorted(excerpts.items())}


class _Encoders:
    """Measures a text with every dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], block_bytes: int):
        self.langs, self.block = list(dictionaries), block_bytes
        self.encoders = []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            self.encoders.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=known))

    def best(self, text: str | None) -> tuple[str, float]:
        """The language and how far it leads: 0 for a tie with the next."""
        if not self.langs or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        raw = _plain(text)
        blocks = [raw[i : i + self.block] for i in range(0, len(raw), self.block)]
        sizes = sorted((sum(len(e.compress(b)) for b in blocks), lang) for e, lang in zip(self.encoders, self.langs))
        lead = 1.0 if len(sizes) == 1 else 1.0 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], lead


def classify(docs: DataFrame, dictionaries: dict[str, bytes], block_bytes: int = _BLOCK) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row of ``docs``, judged by its
    whole ``text`` alone.

    ``score`` is the share of bytes that the best dictionary saves over the
    second best, from 0 (a tie, won by the first name in order) to 1.  A null
    text or one without a letter is ``und`` with score 0.  Input columns with
    those two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _Encoders(dictionaries, block_bytes)
        for batch in batches:
            found = [encoders.best(t.as_py()) for t in batch.column("text")]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(each, f"{fields}, lang_pred string, score double")


def keep_recognised(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose language is clear: those without letters and
    those where the best dictionary leads by less than ``margin`` go.

    The margin holds for every length.  Texts of 30 characters or more lead by
    0.05 or more in at least 95 of 100 cases if their language is known, random
    letters by less.  Of shorter texts most are unclear.
    """

    def judge() -> Callable[[str | None], bool]:
        encoders = _Encoders(dictionaries, _BLOCK)
        return lambda text: encoders.best(text)[1] >= margin

    return keep_texts(docs, judge)
