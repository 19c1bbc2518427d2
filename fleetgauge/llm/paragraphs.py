"""Remove passages that repeat across documents.

Texts are cut into paragraphs of two sizes.  Lines are compared by MinHash
banding: lines that collide in a band are joined, their exact Jaccard
similarity over word shingles is verified, and similar lines form components.
A passage set inside longer lines is found by short paragraphs that end where
the words themselves say so, at local minima of a word hash: they come out
alike wherever the passage stands.  Each is then compared word by word with the
copy that stays, in both directions and across edited words, until the texts
part.  One copy of each component stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import components, stage

_SIDE = 4  # words on each side over which a cut is the minimum
_REACH = 40  # words compared on each side of a match; the next match takes over from there
_BANDS, _ROWS = 4, 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_TURNS = np.random.default_rng(11).integers(1, 1 << 63, size=_BANDS * _ROWS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _hashed(words: list[bytes]) -> np.ndarray:
    return _mix(np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) + np.uint64(1))


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = (out + hashes[i : i + n]) * _ODD
    return _mix(out)


def _cuts(hashes: np.ndarray) -> np.ndarray:
    """Words whose hash is below that of all words near them."""
    n = len(hashes)
    value = np.concatenate([np.zeros(_SIDE, np.uint64), _shingles(hashes, 2), np.zeros(_SIDE + 1, np.uint64)])
    own = value[_SIDE : _SIDE + n]
    least = np.ones(n, dtype=bool)
    for i in range(1, _SIDE + 1):
        least &= (own < value[_SIDE - i : _SIDE - i + n]) & (own <= value[_SIDE + i : _SIDE + i + n])
    return np.flatnonzero(least)


def _paragraphs(text: bytes, width: int, least_words: int) -> tuple[np.ndarray, ...]:
    """First word, end, content hash and band keys (0 for short paragraphs)."""
    lines = [line.split() for line in text.lower().split(b"\n")]
    hashes = _hashed([w for line in lines for w in line])
    if not len(hashes):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros((0, _BANDS), np.uint64))
    ends = np.cumsum([len(line) for line in lines])
    starts = np.r_[0, ends[:-1]]
    long = ends - starts >= max(least_words, width)
    starts, ends = starts[long], ends[long]
    keys = np.zeros((len(starts), _BANDS), dtype=np.uint64)
    if len(starts):
        shingles = _shingles(hashes, width)
        shingles = np.r_[shingles, np.uint64(0)]  # reduceat needs a place after the end
        pairs = np.column_stack([starts, ends - width + 1]).ravel()
        least = [np.minimum.reduceat(_mix(shingles * turn), pairs)[::2] for turn in _TURNS]
        for band in range(_BANDS):
            keys[:, band] = _mix(sum(least[band * _ROWS + i] * _TURNS[i] for i in range(_ROWS)) + np.uint64(band + 1))
    cuts = _cuts(hashes)
    starts, ends = np.r_[starts, cuts[:-1]], np.r_[ends, cuts[1:]]
    power = np.full(len(hashes) + 1, _ODD)
    power[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(hashes * np.cumprod(power)[:-1])]
    power[1:] = _BACK
    content = _mix((sums[ends] - sums[starts]) * np.cumprod(power)[starts] + (ends - starts).astype(np.uint64))
    return starts, ends, content, np.vstack([keys, np.zeros((len(starts) - len(keys), _BANDS), np.uint64)])


def _cut_up(width: int, least_words: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for at in range(0, len(texts), 256):
                parts = [_paragraphs(t.as_py() or b"", width, least_words) for t in texts[at : at + 256]]
                starts, ends, content, keys = (np.concatenate(p) for p in zip(*parts))
                rows = np.repeat(np.arange(at, at + len(parts)), [len(p[0]) for p in parts])
                marked = keys.any(axis=1)
                offsets = np.r_[0, np.cumsum(marked * _BANDS)].astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[marked].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(content.view(np.int64)), bands],
                    ["doc", "first", "end", "content", "bands"],
                )

    return each


def _read_lines(width: int):
    """The shingles of each wanted line, from its document's text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                hashes = _hashed(text.as_py().lower().split())
                spans = wanted.as_py()
                found = [np.unique(_shingles(hashes[s["first"] : s["end"]], width)).view(np.int64) for s in spans]
                yield pa.RecordBatch.from_arrays([pa.array([s["content"] for s in spans]), pa.array(found, pa.list_(pa.int64()))], ["line", "shingles"])

    return each


def _verify(least: float):
    """Link lines of a band bucket whose shingles overlap enough.

    A line is compared with the members of a component only until one of them
    links it, so a large group of near copies costs little.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, groups = None, []
        for batch in batches:
            links = []
            for band, line, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if band != key:
                    key, groups = band, []
                own, joined, apart = frozenset(shingles), [(line, frozenset(shingles))], []
                for group in groups:
                    for other, theirs in group:
                        small, large = sorted((len(own), len(theirs)))
                        if small >= least * large and (both := len(own & theirs)) >= least * (small + large - both):
                            links.append((line, other))
                            joined = group + joined
                            break
                    else:
                        apart.append(group)
                groups = [*apart, joined]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return each


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before (backwards) and after each wanted place."""
    for batch in batches:
        for i, (text, wanted) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2))):
            words, spans = text.as_py().lower().split(), wanted.as_py()
            before = [words[max(s["low"], s["at"] - _REACH) : s["at"]][::-1] for s in spans]
            after = [words[s["to"] : min(s["high"], s["to"] + _REACH)] for s in spans]
            hashed = [pa.array([np.fromiter(map(zlib.crc32, w), "<u4", len(w)).tobytes() for w in side]) for side in (before, after)]
            doc = batch.column(0).take(pa.array([i] * len(spans)))
            places = [pa.array([s[c] for s in spans], pa.int32()) for c in ("at", "to")]
            yield pa.RecordBatch.from_arrays([doc, *places, *hashed], ["of", "at", "to", "before", "after"])


def _in_common(words: list[bytes], other: bytes, equal: int) -> int:
    """How many of ``words`` go on like ``other``, a string of word hashes.

    A changed, added or missing word is crossed where ``equal`` equal words follow.
    """
    own, theirs = [zlib.crc32(w) for w in words], np.frombuffer(other, "<u4").tolist()
    i = j = 0
    while i < len(own) and j < len(theirs):
        if own[i] == theirs[j]:
            i, j = i + 1, j + 1
            continue
        for a, b in ((1, 1), (1, 0), (0, 1)):
            ahead = own[i + a : i + a + equal]
            if len(ahead) == equal and ahead == theirs[j + b : j + b + equal]:
                i, j = i + a, j + b
                break
        else:
            break
    return i


def _passages(words: list[bytes], matches: list[dict], equal: int, least_words: int) -> list[tuple]:
    """First word, end, kept id and group of each passage to remove, in order."""
    spans = []
    for m in matches:
        first, end = m["first"], m["end"]
        if m["before"] is not None:
            first -= _in_common(words[max(0, first - _REACH - equal) : first][::-1], m["before"], equal)
            end += _in_common(words[end : end + _REACH + equal], m["after"], equal)
        if end - first >= least_words:
            spans.append((first, end, m["kept"], m["group"]))
    runs = []
    for span in sorted(spans, key=lambda s: (s[0], -s[1], s[3])):
        if runs and span[0] <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], span[1]), *runs[-1][2:])
        else:
            runs.append(span)
    return runs


def _list_passages(equal: int, least_words: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (text, matches) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2))):
                rows += [(i, *run) for run in _passages(text.as_py().lower().split(), matches.as_py(), equal, least_words)]
            at, first, end, kept, group = zip(*rows) if rows else [()] * 5
            columns = [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in (first, end))]
            columns += [pa.array(kept, batch.schema.field(0).type.field(0).type), pa.array(group, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "first_word", "end_word", "kept_doc_id", "component_id"])

    return each


def _uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paragraphs of each document that none of its removed lines touches,
    with the end of the removed line before them and the start of the next."""
    last = np.iinfo(np.int32).max
    for batch in batches:
        for i in range(len(batch)):
            chunks, gone = batch.column(1)[i].values, batch.column(2)[i].values
            low, high = np.zeros(len(chunks), np.int32), np.full(len(chunks), last, np.int32)
            if gone is not None:
                starts, ends = (np.sort(gone.field(c).to_numpy()) for c in ("first", "end"))
                # Lines do not overlap: only the first that ends after a paragraph's start can touch it.
                after = np.searchsorted(ends, chunks.field("first").to_numpy(), side="right")
                low, high = (np.r_[0, ends][after]).astype(np.int32), (np.r_[starts, last][after]).astype(np.int32)
            free = pa.array(high >= chunks.field("end").to_numpy())
            columns = [c.filter(free) for c in (*chunks.flatten(), pa.array(low), pa.array(high))]
            doc = batch.column(0).take(pa.array(np.full(len(columns[0]), i)))
            yield pa.RecordBatch.from_arrays([doc, *columns], ["doc", "first", "end", "content", "low", "high"])


def _document() -> Column:
    """What tells documents apart: ids may repeat or be null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _surplus(places: DataFrame, similar: DataFrame | None = None) -> DataFrame:
    """All places but the first of each group of equal or ``similar`` paragraphs,
    which comes along as ``kept_at``."""
    place = F.struct("doc", "first", *(c for c in ("low", "high") if c in places.columns))
    copies = places.groupBy("content").agg(F.count("*").alias("copies"), F.min(place).alias("at"))
    if similar is None:
        copies = copies.where("copies > 1").select(F.col("content").alias("copy"), F.col("content").alias("group"), F.col("at").alias("kept_at"))
    else:
        copies = copies.join(similar, F.col("content") == F.col("node"), "left").where("copies > 1 or node is not null")
        copies = stage(copies.select("content", "at", F.coalesce("component", "content").alias("group")), "paragraph-copies")
        kept = copies.groupBy(F.col("group").alias("of")).agg(F.min("at").alias("kept_at"))
        copies = copies.join(kept, F.col("group") == F.col("of")).select(F.col("content").alias("copy"), "group", "kept_at")
    surplus = places.join(copies, F.col("content") == F.col("copy")).where(~F.struct("doc", "first").eqNullSafe(F.struct("kept_at.doc", "kept_at.first")))
    return surplus.select("doc", "first", "end", "kept_at", "group")


def _joined(surplus: DataFrame) -> DataFrame:
    """Paragraphs that touch, here and in the copy that stays, as one match."""
    apart = surplus.select("doc", "first", "end", "group", F.col("kept_at.doc").alias("of"), "kept_at.low", "kept_at.high", (F.col("first") - F.col("kept_at.first")).alias("shift"))
    side = Window.partitionBy("doc", "of", "shift").orderBy("first", "end")
    starts = F.coalesce(F.col("first") > F.lag("end").over(side), F.lit(True)).cast("int")
    runs = apart.withColumn("starts", starts).withColumn("run", F.sum("starts").over(side)).groupBy("doc", "of", "shift", "run")
    runs = runs.agg(F.min("first").alias("first"), F.max("end").alias("end"), F.max("low").alias("low"), F.min("high").alias("high"), F.min("group").alias("group"))
    return runs.select("doc", "first", "end", "group", "of", (F.col("first") - F.col("shift")).alias("at"), (F.col("end") - F.col("shift")).alias("to"), "low", "high")


def _matches(docs: DataFrame, width: int, least: float, least_words: int) -> DataFrame:
    """Per document with repeats, its lines that go, and the paragraphs that go
    with the words around the copy that stays."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = f"doc struct<doc_id: {kind}, text_hash: bigint>"
    texts = docs.select(_document().alias("doc"), F.col("text").cast("string"))
    cut = f"{known}, first int, end int, content bigint, bands array<bigint>"
    parts = stage(texts.mapInArrow(_cut_up(width, least_words), cut), "paragraphs")

    # Lines that share a band with a different line, each read once.
    lines = parts.where(F.size("bands") > 0).groupBy("content").agg(
        F.min(F.struct("doc", "first", "end")).alias("at"), F.first("bands").alias("bands")
    )
    banded = stage(lines.select("content", "at", F.explode("bands").alias("band")), "paragraph-bands")
    shared = banded.groupBy("band").count().where("count > 1").select(F.col("band").alias("hit"))
    collided = stage(banded.join(shared, F.col("band") == F.col("hit")).select("band", "content", "at"), "paragraph-collisions")
    wanted = collided.select("content", "at").distinct().groupBy(F.col("at.doc").alias("of")).agg(
        F.collect_list(F.struct(F.col("at.first").alias("first"), F.col("at.end").alias("end"), "content")).alias("wanted")
    )
    shingles = texts.where("text is not null").join(wanted, F.col("doc") == F.col("of")).select("text", "wanted")
    shingles = shingles.mapInArrow(_read_lines(width), "line bigint, shingles array<bigint>")
    links = (
        collided.join(shingles, F.col("content") == F.col("line"))
        .select("band", "content", "shingles")
        .repartition("band")
        .sortWithinPartitions("band", "content")
        .mapInArrow(_verify(least), "a bigint, b bigint")
    )
    similar = components(stage(links, "paragraph-links"))

    # Lines come first: a copy inside a line that goes cannot be the one that stays.
    removed = stage(_surplus(parts.where(F.size("bands") > 0), similar), "paragraph-lines")
    chunks = parts.where(F.size("bands") == 0).select("doc", "first", "end", "content")
    repeated = chunks.groupBy(F.col("content").alias("copy")).count().where("count > 1")
    repeated = chunks.join(repeated, F.col("content") == F.col("copy")).groupBy("doc").agg(F.collect_list(F.struct("first", "end", "content")).alias("chunks"))
    gone = removed.groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("first", "end")).alias("gone"))
    places = repeated.join(gone, F.col("doc") == F.col("of"), "left").select("doc", "chunks", "gone")
    places = stage(places.mapInArrow(_uncovered, f"{known}, first int, end int, content bigint, low int, high int"), "paragraph-places")

    # The words around each copy that stays, read once whatever the number of its copies.
    joined = stage(_joined(_surplus(places)), "paragraph-matches")
    wanted = joined.select("of", "at", "to", "low", "high").distinct().groupBy("of").agg(F.collect_list(F.struct("at", "to", "low", "high")).alias("wanted"))
    around = texts.join(wanted, F.col("doc") == F.col("of")).select("of", "text", "wanted")
    around = around.mapInArrow(_around, f"{known.replace('doc ', 'of ', 1)}, at int, to int, before binary, after binary")
    around = stage(around.distinct().withColumnRenamed("of", "kept_doc"), "paragraph-surroundings")
    matched = joined.join(around, (F.col("of") == F.col("kept_doc")) & (joined["at"] == around["at"]) & (joined["to"] == around["to"]))
    matched = matched.select("doc", "first", "end", F.col("of.doc_id").alias("kept"), "group", "before", "after")
    lines = removed.select("doc", "first", "end", F.col("kept_at.doc.doc_id").alias("kept"), "group", *(F.lit(None).cast("binary").alias(c) for c in ("before", "after")))
    return matched.union(lines).groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("first", "end", "kept", "group", "before", "after")).alias("matches"))


def repeated_passages(docs: DataFrame, width: int = 5, least: float = 0.8, least_words: int = 18) -> DataFrame:
    """The passages to remove so that each stays in one place.

    Returns one row per passage: ``doc_id``, ``first_word`` and ``end_word``
    (0-based places among the words between ASCII white space, the end
    excluded), ``kept_doc_id`` (the smallest id that holds the copy that
    stays) and ``component_id`` (equal for copies of its first paragraph).
    A-Z and a-z count as equal.  Lines match at a Jaccard similarity of
    ``least`` over ``width``-word shingles.  Passages inside lines match as long
    as each changed, added or missing word has ``width`` equal words beyond it;
    those of fewer than ``least_words`` words stay.  Null and empty texts have
    none.  Rows alike in id and text count as one document; a null id comes
    before all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(_document().alias("doc"), F.col("text").cast("string"))
    found = texts.join(_matches(docs, width, least, least_words), F.col("doc") == F.col("of")).select("doc", "text", "matches").mapInArrow(
        _list_passages(width, least_words),
        f"doc struct<doc_id: {kind}, text_hash: bigint>, first_word bigint, end_word bigint, kept_doc_id {kind}, component_id bigint",
    )
    return found.dropDuplicates(["doc", "first_word"]).select("doc.doc_id", "first_word", "end_word", "kept_doc_id", "component_id")


def without_repeats(docs: DataFrame, width: int = 5, least: float = 0.8, least_words: int = 18) -> DataFrame:
    """``docs`` without the passages that :func:`repeated_passages` finds.

    What stands around a passage stays as it was.  Documents of which no word
    is left go; all others stay, those without words too.
    """

    @F.udf("string", useArrow=True)
    def cut(text: str | None, matches: list | None) -> str | None:
        if text is None or not matches:
            return text
        raw = text.encode("utf-8", "surrogatepass")
        words = [m.span() for m in _WORD.finditer(raw)]
        kept, at = [], 0
        for first, end, *_ in _passages(raw.lower().split(), matches, width, least_words):
            kept.append(raw[at : words[first][0]])
            at = words[end - 1][1]
        return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")

    rows = docs.select(_document().alias("doc"), F.struct("*").alias("row"))
    rows = rows.join(_matches(docs, width, least, least_words), F.col("doc") == F.col("of"), "left")
    rows = rows.withColumn("left", cut("row.text", "matches")).where(F.col("matches").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(*((F.col("left") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
