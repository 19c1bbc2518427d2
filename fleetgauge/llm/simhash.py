"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Two fingerprints that differ in at most ``d`` bits agree on at least one of
``d + 1`` blocks of bits, so each distinct fingerprint is dealt to one bucket
per block.  Within a bucket the fingerprints are sorted by Gray rank, which
puts those with few differing bits side by side.  Runs of neighbours become
nodes that hold the bits all of them share; a search adds up the differences
on its way down and leaves a whole group as soon as they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.graph import components, local_components, stage

HASH_SEED = 42
_FANOUT = 8
_BATCH = 1 << 17
_PAIRS = 1 << 21


def _fingerprint(text: bytes | None, width: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), 1 << 15):
        part = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[at : at + (1 << 15)]]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, text_hash, simhash`` of every row: a bit is set if it is set in over half
    of the XXH64 hashes of the text's ``width``-word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; a null text or one without words gives 0.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            marks = pa.array([_fingerprint(t.as_py(), width) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], marks], ["doc_id", "text_hash", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id {kind}, text_hash bigint, simhash bigint")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``count[i]`` of each, in a row."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def _levels(codes: np.ndarray, bucket: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes from the leaves up to one root per bucket; ``first`` is each
    node's first child on the level below, ``all1`` and ``any1`` the bits set
    in all and in any of its codes."""
    level = {"bucket": bucket, "all1": codes, "any1": codes}
    levels = [level]
    while True:
        own = level["bucket"]
        opens = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        if len(levels) > 1 and len(opens) == len(own):
            return levels
        place = np.arange(len(own)) - np.repeat(opens, np.diff(np.r_[opens, len(own)]))
        first = np.flatnonzero(place % _FANOUT == 0)
        level = {
            "bucket": own[first],
            "all1": np.bitwise_and.reduceat(level["all1"], first),
            "any1": np.bitwise_or.reduceat(level["any1"], first),
            "first": first,
            "count": np.diff(np.r_[first, len(own)]),
        }
        levels.append(level)


def linked_codes(codes: np.ndarray, bucket: np.ndarray, most: int) -> np.ndarray:
    """For distinct ``codes`` sorted by ``bucket`` and Gray rank, the position
    of the first code each is linked to, directly or through others, by at
    most ``most`` differing bits within a bucket.

    Codes already known to be linked are not compared again, so a large group
    of close codes costs about one descent each.
    """
    levels = _levels(codes, bucket)
    label = np.arange(len(codes))
    root = np.searchsorted(levels[-1]["bucket"], bucket)
    sizes = np.bincount(bucket)[bucket]
    slices = np.cumsum(sizes) // _PAIRS  # bounds the pairs in hand at once
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])
    for at, end in zip(starts, np.r_[starts[1:], len(codes)]):
        spans = [(label, label)]
        for level in levels[1:]:
            low, high = spans[-1]
            spans.append((np.minimum.reduceat(low, level["first"]), np.maximum.reduceat(high, level["first"])))
        query = np.arange(at, end)
        node, apart, shared = root[query], np.zeros(len(query), dtype=np.int64), np.zeros(len(query), dtype=np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            level, (low, high) = levels[depth], spans[depth]
            same = ~(level["all1"][node] ^ level["any1"][node])
            apart = apart + np.bitwise_count((codes[query] ^ level["all1"][node]) & same & ~shared)
            own = label[query]
            keep = (apart <= most) & ~((low[node] == own) & (high[node] == own))
            query, node, apart, shared = query[keep], node[keep], apart[keep], same[keep]
            if depth:
                count = level["count"][node]
                node = _ranges(level["first"][node], count)
                query, apart, shared = (np.repeat(x, count) for x in (query, apart, shared))
        if len(query):
            label = local_components(len(codes), label[query], label[node])[label]
    return label


def _search(most: int):
    """Link the codes of each bucket; a bucket is never cut."""

    def link(block: np.ndarray, turned: np.ndarray, code: np.ndarray, width: int) -> pa.RecordBatch:
        rank = _gray_rank(turned)
        order = np.lexsort((rank, block))
        top = turned[order] >> np.uint64(64 - width)
        fresh = np.r_[True, (top[1:] != top[:-1]) | (block[order][1:] != block[order][:-1])]
        label = linked_codes(turned[order], np.cumsum(fresh), most)
        moved = np.flatnonzero(label != np.arange(len(label)))
        code = code[order]
        return pa.RecordBatch.from_arrays([pa.array(code[moved]), pa.array(code[label[moved]])], ["a", "b"])

    width = 64 // (most + 1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size, enough = 0, _BATCH
        for batch in batches:
            rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append(rows)
            size += len(rows[0])
            if size < enough:
                continue
            whole = [np.concatenate(c) for c in zip(*held)]
            same = (whole[0] == whole[0][-1]) & (whole[1] == whole[1][-1])
            cut = int(np.argmax(same))
            if cut:
                yield link(whole[0][:cut], _turn(whole[2][:cut], whole[0][:cut] * width), whole[2][:cut], width)
            held, size = [tuple(c[cut:] for c in whole)], len(same) - cut
            enough = max(_BATCH, 2 * size)  # a large bucket is not copied again for each batch
        if size:
            whole = [np.concatenate(c) for c in zip(*held)]
            yield link(whole[0], _turn(whole[2], whole[0] * width), whole[2], width)

    return each


def _turn(codes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Rotate each 64-bit code left, which brings its bucket's bits to the top."""
    codes, by = codes.view(np.uint64), by.astype(np.uint64)
    return (codes << by) | (codes >> ((np.uint64(64) - by) % np.uint64(64)))


def _grouped(docs: DataFrame, width: int, most: int) -> DataFrame:
    """``doc_id, text_hash, simhash, group, component_id`` of every row."""
    marks = stage(fingerprints(docs, width), "fingerprints")
    width_bits = 64 // (most + 1)
    buckets = marks.select("simhash").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(most))).alias("block"), "simhash"
    )
    turned = F.shiftrightunsigned(
        F.expr(f"shiftleft(simhash, block * {width_bits})"), 64 - width_bits
    ).cast("bigint")
    buckets = buckets.select(F.col("block").cast("bigint"), turned.alias("top"), "simhash")
    links = (
        buckets.repartition("block", "top")
        .sortWithinPartitions("block", "top")
        .mapInArrow(_search(most), "a bigint, b bigint")
    )
    groups = components(stage(links, "simhash-links"))
    labelled = stage(
        marks.groupBy("simhash")
        .agg(F.min("doc_id").alias("first_id"))
        .join(groups, F.col("simhash") == F.col("node"), "left")
        .select("simhash", "first_id", F.coalesce("component", "simhash").alias("group")),
        "simhash-groups",
    )
    first = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(first, "group").select(F.col("simhash").alias("mark"), "group", "component_id")
    return marks.join(labels, F.col("simhash") == F.col("mark")).drop("mark")


def near_duplicates(docs: DataFrame, width: int = 3, most: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest document id reachable over
    links, its own included.  Texts without words share fingerprint 0 and are
    linked like any other.  Rows that share a fingerprint are searched once,
    so copies never multiply.  Rows without an id get the id of their group,
    or null if none there has one.
    """
    return _grouped(docs, width, most).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, width: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one row of each group that :func:`near_duplicates` finds:
    that of the smallest id, or any if none has one.

    A row is known by its id and text, as ids may repeat or be null.  Of rows
    alike in both any one stays.
    """
    keys = ["doc_id", "text_hash"]
    rows = stage(_grouped(docs, width, most).select(*keys, "group"), "simhash-members")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), *keys)
    first = rows.groupBy(F.col("group").alias("of")).agg(F.min(order).alias("first"))
    members = rows.groupBy("group", *keys).agg(F.count("*").alias("times")).join(first, F.col("group") == F.col("of"))
    stays = order.eqNullSafe(F.col("first"))
    members = members.where(~stays | (F.col("times") > 1)).select(F.struct(*keys).alias("member"), stays.alias("stays"))
    members = stage(members, "simhash-copies")

    own = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    single = own.join(members, F.col("key") == F.col("member"), "left_anti")
    repeated = own.join(members.where("stays"), F.col("key") == F.col("member"), "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")
