"""Token counts of the documents in flat token files.

Such a file is a plain run of token ids in which a separator ends each
document; no index says where.  Files are read in blocks, each searched at
once for separators.  A document may span many blocks: a prefix scan over one
summary row per block gives each block the last separator before it and the
number of documents ahead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.graph import stage


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or unescaped URI, and the path within it."""
    if not uri.startswith("/"):
        uri = quote(re.sub(r"^file:/(?!/)", "file:///", uri), safe="/:@")
    return fs.FileSystem.from_uri(uri)


def _scan(separator: int, dtype: str, block_tokens: int):
    """Ends of documents in each block, as token positions in the file."""
    width = np.dtype(dtype).itemsize

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                start = block * block_tokens
                with store.open_input_file(name) as file:
                    file.seek(start * width)
                    ids = np.frombuffer(file.read(min(block_tokens, tokens - start) * width), dtype=dtype)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == tokens and ids[-1] != separator:
                    ends = np.r_[ends, tokens]  # the last document may lack its separator
                columns = [np.full(len(ends), block), np.arange(len(ends)), ends, np.r_[-1, ends[:-1]][: len(ends)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["path", "block", "nth", "end", "before"]
                )

    return each


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = 4 << 20) -> DataFrame:
    """``path, ordinal, n_tokens`` of each document in the files of ``folder``.

    ``ordinal`` is the 0-based place in the file; separators don't count.  Two
    separators in a row enclose a document of 0 tokens.  Empty files hold no
    document.  Of a file whose length is no multiple of a token's, the odd
    last bytes are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select("path", F.floor(F.col("length") / width).cast("bigint").alias("tokens")).where("tokens > 0")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"cast((tokens - 1) div {block_tokens} as int)"))))
    ends = blocks.repartition("path", "block").mapInArrow(
        _scan(separator, dtype, block_tokens), "path string, block bigint, nth bigint, end bigint, before bigint"
    )
    ends = stage(ends, "token-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = ends.groupBy("path", "block").agg(F.count("*").alias("found"), F.max("end").alias("last"))
    ahead = summary.select(
        F.col("path").alias("of"),
        F.col("block").alias("at"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"),
    )
    rows = ends.join(ahead, (F.col("path") == F.col("of")) & (F.col("block") == F.col("at")))
    return rows.select(
        "path", (F.col("documents") + F.col("nth")).alias("ordinal"), (F.col("end") - F.greatest("before", "carried") - 1).alias("n_tokens")
    )
