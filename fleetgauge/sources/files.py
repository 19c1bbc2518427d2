"""Job capture files: the folder listing and the files it counts as jobs.

A capture tree holds one CSV per job under a folder named after its VM.  The
listing shape is ``(path, mtime, size_bytes, body)`` with ``path`` relative to
the root; the same shape comes either from a table that mirrors the folder or
straight from a file system through Spark's ``binaryFile`` source.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetgauge.functions.paths import base_name, is_listed
from fleetgauge.schema import JOB_FILES_SCHEMA


def _root_prefix(root: str) -> str:
    root = root.rstrip("/")
    if root.startswith("file://"):
        root = root[len("file://") :]
    elif root.startswith("file:"):
        root = root[len("file:") :]
    return root + "/"


def _relative(path_col, root: str):
    prefix = _root_prefix(root)
    start = F.instr(path_col, F.lit(prefix))
    return F.substring(path_col, start + F.lit(len(prefix)), F.lit(1 << 30))


def list_capture_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` (any depth) without reading contents.

    Returns ``path, mtime, size_bytes``.  Only metadata columns are selected,
    so the scan never opens a file.  Spark's file listing already skips
    zero-byte files and folders whose names start with ``_`` or ``.``.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return raw.select(
        _relative(F.col("path"), root).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("mtime"),
        F.col("length").cast("bigint").alias("size_bytes"),
    )


def read_capture_folder(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Read every file under ``root`` into ``path, mtime, size_bytes, body``.

    With ``folders`` (paths below ``root``), only those are listed.  Bodies are
    decoded as UTF-8.  Use :func:`list_capture_folder` when only the listing is
    needed.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([f"{root.rstrip('/')}/{folder}" for folder in folders] or root)
    )
    return raw.select(
        _relative(F.col("path"), root).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("mtime"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def read_vm_captures(spark: SparkSession, root: str, vms: list[str]) -> DataFrame:
    """The capture files of some VMs, in the shape of :func:`read_capture_folder`.

    A VM's files lie in the folder of its name, so no other folder is listed.
    VMs without a folder have no files.
    """
    found = [spark.createDataFrame([], JOB_FILES_SCHEMA)]
    for vm in vms:
        try:
            found.append(read_capture_folder(spark, root, re.sub(r"([\\{}\[\]*?])", r"\\\1", vm)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, found)


def listed_files(job_files: DataFrame) -> DataFrame:
    """The files that count as job captures, with their base names.

    A file is listed when its base name starts with ``monitoring-`` and ends
    with ``.csv``, it is not empty, and no folder on its path starts with ``_``
    or ``.``.  Returns ``path, name, mtime, size_bytes``; bodies are not read.
    """
    return job_files.where(is_listed(F.col("path"), F.col("size_bytes"))).select(
        "path",
        base_name(F.col("path")).alias("name"),
        "mtime",
        "size_bytes",
    )


def listed_bodies(job_files: DataFrame) -> DataFrame:
    """Listed files with their bodies: ``path, body``."""
    return job_files.where(is_listed(F.col("path"), F.col("size_bytes"))).select(
        "path", "body"
    )
