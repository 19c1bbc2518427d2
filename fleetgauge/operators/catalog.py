"""The job catalog: what the job picker lists, built from the folder listing alone.

Nothing here opens a file body, so unparsable files are still catalogued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import paths as P
from fleetgauge.functions.ordered import global_position


def vm_from_path(listed: DataFrame) -> DataFrame:
    """``path, vm_name``: the first folder of the path, ``unknown`` in the root."""
    return listed.select("path", P.vm_from_path(F.col("path")).alias("vm_name"))


def job_start_from_name(listed: DataFrame) -> DataFrame:
    """``path, job_start``: the start encoded in the file name, else the mtime."""
    return listed.select(
        "path",
        P.job_start_from_name(P.base_name(F.col("path")), F.col("mtime")).alias("job_start"),
    )


def job_catalog(listed: DataFrame) -> DataFrame:
    """One record per listed file: ``path, name, vm_name, job_start, label``.

    The label is what the picker shows: ``[vm] name (job_start)``.
    """
    name = P.base_name(F.col("path"))
    vm = P.vm_from_path(F.col("path"))
    start = P.job_start_from_name(name, F.col("mtime"))
    return listed.select(
        "path",
        name.alias("name"),
        vm.alias("vm_name"),
        start.alias("job_start"),
        F.concat(F.lit("["), vm, F.lit("] "), name, F.lit(" ("), start, F.lit(")")).alias(
            "label"
        ),
    )


def jobs_newest_first(catalog: DataFrame) -> DataFrame:
    """The catalog with ``position``: 1-based rank by ``job_start`` descending as
    text (code-point order, so invalid dates sort as text), then path descending.

    Positions come from a distributed sort (see
    :func:`fleetgauge.functions.ordered.global_position`), not a window over
    one partition.
    """
    ranked = global_position(catalog, [F.col("job_start").desc(), F.col("path").desc()])
    return ranked.select("position", "path", "name", "vm_name", "job_start", "label")


def latest_file_per_vm(listed: DataFrame) -> DataFrame:
    """Per VM, the file with the newest mtime (ties: smallest path).

    A grouped ``min_by`` over the key (mtime descending, path ascending): it
    reduces map-side, so a VM with many files costs no more than one with few.
    """
    newest_first = F.struct(
        (-F.timestamp_diff("MICROSECOND", P.epoch_ntz(), F.col("mtime"))).alias("m"),
        F.col("path").alias("p"),
    )
    best = listed.groupBy(P.vm_from_path(F.col("path")).alias("vm_name")).agg(
        F.min_by(F.struct("path", "name", "mtime", "size_bytes"), newest_first).alias("f")
    )
    return best.select("vm_name", "f.path", "f.name", "f.mtime", "f.size_bytes")


def catalog_json(catalog: DataFrame) -> DataFrame:
    """``path, json``: each catalog record as a JSON object of its four fields."""
    return catalog.select(
        "path",
        F.to_json(F.struct("name", "path", "vm_name", "job_start")).alias("json"),
    )
