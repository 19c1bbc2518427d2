"""The shared sample archive: Parquet partitioned by job date, upserted by job.

A republished job replaces its earlier copy whole, never appends to it: a copy
published while the job was still running lacks its last rows, and a new copy
can even be shorter.  Only the dates a batch touches are rewritten, and their
other jobs are carried over, because a dynamic partition overwrite replaces a
date partition whole.

Beside the archive lies a small table of the dates on which each job's rows may
be, in a fixed number of parts by path.  A publish looks its jobs up there
instead of reading the paths of the whole archive.

Plain Parquet has no transactions: allow one writer per archive.  The merged
rows are staged in a new folder beside the archive before the overwrite, so a
failed run leaves the archive as it was or with whole dates replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, SAMPLE_COLUMNS
from fleetgauge.sources.tables import read_if_stored, read_partitions

PATH_PARTS = 64
_PATH_DATES = "path string, job_date date, part int"


def with_job_date(samples: DataFrame) -> DataFrame:
    """Samples plus ``job_date``: the date of their job's seq-0 ts (null if null)."""
    first = samples.groupBy("path").agg(
        F.to_date(F.min_by(F.col("ts"), F.col("seq"))).alias("job_date")
    )
    return samples.select(*SAMPLE_COLUMNS).join(first, on="path", how="left")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive at ``archive_dir``; an empty archive when none exists yet."""
    return read_if_stored(spark, archive_dir, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def upsert(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """The archive after publishing ``batch``: every row of a batch path is
    replaced by the batch's rows; other paths are unchanged."""
    new_rows = with_job_date(batch).select(*ARCHIVE_COLUMNS)
    paths = new_rows.select("path").distinct()
    kept = archive.join(paths, on="path", how="left_anti")
    return kept.unionByName(new_rows)


def _date_partitioned(rows: DataFrame, dynamic: bool):
    """A writer of ``rows`` partitioned by ``job_date``.

    Rows are range-partitioned on ``(job_date, path, seq)`` rather than hashed
    on the date: a busy date, or one very long job, is split over many tasks
    instead of landing in one, and every file holds a narrow, sorted range of
    paths, so reading one job skips most files by their Parquet statistics.
    """
    writer = (
        rows.repartitionByRange("job_date", "path", "seq")
        .sortWithinPartitions("job_date", "path", "seq")
        .write.mode("overwrite")
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy("job_date")


def write_archive(rows: DataFrame, archive_dir: str) -> None:
    """Overwrite the date partitions present in ``rows``; other dates stay."""
    _date_partitioned(rows, dynamic=True).parquet(archive_dir)


def _path_dates(rows: DataFrame) -> DataFrame:
    part = F.pmod(F.xxhash64("path"), F.lit(PATH_PARTS)).cast("int")
    return rows.groupBy("path", "job_date").agg(F.first(part).alias("part"))


def _write_path_dates(entries: DataFrame, archive_dir: str) -> None:
    (
        entries.repartition("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(_path_table(archive_dir))
    )


def _path_table(archive_dir: str) -> str:
    return f"{archive_dir.rstrip('/')}-path-dates"


def _note_dates(spark: SparkSession, new_rows: DataFrame, archive_dir: str, staging: str) -> list[dt.date | None]:
    """The dates that hold, or will hold, rows of the jobs in ``new_rows``.

    New dates are noted before the archive changes: after a failure a job may be
    looked for on a date without it, but never missed.
    """
    staged = f"{staging}/path-dates-{uuid.uuid4().hex}"
    _path_dates(new_rows).write.parquet(staged)
    new = spark.read.schema(_PATH_DATES).parquet(staged)
    parts = [r.part for r in new.select("part").distinct().collect()]
    known = read_partitions(spark, _path_table(archive_dir), "part", parts, _PATH_DATES)
    of_batch = known.join(new.select("path").distinct(), on="path", how="left_semi")
    dates = {r.job_date for r in of_batch.union(new).select("job_date").distinct().collect()}
    unknown = new.join(
        of_batch.toDF("known_path", "known_date", "known_part"),
        (F.col("path") == F.col("known_path")) & F.col("job_date").eqNullSafe(F.col("known_date")),
        "left_anti",
    )
    changed = [r.part for r in unknown.select("part").distinct().collect()]
    if changed:
        merged = f"{staging}/path-dates-{uuid.uuid4().hex}"
        known.where(F.col("part").isin(changed)).union(unknown).write.parquet(merged)
        _write_path_dates(spark.read.schema(_PATH_DATES).parquet(merged), archive_dir)
    return list(dates)


def replace_jobs(spark: SparkSession, batch: DataFrame, archive_dir: str, staging_root: str) -> None:
    """Publish ``batch`` (job samples) into the archive at ``archive_dir``.

    The dates that hold the batch's jobs are looked up, and only those dates
    are listed and read; their rows are merged with the batch, staged under
    ``staging_root`` and written back with a dynamic partition overwrite.  An
    empty batch changes nothing.
    """
    staging = staging_root.rstrip("/")
    staged_batch = f"{staging}/batch-{uuid.uuid4().hex}"
    with_job_date(batch).select(*ARCHIVE_COLUMNS).write.parquet(staged_batch)
    new_rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(staged_batch).select(*ARCHIVE_COLUMNS)

    touched = _note_dates(spark, new_rows, archive_dir, staging)
    if not touched:
        return
    stored = read_partitions(spark, archive_dir, "job_date", touched, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)
    merged = stored.join(new_rows.select("path").distinct(), on="path", how="left_anti").unionByName(new_rows)
    staged = f"{staging}/merge-{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    staged_rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(staged).select(*ARCHIVE_COLUMNS)
    filled = {r.job_date for r in staged_rows.select("job_date").distinct().collect()}
    write_archive(staged_rows, archive_dir)
    for date in set(touched) - filled:
        _empty_date(spark, archive_dir, date)


def publish_jobs(spark: SparkSession, batch: DataFrame, archive_dir: str, staging_root: str) -> DataFrame:
    """:func:`replace_jobs`, then the whole archive as stored afterwards."""
    replace_jobs(spark, batch, archive_dir, staging_root)
    return read_archive(spark, archive_dir)


def _empty_date(spark: SparkSession, archive_dir: str, date: dt.date | None) -> None:
    """Empty the partition of a date whose jobs have all moved to other dates.

    A dynamic overwrite only replaces dates that receive rows, so the date's
    own folder is overwritten with no rows.
    """
    name = "__HIVE_DEFAULT_PARTITION__" if date is None else date.isoformat()
    none = spark.createDataFrame([], ARCHIVE_SCHEMA).drop("job_date")
    none.write.mode("overwrite").parquet(f"{archive_dir.rstrip('/')}/job_date={name}")


def initialise_archive(spark: SparkSession, rows: DataFrame, archive_dir: str) -> DataFrame:
    """Create an archive at ``archive_dir`` from existing archive rows."""
    _date_partitioned(rows.select(*ARCHIVE_COLUMNS), dynamic=False).parquet(archive_dir)
    _write_path_dates(_path_dates(read_archive(spark, archive_dir)), archive_dir)
    return read_archive(spark, archive_dir)
