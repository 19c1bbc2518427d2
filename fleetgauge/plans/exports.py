"""Jobs that write their results: exports, the archive, the stored catalog.

Each job takes the table folder and an output folder.  The ``(spark, folder)``
forms write into a fresh run folder under the session's shared folder (see
:func:`fleetgauge.session.run_dir`) and return what they wrote, read back, so
the result reflects the sink and not only the plan that fed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.operators import catalog as C
from fleetgauge.operators import documents as Doc
from fleetgauge.operators import history as H
from fleetgauge.operators import probes as Pr
from fleetgauge.operators import sessions as S
from fleetgauge.operators.validation import OK, file_validation_report as _validate
from fleetgauge.plans import batch
from fleetgauge.schema import ARCHIVE_COLUMNS, SAMPLES_SCHEMA, SAMPLE_COLUMNS
from fleetgauge.session import run_dir, use_utc
from fleetgauge.sinks import archive as A
from fleetgauge.sinks.catalog_store import refresh_catalog
from fleetgauge.sinks.csv import read_job_csv_lines, write_job_csv as _write_csv
from fleetgauge.sources.files import listed_files
from fleetgauge.sources.samples import failed_files, samples_from_files
from fleetgauge.sources.tables import read_table


def _staged(spark: SparkSession, df: DataFrame, out: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` and return it read back, cutting the
    lineage so later steps reuse the written rows instead of recomputing them."""
    df.write.mode("overwrite").parquet(out)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(out)


# Samples ---------------------------------------------------------------------


def ingest_job_files_to(spark: SparkSession, job_files: DataFrame, out: str) -> DataFrame:
    """Parse every listed capture file into ``out/samples`` (Parquet, keyed by
    path and seq, sorted within files) and record the listed files that gave
    no rows in ``out/failed``.  Returns the samples as written."""
    samples = samples_from_files(job_files)
    (
        samples.repartition("path")
        .sortWithinPartitions("path", "seq")
        .write.mode("overwrite")
        .parquet(f"{out}/samples")
    )
    failed_files(job_files).write.mode("overwrite").parquet(f"{out}/failed")
    return spark.read.schema(SAMPLES_SCHEMA).parquet(f"{out}/samples").select(*SAMPLE_COLUMNS)


def ingest_job_files(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return ingest_job_files_to(spark, read_table(spark, folder, "job_files"), run_dir(spark, "ingest"))


def write_job_csv_to(spark: SparkSession, samples: DataFrame, out: str) -> DataFrame:
    """Write one collector-format CSV per job to ``out`` and read the data
    lines back as ``path, seq, line``."""
    _write_csv(samples, out)
    return read_job_csv_lines(spark, out)


def write_job_csv(spark: SparkSession, folder: str) -> DataFrame:
    return write_job_csv_to(spark, batch.samples(spark, folder), run_dir(spark, "job-csv"))


# Catalog ---------------------------------------------------------------------


def list_jobs_to(spark: SparkSession, job_files: DataFrame, out: str) -> DataFrame:
    """The job picker's list, newest first, with the catalog written to ``out``
    as JSON lines (one object per job: name, path, vm_name, job_start).
    Bodies are never read."""
    ranked = C.jobs_newest_first(C.job_catalog(listed_files(job_files.drop("body"))))
    staged = _staged(spark, ranked, f"{out}/ranked")
    (
        staged.orderBy("position")
        .select("name", "path", "vm_name", "job_start")
        .write.mode("overwrite")
        .json(f"{out}/catalog")
    )
    return staged


def list_jobs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return list_jobs_to(spark, read_table(spark, folder, "job_files"), run_dir(spark, "list-jobs"))


def refresh_catalog_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a stored catalog up to date with the listing, twice: the second
    run finds nothing to change and leaves the table as it is."""
    use_utc(spark)
    job_files = read_table(spark, folder, "job_files")
    out = run_dir(spark, "catalog")
    refresh_catalog(spark, job_files, f"{out}/table", f"{out}/staging")
    return refresh_catalog(spark, job_files, f"{out}/table", f"{out}/staging")


def file_validation_report_to(spark: SparkSession, job_files: DataFrame, out: str) -> DataFrame:
    """Validate every file; files whose status is not ``ok`` go to the
    quarantine table ``out/quarantine``.  Returns the full report."""
    report = _staged(spark, _validate(job_files), f"{out}/report")
    report.where(F.col("status") != OK).write.mode("overwrite").parquet(f"{out}/quarantine")
    return report


def file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return file_validation_report_to(
        spark, read_table(spark, folder, "job_files"), run_dir(spark, "validation")
    )


# Archive ---------------------------------------------------------------------


def publish_jobs_to_archive_at(
    spark: SparkSession, archive_rows: DataFrame, batch_samples: DataFrame, out: str
) -> DataFrame:
    """Start an archive at ``out/archive`` from ``archive_rows`` and publish
    ``batch_samples`` into it.  Returns the archive afterwards."""
    A.initialise_archive(spark, archive_rows, f"{out}/archive")
    return A.publish_jobs(spark, batch_samples, f"{out}/archive", f"{out}/staging")


def publish_jobs_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every parsable job file into a copy of the archive."""
    use_utc(spark)
    archive_rows = read_table(spark, folder, "archive_samples")
    return publish_jobs_to_archive_at(
        spark, archive_rows, batch.samples(spark, folder), run_dir(spark, "publish")
    )


def publish_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the listed jobs that the archive already holds, replacing
    their earlier (possibly cut-short) copies whole."""
    use_utc(spark)
    archive_rows = read_table(spark, folder, "archive_samples")
    samples = batch.samples(spark, folder)
    republished = samples.join(archive_rows.select("path").distinct(), on="path", how="left_semi")
    return publish_jobs_to_archive_at(spark, archive_rows, republished, run_dir(spark, "republish"))


# Dashboard exports -----------------------------------------------------------

def export_job_documents_to(spark: SparkSession, samples: DataFrame, out: str) -> DataFrame:
    """Write one JSON chart document per job to ``out`` (JSON lines: the
    document's keys plus ``path``) and return ``path, json`` read back."""
    docs = Doc.job_documents(samples)
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    back = spark.read.schema(docs.schema).json(out)
    return Doc.job_json(back)


def export_job_documents(spark: SparkSession, folder: str) -> DataFrame:
    return export_job_documents_to(spark, batch.samples(spark, folder), run_dir(spark, "documents"))


def export_chart_rows_to(spark: SparkSession, samples: DataFrame, out: str) -> DataFrame:
    """Write the long chart rows to ``out/series`` and the memory stack bands
    to ``out/memory_stack`` (Parquet); return the chart rows as written."""
    staged = _staged(spark, samples, f"{out}/samples_in")
    Doc.chart_series(staged).write.mode("overwrite").parquet(f"{out}/series")
    Doc.memory_stack(staged).write.mode("overwrite").parquet(f"{out}/memory_stack")
    return spark.read.parquet(f"{out}/series")


def export_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    return export_chart_rows_to(spark, batch.samples(spark, folder), run_dir(spark, "charts"))


# Captures from probes --------------------------------------------------------


def capture_jobs_from_probes_to(spark: SparkSession, probes: DataFrame, polls: DataFrame, out: str) -> DataFrame:
    """Turn fleet probes and polls into job-keyed samples (``out/samples``)
    and one collector-format CSV per detected job (``out/csv``)."""
    readings = _staged(spark, Pr.distinct_readings(probes), f"{out}/readings")
    sessions = S.job_ids(S.job_sessions(polls))
    samples = _staged(
        spark, S.assign_readings_to_jobs(readings, sessions), f"{out}/samples", SAMPLES_SCHEMA
    )
    _write_csv(samples, f"{out}/csv")
    return samples


def capture_jobs_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return capture_jobs_from_probes_to(
        spark,
        read_table(spark, folder, "probes"),
        read_table(spark, folder, "polls"),
        run_dir(spark, "capture"),
    )


def recover_missing_captures_to(
    spark: SparkSession, probes: DataFrame, polls: DataFrame, job_files: DataFrame, out: str
) -> DataFrame:
    """Rebuild the captures of closed detected jobs whose file never reached
    the folder, from the probe readings; write one CSV per recovered job."""
    sessions = S.job_ids(S.job_sessions(polls))
    missing = S.reconcile_sessions_files(sessions, listed_files(job_files)).where(
        F.col("status") == "session_only"
    )
    readings = _staged(spark, Pr.distinct_readings(probes), f"{out}/readings")
    assigned = S.assign_readings_to_jobs(readings, sessions)
    recovered = _staged(
        spark,
        assigned.join(missing.select("path"), on="path", how="left_semi"),
        f"{out}/samples",
        SAMPLES_SCHEMA,
    )
    _write_csv(recovered, f"{out}/csv")
    return recovered


def recover_missing_captures(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return recover_missing_captures_to(
        spark,
        read_table(spark, folder, "probes"),
        read_table(spark, folder, "polls"),
        read_table(spark, folder, "job_files"),
        run_dir(spark, "recover"),
    )


# History and repair ----------------------------------------------------------


def build_job_history_to(
    spark: SparkSession, job_files: DataFrame, archive: DataFrame, probes: DataFrame, polls: DataFrame, out: str
) -> DataFrame:
    """Write one samples table of every known job to ``out/history``, each job
    whole from its fullest copy (see :func:`fleetgauge.operators.history.fullest_copies`).

    The table is sorted by path and cut by ranges of path and position, so a very
    long job spreads over files and one job is found by file statistics."""
    sessions = S.job_ids(S.job_sessions(polls))
    readings = _staged(spark, Pr.distinct_readings(probes), f"{out}/readings")
    copies = H.all_copies(samples_from_files(job_files), archive, S.assign_readings_to_jobs(readings, sessions))
    copies = _staged(spark, copies, f"{out}/copies")
    # Stored first: its size is then known, and the join can split a long job.
    chosen = _staged(spark, H.fullest_copies(copies), f"{out}/chosen")
    history = copies.join(chosen, ["path", "source"]).select(*SAMPLE_COLUMNS, "source")
    ordered = history.repartitionByRange("path", "seq").sortWithinPartitions("path", "seq")
    return _staged(spark, ordered, f"{out}/history")


def build_job_history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    tables = (read_table(spark, folder, t) for t in ("job_files", "archive_samples", "probes", "polls"))
    return build_job_history_to(spark, *tables, run_dir(spark, "history"))


def repair_job_captures_to(spark: SparkSession, job_files: DataFrame, probes: DataFrame, out: str) -> DataFrame:
    """Repair filed samples from the raw captures (``out/samples``) and write one
    collector-format CSV for each job with a repaired sample (``out/csv``)."""
    repaired = _staged(spark, H.repair_samples(samples_from_files(job_files), probes), f"{out}/samples")
    changed = repaired.where("repaired").select("path").distinct()
    _write_csv(repaired.join(changed, "path", "left_semi"), f"{out}/csv")
    return repaired


def repair_job_captures(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return repair_job_captures_to(
        spark, read_table(spark, folder, "job_files"), read_table(spark, folder, "probes"), run_dir(spark, "repair")
    )


def refile_orphan_captures_to(spark: SparkSession, job_files: DataFrame, probes: DataFrame, polls: DataFrame, out: str) -> DataFrame:
    """Find the job of each misnamed capture file (``out/orphans``) and, where that
    job has no file with samples, write one under its path (``out/csv``) from the
    orphan that matches it best."""
    sessions = _staged(spark, S.job_ids(S.job_sessions(polls)), f"{out}/sessions")
    readings = _staged(spark, Pr.distinct_readings(probes), f"{out}/readings")
    filed = _staged(spark, samples_from_files(job_files), f"{out}/filed")
    orphans = _staged(spark, H.orphan_captures(filed, S.assign_readings_to_jobs(readings, sessions), sessions), f"{out}/orphans")
    best = F.min(F.struct((-F.col("n_matched")).alias("less"), "path"))["path"].alias("path")
    refiled = orphans.where("job_path is not null and not job_filed").groupBy("job_path").agg(best)
    moved = filed.join(refiled, "path").withColumn("path", F.col("job_path"))
    _write_csv(moved.select(*SAMPLE_COLUMNS), f"{out}/csv")
    return orphans


def refile_orphan_captures(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    tables = (read_table(spark, folder, t) for t in ("job_files", "probes", "polls"))
    return refile_orphan_captures_to(spark, *tables, run_dir(spark, "refile"))


def thin_archive_to(spark: SparkSession, archive: DataFrame, out: str, keep_days: int = 7, block_s: int = 300) -> DataFrame:
    """Write a thinned copy of the archive to ``out``, partitioned by job date, and
    read it back; the archive itself stays as it is
    (see :func:`fleetgauge.operators.history.thin_old_jobs`)."""
    newest = archive.agg(F.max("job_date")).first()[0]
    A.write_archive(H.thin_old_jobs(archive.select(*ARCHIVE_COLUMNS), newest, keep_days, block_s), out)
    return A.read_archive(spark, out)


def thin_archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return thin_archive_to(spark, read_table(spark, folder, "archive_samples"), run_dir(spark, "thin-archive"))
