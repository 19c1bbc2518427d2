"""Batch jobs over a folder of telemetry tables.

Each function takes a Spark session and the folder holding the Parquet tables
(``probes``, ``polls``, ``job_files``, ``archive_samples``, ``completions``,
``requests``) and returns the result as a DataFrame, without collecting it.
They are the entry points a scheduler or notebook calls; the work itself is in
:mod:`fleetgauge.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import capacity as Cap
from fleetgauge.operators import catalog as C
from fleetgauge.operators import diagnostics as D
from fleetgauge.operators import documents as Doc
from fleetgauge.operators import history as H
from fleetgauge.operators import measures as M
from fleetgauge.operators import probes as Pr
from fleetgauge.operators import requests as R
from fleetgauge.operators import sessions as S
from fleetgauge.operators.profiles import job_anomaly_scores as _anomaly_scores
from fleetgauge.operators.profiles import job_profile_clusters as _profile_clusters
from fleetgauge.session import run_dir, use_utc
from fleetgauge.sources.files import listed_files
from fleetgauge.sources.samples import coerce_samples as _coerce
from fleetgauge.sources.samples import sample_counts, samples_from_files
from fleetgauge.sources.samples import scan_samples as _scan
from fleetgauge.sources.tables import read_table
from fleetgauge.schema import SAMPLE_COLUMNS


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Plans that read parsed rows in several branches (a self-join on the row
    before, a join with each job's first row, a carried-forward summary)
    would otherwise parse the raw text once per branch; staging also cuts
    the lineage, so a lost executor only recomputes from the staged table."""
    out = run_dir(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples of every listed capture file in ``job_files``."""
    return samples_from_files(_t(spark, folder, "job_files"))


def samples_in_context(spark: SparkSession, folder: str, *previous: str) -> DataFrame:
    """:func:`samples` with the first timestamp of their job, and ``previous``
    columns of the sample before, all taken from the file they stand in."""
    return samples_from_files(_t(spark, folder, "job_files"), previous, first=True)


def samples_once(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`samples`, parsed once and staged for plans that read them twice."""
    return staged(spark, samples(spark, folder), "samples")


def listed(spark: SparkSession, folder: str) -> DataFrame:
    return listed_files(_t(spark, folder, "job_files"))


def readings(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    """Readings of the distinct probe captures, parsed once and staged (the
    assignment plans read them in several branches)."""
    return staged(spark, Pr.distinct_readings(_t(spark, folder, "probes"), corrected), "readings")


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detected jobs with their ids and archive paths."""
    return S.job_ids(S.job_sessions(_t(spark, folder, "polls")))


# Listing and catalog ---------------------------------------------------------


def scan_job_files(spark: SparkSession, folder: str) -> DataFrame:
    return listed(spark, folder)


def vm_from_path(spark: SparkSession, folder: str) -> DataFrame:
    return C.vm_from_path(listed(spark, folder))


def job_start_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return C.job_start_from_name(listed(spark, folder))


def job_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.job_catalog(listed(spark, folder))


def jobs_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    return C.jobs_newest_first(C.job_catalog(listed(spark, folder)))


def latest_file_per_vm(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_file_per_vm(listed(spark, folder))


def catalog_json(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_json(C.job_catalog(listed(spark, folder)))


# Parsing ---------------------------------------------------------------------


def scan_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(_t(spark, folder, "job_files"))


def coerce_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _coerce(_scan(_t(spark, folder, "job_files")))


def select_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The samples of one job; by default the listed job with the most samples
    (ties: smallest path)."""
    all_samples = samples(spark, folder)
    if path is None:
        busiest = (
            all_samples.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("path").asc())
            .limit(1)
            .select("path")
        )
        return all_samples.join(busiest, on="path", how="left_semi").select(*SAMPLE_COLUMNS)
    return R.select_job(all_samples, path)


# Per-sample measures ---------------------------------------------------------


def memory_gb(spark: SparkSession, folder: str) -> DataFrame:
    return M.memory_gb(samples(spark, folder))


def swap_gb(spark: SparkSession, folder: str) -> DataFrame:
    return M.swap_gb(samples(spark, folder))


def job_memory_total(spark: SparkSession, folder: str) -> DataFrame:
    return M.job_memory_total(samples(spark, folder))


def job_first_sample(spark: SparkSession, folder: str) -> DataFrame:
    return M.job_first_sample(samples(spark, folder))


def elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    return M.elapsed_time(samples_in_context(spark, folder))


def job_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Doc.job_documents(samples(spark, folder))


def job_json(spark: SparkSession, folder: str) -> DataFrame:
    return Doc.job_json(Doc.job_documents(samples(spark, folder)))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return Doc.chart_series(samples_in_context(spark, folder))


def memory_stack(spark: SparkSession, folder: str) -> DataFrame:
    return Doc.memory_stack(samples_once(spark, folder))


# Diagnostics -----------------------------------------------------------------


def job_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.job_summary(samples(spark, folder))


def cpu_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return D.cpu_hotspots(samples(spark, folder))


def memory_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return D.memory_pressure(samples_in_context(spark, folder, "memory_used_mb", "memory_free_mb"))


def load_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return D.load_saturation(staged(spark, samples_in_context(spark, folder, "load1").select("path", "seq", "load1", "prev_load1"), "loads"))


def swap_activity(spark: SparkSession, folder: str) -> DataFrame:
    return D.swap_activity(samples_in_context(spark, folder))


def cpu_layout_audit(spark: SparkSession, folder: str) -> DataFrame:
    return D.cpu_layout_audit(samples(spark, folder))


def sample_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return D.sample_gap_report(samples_in_context(spark, folder, "timestamp"))


def job_start_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    job_files = _t(spark, folder, "job_files")
    return D.job_start_mismatch(
        C.job_catalog(listed_files(job_files)), samples_from_files(job_files)
    )


def vm_job_history(spark: SparkSession, folder: str) -> DataFrame:
    return D.vm_job_history(samples(spark, folder))


def daily_fleet_usage(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_fleet_usage(samples(spark, folder))


def top_memory_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_memory_jobs(samples(spark, folder))


def memory_growth(spark: SparkSession, folder: str) -> DataFrame:
    return D.memory_growth(samples_in_context(spark, folder))


def job_phase_profile(spark: SparkSession, folder: str) -> DataFrame:
    return D.job_phase_profile(samples(spark, folder))


def run_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return D.run_rollup(samples(spark, folder))


def approx_fleet_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_fleet_percentiles(samples(spark, folder))


def archive_refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return D.archive_refresh_candidates(
        _t(spark, folder, "archive_samples"), samples(spark, folder)
    )


def job_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_clusters(samples(spark, folder))


def job_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _anomaly_scores(samples(spark, folder))


def job_memory_headroom(spark: SparkSession, folder: str) -> DataFrame:
    return Cap.job_memory_headroom(samples(spark, folder))


def pool_cpu_saturation_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Cap.pool_cpu_saturation_daily(samples(spark, folder))


def pool_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return Cap.pool_weekly_trend(D.job_rows(samples(spark, folder)))


def leak_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return Cap.leak_suspects(samples(spark, folder))


def typical_build_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles per pool and minute of a build, CPU values mended where captures allow."""
    repaired = H.repair_samples(samples(spark, folder), _t(spark, folder, "probes"))
    return Cap.typical_build_curve(staged(spark, repaired, "repaired"))


def pool_queue_wait(spark: SparkSession, folder: str) -> DataFrame:
    polls = _t(spark, folder, "polls")
    return Cap.pool_queue_wait(S.job_sessions(polls), polls)


def vm_busy_daily(spark: SparkSession, folder: str) -> DataFrame:
    polls = _t(spark, folder, "polls")
    return Cap.vm_busy_daily(S.job_sessions(polls), polls)


# Probes ----------------------------------------------------------------------


def cpu_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.cpu_from_probes(_t(spark, folder, "probes"))


def cpu_from_probes_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.cpu_from_probes(_t(spark, folder, "probes"), corrected=True)


def memory_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.memory_from_probes(_t(spark, folder, "probes"))


def load_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.load_from_probes(_t(spark, folder, "probes"))


def swap_from_probes(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.swap_from_probes(_t(spark, folder, "probes"))


def swap_from_probes_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.swap_from_probes(_t(spark, folder, "probes"), corrected=True)


def assemble_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.assemble_readings(_t(spark, folder, "probes"))


def assemble_readings_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.assemble_readings(_t(spark, folder, "probes"), corrected=True)


def probe_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.probe_parse_quality(_t(spark, folder, "probes"))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.arrival_lag_report(_t(spark, folder, "probes"), _t(spark, folder, "polls"))


def approx_distinct_vms_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.approx_distinct_vms_per_day(_t(spark, folder, "probes"))


def sample_at_interval(spark: SparkSession, folder: str) -> DataFrame:
    return S.sample_at_interval(Pr.assemble_readings(_t(spark, folder, "probes")), 5)


# Job detection ---------------------------------------------------------------


def activity_edges(spark: SparkSession, folder: str) -> DataFrame:
    return S.activity_edges(_t(spark, folder, "polls"))


def job_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return S.job_sessions(_t(spark, folder, "polls"))


def job_ids(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(spark, folder)


def assign_readings_to_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return S.assign_readings_to_jobs(readings(spark, folder), sessions(spark, folder))


def reading_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose readings stopped for over a minute while the runner still
    polled active (only the probes' VM and capture time are read)."""
    return S.reading_stalls(_t(spark, folder, "polls"), _t(spark, folder, "probes").select("vm_name", "ts"))


def unassigned_readings(spark: SparkSession, folder: str) -> DataFrame:
    return S.unassigned_readings(
        Pr.distinct_capture_times(_t(spark, folder, "probes")), S.job_sessions(_t(spark, folder, "polls"))
    )


def run_wall_time(spark: SparkSession, folder: str) -> DataFrame:
    return S.run_wall_time(sessions(spark, folder))


def concurrent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return S.concurrent_jobs(S.job_sessions(_t(spark, folder, "polls")))


def reconcile_sessions_files(spark: SparkSession, folder: str) -> DataFrame:
    return S.reconcile_sessions_files(sessions(spark, folder), listed(spark, folder))


def capture_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    # Both inputs feed a pair join and a per-job count: stage each once.
    captured = staged(
        spark, S.assign_readings_to_jobs(readings(spark, folder), sessions(spark, folder)), "captured"
    )
    return D.capture_roundtrip_check(captured, samples_once(spark, folder))


def capture_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where the metrics of every detected job are, from captures to archive."""
    return H.delivery_audit(
        staged(spark, sessions(spark, folder), "sessions"),  # four branches read the sessions
        Pr.distinct_capture_times(_t(spark, folder, "probes")),
        sample_counts(_t(spark, folder, "job_files")),
        _t(spark, folder, "archive_samples"),
        _t(spark, folder, "completions"),
    )


# Requests --------------------------------------------------------------------


def job_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.job_status(_t(spark, folder, "requests"), _t(spark, folder, "job_files"))


def serve_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.job_status(_t(spark, folder, "requests"), _t(spark, folder, "job_files"))


def request_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_outcomes_daily(_t(spark, folder, "requests"), _t(spark, folder, "job_files"))
