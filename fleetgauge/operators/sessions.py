"""Job detection from runner-activity polls, and assignment of readings to jobs.

Every VM polls a runner-activity flag every few seconds.  Detection is
edge-triggered: the first active poll after an idle one starts a job, the
first idle poll after an active one ends it.  There is no debounce, missing
polls never close a job, and a job still active at the end of the data stays
open (``end_ts`` null).

Ordered work per VM runs within day buckets (see
:mod:`fleetgauge.functions.ordered`), so one long-lived host with a large
share of the polls is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import paths as P
from fleetgauge.functions.ordered import carry_forward, carry_forward_columns, day_bucket, rank_within
from fleetgauge.schema import GAUGES

START, STOP = "start", "stop"


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Polls with exact repeats dropped; the arrival time is not part of a poll."""
    return polls.drop("received_ts").dropDuplicates()


def _polls_with_edges(polls: DataFrame) -> DataFrame:
    """Distinct polls plus ``edge`` (``start``, ``stop`` or null) and
    ``active_before`` (the VM's active polls strictly before this one), and
    ``vm_active`` (all of the VM's active polls).

    One window pass per (VM, day) gives each poll its predecessor within the
    day and a running count of active polls; a per-(VM, day) summary, built
    from the windowed rows so it needs no second shuffle of the polls, carries
    the last state and the count across days.  The state before a VM's first
    poll is idle.
    """
    day = "_day"
    d = distinct_polls(polls).withColumn(day, day_bucket("ts"))
    active = F.col("active").cast("int")
    w = Window.partitionBy("vm_name", day).orderBy("ts", "active", F.desc_nulls_last("run_id"), F.desc_nulls_last("run_number"))
    local = d.select(
        "*",
        F.lag("active").over(w).alias("_prev"),
        F.lag(F.lit(True)).over(w).isNull().alias("_first"),
        F.coalesce(
            F.sum(active).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before_in_day"),
    )
    per_day = local.groupBy("vm_name", day).agg(
        F.max_by(F.col("active"), F.struct("ts", "active")).alias("_last_active"),
        F.sum(active).alias("_n_active"),
    )
    wd = Window.partitionBy("vm_name").orderBy(day)
    carried = per_day.select(
        "vm_name",
        day,
        F.lag("_last_active").over(wd).alias("_carry_active"),
        F.coalesce(
            F.sum("_n_active").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before_day"),
        F.sum("_n_active").over(Window.partitionBy("vm_name")).alias("vm_active"),
    )
    joined = local.join(carried, on=["vm_name", day], how="left")
    before = F.coalesce(
        F.when(F.col("_first"), F.col("_carry_active")).otherwise(F.col("_prev")), F.lit(False)
    )
    edge = F.when(F.col("active") & ~before, F.lit(START)).when(
        ~F.col("active") & before, F.lit(STOP)
    )
    return joined.select(
        "vm_name",
        "ts",
        "active",
        "run_id",
        "run_number",
        edge.alias("edge"),
        (F.col("_before_in_day") + F.col("_before_day")).cast("bigint").alias("active_before"),
        F.col("vm_active").cast("bigint").alias("vm_active"),
    )


def activity_edges(polls: DataFrame) -> DataFrame:
    """``vm_name, ts, edge``: when each VM's runner became active or idle."""
    return (
        _polls_with_edges(polls)
        .where(F.col("edge").isNotNull())
        .select("vm_name", "ts", "edge")
    )


def job_sessions(polls: DataFrame) -> DataFrame:
    """Cut each VM's poll history into jobs.

    ``vm_name, start_ts, end_ts, n_polls, run_id, run_number``: one row per
    unbroken run of active polls; ``end_ts`` is the first idle poll after it
    (null while open); ``n_polls`` counts its active polls; run id and number
    are those of the opening poll.

    Edges alternate start, stop per VM, so a start's end is the next edge;
    edges are two rows per job, far fewer than the polls.  Every poll between
    a start and its stop is active, so ``n_polls`` is the difference of the
    running active counts at the two edges (or the VM's total for an open job).
    """
    edges = _polls_with_edges(polls).where(F.col("edge").isNotNull())
    w = Window.partitionBy("vm_name").orderBy("ts", "active")
    paired = edges.select(
        "*",
        F.lead("ts").over(w).alias("end_ts"),
        F.lead("active_before").over(w).alias("end_before"),
    )
    return paired.where(F.col("edge") == START).select(
        "vm_name",
        F.col("ts").alias("start_ts"),
        "end_ts",
        (F.coalesce(F.col("end_before"), F.col("vm_active")) - F.col("active_before"))
        .cast("bigint")
        .alias("n_polls"),
        "run_id",
        "run_number",
    )


def job_ids(sessions: DataFrame) -> DataFrame:
    """Name each session as the detection daemon names its capture file.

    ``job_id`` is ``<run_id>_<run_number>_<epoch seconds of start>`` when a run
    id is known (a missing run number is empty, giving ``id__epoch``),
    otherwise the start as ``yyyyMMdd_HHmmss``; ``path`` is
    ``<vm>/monitoring-<job_id>.csv``.
    """
    has_run = F.col("run_id").isNotNull() & (F.col("run_id") != "")
    job_id = F.when(
        has_run,
        F.concat(
            F.col("run_id"),
            F.lit("_"),
            F.coalesce(F.col("run_number"), F.lit("")),
            F.lit("_"),
            P.epoch_seconds(F.col("start_ts")).cast("string"),
        ),
    ).otherwise(F.date_format(F.col("start_ts"), "yyyyMMdd_HHmmss"))
    return sessions.withColumn("job_id", job_id).withColumn(
        "path", F.concat(F.col("vm_name"), F.lit("/monitoring-"), F.col("job_id"), F.lit(".csv"))
    )


def _readings_with_session(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Readings plus ``session``: the latest session of the same VM that started
    at or before the reading (or null), as ``struct(start_ts, end_ts, path)``.

    An interval join without a range condition: session starts and readings
    are merged into one timeline per VM and the latest start is carried
    forward, day bucket by day bucket.  Sessions of a VM never overlap, so the
    latest start is the only candidate.
    """
    path = F.col("path") if "path" in sessions.columns else F.lit(None).cast("string")
    starts = sessions.select(
        "vm_name",
        F.col("start_ts").alias("ts"),
        F.lit(0).alias("_kind"),
        F.struct("start_ts", "end_ts", path.alias("path")).alias("_session"),
    )
    reading_cols = [c for c in readings.columns if c not in ("vm_name", "ts")]
    timeline = starts.unionByName(
        readings.select(
            "vm_name",
            "ts",
            F.lit(1).alias("_kind"),
            F.lit(None)
            .cast("struct<start_ts:timestamp_ntz,end_ts:timestamp_ntz,path:string>")
            .alias("_session"),
            *reading_cols,
        ),
        allowMissingColumns=True,
    )
    carried = carry_forward(
        timeline, ["vm_name"], ["ts", "_kind"], day_bucket("ts"), "_session", "session"
    )
    return carried.where(F.col("_kind") == 1).drop("_kind", "_session")


def _readings_in_jobs(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Readings plus the ``session`` open on their VM at their time; others are dropped."""
    tagged = _readings_with_session(readings, sessions)
    open_then = F.col("session.end_ts").isNull() | (F.col("ts") < F.col("session.end_ts"))
    return tagged.where(F.col("session").isNotNull() & open_then)


def captures_per_path(capture_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """``path, n``: how many readings :func:`assign_readings_to_jobs` would give
    each job, from the VM and time of every distinct capture alone."""
    inside = _readings_in_jobs(capture_times, sessions)
    return inside.groupBy(F.col("session.path").alias("path")).agg(F.count("*").alias("n"))


def events_per_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """``vm_name, start_ts, n``: events (``vm_name, ts``) by the latest session of
    their VM that started at or before them; earlier events count nowhere."""
    tagged = _readings_with_session(events, sessions).where(F.col("session").isNotNull())
    return tagged.groupBy("vm_name", F.col("session.start_ts").alias("start_ts")).agg(F.count("*").alias("n"))


def assign_readings_to_jobs(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Job-keyed samples: each reading in the session open on its VM at that time.

    A reading belongs to the session with ``start_ts <= ts`` and ``ts <
    end_ts`` (or no end).  Readings between jobs are dropped.  ``seq`` is the
    0-based rank of ``ts`` within the job; readings of equal time are ranked by
    their gauges.
    """
    inside = _readings_in_jobs(readings, sessions).withColumn("path", F.col("session.path"))
    ranked = rank_within(inside, ["path"], ["ts", *GAUGES], day_bucket("ts"), "seq")
    return ranked.select("path", "seq", "vm_name", "timestamp", "ts", *GAUGES)


def unassigned_readings(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per VM, readings that fall in no job, such as captures taken after a job
    ended while the collector kept running.

    ``n_after_close`` counts those after a closed session of the same VM.
    """
    tagged = _readings_with_session(readings.select("vm_name", "ts"), sessions)
    outside = tagged.where(
        F.col("session").isNull()
        | (F.col("session.end_ts").isNotNull() & (F.col("ts") >= F.col("session.end_ts")))
    )
    return outside.groupBy("vm_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_unassigned"),
        F.count_if(F.col("session").isNotNull()).cast("bigint").alias("n_after_close"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def concurrent_jobs(sessions: DataFrame) -> DataFrame:
    """Per whole UTC minute, how many closed jobs ran and on how many VMs.

    A session covering ``[start_ts, end_ts)`` counts in every minute it
    overlaps; each session expands to its own minutes, in its own task.
    """
    closed = sessions.where(F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    first = F.date_trunc("minute", F.col("start_ts")).cast("timestamp_ntz")
    last = F.date_trunc("minute", F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_ts"))).cast(
        "timestamp_ntz"
    )
    minutes = closed.select(
        "vm_name",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
    )
    return minutes.groupBy("minute").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
        F.count_distinct("vm_name").cast("bigint").alias("n_vms"),
    )


def sample_at_interval(readings: DataFrame, seconds: int = 5) -> DataFrame:
    """Per VM and fixed ``seconds`` window (counted from 1970-01-01), the
    earliest reading.  Empty windows are not filled; exact repeats collapse.
    """
    micros = F.timestamp_diff("MICROSECOND", P.epoch_ntz(), F.col("ts"))
    width = seconds * 1_000_000
    start = F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(width)), P.epoch_ntz())
    cols = ["ts", "timestamp", *GAUGES]
    best = readings.groupBy("vm_name", start.alias("window_start")).agg(
        F.min_by(F.struct(*cols), F.col("ts")).alias("r")
    )
    return best.select("vm_name", "window_start", *[F.col(f"r.{c}").alias(c) for c in cols])


def reconcile_sessions_files(sessions: DataFrame, listed: DataFrame) -> DataFrame:
    """Match closed detected jobs with listed capture files by path.

    ``status`` is ``both``, ``session_only`` (a job whose file never arrived) or
    ``file_only`` (a file no detected job explains).
    """
    closed = (
        sessions.where(F.col("end_ts").isNotNull())
        .groupBy("path")
        .agg(F.min_by(F.struct("start_ts", "end_ts"), F.col("start_ts")).alias("s"))
    )
    files = listed.select("path", "size_bytes").dropDuplicates(["path"])
    joined = closed.join(files, on="path", how="full")
    status = (
        F.when(F.col("s").isNotNull() & F.col("size_bytes").isNotNull(), F.lit("both"))
        .when(F.col("s").isNotNull(), F.lit("session_only"))
        .otherwise(F.lit("file_only"))
    )
    return joined.select(
        "path",
        status.alias("status"),
        F.col("s.start_ts").alias("start_ts"),
        F.col("s.end_ts").alias("end_ts"),
        "size_bytes",
    )


def reading_stalls(polls: DataFrame, readings: DataFrame, limit_s: int = 60) -> DataFrame:
    """Jobs whose readings stopped while the runner still polled active.

    Within a job, the time of reference is the job's start or its latest
    reading.  A stall is reported at the first active poll more than
    ``limit_s`` seconds after that reference; a new reading ends the stall,
    so each silence is reported once.  At equal times a poll is taken before
    a reading, as the live alert applies them.

    ``readings`` needs only ``vm_name, ts``.  Job starts, active polls and
    reading times are merged into one timeline per VM, and the open job and
    the reference are carried forward day bucket by day bucket, so no step
    holds a whole VM's history.

    Returns ``path, vm_name, start_ts, last_reading_ts`` (null when the job
    had no reading yet), ``alert_ts, silent_s``.
    """
    job_type = "struct<start_ts:timestamp_ntz,path:string>"
    ref_type = "struct<ts:timestamp_ntz,reading:boolean>"
    starts = job_ids(job_sessions(polls)).select(
        "vm_name",
        F.col("start_ts").alias("ts"),
        F.lit(0).alias("_kind"),
        F.struct("start_ts", "path").alias("_job"),
        F.struct(F.col("start_ts").alias("ts"), F.lit(False).alias("reading")).alias("_ref"),
    )
    # Repeated polls or readings at one time give the same answer, so they
    # are not deduplicated here (that would cost a shuffle).
    active = polls.where(F.col("active") & F.col("ts").isNotNull()).select(
        "vm_name",
        "ts",
        F.lit(1).alias("_kind"),
        F.lit(None).cast(job_type).alias("_job"),
        F.lit(None).cast(ref_type).alias("_ref"),
    )
    times = readings.where(F.col("ts").isNotNull()).select(
        "vm_name",
        "ts",
        F.lit(2).alias("_kind"),
        F.lit(None).cast(job_type).alias("_job"),
        F.struct(F.col("ts"), F.lit(True).alias("reading")).alias("_ref"),
    )
    timeline = starts.unionByName(active).unionByName(times)
    carried = carry_forward_columns(
        timeline, ["vm_name"], ["ts", "_kind"], day_bucket("ts"), {"_job": "job", "_ref": "ref"}
    )
    silent_us = F.timestamp_diff("MICROSECOND", F.col("ref.ts"), F.col("ts"))
    late = carried.where(
        (F.col("_kind") == 1) & F.col("job").isNotNull() & (silent_us > F.lit(limit_s * 1_000_000))
    )
    alerts = late.groupBy("vm_name", "job", "ref").agg(F.min("ts").alias("alert_ts"))
    return alerts.select(
        F.col("job.path").alias("path"),
        "vm_name",
        F.col("job.start_ts").alias("start_ts"),
        F.when(F.col("ref.reading"), F.col("ref.ts")).alias("last_reading_ts"),
        "alert_ts",
        (F.timestamp_diff("MICROSECOND", F.col("ref.ts"), F.col("alert_ts")) / F.lit(1e6)).alias(
            "silent_s"
        ),
    )


def run_wall_time(sessions: DataFrame) -> DataFrame:
    """Per CI run, how long its jobs took end to end across VMs.

    ``sessions`` are named jobs (see :func:`job_ids`); jobs without a run id
    are left out.  ``last_end_ts`` and ``wall_s`` are null while any of the
    run's jobs is still open; ``last_path`` is the closed job that ended last
    (ties: the largest path), the one that held the run up.  One grouped
    pass with partial aggregation, so a run with very many jobs is reduced
    on every task first.

    Returns ``run_id, n_jobs, n_vms, n_open, first_start_ts, last_end_ts,
    wall_s, last_path``.
    """
    runs = sessions.where(F.col("run_id").isNotNull() & (F.col("run_id") != ""))
    per_run = runs.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
        F.count_distinct("vm_name").cast("bigint").alias("n_vms"),
        F.count_if(F.col("end_ts").isNull()).cast("bigint").alias("n_open"),
        F.min("start_ts").alias("first_start_ts"),
        F.max("end_ts").alias("max_end_ts"),
        F.max_by(
            F.col("path"),
            F.when(F.col("end_ts").isNotNull(), F.struct(F.col("end_ts"), F.col("path"))),
        ).alias("last_path"),
    )
    closed = F.col("n_open") == 0
    return per_run.select(
        "run_id",
        "n_jobs",
        "n_vms",
        "n_open",
        "first_start_ts",
        F.when(closed, F.col("max_end_ts")).alias("last_end_ts"),
        F.when(
            closed,
            F.timestamp_diff("MICROSECOND", F.col("first_start_ts"), F.col("max_end_ts")) / F.lit(1e6),
        ).alias("wall_s"),
        "last_path",
    )
