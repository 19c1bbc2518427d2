"""Fleet diagnostics over job samples: what a look at each job's charts tells.

Every query is a grouped reduction with map-side partial aggregation, or a
join on dense sample positions, so a single very long job is spread across
tasks rather than handled by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import paths as P
from fleetgauge.functions.numbers import round_half_up
from fleetgauge.functions.ordered import carry_forward, position_bucket
from fleetgauge.functions.timefmt import seconds_between
from fleetgauge.operators import measures as M
from fleetgauge.schema import DEFAULT_CORES, GAUGES


SUMMARY_COLUMNS = [
    "path",
    "vm_name",
    "job_start",
    "n_samples",
    "duration_s",
    "memory_total_gb",
    "peak_used_gb",
    "peak_cpu_user",
    "peak_load1",
    "peak_swap_gb",
]


def job_rows(samples: DataFrame, cores: int = DEFAULT_CORES) -> DataFrame:
    """Every per-job figure in one grouped pass (partial aggregation per task):
    the summary columns plus ``day`` (date of the seq-0 ts), ``swapped`` and
    ``saturated``."""
    agg = samples.groupBy("path").agg(
        F.min_by(F.struct("timestamp", "ts"), F.col("seq")).alias("first"),
        F.max_by(F.col("ts"), F.col("seq")).alias("last_ts"),
        F.count(F.lit(1)).alias("n_samples"),
        F.max(M.total_gb()).alias("max_total_gb"),
        F.max(M.used_gb()).alias("peak_used_gb"),
        F.max(F.when(~M.is_suspect_cpu(), F.col("cpu_user"))).alias("peak_cpu_user"),
        F.max("load1").alias("peak_load1"),
        F.max(M.swap_used_gb()).alias("peak_swap_gb"),
        F.bool_or(F.col("swap_used_mb") > 0).alias("swapped"),
        F.bool_or(F.col("load1") >= cores).alias("saturated"),
    )
    return agg.select(
        "path",
        P.vm_from_path(F.col("path")).alias("vm_name"),
        M.job_start_text(F.col("first.timestamp")).alias("job_start"),
        F.col("n_samples").cast("bigint").alias("n_samples"),
        seconds_between(F.col("first.ts"), F.col("last_ts")).alias("duration_s"),
        round_half_up(F.col("max_total_gb"), 2).alias("memory_total_gb"),
        "peak_used_gb",
        "peak_cpu_user",
        "peak_load1",
        "peak_swap_gb",
        F.to_date(F.col("first.ts")).alias("day"),
        "swapped",
        "saturated",
    )


def job_summary(samples: DataFrame) -> DataFrame:
    """One row per job: start, length and the peaks of CPU, memory, load and swap.

    ``path, vm_name, job_start, n_samples, duration_s, memory_total_gb,
    peak_used_gb, peak_cpu_user, peak_load1, peak_swap_gb``.  Duration is the
    last row's elapsed time; CPU peaks leave out rows whose CPU columns hold
    load averages.
    """
    return job_rows(samples).select(*SUMMARY_COLUMNS)


def cpu_hotspots(samples: DataFrame, user_pct: float = 80.0, system_pct: float = 30.0) -> DataFrame:
    """Per job, how many samples were compute-heavy, kernel-heavy or suspect.

    Suspect rows (CPU columns holding load averages) are counted apart and
    left out of the two heavy counts.
    """
    ok = ~M.is_suspect_cpu()
    return samples.groupBy("path").agg(
        F.count_if(ok & (F.col("cpu_user") >= user_pct)).cast("bigint").alias("n_compute_heavy"),
        F.count_if(ok & (F.col("cpu_system") >= system_pct)).cast("bigint").alias("n_kernel_heavy"),
        F.count_if(M.is_suspect_cpu()).cast("bigint").alias("n_suspect"),
    )


def memory_pressure(samples: DataFrame) -> DataFrame:
    """Per job, the steps where used memory grew while free memory shrank,
    and the lowest free memory in GB."""
    paired = M.with_previous_sample(samples, ["memory_used_mb", "memory_free_mb"])
    step = (F.col("memory_used_mb") > F.col("prev_memory_used_mb")) & (
        F.col("memory_free_mb") < F.col("prev_memory_free_mb")
    )
    return paired.groupBy("path").agg(
        F.count_if(F.coalesce(step, F.lit(False))).cast("bigint").alias("n_pressure_steps"),
        F.min(M.free_gb()).alias("min_free_gb"),
    )


def load_saturation(samples: DataFrame, cores: int = DEFAULT_CORES) -> DataFrame:
    """One row per unbroken run of samples whose load1 reached ``cores``.

    ``path, start_seq, end_seq, n_samples, peak_load1``.  A run starts at a
    saturated row whose predecessor is not saturated; every saturated row is
    attributed to the latest run start at or before it.
    """
    paired = M.with_previous_sample(samples, ["load1"])
    before = F.coalesce(F.col("prev_load1") >= cores, F.lit(False))
    starts = paired.select("path", "seq", "load1", (F.col("load1") >= cores).alias("sat"), before.alias("before"))
    starts = starts.withColumn("run_start", F.when(F.col("sat") & ~F.col("before"), F.col("seq")))
    attributed = carry_forward(
        starts, ["path"], ["seq"], position_bucket("seq"), "run_start", "start_seq"
    ).where("sat")
    return attributed.groupBy("path", "start_seq").agg(
        F.max("seq").alias("end_seq"),
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.max("load1").alias("peak_load1"),
    ).select(
        "path",
        F.col("start_seq").cast("bigint"),
        F.col("end_seq").cast("bigint"),
        "n_samples",
        "peak_load1",
    )


def swap_activity(samples: DataFrame) -> DataFrame:
    """The jobs that swapped: how many samples, first swap time, peak in GB."""
    timed = M.with_elapsed(samples)
    swapping = F.col("swap_used_mb") > 0
    agg = timed.groupBy("path").agg(
        F.count_if(swapping).cast("bigint").alias("n_swapping"),
        F.min_by(F.col("elapsed_s"), F.when(swapping, F.col("seq"))).alias("first_swap_s"),
        F.max(M.swap_used_gb()).alias("peak_swap_gb"),
    )
    return agg.where(F.col("n_swapping") > 0).select(
        "path",
        P.vm_from_path(F.col("path")).alias("vm_name"),
        "n_swapping",
        F.col("first_swap_s").cast("bigint"),
        "peak_swap_gb",
    )


def cpu_layout_audit(samples: DataFrame) -> DataFrame:
    """Per VM, how many samples carry load averages in their CPU columns."""
    agg = samples.groupBy("vm_name").agg(
        F.count_distinct("path").cast("bigint").alias("n_jobs"),
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.count_if(M.is_suspect_cpu()).cast("bigint").alias("n_suspect"),
    )
    return agg.withColumn("suspect_share", F.col("n_suspect") / F.col("n_samples"))


def sample_gap_report(samples: DataFrame, limit_s: int = 15) -> DataFrame:
    """Per job, collector stalls: gaps longer than ``limit_s`` between
    consecutive samples, the largest gap, and clock steps backwards."""
    paired = M.with_previous_sample(samples, ["ts"])
    gap = seconds_between(F.col("prev_ts"), F.col("ts"))
    return paired.groupBy("path").agg(
        F.count_if(gap > limit_s).cast("bigint").alias("n_gaps"),
        F.max(gap).cast("bigint").alias("max_gap_s"),
        F.count_if(gap < 0).cast("bigint").alias("n_backwards"),
    )


def job_start_mismatch(catalog: DataFrame, samples: DataFrame) -> DataFrame:
    """Jobs whose start from the file name differs from their first sample's."""
    first = M.job_first_sample(samples).withColumnRenamed("job_start", "sample_start")
    return (
        catalog.select("path", "vm_name", F.col("job_start").alias("name_start"))
        .join(first, on="path", how="inner")
        .where(F.col("name_start") != F.col("sample_start"))
        .select("path", "vm_name", "name_start", "sample_start")
    )


def vm_job_history(samples: DataFrame) -> DataFrame:
    """Per VM: jobs, samples, time span, largest memory total and swapping jobs."""
    return samples.groupBy("vm_name").agg(
        F.count_distinct("path").cast("bigint").alias("n_jobs"),
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        round_half_up(F.max(M.total_gb()), 2).alias("max_memory_total_gb"),
        F.count_distinct(F.when(F.col("swap_used_mb") > 0, F.col("path")))
        .cast("bigint")
        .alias("n_swapping_jobs"),
    )


def jobs_by_day(samples: DataFrame, cores: int = DEFAULT_CORES) -> DataFrame:
    """Job summaries with ``day`` (date of the seq-0 row's ts) and two flags:
    ``swapped`` (any sample with swap in use) and ``saturated`` (any sample
    with load1 at or above ``cores``).  Jobs whose first ts is null are left out."""
    return job_rows(samples, cores).where(F.col("day").isNotNull())


def daily_fleet_usage(samples: DataFrame, cores: int = DEFAULT_CORES) -> DataFrame:
    """Daily fleet report: jobs, VMs, samples, busy seconds, peak memory total,
    and the jobs that swapped or saturated the CPU."""
    jobs = jobs_by_day(samples, cores)
    return jobs.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
        F.count_distinct("vm_name").cast("bigint").alias("n_vms"),
        F.sum("n_samples").cast("bigint").alias("n_samples"),
        F.sum("duration_s").cast("bigint").alias("busy_s"),
        F.max("memory_total_gb").alias("max_memory_total_gb"),
        F.count_if("swapped").cast("bigint").alias("n_swapping_jobs"),
        F.count_if("saturated").cast("bigint").alias("n_saturated_jobs"),
    )


def top_memory_jobs(samples: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` jobs with the largest memory total (ties by path).

    ``row_number() <= k`` over a per-day window lets Spark keep only the top
    ``k`` per day on each side of the shuffle.
    """
    jobs = jobs_by_day(samples)
    w = Window.partitionBy("day").orderBy(F.col("memory_total_gb").desc(), F.col("path").asc())
    return (
        jobs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "path", "vm_name", "memory_total_gb", "peak_used_gb")
    )


def run_rollup(samples: DataFrame) -> DataFrame:
    """Job summaries rolled up to their CI run, across the VMs that ran it.

    The run id is read from run-dated file names; other jobs are left out.
    """
    jobs = job_summary(samples).withColumn(
        "run_id", P.run_id_from_name(P.base_name(F.col("path")))
    )
    return (
        jobs.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
            F.count_distinct("vm_name").cast("bigint").alias("n_vms"),
            F.min("job_start").alias("first_job_start"),
            F.sum("duration_s").cast("bigint").alias("total_duration_s"),
            F.max("memory_total_gb").alias("max_memory_total_gb"),
            F.bool_or(F.col("peak_swap_gb") > 0).alias("any_swap"),
        )
    )


def approx_fleet_percentiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily fleet percentiles (50, 90, 99) of CPU user, load1 and used GB.

    Approximate quantile sketches merge map-side, so a day of any size costs
    one small sketch per task; ``accuracy`` 10000 bounds the rank error at
    0.01% of the day's count.  CPU leaves out suspect rows.
    """
    qs = [0.5, 0.9, 0.99]
    timed = samples.where(F.col("ts").isNotNull()).select(
        F.to_date("ts").alias("day"),
        F.when(~M.is_suspect_cpu(), F.col("cpu_user")).alias("cpu_user"),
        F.col("load1"),
        M.used_gb().alias("used_gb"),
    )
    agg = timed.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.percentile_approx("cpu_user", qs, accuracy).alias("cpu"),
        F.percentile_approx("load1", qs, accuracy).alias("load"),
        F.percentile_approx("used_gb", qs, accuracy).alias("used"),
    )
    cols = []
    for src, name in (("cpu", "cpu_user"), ("load", "load1"), ("used", "used_gb")):
        for i, q in enumerate(("p50", "p90", "p99")):
            cols.append(F.get(F.col(src), i).cast("double").alias(f"{name}_{q}"))
    return agg.select("day", "n_rows", *cols)


def archive_refresh_candidates(archive: DataFrame, samples: DataFrame) -> DataFrame:
    """Archived jobs published early whose listed file now holds more rows."""
    archived = archive.groupBy("path").agg(
        F.count_distinct("seq").cast("bigint").alias("archived_rows")
    )
    listed = samples.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("listed_rows"))
    return (
        archived.join(listed, on="path", how="inner")
        .where(F.col("listed_rows") > F.col("archived_rows"))
        .select("path", "archived_rows", "listed_rows")
    )


def capture_roundtrip_check(captured: DataFrame, filed: DataFrame) -> DataFrame:
    """Per job in both sources: do the filed rows hold what was captured?

    Rows are matched on ``(path, seq)``; a pair is equal when the timestamp
    text and all 12 gauges are equal.  ``n_captured`` and ``n_filed`` count
    each side's rows.
    """
    cols = ["timestamp", *GAUGES]
    a = captured.select("path", "seq", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = filed.select("path", "seq", *[F.col(c).alias(f"b_{c}") for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    pairs = a.join(b, on=["path", "seq"], how="inner").groupBy("path").agg(
        F.count_if(same).cast("bigint").alias("n_equal"),
        F.count_if(~same).cast("bigint").alias("n_differ"),
    )
    n_a = captured.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("n_captured"))
    n_b = filed.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("n_filed"))
    return (
        n_a.join(n_b, on="path", how="inner")
        .join(pairs, on="path", how="left")
        .select(
            "path",
            "n_captured",
            "n_filed",
            F.coalesce(F.col("n_equal"), F.lit(0).cast("bigint")).alias("n_equal"),
            F.coalesce(F.col("n_differ"), F.lit(0).cast("bigint")).alias("n_differ"),
        )
    )


PHASES = ["first", "middle", "last"]


def job_phase_profile(samples: DataFrame) -> DataFrame:
    """Per job and phase, mean CPU, used memory and load: is a job's cost in
    its setup, its build or its teardown?

    A job's samples are cut into thirds by position: sample ``seq`` of ``n``
    is in phase ``(3 * seq) div n`` (``first``, ``middle``, ``last``), so a
    job of fewer than three samples has fewer phases.  Mean CPU leaves out
    rows whose CPU columns hold load averages (null when all of a phase's
    rows do).  Each job's length is one grouped value joined back on the
    job; adaptive execution splits a very long job's rows on that join.

    Returns ``path, phase, n_samples, mean_cpu_user, mean_used_gb,
    mean_load1``.
    """
    lengths = samples.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    phased = samples.join(lengths, on="path").withColumn(
        "_phase", F.expr("(3 * seq) div _n").cast("int")
    )
    per_phase = phased.groupBy("path", "_phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.avg(F.when(~M.is_suspect_cpu(), F.col("cpu_user"))).alias("mean_cpu_user"),
        F.avg(M.used_gb()).alias("mean_used_gb"),
        F.avg("load1").alias("mean_load1"),
    )
    names = F.element_at(F.array(*[F.lit(p) for p in PHASES]), F.col("_phase") + 1)
    return per_phase.select(
        "path", names.alias("phase"), "n_samples", "mean_cpu_user", "mean_used_gb", "mean_load1"
    )


def memory_growth(samples: DataFrame) -> DataFrame:
    """Per job, how fast used memory grew: a least-squares line of used GB
    over elapsed seconds, to flag builds that leak memory.

    Built-in regression aggregates (``regr_*``) reduce each job in one
    grouped pass with partial aggregation.  Rows without a valid time are
    left out of the fit; ``r2`` near 1 means steady growth, and both figures
    are null for a job with fewer than two distinct times.

    Returns ``path, n_points, growth_gb_per_hour, r2``.
    """
    timed = M.with_elapsed(samples)
    x, y = F.col("elapsed_s").cast("double"), M.used_gb()
    agg = timed.groupBy("path").agg(
        F.regr_count(y, x).cast("bigint").alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )
    return agg.select(
        "path", "n_points", (F.col("slope") * F.lit(3600.0)).alias("growth_gb_per_hour"), "r2"
    )
