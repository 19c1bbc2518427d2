"""Per-sample measures and per-job reductions of the sample table.

Samples are keyed by ``(path, seq)``; ``seq`` is dense (0..n-1 in file order),
so "the row before" is an equi-join on ``seq - 1`` and "the first row" is a
grouped ``min_by`` -- both spread a long job across many tasks, where a
per-job window would put all of it in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import round_half_up
from fleetgauge.functions.timefmt import elapsed_label, seconds_between

MB_PER_GB = 1024.0


def used_gb() -> Column:
    return F.col("memory_used_mb") / MB_PER_GB


def free_gb() -> Column:
    return F.col("memory_free_mb") / MB_PER_GB


def cached_gb() -> Column:
    return F.col("memory_cached_mb") / MB_PER_GB


def total_gb() -> Column:
    return used_gb() + free_gb() + cached_gb()


def swap_used_gb() -> Column:
    return F.col("swap_used_mb") / MB_PER_GB


def swap_free_gb() -> Column:
    return F.col("swap_free_mb") / MB_PER_GB


def is_suspect_cpu() -> Column:
    """A row whose CPU columns are really the load averages.

    On two-disk machines the collector's fixed field positions land on the
    load figures: user, system and idle then equal load1, load5 and load15
    exactly, and their sum is far from 100.
    """
    cpu_sum = F.col("cpu_user") + F.col("cpu_system") + F.col("cpu_idle")
    return (
        (F.col("cpu_user") == F.col("load1"))
        & (F.col("cpu_system") == F.col("load5"))
        & (F.col("cpu_idle") == F.col("load15"))
        & (F.abs(cpu_sum - F.lit(100.0)) > F.lit(2.0))
    )


def memory_gb(samples: DataFrame) -> DataFrame:
    """``path, seq, used_gb, free_gb, cached_gb, total_gb`` (MB / 1024, unrounded)."""
    return samples.select(
        "path",
        "seq",
        used_gb().alias("used_gb"),
        free_gb().alias("free_gb"),
        cached_gb().alias("cached_gb"),
        total_gb().alias("total_gb"),
    )


def swap_gb(samples: DataFrame) -> DataFrame:
    """``path, seq, swap_used_gb, swap_free_gb`` (MB / 1024, unrounded)."""
    return samples.select(
        "path",
        "seq",
        swap_used_gb().alias("swap_used_gb"),
        swap_free_gb().alias("swap_free_gb"),
    )


def job_memory_total(samples: DataFrame) -> DataFrame:
    """``path, memory_total_gb``: the largest per-sample memory sum, to 2 decimals.

    An estimate of the machine's memory; halves round away from zero.
    """
    return samples.groupBy("path").agg(
        round_half_up(F.max(total_gb()), 2).alias("memory_total_gb")
    )


def first_rows(samples: DataFrame) -> DataFrame:
    """``path, first_timestamp, first_ts``: the values of each job's seq-0 row."""
    first = samples.groupBy("path").agg(
        F.min_by(F.struct("timestamp", "ts"), F.col("seq")).alias("f")
    )
    return first.select(
        "path", F.col("f.timestamp").alias("first_timestamp"), F.col("f.ts").alias("first_ts")
    )


def job_start_text(first_timestamp: Column) -> Column:
    """The start shown above the charts: first row's text plus `` GMT``."""
    return F.concat(F.coalesce(first_timestamp, F.lit("")), F.lit(" GMT"))


def job_first_sample(samples: DataFrame) -> DataFrame:
    """``path, job_start``: the seq-0 row's timestamp text plus `` GMT``."""
    return first_rows(samples).select(
        "path", job_start_text(F.col("first_timestamp")).alias("job_start")
    )


def with_elapsed(samples: DataFrame) -> DataFrame:
    """Samples plus ``elapsed_s`` (seconds since the seq-0 row) and ``elapsed_label``.

    Samples that were read with their job's ``first_ts`` need no join."""
    joined = samples
    if "first_ts" not in samples.columns:
        joined = samples.join(first_rows(samples).select("path", "first_ts"), on="path", how="left")
    elapsed = seconds_between(F.col("first_ts"), F.col("ts"))
    return joined.withColumn("elapsed_s", elapsed).withColumn(
        "elapsed_label", elapsed_label(F.col("elapsed_s"))
    ).drop("first_ts")


def elapsed_time(samples: DataFrame) -> DataFrame:
    """``path, seq, elapsed_s, elapsed_label`` for every sample."""
    return with_elapsed(samples).select("path", "seq", "elapsed_s", "elapsed_label")


def with_previous_sample(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Samples plus ``prev_<c>`` from the row at ``seq - 1`` of the same job
    (null on seq 0).  An equi-join on ``(path, seq)``, so it partitions by both
    keys and a long job is spread over many tasks.  Samples that were read with
    those columns already are returned as they are."""
    if {f"prev_{c}" for c in columns} <= set(samples.columns):
        return samples
    prev = samples.select(
        "path",
        (F.col("seq") + 1).alias("seq"),
        *[F.col(c).alias(f"prev_{c}") for c in columns],
    )
    return samples.join(prev, on=["path", "seq"], how="left")
