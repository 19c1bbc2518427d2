"""Dashboard output: per-job chart documents, long chart rows and memory bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import measures as M

# Sample positions gathered per partial array before a job's arrays are joined.
CHUNK_ROWS = 4096

# The ten plotted series of the four charts, in plotted order:
# (chart, series, unit, value column of the GB-converted samples).
CHART_SERIES = [
    ("cpu", "user", "%", "cpu_user"),
    ("cpu", "system", "%", "cpu_system"),
    ("memory", "used", "GB", "used_gb"),
    ("memory", "used_but_can_be_reclaimed", "GB", "cached_gb"),
    ("memory", "free", "GB", "free_gb"),
    ("load", "load1", "", "load1"),
    ("load", "load5", "", "load5"),
    ("load", "load15", "", "load15"),
    ("swap", "free", "GB", "swap_free_gb"),
    ("swap", "used", "GB", "swap_used_gb"),
]

def _doc_fields() -> list:
    """(name, expression) of every per-sample array of a chart document."""
    return [
        ("timestamps", F.col("timestamp")),
        ("cpu_user", F.col("cpu_user")),
        ("cpu_system", F.col("cpu_system")),
        ("cpu_idle", F.col("cpu_idle")),
        ("cpu_nice", F.col("cpu_nice")),
        ("mem_used", M.used_gb()),
        ("mem_free", M.free_gb()),
        ("mem_cached", M.cached_gb()),
        ("load1", F.col("load1")),
        ("load5", F.col("load5")),
        ("load15", F.col("load15")),
        ("swap_used", M.swap_used_gb()),
        ("swap_free", M.swap_free_gb()),
    ]


def job_documents(samples: DataFrame) -> DataFrame:
    """One document per job: aligned per-metric arrays nested by family.

    ``timestamps``; ``cpu{user,system,idle,nice}``; ``memory{used,free,cached}``
    in GB plus ``total`` (the job's memory total); ``load{load1,load5,load15}``;
    ``swap{used,free}`` in GB; ``job_start``.  Arrays follow file order and all
    have one element per sample, nulls kept.

    Rows are first gathered into sorted chunks of ``CHUNK_ROWS`` positions, so
    the sorting work of a long job is spread over many tasks; the final step
    only concatenates a job's chunks.
    """
    rows = F.struct(F.col("seq"), *[expr.alias(name) for name, expr in _doc_fields()])
    chunks = samples.groupBy("path", F.floor(F.col("seq") / CHUNK_ROWS).alias("chunk")).agg(
        F.sort_array(F.collect_list(rows)).alias("rows"),
        F.min_by(F.struct("timestamp"), F.col("seq")).alias("first"),
        F.max(M.total_gb()).alias("max_total"),
    )
    jobs = chunks.groupBy("path").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("chunk", "rows"))), lambda c: c["rows"]
            )
        ).alias("rows"),
        F.min_by(F.col("first.timestamp"), F.col("chunk")).alias("first_timestamp"),
        F.round(F.max("max_total"), 2).alias("memory_total_gb"),
    )

    def arr(name: str):
        return F.transform(F.col("rows"), lambda r: r[name])

    return jobs.select(
        "path",
        arr("timestamps").alias("timestamps"),
        F.struct(
            arr("cpu_user").alias("user"),
            arr("cpu_system").alias("system"),
            arr("cpu_idle").alias("idle"),
            arr("cpu_nice").alias("nice"),
        ).alias("cpu"),
        F.struct(
            arr("mem_used").alias("used"),
            arr("mem_free").alias("free"),
            arr("mem_cached").alias("cached"),
            F.col("memory_total_gb").alias("total"),
        ).alias("memory"),
        F.struct(
            arr("load1").alias("load1"), arr("load5").alias("load5"), arr("load15").alias("load15")
        ).alias("load"),
        F.struct(arr("swap_used").alias("used"), arr("swap_free").alias("free")).alias("swap"),
        M.job_start_text(F.col("first_timestamp")).alias("job_start"),
    )


def job_json(documents: DataFrame) -> DataFrame:
    """``path, json``: each document as one JSON object, nulls written as null."""
    return documents.select(
        "path",
        F.to_json(
            F.struct("timestamps", "cpu", "memory", "load", "swap", "job_start"),
            {"ignoreNullFields": "false"},
        ).alias("json"),
    )


def chart_series(samples: DataFrame) -> DataFrame:
    """Ten long rows per sample: ``path, seq, elapsed_label, chart, series, unit, value``.

    The CPU, memory, load and swap series the dashboard plots; memory and swap
    in GB.  The unpivot is a narrow ``inline`` of ten structs per row.
    """
    timed = M.with_elapsed(samples).select(
        "path",
        "seq",
        "elapsed_label",
        "cpu_user",
        "cpu_system",
        "load1",
        "load5",
        "load15",
        M.used_gb().alias("used_gb"),
        M.cached_gb().alias("cached_gb"),
        M.free_gb().alias("free_gb"),
        M.swap_free_gb().alias("swap_free_gb"),
        M.swap_used_gb().alias("swap_used_gb"),
    )
    series = F.array(
        *[
            F.struct(
                F.lit(chart).alias("chart"),
                F.lit(name).alias("series"),
                F.lit(unit).alias("unit"),
                F.col(col).cast("double").alias("value"),
            )
            for chart, name, unit, col in CHART_SERIES
        ]
    )
    return timed.select("path", "seq", "elapsed_label", F.inline(series))


def memory_stack(samples: DataFrame) -> DataFrame:
    """Three stacked bands per sample: used, reclaimable (cached), free.

    ``path, seq, series, lower_gb, upper_gb, axis_max_gb``; the axis maximum is
    the job's memory total, and bands are never clamped to it.
    """
    axis = M.job_memory_total(samples).withColumnRenamed("memory_total_gb", "axis_max_gb")
    u, c, f = M.used_gb(), M.cached_gb(), M.free_gb()
    bands = F.array(
        F.struct(F.lit("used").alias("series"), F.lit(0.0).alias("lower_gb"), u.alias("upper_gb")),
        F.struct(
            F.lit("used_but_can_be_reclaimed").alias("series"),
            u.alias("lower_gb"),
            (u + c).alias("upper_gb"),
        ),
        F.struct(F.lit("free").alias("series"), (u + c).alias("lower_gb"), (u + c + f).alias("upper_gb")),
    )
    return (
        samples.select("path", "seq", F.inline(bands))
        .join(axis, on="path", how="left")
        .select("path", "seq", "series", "lower_gb", "upper_gb", "axis_max_gb")
    )
