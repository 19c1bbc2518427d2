"""Column names and schemas shared by every job.

A *sample* is one row of a job capture: a wall-clock timestamp and twelve
gauges.  The header of a capture CSV names the thirteen columns in this
order; readers bind by name, writers emit this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of a capture file, in the order the collector writes them.
CSV_COLUMNS = [
    "timestamp",
    "cpu_user",
    "cpu_system",
    "cpu_idle",
    "cpu_nice",
    "memory_used_mb",
    "memory_free_mb",
    "memory_cached_mb",
    "load1",
    "load5",
    "load15",
    "swap_used_mb",
    "swap_free_mb",
]

# The twelve numeric gauges (every CSV column but the timestamp).
GAUGES = CSV_COLUMNS[1:]

CPU_GAUGES = ["cpu_user", "cpu_system", "cpu_idle", "cpu_nice"]
MEMORY_GAUGES = ["memory_used_mb", "memory_free_mb", "memory_cached_mb"]
LOAD_GAUGES = ["load1", "load5", "load15"]
SWAP_GAUGES = ["swap_used_mb", "swap_free_mb"]

# Columns of a typed, job-keyed sample table.
SAMPLE_COLUMNS = ["path", "seq", "vm_name", "timestamp", "ts", *GAUGES]

# Columns of a reading: a sample not yet assigned to a job.
READING_COLUMNS = ["vm_name", "ts", "timestamp", *GAUGES]

# Columns of the sample archive (samples plus their partition column).
ARCHIVE_COLUMNS = [*SAMPLE_COLUMNS, "job_date"]

JOB_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("mtime", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

PROBES_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("iostat_text", T.StringType()),
        T.StructField("vm_stat_text", T.StringType()),
        T.StructField("loadavg_text", T.StringType()),
        T.StructField("swap_text", T.StringType()),
        T.StructField("page_size", T.LongType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

POLLS_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

COMPLETIONS_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("vm_name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(g, T.DoubleType()) for g in GAUGES],
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [*SAMPLES_SCHEMA.fields, T.StructField("job_date", T.DateType())]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("timestamp", T.StringType()),
        *[T.StructField(g, T.DoubleType()) for g in GAUGES],
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("n_polls", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "job_files": JOB_FILES_SCHEMA,
    "probes": PROBES_SCHEMA,
    "polls": POLLS_SCHEMA,
    "completions": COMPLETIONS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "archive_samples": ARCHIVE_SCHEMA,
}

# Core count of the standard build runner, used as the load-saturation threshold.
DEFAULT_CORES = 14
