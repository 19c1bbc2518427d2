"""Raw OS tool output to readings.

A probe row holds what a VM's collector captured at one moment: the output of
``iostat`` (two reports), ``vm_stat``, the load-average sysctl and the swap
usage sysctl.  Parsing is row-local, so every function here is a projection:
no shuffle, and it runs unchanged on a stream.

The collector reads CPU and swap by fixed field positions.  ``iostat`` prints
three fields per disk before the CPU columns, so on a two-disk VM the
positions land on the load averages; and the swap line is laid out total,
used, free, so its positions 4 and 7 are total and used.  The default parsers
keep those positions, to reproduce the files the collector writes; the
``corrected`` parsers read CPU from the end of the line and swap by label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import lenient_long, lenient_number
from fleetgauge.functions.text import (
    field,
    fields,
    first_line_containing,
    last_non_blank_line,
)
from fleetgauge.functions.timefmt import fractional_seconds_between

BYTES_PER_MB = 1048576

# Fields (1-based) of the last iostat line the collector reads as user, system, idle.
IOSTAT_CPU_FIELDS = (10, 11, 12)
# The same counted from the line end: right for any number of disks.
IOSTAT_CPU_FIELDS_FROM_END = (-6, -5, -4)
# Fields (1-based) of the swapusage line the collector reads as used and free.
SWAP_FIELDS = (4, 7)
# Fields (1-based) of the loadavg text holding the 1, 5 and 15 minute averages.
LOAD_FIELDS = (2, 3, 4)
# vm_stat labels and the field holding each page count.
VM_STAT_LABELS = {
    "free": ("Pages free", 3),
    "active": ("Pages active", 3),
    "inactive": ("Pages inactive", 3),
    "wired": ("Pages wired down", 4),
}


def _cpu_field(text: Column, position: int) -> Column:
    value = field(last_non_blank_line(text), position)
    return F.round(lenient_number(value), 2)


def cpu_columns(iostat_text: Column, corrected: bool = False) -> list[Column]:
    positions = IOSTAT_CPU_FIELDS_FROM_END if corrected else IOSTAT_CPU_FIELDS
    user, system, idle = (_cpu_field(iostat_text, p) for p in positions)
    return [
        user.alias("cpu_user"),
        system.alias("cpu_system"),
        idle.alias("cpu_idle"),
        F.lit(0.0).alias("cpu_nice"),
    ]


def cpu_from_probes(probes: DataFrame, corrected: bool = False) -> DataFrame:
    """``vm_name, ts, cpu_user, cpu_system, cpu_idle, cpu_nice`` from iostat text."""
    return probes.select("vm_name", "ts", *cpu_columns(F.col("iostat_text"), corrected))


def _page_count(text: Column, label: str, position: int) -> Column:
    line = first_line_containing(text, label)
    return lenient_long(F.regexp_replace(field(line, position), r"\.", ""))


def _whole_mb(pages: Column, size: Column) -> Column:
    """Pages times page size in whole MB; integer division truncates.

    Longs throughout: a 32-bit product overflows on large hosts.  A product
    that does not fit 64 bits (junk counts) gives 0.
    """
    nbytes = F.try_multiply(pages, size)
    whole = (nbytes - nbytes % F.lit(BYTES_PER_MB)) / F.lit(BYTES_PER_MB)
    return F.coalesce(whole.cast("bigint"), F.lit(0).cast("bigint")).cast("double")


def memory_columns(vm_stat_text: Column, page_size: Column) -> list[Column]:
    pages = {k: _page_count(vm_stat_text, lab, pos) for k, (lab, pos) in VM_STAT_LABELS.items()}
    size = page_size.cast("bigint")
    return [
        _whole_mb(F.try_add(pages["active"], pages["wired"]), size).alias("memory_used_mb"),
        _whole_mb(pages["free"], size).alias("memory_free_mb"),
        _whole_mb(pages["inactive"], size).alias("memory_cached_mb"),
    ]


def memory_from_probes(probes: DataFrame) -> DataFrame:
    """``vm_name, ts, memory_used_mb, memory_free_mb, memory_cached_mb``.

    Used is active plus wired pages (added before the division), free is free
    pages, cached is inactive pages; pages times page size, in whole MB.
    """
    return probes.select(
        "vm_name", "ts", *memory_columns(F.col("vm_stat_text"), F.col("page_size"))
    )


def load_columns(loadavg_text: Column) -> list[Column]:
    return [
        lenient_number(field(loadavg_text, p)).alias(name)
        for p, name in zip(LOAD_FIELDS, ("load1", "load5", "load15"))
    ]


def load_from_probes(probes: DataFrame) -> DataFrame:
    """``vm_name, ts, load1, load5, load15`` as the kernel reported them."""
    return probes.select("vm_name", "ts", *load_columns(F.col("loadavg_text")))


def swap_columns(swap_text: Column, corrected: bool = False) -> list[Column]:
    if corrected:
        used = F.regexp_extract(swap_text, r"used =\s*(\S*)", 1)
        free = F.regexp_extract(swap_text, r"free =\s*(\S*)", 1)
        used, free = (F.regexp_replace(v, "M$", "") for v in (used, free))
    else:
        used, free = (F.regexp_replace(field(swap_text, p), "M", "") for p in SWAP_FIELDS)
    return [lenient_number(used).alias("swap_used_mb"), lenient_number(free).alias("swap_free_mb")]


def swap_from_probes(probes: DataFrame, corrected: bool = False) -> DataFrame:
    """``vm_name, ts, swap_used_mb, swap_free_mb`` from the swapusage text."""
    return probes.select("vm_name", "ts", *swap_columns(F.col("swap_text"), corrected))


def reading_columns(corrected: bool = False) -> list[Column]:
    """The 13-column reading of a probe row, after ``vm_name`` and ``ts``."""
    return [
        F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *cpu_columns(F.col("iostat_text"), corrected),
        *memory_columns(F.col("vm_stat_text"), F.col("page_size")),
        *load_columns(F.col("loadavg_text")),
        *swap_columns(F.col("swap_text"), corrected),
    ]


def assemble_readings(probes: DataFrame, corrected: bool = False) -> DataFrame:
    """One 13-column reading per probe row, timestamped to the whole second.

    ``vm_name, ts, timestamp`` and the 12 gauges.  Repeated probe rows give
    repeated readings; :func:`distinct_readings` gives one per distinct capture.
    """
    return probes.select("vm_name", "ts", *reading_columns(corrected))


def capture_key() -> Column:
    """A 64-bit identity of a probe capture: every captured column except the
    arrival time.  Deduplicating on ``(vm_name, ts, key)`` after parsing
    shuffles a few numbers per row instead of the raw tool output."""
    return F.xxhash64(
        "vm_name", "ts", "iostat_text", "vm_stat_text", "loadavg_text", "swap_text", "page_size"
    )


def distinct_readings(probes: DataFrame, corrected: bool = False) -> DataFrame:
    """One reading per distinct probe capture (repeated deliveries count once)."""
    keyed = probes.select("vm_name", "ts", capture_key().alias("_key"), *reading_columns(corrected))
    return keyed.dropDuplicates(["vm_name", "ts", "_key"]).drop("_key")


def distinct_capture_times(probes: DataFrame) -> DataFrame:
    """``vm_name, ts`` of every distinct probe capture (repeated deliveries
    count once), without parsing any tool output."""
    keyed = probes.select("vm_name", "ts", capture_key().alias("_key"))
    return keyed.dropDuplicates(["vm_name", "ts", "_key"]).select("vm_name", "ts")


def distinct_probes(probes: DataFrame) -> DataFrame:
    """Probe rows with exact repeats (same capture delivered twice) dropped.

    The arrival time is not part of a capture, so it is ignored.
    """
    return probes.drop("received_ts").dropDuplicates()


def probe_parse_quality(probes: DataFrame) -> DataFrame:
    """Per VM, captured outputs that are missing, truncated or misaligned.

    ``n_misaligned`` counts iostat lines that do not have the 15 fields of a
    three-disk layout, where fixed positions read the wrong values.
    """
    last = last_non_blank_line(F.col("iostat_text"))
    labels = [lab for lab, _ in VM_STAT_LABELS.values()]
    has_label = [F.coalesce(F.col("vm_stat_text").contains(lab + ":"), F.lit(False)) for lab in labels]
    short_vm_stat = ~has_label[0] | ~has_label[1] | ~has_label[2] | ~has_label[3]
    load_numbers = F.regexp_count(
        F.coalesce(F.col("loadavg_text"), F.lit("")), F.lit(r"[+-]?(\d+\.?\d*|\.\d+)")
    )
    flags = probes.select(
        "vm_name",
        "ts",
        capture_key().alias("_key"),
        last.isNull().alias("no_iostat"),
        (last.isNotNull() & (F.size(fields(last)) != 15)).alias("misaligned"),
        short_vm_stat.alias("short_vm_stat"),
        (load_numbers < 3).alias("no_load"),
        (F.col("swap_text").isNull() | ~F.col("swap_text").contains("used = ")).alias("no_swap"),
    )
    rows = flags.dropDuplicates(["vm_name", "ts", "_key"])
    return rows.groupBy("vm_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[
            F.count_if(c).cast("bigint").alias(f"n_{c}")
            for c in ("no_iostat", "misaligned", "short_vm_stat", "no_load", "no_swap")
        ],
    )


def arrival_lag(rows: DataFrame, source: str, late_s: float = 600.0) -> DataFrame:
    """Per VM, how late rows of one stream reach the store."""
    lag = fractional_seconds_between(F.col("ts"), F.col("received_ts"))
    return rows.groupBy("vm_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(lag > late_s).cast("bigint").alias("n_late"),
        F.max(lag).alias("max_lag_s"),
    ).select(F.lit(source).alias("source"), "vm_name", "n_rows", "n_late", "max_lag_s")


def arrival_lag_report(probes: DataFrame, polls: DataFrame, late_s: float = 600.0) -> DataFrame:
    """Per stream and VM: rows, rows later than ``late_s`` and the largest lag,
    to size the event-time watermarks of the live jobs."""
    return arrival_lag(probes, "probes", late_s).unionByName(arrival_lag(polls, "polls", late_s))


def approx_distinct_vms_per_day(probes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, probe rows and an estimate of the distinct VMs reporting.

    HyperLogLog++ sketches merge map-side; ``rsd`` 0.01 keeps the estimate
    within a few percent of the exact count.
    """
    return probes.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("vm_name", rsd).cast("bigint").alias("n_vms"),
    )
