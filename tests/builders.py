"""Builders of small telemetry tables for tests."""

from __future__ import annotations

import datetime as dt

from fleetgauge.schema import JOB_FILES_SCHEMA, POLLS_SCHEMA, PROBES_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


HEADER = (
    "timestamp,cpu_user,cpu_system,cpu_idle,cpu_nice,memory_used_mb,memory_free_mb,"
    "memory_cached_mb,load1,load5,load15,swap_used_mb,swap_free_mb"
)


def job_files(spark, files):
    """A ``job_files`` table from ``(path, body)`` pairs or
    ``(path, body, mtime)`` triples; sizes are the UTF-8 lengths."""
    rows = []
    for f in files:
        path, body = f[0], f[1]
        mtime = f[2] if len(f) > 2 else ts("2025-06-01 12:00:00")
        rows.append((path, mtime, len(body.encode("utf-8")), body))
    return spark.createDataFrame(rows, JOB_FILES_SCHEMA)


def polls(spark, rows):
    """A ``polls`` table from ``(vm, ts, active[, run_id, run_number])``."""
    full = []
    for r in rows:
        vm, t, active = r[0], r[1], r[2]
        run_id = r[3] if len(r) > 3 else None
        run_number = r[4] if len(r) > 4 else None
        full.append((vm, t, active, run_id, run_number, t))
    return spark.createDataFrame(full, POLLS_SCHEMA)


def probes(spark, rows):
    return spark.createDataFrame(rows, PROBES_SCHEMA)


def iostat(disks: int, user: int, system: int, idle: int, loads: tuple) -> str:
    head = "  ".join(f"disk{i}" for i in range(disks)) + "       cpu    load average\n"
    head += "    " + "  ".join("KB/t  tps  MB/s" for _ in range(disks)) + "  us sy id   1m   5m   15m\n"
    disk_fields = "  ".join("12.50  10  0.12" for _ in range(disks))
    earlier = f"  {disk_fields}  1  1 98  {loads[0]:.2f} {loads[1]:.2f} {loads[2]:.2f}\n"
    last = f"  {disk_fields}  {user} {system} {idle}  {loads[0]:.2f} {loads[1]:.2f} {loads[2]:.2f}\n"
    return head + earlier + last


def vm_stat(free: int, active: int, inactive: int, wired: int, cut: bool = False) -> str:
    lines = [
        "Mach Virtual Memory Statistics: (page size of 16384 bytes)",
        f"Pages free:                        {free}.",
        f"Pages active:                       {active}.",
        f"Pages inactive:                     {inactive}.",
        "Pages speculative:                   11206.",
        f"Pages wired down:                    {wired}.",
        "File-backed pages:                  7.",
    ]
    if cut:
        lines = lines[:3]
    return "\n".join(lines) + "\n"


SWAP = "vm.swapusage: total = 2048.00M  used = 512.25M  free = 1535.75M  (encrypted)"
