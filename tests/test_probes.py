"""Raw tool output parses back to the readings it was rendered from."""

from __future__ import annotations

from builders import SWAP, iostat, probes, ts, vm_stat
from fleetgauge.operators import probes as Pr


def test_three_disk_capture(spark):
    row = (
        "vm-1",
        ts("2026-01-05 14:27:18.737833"),
        iostat(3, 25, 8, 67, (16.11, 14.18, 9.98)),
        vm_stat(64 * 1000 + 5, 64 * 3000 - 1000, 64 * 500, 1000),
        "{ 16.11 14.18 9.98 }",
        SWAP,
        16384,
        ts("2026-01-05 14:27:20"),
    )
    r = Pr.assemble_readings(probes(spark, [row])).first()
    assert r["timestamp"] == "2026-01-05 14:27:18"
    assert (r["cpu_user"], r["cpu_system"], r["cpu_idle"], r["cpu_nice"]) == (25.0, 8.0, 67.0, 0.0)
    assert (r["memory_used_mb"], r["memory_free_mb"], r["memory_cached_mb"]) == (3000.0, 1000.0, 500.0)
    assert (r["load1"], r["load5"], r["load15"]) == (16.11, 14.18, 9.98)
    # Fixed positions read swap total and used.
    assert (r["swap_used_mb"], r["swap_free_mb"]) == (2048.0, 512.25)
    c = Pr.assemble_readings(probes(spark, [row]), corrected=True).first()
    assert (c["cpu_user"], c["cpu_system"], c["cpu_idle"]) == (25.0, 8.0, 67.0)
    assert (c["swap_used_mb"], c["swap_free_mb"]) == (512.25, 1535.75)


def test_two_disk_capture_reads_loads_as_cpu(spark):
    row = (
        "vm-2",
        ts("2026-01-05 14:27:18"),
        iostat(2, 25, 8, 67, (1.5, 2.25, 3.0)),
        vm_stat(10, 20, 30, 40),
        "{ 1.50 2.25 3.00 }",
        SWAP,
        4096,
        ts("2026-01-05 14:27:20"),
    )
    r = Pr.assemble_readings(probes(spark, [row])).first()
    assert (r["cpu_user"], r["cpu_system"], r["cpu_idle"]) == (1.5, 2.25, 3.0)
    c = Pr.assemble_readings(probes(spark, [row]), corrected=True).first()
    assert (c["cpu_user"], c["cpu_system"], c["cpu_idle"]) == (25.0, 8.0, 67.0)


def test_missing_and_truncated_output(spark):
    row = (
        "vm-3",
        ts("2026-01-05 14:27:18"),
        None,
        vm_stat(64 * 7, 64, 64, 64, cut=True),
        "",
        None,
        16384,
        ts("2026-01-05 14:27:20"),
    )
    r = Pr.assemble_readings(probes(spark, [row])).first()
    assert (r["cpu_user"], r["cpu_system"], r["cpu_idle"]) == (0.0, 0.0, 0.0)
    assert (r["memory_free_mb"], r["memory_used_mb"], r["memory_cached_mb"]) == (7.0, 1.0, 0.0)
    assert (r["load1"], r["swap_used_mb"], r["swap_free_mb"]) == (0.0, 0.0, 0.0)
    q = Pr.probe_parse_quality(probes(spark, [row, row])).first()
    assert (q["n_rows"], q["n_no_iostat"], q["n_short_vm_stat"], q["n_no_load"], q["n_no_swap"]) == (1, 1, 1, 1, 1)
