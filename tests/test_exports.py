"""Lookups, exports and rebuilt captures equal what they are made from."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from builders import HEADER, SWAP, iostat, job_files, polls, probes, ts, vm_stat
from fleetgauge.operators import catalog as C
from fleetgauge.operators import diagnostics as D
from fleetgauge.operators import documents as Doc
from fleetgauge.operators import probes as Pr
from fleetgauge.operators.requests import job_status, select_job
from fleetgauge.plans import exports
from fleetgauge.sources.samples import samples_from_files


def body(day, n):
    """A made-up capture of ``n`` samples."""
    return HEADER + "\n" + "".join(f"{day} 10:00:{i:02},{i},1,{90 - i},0,{1024 * i},2048,1024,{i / 2},1,1,0,512\n" for i in range(n))


@pytest.fixture(scope="module")
def files(spark):
    return job_files(spark, [
        ("vm-a/monitoring-1_2_1748772000.csv", body("2025-06-01", 40)),
        ("vm-b/monitoring-20250601_110000.csv", body("2025-06-01", 11)),
        ("monitoring-data.csv", body("2025-06-02", 3)),
        ("vm-c/monitoring-20250603_000000.csv", HEADER + "\n"),
    ])


def test_catalog_json_holds_the_catalog_record(files):
    catalog = C.job_catalog(files)
    records = {r.path: r.asDict() for r in catalog.collect()}
    found = {r.path: json.loads(r.json) for r in C.catalog_json(catalog).collect()}
    assert found == {p: {k: r[k] for k in ("name", "path", "vm_name", "job_start")} for p, r in records.items()}


def test_select_job_compares_paths_exactly(files):
    samples = samples_from_files(files)
    assert [r.seq for r in select_job(samples, "monitoring-data.csv").orderBy("seq").collect()] == [0, 1, 2]
    assert select_job(samples, "Monitoring-data.csv").collect() == [] == select_job(samples, "./monitoring-data.csv").collect()


def test_status_of_requested_files_alone(spark, files):
    asked = spark.createDataFrame([("vm-c/monitoring-20250603_000000.csv",), ("monitoring-data.csv",), ("monitoring-data.csv",), ("gone",)], "path string")
    assert {r.path: r.status for r in job_status(asked, files).collect()} == {
        "vm-c/monitoring-20250603_000000.csv": "parse_failed", "monitoring-data.csv": "ok", "gone": "not_found",
    }


def test_daily_percentiles(files):
    rows = {str(r.day): r for r in D.approx_fleet_percentiles(samples_from_files(files)).collect()}
    loads = sorted([i / 2 for i in range(40)] + [i / 2 for i in range(11)])
    first = rows["2025-06-01"]
    assert (first.n_rows, rows["2025-06-02"].n_rows) == (51, 3)
    assert [first.load1_p50, first.load1_p90, first.load1_p99] == [loads[25], loads[45], loads[50]]


def test_exports_hold_what_the_operators_return(spark, files, tmp_path):
    samples = samples_from_files(files)
    written = {r.path: json.loads(r.json) for r in exports.export_job_documents_to(spark, samples, str(tmp_path / "documents")).collect()}
    assert written == {r.path: json.loads(r.json) for r in Doc.job_json(Doc.job_documents(samples)).collect()}
    series = exports.export_chart_rows_to(spark, samples, str(tmp_path / "charts"))
    assert sorted(map(str, series.collect())) == sorted(map(str, Doc.chart_series(samples).select(*series.columns).collect()))


def test_captures_rebuilt_from_probes(spark, tmp_path):
    """Two made-up VMs run a job each; the file of one of them is missing."""
    times = [ts(f"2026-01-05 00:00:{s:02}") for s in range(0, 50, 5)]
    active = polls(spark, [(vm, t, 1 <= i < 9) for vm in ("vm-a", "vm-b") for i, t in enumerate(times)])
    captured = probes(spark, [
        (vm, t, iostat(3, i, 5, 95 - i, (1.5, 1.0, 1.0)), vm_stat(6400, 64_000, 3200, 0), "{ 1.50 1.00 1.00 }", SWAP, 16384, t)
        for vm in ("vm-a", "vm-b") for i, t in enumerate(times[2:8])
    ])
    rebuilt = exports.capture_jobs_from_probes_to(spark, captured, active, str(tmp_path / "all"))
    users = defaultdict(list)
    for r in rebuilt.orderBy("path", "seq").collect():
        users[r.path].append(r.cpu_user)
    assert list(users.values()) == [[0.0, 1.0, 2.0, 3.0, 4.0, 5.0]] * 2

    present, missing = sorted(users)
    listing = job_files(spark, [(present, body("2026-01-05", 6))])
    recovered = exports.recover_missing_captures_to(spark, captured, active, listing, str(tmp_path / "recovered"))
    assert {r.path for r in recovered.collect()} == {missing}

    check = {r.path: r for r in D.capture_roundtrip_check(rebuilt, rebuilt.where("seq < 4")).collect()}
    assert {(r.n_captured, r.n_filed, r.n_equal, r.n_differ) for r in check.values()} == {(6, 4, 4, 0)}


def test_distinct_machines_per_day(spark):
    rows = [(f"vm-{i % 300}", ts(f"2026-01-0{5 + i % 2} 00:00:01"), None, None, None, None, 16384, ts("2026-01-07 00:00:00")) for i in range(1_200)]
    found = Pr.approx_distinct_vms_per_day(probes(spark, rows)).collect()
    assert [r.n_rows for r in found] == [600, 600]
    assert all(abs(r.n_vms - 150) <= 6 for r in found)
