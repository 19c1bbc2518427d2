"""Copies, repairs and delivery of job samples, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import HEADER, SWAP, iostat, job_files, polls, probes, ts, vm_stat
from fleetgauge.operators import sessions as S
from fleetgauge.operators.diagnostics import job_summary
from fleetgauge.plans.exports import build_job_history_to, thin_archive_to
from fleetgauge.schema import ARCHIVE_SCHEMA, COMPLETIONS_SCHEMA
from fleetgauge.sources.samples import sample_counts, samples_from_files

T0 = ts("2026-01-05 10:00:00")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def capture(vm, seconds, user=40, disks=2, swap=SWAP, loads=(3.0, 2.0, 1.0), late=1.0):
    """A capture of a made-up VM; ``disks=None`` leaves the iostat text out."""
    text = None if disks is None else iostat(disks, user, 10, 90 - user, loads)
    return (vm, at(seconds), text, vm_stat(64, 6400, 64, 0), "{ 3.00 2.00 1.00 }", swap, 16384, at(seconds + late))


def filed(path, *seconds, cpu="3.00,2.00,1.00", swap="2048.00,512.25"):
    lines = [f"{at(s):%Y-%m-%d %H:%M:%S},{cpu},0,100,1,1,3.00,2.00,1.00,{swap}" for s in seconds]
    return path, "\n".join([HEADER, *lines]) + "\n"


def archived(path, n):
    return [(path, i, path.split("/")[0], None, at(i), *[0.0] * 12, T0.date()) for i in range(n)]


def job(vm):
    return f"{vm}/monitoring-20260105_100000.csv"


def runs(vm, *flags):
    return [(vm, at(5 * i), f == "T") for i, f in enumerate("".join(flags))]


@pytest.fixture(scope="module")
def places(spark):
    """Seven VMs whose job samples are in different places."""
    vms = ["file", "archive", "probes", "tie", "stale", "nowhere", "open"]
    files = [filed(job("file"), 0, 5, 10), filed(job("archive"), 0), filed(job("tie"), 0, 5), (job("probes"), HEADER + "\n"), filed(job("stale"), 0, 5, 10)]
    rows = archived(job("archive"), 4) + archived(job("tie"), 2) + archived(job("stale"), 1) + archived("gone/monitoring-1.csv", 2)
    captures = [capture(vm, s) for vm in ("file", "archive", "probes", "tie", "open") for s in (1, 6)]
    captures += [capture("probes", 6, late=99.0), capture("probes", 6, user=20, disks=3), capture("probes", -3), capture("probes", 15)]
    events = [("file", at(16)), ("file", at(16)), ("file", at(17)), ("file", at(-1)), ("elsewhere", at(1))]
    return {
        "job_files": job_files(spark, files),
        "archive": spark.createDataFrame(rows, ARCHIVE_SCHEMA),
        "probes": probes(spark, captures),
        "polls": polls(spark, [r for vm in vms for r in runs(vm, "TTT" if vm == "open" else "TTTF")] + runs("file", "T")),
        "completions": spark.createDataFrame(events, COMPLETIONS_SCHEMA),
    }


def test_each_job_comes_whole_from_its_fullest_copy(spark, places, tmp_path):
    tables = [places[t] for t in ("job_files", "archive", "probes", "polls")]
    rows = build_job_history_to(spark, *tables, str(tmp_path)).orderBy("path", "seq").collect()
    found = {}
    for r in rows:
        found.setdefault(r.path.split("/")[0], []).append((r.source, r.seq))
    expected = {"archive": ("archive", 4), "file": ("file", 3), "gone": ("archive", 2), "open": ("probes", 2), "probes": ("probes", 3), "stale": ("file", 3), "tie": ("file", 2)}
    assert found == {vm: [(source, i) for i in range(n)] for vm, (source, n) in expected.items()}
    # Captures of equal time are numbered by their gauges: two disks put the load into the CPU columns.
    assert [r.cpu_user for r in rows if r.path == job("probes")][1:] == [3.0, 20.0]


def test_the_opening_poll_with_the_largest_run_names_a_job(spark):
    rows = [("vm", T0, True, None, None), ("vm", T0, True, "12", None), ("vm", T0, True, "12", "7"), ("vm", T0, True, "11", "9"), ("vm", T0, False, "99", None)]
    found = S.job_sessions(polls(spark, rows + [("vm", at(5), False)])).collect()
    assert [(r.run_id, r.run_number, r.n_polls) for r in found] == [("12", "7", 4)]


def test_counts_equal_parsed_samples(spark):
    files = job_files(spark, [filed(job("a"), 0, 5), (job("b"), HEADER + '\n"1\n'), (job("c"), ""), ("notes.csv", HEADER + "\n1\n")])
    counts = {r.path: r.n for r in sample_counts(files).collect()}
    assert counts == {r.path: r["count"] for r in samples_from_files(files).groupBy("path").count().collect()}


def test_thinned_jobs_keep_their_summary(spark, tmp_path):
    columns = [c for c in job_summary(spark.createDataFrame([], ARCHIVE_SCHEMA)).columns if c != "n_samples"]
    old, new = T0.date(), T0.date() + dt.timedelta(days=8)
    rows = [(path, i, "vm", None, at(6 * i), *[float((i * k) % 101) for k in range(3, 15)], day) for path, day in (("old", old), ("new", new)) for i in range(500)]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    thin = thin_archive_to(spark, archive, f"{tmp_path}/once")
    sizes = {r.path: r["count"] for r in thin.groupBy("path").count().collect()}
    assert sizes["new"] == 500 and 10 < sizes["old"] <= 62
    before, after = (sorted(map(str, job_summary(t).select(*columns).collect())) for t in (archive, thin))
    assert before == after
    assert sorted(map(str, thin_archive_to(spark, thin, f"{tmp_path}/twice").collect())) == sorted(map(str, thin.collect()))
