"""Live jobs equal their batch counterparts, whatever the arrival order,
with repeated deliveries and a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import SWAP, iostat, ts, vm_stat
from fleetgauge.sinks.archive import read_archive
from fleetgauge.streaming import timeline as TL
from fleetgauge.streaming.timeline import saturation_processor

T0 = ts("2026-01-05 00:00:00")
# A made-up VM whose single row, far in the future, moves event time past every other row.
MARKER = "zz-marker"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def made_up_polls():
    """Three VMs: two jobs, one job with run ids, one job still open."""
    rng = random.Random(11)
    rows = []
    plans = {
        "vm-a": "FTTTTFFTTTF",
        "vm-b": "TTTTTTTF",
        "vm-c": "FFTTTT",
    }
    for vm, flags in plans.items():
        for i, f in enumerate(flags):
            t = at(i * 5 + rng.random())
            run = ("555", "7") if vm == "vm-b" else (None, None)
            rows.append((vm, t, f == "T", *run, t + dt.timedelta(seconds=rng.uniform(0.5, 1800))))
    rows.append(rows[3])  # one poll delivered twice
    return rows


def made_up_probes():
    rows = []
    for vm, n in (("vm-a", 12), ("vm-b", 9), ("vm-c", 7)):
        for i in range(n):
            t = at(i * 6 + 0.25)
            load = 15.0 + i if i % 4 else 2.0
            rows.append(
                (vm, t, iostat(3, 20 + i, 5, 75 - i, (load, 3.0, 2.0)),
                 vm_stat(64 * 100, 64 * (1000 + i), 64 * 50, 0), f"{{ {load:.2f} 3.00 2.00 }}",
                 SWAP if i % 3 == 0 else "vm.swapusage: total = 0.00M  used = 0.00M  free = 0.00M  (encrypted)",
                 16384, t + dt.timedelta(seconds=5 + (i * 37) % 3000))
            )
    rows.append(rows[5])  # one capture delivered twice
    return rows


def marker_poll():
    t = at(100000)
    return (MARKER, t, False, None, None, t)


def marker_probe():
    t = at(100000)
    return (MARKER, t, None, "", "{ 0.00 0.00 0.00 }", None, 16384, t)


def land(spark, rows, schema, folder, shards):
    """Write rows in arrival order, split into ``shards`` files."""
    rows = sorted(rows, key=lambda r: r[-1])
    size = max(1, -(-len(rows) // shards))
    paths = []
    for i in range(0, len(rows), size):
        part = f"{folder}-staged/{i}"
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(part)
        paths.append(part)
    return paths


def copy(spark, part, stream_dir, schema):
    spark.read.schema(schema).parquet(part).coalesce(1).write.mode("append").parquet(stream_dir)


def run_two_phases(spark, tmp_path, tables, start):
    run = str(tmp_path / f"run-{uuid.uuid4().hex}")
    staged = {}
    for name, (rows, schema) in tables.items():
        staged[name] = (land(spark, rows, schema, f"{run}/{name}", 4), schema)
    streams = {name: f"{run}/stream-{name}" for name in tables}
    for phase in (0, 1):
        for name, (parts, schema) in staged.items():
            half = len(parts) // 2
            for p in parts[:half] if phase == 0 else parts[half:]:
                copy(spark, p, streams[name], schema)
        q = start(streams, f"{run}/checkpoint", run)
        q.awaitTermination()
        assert q.exception() is None
    return run


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.where(F.col("vm_name") != MARKER).collect())


@pytest.fixture(scope="module")
def poll_rows():
    return made_up_polls()


@pytest.fixture(scope="module")
def probe_rows():
    return made_up_probes()


def driven(processor, events, watermarks=()):
    """A VM's made-up events through a processor, with silences noticed only by
    later events, or by the watermark too."""
    proc = processor("vm-a", None)
    for event in events:
        last = proc.silent_until()
        if last is not None and (event[0] > last or any(last <= w < event[0] for w in watermarks)):
            proc.on_silence()
        proc.poll(*event) if len(event) == 4 else proc.reading(*event)
    if proc.silent_until() is not None:
        proc.on_silence()
    return proc


def test_a_long_silence_ends_an_episode_whatever_the_batches():
    seconds = (0, 6, 12, 72, 133, 139, 145)
    events = [(s * 1_000_000, {"load1": 15.0}) for s in seconds] + [(151_000_000, {"load1": 1.0})]
    for watermarks in ((), range(0, 200_000_000, 500_000)):
        proc = driven(saturation_processor(14.0, 2, 60_000_000), events, watermarks)
        assert [(e["start_ts"], e["n_readings"]) for e in proc.out] == [(0, 4), (133_000_000, 3)]
        assert proc.idle()


class CountedState:
    """A VM's state and timers in memory, counting how often they are asked."""

    def __init__(self):
        self.value, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls, self.value = self.calls + 1, value

    def clear(self):
        self.calls, self.value = self.calls + 1, None

    def registerTimer(self, at):
        self.calls += 1


def block(polls=(), readings=(), gauges=()):
    """Made-up polls ``(ts, active, run_id, run_number)`` and readings ``(ts, {gauge: value})``, sorted by time."""
    rows = [(t, TL.POLL, a, r, n, {}) for t, a, r, n in polls] + [(t, TL.READING, None, None, None, g) for t, g in readings]
    rows.sort(key=lambda r: r[:2])
    columns = dict(zip(("at", "kind", "active", "run_id", "run_number"), map(list, list(zip(*rows))[:5])))
    return Row(**columns, **{g: [r[5].get(g) for r in rows] for g in gauges})


def drive(processor, fields, blocks):
    timeline, state = TL._Timeline(processor, fields), CountedState()
    timeline.handle = timeline.status = state
    return list(timeline.handleInputRows(("vm-a",), iter(blocks), None)), state


def test_state_is_asked_once_per_vm_however_many_events_are_due():
    lost_jobs = TL.lost_job_processor(600_000_000)
    polls = [[(b * TL.BLOCK_US + i * 5_000_000, True, None, None) for i in range(60)] for b in range(40)]
    blocks = [block(p, gauges=lost_jobs.gauges) for p in polls]
    calls = {drive(lost_jobs, ["vm_name"], blocks[:n])[1].calls for n in (1, 40)}
    assert calls == {3}


def test_an_open_job_gives_one_row_however_many_readings():
    polls = [(1, True, None, None), (90, False, None, None), (100, True, None, None)]
    readings = [(t, {"load1": float(t)}) for t in range(2, 200)]
    proc = TL.OpenJobProcessor("vm-a", None)
    TL._Timeline._apply(proc, block(polls, readings, proc.gauges))
    assert [(r["start_ts"], r["closed"]) for r in proc.out] == [(1, True)]
    proc.finish()
    assert [(r["start_ts"], r["n_readings"], r["load1"]) for r in proc.out[1:]] == [(100, 100, 199.0)]


def test_a_summary_takes_only_the_gauges_it_reports():
    proc = TL.SummaryProcessor("vm-a", None)
    readings = [(t, {g: float(t) for g in proc.gauges}) for t in (2, 3)]
    TL._Timeline._apply(proc, block([(1, True, None, None), (9, False, None, None)], readings, proc.gauges))
    assert [(r["first_ts"], r["last_ts"], r["n_samples"], r["peak_load1"]) for r in proc.out] == [(2, 3, 2, 3.0)]
    assert not {"cpu_nice", "swap_free_mb"} & set(proc.gauges)


def test_swap_alerts_take_only_the_swap_gauge():
    readings = [(2, {"swap_used_mb": 5.0}), (3, {"swap_used_mb": 7.0})]
    assert TL.SwapAlertProcessor.gauges == ("swap_used_mb",)
    rows, _ = drive(TL.SwapAlertProcessor, ["ts", "swap_used_mb"], [block([(1, True, None, None)], readings, ("swap_used_mb",))])
    assert rows == [Row(ts=2, swap_used_mb=5.0)]


def test_of_several_polls_at_one_time_the_largest_run_names_the_job():
    polls = [(1, False, None, None), (5, True, None, None), (5, True, "7", "1"), (5, True, "7", "2"), (9, False, None, None)]
    rows, state = drive(TL.SessionProcessor, ["start_ts", "n_polls", "run_id", "run_number"], [block(polls)])
    assert rows == [Row(start_ts=5, n_polls=3, run_id="7", run_number="2")]
    assert state.value is None and state.calls == 1


def lost(poll_rows, reading_rows, silence):
    """Lost jobs by looking at every poll and reading of each VM."""
    out = []
    for vm in {r[0] for r in poll_rows}:
        times = sorted({(r[1], r[2]) for r in poll_rows if r[0] == vm})
        start = last = None
        for t, active in [*times, (dt.datetime.max, False)]:
            if start is not None and (t - last).total_seconds() > silence:
                own = sorted(r for r in reading_rows if r[0] == vm and start <= r[1] <= last + dt.timedelta(seconds=silence))
                same = [r for r in own if r[1] == own[-1][1]]
                out.append((vm, start, last, own[-1][1] if own else None, *([max(r[i] for r in same) for i in (2, 3, 4)] if own else [None] * 3)))
                start = None
            if active:
                start, last = start or t, t
            else:
                start = None
    return sorted(out, key=str)
