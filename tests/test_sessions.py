"""Job detection from polls, reading assignment, and the ordered helpers
that keep a hot VM or job spread over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import job_files, polls, ts
from fleetgauge.functions.ordered import (
    carry_forward,
    global_position,
    position_bucket,
    rank_within,
    with_previous,
)
from fleetgauge.operators import catalog as C
from fleetgauge.operators import sessions as S
from fleetgauge.sources.files import listed_files

T0 = ts("2026-01-05 00:00:00")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def sessions_of(spark, flags, gaps=None):
    rows = []
    t = 0.0
    for i, f in enumerate(flags):
        rows.append(("vm", at(t), f == "T"))
        t += (gaps or {}).get(i, 5.0)
    got = S.job_sessions(polls(spark, rows)).orderBy("start_ts").collect()
    out = []
    for r in got:
        start = (r["start_ts"] - T0).total_seconds()
        end = None if r["end_ts"] is None else (r["end_ts"] - T0).total_seconds()
        out.append((start, end))
    return out


@pytest.mark.parametrize(
    "flags, expected",
    [
        ("FFF", []),
        ("TTF", [(0.0, 10.0)]),
        ("FTFTF", [(5.0, 10.0), (15.0, 20.0)]),
        ("FTT", [(5.0, None)]),
    ],
)
def test_edge_triggered_sessions(spark, flags, expected):
    assert sessions_of(spark, flags) == expected


def test_silence_does_not_close_a_job(spark):
    assert sessions_of(spark, "TTF", gaps={0: 3600.0}) == [(0.0, 3605.0)]


def test_run_ids_come_from_the_opening_poll(spark):
    rows = [
        ("vm", at(0), True, None, None),
        ("vm", at(5), True, "123", "4"),
        ("vm", at(10), False),
        ("vm", at(15), True, "900", None),
        ("vm", at(20), False),
        ("vm", at(20), False),
    ]
    named = S.job_ids(S.job_sessions(polls(spark, rows))).orderBy("start_ts").collect()
    assert [(r["run_id"], r["n_polls"], r["job_id"]) for r in named] == [
        (None, 2, "20260105_000000"),
        ("900", 1, f"900__{int(at(15).replace(tzinfo=dt.timezone.utc).timestamp())}"),
    ]


def test_job_start_recovers_start_from_job_path(spark):
    rows = [("vm", at(61.5), True, "77", "3"), ("vm", at(70), False), ("vm2", at(125.25), True), ("vm2", at(130), False)]
    named = S.job_ids(S.job_sessions(polls(spark, rows)))
    files = job_files(spark, [(r["path"], "x") for r in named.collect()])
    starts = {r["path"]: r["job_start"] for r in C.job_start_from_name(listed_files(files)).collect()}
    expected = {r["path"]: r["start_ts"].strftime("%Y-%m-%d %H:%M:%S GMT") for r in named.collect()}
    assert starts == expected


def test_assignment_and_unassigned(spark):
    rows = [("vm", at(0), True), ("vm", at(10), False), ("vm", at(20), True)]
    sessions = S.job_ids(S.job_sessions(polls(spark, rows)))
    readings = spark.createDataFrame(
        [("vm", at(t), f"r{t}") for t in (-1, 0, 3, 9.999, 10, 12, 20, 25)] + [("other", at(1), "x")],
        "vm_name string, ts timestamp_ntz, timestamp string",
    )
    for g in ("cpu_user", "cpu_system", "cpu_idle", "cpu_nice", "memory_used_mb", "memory_free_mb",
              "memory_cached_mb", "load1", "load5", "load15", "swap_used_mb", "swap_free_mb"):
        readings = readings.withColumn(g, F.lit(1.0))
    got = sorted((r["path"][-19:], r["seq"], r["timestamp"]) for r in S.assign_readings_to_jobs(readings, sessions).collect())
    assert got == [
        ("20260105_000000.csv", 0, "r0"),
        ("20260105_000000.csv", 1, "r3"),
        ("20260105_000000.csv", 2, "r9.999"),
        ("20260105_000020.csv", 0, "r20"),
        ("20260105_000020.csv", 1, "r25"),
    ]
    un = {r["vm_name"]: (r["n_unassigned"], r["n_after_close"]) for r in S.unassigned_readings(readings, S.job_sessions(polls(spark, rows))).collect()}
    assert un == {"vm": (3, 2), "other": (1, 0)}


def test_concurrency(spark):
    rows = [
        ("a", at(30), True), ("a", at(150), False),
        ("b", at(60), True), ("b", at(120), False),
        ("c", at(0), True),
    ]
    got = {(r["minute"] - T0).total_seconds(): (r["n_jobs"], r["n_vms"]) for r in S.concurrent_jobs(S.job_sessions(polls(spark, rows))).collect()}
    assert got == {0.0: (1, 1), 60.0: (2, 2), 120.0: (1, 1)}


@pytest.fixture(scope="module")
def ordered_rows(spark):
    # Made-up ordered data: one hot entity across many buckets plus small ones.
    rng = random.Random(5)
    rows = []
    for key, n in (("hot", 3000), ("a", 7), ("b", 1)):
        for i in range(n):
            rows.append((key, i, rng.choice([None, rng.randint(0, 9)])))
    return spark.createDataFrame(rows, "k string, seq bigint, v int"), rows


def test_helpers_match_brute_force(spark, ordered_rows):
    df, rows = ordered_rows
    bucket = position_bucket("seq", width=64)
    by_key = {}
    for k, i, v in rows:
        by_key.setdefault(k, []).append((i, v))

    prev = {(r["k"], r["seq"]): (r["prev_v"], r["has_prev"]) for r in with_previous(df, ["k"], ["seq"], bucket, ["v"]).collect()}
    carried = {(r["k"], r["seq"]): r["c"] for r in carry_forward(df, ["k"], ["seq"], bucket, "v", "c").collect()}
    ranked = {(r["k"], r["seq"]): r["r"] for r in rank_within(df.where("v is not null"), ["k"], ["seq"], bucket, "r").collect()}
    for k, items in by_key.items():
        last = None
        rank = 0
        for j, (i, v) in enumerate(items):
            assert prev[(k, i)] == ((items[j - 1][1], True) if j else (None, False))
            if v is not None:
                last = v
                assert ranked[(k, i)] == rank
                rank += 1
            assert carried[(k, i)] == last

    positions = [r["position"] for r in global_position(df, [F.col("k"), F.col("seq").desc()]).orderBy("position").collect()]
    assert positions == list(range(1, len(rows) + 1))
    first = global_position(df, [F.col("k"), F.col("seq").desc()]).where("position = 1").first()
    assert (first["k"], first["seq"]) == ("a", 6)


def test_run_wall_time(spark):
    # Made-up polls: run 9 on two VMs, run 8 still open, and jobs with no or an empty run id.
    rows = [
        ("vm-a", at(0), True, "9", "1"), ("vm-a", at(5), True, "9", "1"), ("vm-a", at(10), False),
        ("vm-b", at(2), True, "9", "1"), ("vm-b", at(7), True, "9", "1"), ("vm-b", at(17), False),
        ("vm-c", at(0), True, "8"), ("vm-c", at(5), True, "8"),
        ("vm-d", at(0), True), ("vm-d", at(5), False),
        ("vm-e", at(0), True, ""), ("vm-e", at(5), False),
    ]
    got = {r["run_id"]: r.asDict() for r in S.run_wall_time(S.job_ids(S.job_sessions(polls(spark, rows)))).collect()}
    assert set(got) == {"9", "8"}
    nine = got["9"]
    assert (nine["n_jobs"], nine["n_vms"], nine["n_open"], nine["wall_s"]) == (2, 2, 0, 17.0)
    assert (nine["first_start_ts"], nine["last_end_ts"]) == (at(0), at(17))
    assert nine["last_path"] == "vm-b/monitoring-9_1_1767571202.csv"
    eight = got["8"]
    assert (eight["n_open"], eight["last_end_ts"], eight["wall_s"], eight["last_path"]) == (1, None, None, None)


def test_positions_of_many_rows_have_no_gaps_or_repeats(spark):
    rows = spark.range(0, 1_000_000, 1, 16).select(F.xxhash64("id").alias("key"), "id")
    ranked = global_position(rows, [F.col("key").desc(), F.col("id")])
    n, distinct, low, high = ranked.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert (n, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)
    pairs = ranked.where("position <= 3 or position > 999997").orderBy("position").collect()
    assert [r.key for r in pairs] == sorted((r.key for r in pairs), reverse=True)
