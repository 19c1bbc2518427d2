"""Reading stalls: jobs whose readings stopped while the runner polled active.

A hand-written timeline covers a reading at the same time as the opening
poll, a reading at the same time as a poll inside a silence, repeated polls
and readings, a reading between jobs, a second silence after recovery, and an
open job that never sends a reading.  The tables are checked against the
reference SQL at a shorter limit, where stalls are frequent."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import polls, ts
from fleetgauge.functions.ordered import carry_forward_columns, position_bucket
from fleetgauge.operators import sessions as S
from fleetgauge.operators.reference_sql import reading_stalls_sql
from fleetgauge.sources.tables import read_table
from oracle import compare

T0 = ts("2026-01-05 00:00:00")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def timeline(spark):
    poll_rows = [("vm", at(t), True, "77", "3") for t in range(0, 205, 5)]
    poll_rows.append(("vm", at(45), True, "77", "3"))  # delivered twice
    poll_rows.append(("vm", at(205), False))
    poll_rows += [("vm", at(t), True) for t in range(300, 405, 5)]
    reading_times = [0, 6, 12, 100, 106, 106, 250]
    readings = spark.createDataFrame(
        [("vm", at(t)) for t in reading_times], "vm_name string, ts timestamp_ntz"
    )
    return polls(spark, poll_rows), readings


def _stalls(timeline, limit_s):
    p, r = timeline
    rows = S.reading_stalls(p, r, limit_s).collect()
    return sorted(
        (
            (x["start_ts"] - T0).total_seconds(),
            None if x["last_reading_ts"] is None else (x["last_reading_ts"] - T0).total_seconds(),
            (x["alert_ts"] - T0).total_seconds(),
            x["silent_s"],
        )
        for x in rows
    )


def test_stalls_are_reported_once_per_silence(timeline):
    assert _stalls(timeline, 30) == [
        (0.0, 12.0, 45.0, 33.0),
        (0.0, 106.0, 140.0, 34.0),
        (300.0, None, 335.0, 35.0),
    ]


def test_limit_is_a_parameter(timeline):
    assert _stalls(timeline, 60) == [
        (0.0, 12.0, 75.0, 63.0),
        (0.0, 106.0, 170.0, 64.0),
        (300.0, None, 365.0, 65.0),
    ]


def test_alerts_name_the_job_file(timeline):
    p, r = timeline
    paths = {x["path"] for x in S.reading_stalls(p, r, 30).collect()}
    assert paths == {"vm/monitoring-77_3_1767571200.csv", "vm/monitoring-20260105_000500.csv"}


def test_carrying_several_columns_matches_one_at_a_time(spark):
    # Made-up rows: two columns with different gaps, over many buckets.
    rows = [("k", i, i if i % 7 == 0 else None, -i if i % 11 == 3 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, a int, b int")
    got = {
        r["seq"]: (r["ca"], r["cb"])
        for r in carry_forward_columns(
            df, ["k"], ["seq"], position_bucket("seq", width=16), {"a": "ca", "b": "cb"}
        ).collect()
    }
    last_a = last_b = None
    for _, i, a, b in rows:
        last_a = a if a is not None else last_a
        last_b = b if b is not None else last_b
        assert got[i] == (last_a, last_b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_reference_sql_at_a_short_limit(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    df = S.reading_stalls(
        read_table(spark, path, "polls"), read_table(spark, path, "probes").select("vm_name", "ts"), 20
    )
    assert df.count() > 0
    problems = compare(df, path, reading_stalls_sql(20))
    assert not problems, "\n".join(problems)
