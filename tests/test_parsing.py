"""Listing, header-bound parsing and lenient typing of capture files."""

from __future__ import annotations

import time
import pytest
from pyspark.sql import functions as F

from builders import HEADER, job_files, ts
from fleetgauge.functions.numbers import lenient_number
from fleetgauge.functions.text import field, last_non_blank_line
from fleetgauge.operators import catalog as C
from fleetgauge.operators.requests import job_status
from fleetgauge.operators.validation import file_validation_report
from fleetgauge.sources.files import listed_files
from fleetgauge.sources.samples import failed_files, samples_from_files, scan_samples

ROW = "2025-06-01 10:00:00,1.20,0.80,0.40,0,4096,10240,2048,1.20,0.80,0.40,0.00,0.00"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5),
        (".5", 0.5),
        ("1e3", 1000.0),
        (" 7", 7.0),
        ("12abc", 12.0),
        ("-3.5M", -3.5),
        ("1_000", 1000.0),
        ("85.00%", 85.0),
        (None, 0.0),
        ("", 0.0),
        ("abc", 0.0),
        ("NaN", 0.0),
        ("Infinity", 0.0),
        ("n/a", 0.0),
        ("-", 0.0),
    ],
)
def test_lenient_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_number(F.col("t")).alias("v")).first()["v"] == expected


def test_listing_rules(spark):
    files = job_files(
        spark,
        [
            ("vm-a/monitoring-20250601_095958.csv", HEADER + "\n" + ROW + "\n"),
            ("monitoring-20250601_080000.csv", HEADER + "\n" + ROW + "\n"),
            ("vm-a/archive/monitoring-1_2_1748772000.csv", HEADER + "\n" + ROW + "\n"),
            ("vm a+bé/monitoring-data.csv", HEADER + "\n" + ROW + "\n"),
            ("vm-a/notes.csv", "owner,team\n"),
            ("vm-a/monitoring-x.csv.bak", HEADER + "\n"),
            ("README.md", "# notes\n"),
            ("_staging/monitoring-1.csv", HEADER + "\n" + ROW + "\n"),
            ("vm-b/.hidden/monitoring-2.csv", HEADER + "\n" + ROW + "\n"),
            ("vm-b/monitoring-empty1.csv", ""),
        ],
    )
    listed = {r["path"]: r for r in listed_files(files).collect()}
    assert set(listed) == {
        "vm-a/monitoring-20250601_095958.csv",
        "monitoring-20250601_080000.csv",
        "vm-a/archive/monitoring-1_2_1748772000.csv",
        "vm a+bé/monitoring-data.csv",
    }
    vms = {r["path"]: r["vm_name"] for r in C.vm_from_path(listed_files(files)).collect()}
    assert vms["monitoring-20250601_080000.csv"] == "unknown"
    assert vms["vm-a/archive/monitoring-1_2_1748772000.csv"] == "vm-a"
    assert vms["vm a+bé/monitoring-data.csv"] == "vm a+bé"


def test_job_start_rules(spark):
    mtime = ts("2025-06-02 03:04:05.678")
    names = {
        "vm-a/monitoring-20250601_095958.csv": "2025-06-01 09:59:58 GMT",
        "vm-a/deep/monitoring-77_3_1748772000.csv": "2025-06-01 10:00:00 GMT",
        "vm-a/monitoring-20251399_250000.csv": "2025-13-99 25:00:00 GMT",
        "vm-a/monitoring-data.csv": "2025-06-02 03:04:05 GMT",
        "vm-a/monitoring-77__1748772000.csv": "2025-06-02 03:04:05 GMT",
        "vm-a/monitoring-77_3_174877200.csv": "2025-06-02 03:04:05 GMT",
    }
    files = job_files(spark, [(p, HEADER + "\n", mtime) for p in names])
    got = {r["path"]: r["job_start"] for r in C.job_start_from_name(listed_files(files)).collect()}
    assert got == names


def test_catalog_label_and_order(spark):
    files = job_files(
        spark,
        [
            ("vm-b/monitoring-20250601_095958.csv", HEADER + "\n"),
            ("vm-a/monitoring-20250601_095958.csv", HEADER + "\n"),
            ("vm-a/monitoring-20251399_250000.csv", HEADER + "\n"),
        ],
    )
    ranked = C.jobs_newest_first(C.job_catalog(listed_files(files))).orderBy("position").collect()
    assert [r["path"] for r in ranked] == [
        "vm-a/monitoring-20251399_250000.csv",
        "vm-b/monitoring-20250601_095958.csv",
        "vm-a/monitoring-20250601_095958.csv",
    ]
    assert [r["position"] for r in ranked] == [1, 2, 3]
    assert ranked[1]["label"] == "[vm-b] monitoring-20250601_095958.csv (2025-06-01 09:59:58 GMT)"


def test_binding_by_header_name(spark):
    body = (
        "cpu_system,timestamp,extra,cpu_user\r\n"
        "\r\n"
        '"2.5",2025-06-01 10:00:00,x,"85.00"\r\n'
        "3.0,2025-06-01 10:00:06\r\n"
    )
    files = job_files(spark, [("vm/monitoring-20250601_100000.csv", body)])
    raw = scan_samples(files).orderBy("seq").collect()
    assert [r["seq"] for r in raw] == [0, 1]
    assert raw[0]["cpu_system"] == "2.5" and raw[0]["cpu_user"] == "85.00"
    assert raw[1]["cpu_user"] is None
    assert raw[0]["memory_used_mb"] is None
    typed = samples_from_files(files).orderBy("seq").collect()
    assert typed[0]["cpu_user"] == 85.0 and typed[0]["swap_free_mb"] == 0.0
    assert typed[1]["cpu_user"] == 0.0
    assert str(typed[1]["ts"]) == "2025-06-01 10:00:06"


def test_bad_files_give_no_rows(spark):
    files = job_files(
        spark,
        [
            ("vm/monitoring-1_1_1748772000.csv", HEADER + "\n"),
            ("vm/monitoring-2_1_1748772000.csv", HEADER + '\n2025-06-01 10:00:00,"1.0,2\n'),
            ("vm/monitoring-3_1_1748772000.csv", HEADER + "\n" + ROW + "\n"),
            ("vm/monitoring-4_1_1748772000.csv", "\n\n"),
        ],
    )
    assert {r["path"] for r in samples_from_files(files).collect()} == {"vm/monitoring-3_1_1748772000.csv"}
    failed = {r["path"]: r["reason"] for r in failed_files(files).collect()}
    assert failed == {
        "vm/monitoring-1_1_1748772000.csv": "header_only",
        "vm/monitoring-2_1_1748772000.csv": "bad_quote",
        "vm/monitoring-4_1_1748772000.csv": "empty",
    }
    report = {r["path"]: r for r in file_validation_report(files).collect()}
    assert report["vm/monitoring-2_1_1748772000.csv"]["status"] == "bad_quote"
    assert report["vm/monitoring-3_1_1748772000.csv"]["n_rows"] == 1
    assert report["vm/monitoring-4_1_1748772000.csv"]["missing_columns"] == []


def test_invalid_timestamps_are_null(spark):
    body = HEADER + "\n" + "\n".join(
        [
            "2025-13-01 10:00:00,1,1,1,0,1,1,1,1,1,1,0,0",
            "2025-06-01 10:00:60,1,1,1,0,1,1,1,1,1,1,0,0",
            "2025-06-01T10:00:00,1,1,1,0,1,1,1,1,1,1,0,0",
            ",1,1,1,0,1,1,1,1,1,1,0,0",
            "2025-06-01 10:00:59,1,1,1,0,1,1,1,1,1,1,0,0",
        ]
    )
    files = job_files(spark, [("vm/monitoring-20250601_100000.csv", body)])
    got = [r["ts"] for r in samples_from_files(files).orderBy("seq").collect()]
    assert got[:4] == [None, None, None, None]
    assert str(got[4]) == "2025-06-01 10:00:59"


def test_request_paths_are_exact_keys(spark):
    files = job_files(
        spark,
        [
            ("vm/monitoring-20250601_100000.csv", HEADER + "\n" + ROW + "\n"),
            ("vm/monitoring-20250601_110000.csv", HEADER + "\n"),
        ],
    )
    requests = spark.createDataFrame(
        [
            ("vm/monitoring-20250601_100000.csv", ts("2025-06-02 00:00:00")),
            ("vm/monitoring-20250601_100000.csv", ts("2025-06-02 00:00:01")),
            ("./vm/monitoring-20250601_100000.csv", ts("2025-06-02 00:00:02")),
            ("VM/monitoring-20250601_100000.csv", ts("2025-06-02 00:00:03")),
            ("vm/monitoring-20250601_100000.csv ", ts("2025-06-02 00:00:04")),
            ("../vm/monitoring-20250601_100000.csv", ts("2025-06-02 00:00:05")),
            ("vm/monitoring-20250601_110000.csv", ts("2025-06-02 00:00:06")),
        ],
        "path string, requested_at timestamp_ntz",
    )
    got = {r["path"]: r["status"] for r in job_status(requests, files).collect()}
    assert got == {
        "vm/monitoring-20250601_100000.csv": "ok",
        "./vm/monitoring-20250601_100000.csv": "not_found",
        "VM/monitoring-20250601_100000.csv": "not_found",
        "vm/monitoring-20250601_100000.csv ": "not_found",
        "../vm/monitoring-20250601_100000.csv": "not_found",
        "vm/monitoring-20250601_110000.csv": "parse_failed",
    }


def test_a_line_of_many_quotes_does_not_harm_other_files(spark):
    good = HEADER + "\n2025-06-01 10:00:00,1,1,98,0,1,1,1,1,1,1,0,0\n"
    quoted = ",".join(['"1"'] * 20_000)
    files = [("vm-a/monitoring-1.csv", good), ("vm-b/monitoring-2.csv", f"{good}{quoted}\n"), ("vm-c/monitoring-3.csv", f'{good}{quoted},"\n')]
    rows = samples_from_files(job_files(spark, files)).groupBy("vm_name").count().collect()
    assert {r.vm_name: r["count"] for r in rows} == {"vm-a": 1, "vm-b": 2}


def test_a_long_run_of_spaces_in_tool_output_takes_linear_time(spark):
    # Made-up output: two fields that are 400,000 spaces apart.
    wide = F.concat(F.lit("head\na"), F.repeat(F.lit(" "), F.col("n").cast("int")), F.lit("b \n"))
    begun = time.monotonic()
    last = last_non_blank_line(wide)
    row = spark.range(400_000, 400_001).toDF("n").select(field(last, -1).alias("x"), field(last, -2).alias("y"), field(last, 2).alias("z")).first()
    assert tuple(row) == ("b", "a", "b")
    assert time.monotonic() - begun < 20
