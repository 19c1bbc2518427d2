"""Writers round-trip: CSV export, the archive upsert, the stored catalog
and the capture-folder reader."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from builders import HEADER, job_files, ts
from fleetgauge.sinks import archive as A
from fleetgauge.sinks.catalog_store import read_stored_catalog, refresh_catalog
from fleetgauge.sources.files import list_capture_folder, listed_files, read_capture_folder
from fleetgauge.sources.samples import samples_from_files


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex}")


def two_jobs(spark, second_rows=3):
    a = HEADER + "\n" + "\n".join(
        f"2025-06-01 10:00:{i * 6:02d},{i}.125,2.5,90,0,{1000 + i},2000,300,1.25,1.5,1.75,0,0" for i in range(5)
    )
    b = HEADER + "\n" + "\n".join(
        f"2025-06-02 08:00:{i * 6:02d},1,1,98,0,500,500,500,15.5,1,1,12.5,3" for i in range(second_rows)
    )
    return job_files(
        spark,
        [("vm-a/monitoring-20250601_100000.csv", a), ("vm-b/monitoring-20250602_080000.csv", b)],
    )


def test_archive_upsert_laws(spark, tmp_path):
    archive_dir = fresh(tmp_path, "archive")
    staging = fresh(tmp_path, "staging")
    first = samples_from_files(two_jobs(spark, second_rows=3))
    A.initialise_archive(spark, A.with_job_date(first), archive_dir)

    # A longer copy of job b replaces the old one whole.
    longer = samples_from_files(two_jobs(spark, second_rows=6)).where(F.col("path").startswith("vm-b"))
    after = sorted(A.publish_jobs(spark, longer, archive_dir, staging).collect())
    counts = {}
    for r in after:
        counts[r["path"]] = counts.get(r["path"], 0) + 1
    assert counts == {"vm-a/monitoring-20250601_100000.csv": 5, "vm-b/monitoring-20250602_080000.csv": 6}

    # Publishing the same batch again changes nothing.
    again = sorted(A.publish_jobs(spark, longer, archive_dir, staging).collect())
    assert again == after

    # A shorter copy shrinks the job instead of leaving old tail rows.
    shorter = samples_from_files(two_jobs(spark, second_rows=2)).where(F.col("path").startswith("vm-b"))
    shrunk = sorted(A.publish_jobs(spark, shorter, archive_dir, staging).collect())
    assert sum(r["path"].startswith("vm-b") for r in shrunk) == 2
    assert sum(r["path"].startswith("vm-a") for r in shrunk) == 5

    # An empty batch leaves the archive as it is.
    empty = sorted(A.publish_jobs(spark, shorter.limit(0), archive_dir, staging).collect())
    assert empty == shrunk
    dates = {str(r["job_date"]) for r in empty}
    assert dates == {"2025-06-01", "2025-06-02"}


def test_catalog_refresh(spark, tmp_path):
    table = fresh(tmp_path, "catalog")
    staging = fresh(tmp_path, "staging")
    v1 = job_files(
        spark,
        [
            ("vm-a/monitoring-20250601_100000.csv", HEADER + "\n", ts("2025-06-01 10:05:00")),
            ("vm-b/monitoring-data.csv", HEADER + "\n", ts("2025-06-01 11:00:00")),
        ],
    )
    first = refresh_catalog(spark, v1, table, staging)
    assert first.count() == 2
    v2 = job_files(
        spark,
        [
            ("vm-a/monitoring-20250601_100000.csv", HEADER + "\nmore\n", ts("2025-06-01 10:09:00")),
            ("vm-c/monitoring-20250603_000000.csv", HEADER + "\n", ts("2025-06-03 00:01:00")),
        ],
    )
    second = refresh_catalog(spark, v2, table, staging)
    got = {r["path"]: r["size_bytes"] for r in second.collect()}
    assert got == {
        "vm-a/monitoring-20250601_100000.csv": len(HEADER) + 6,
        "vm-c/monitoring-20250603_000000.csv": len(HEADER) + 1,
    }
    files_before = sorted(os.listdir(table))
    third = refresh_catalog(spark, v2, table, staging)
    assert sorted(os.listdir(table)) == files_before
    assert sorted(third.collect()) == sorted(read_stored_catalog(spark, table).collect())


def test_capture_folder_reader(spark, tmp_path):
    root = tmp_path / f"captures-{uuid.uuid4().hex}"
    body = HEADER + "\n2025-06-01 10:00:00,1,1,98,0,1,1,1,1,1,1,0,0\n"
    for rel in ["vm a+bé/monitoring-20250601_100000.csv", "vm-b/deep/monitoring-77_3_1748772000.csv",
                "_staging/monitoring-20250601_100000.csv", "vm-c/notes.csv"]:
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body if rel.endswith(".csv") else "x", encoding="utf-8")
    (root / "vm-d").mkdir()
    (root / "vm-d" / "monitoring-empty.csv").write_text("", encoding="utf-8")
    listing = {r["path"] for r in listed_files(read_capture_folder(spark, str(root))).collect()}
    assert listing == {"vm a+bé/monitoring-20250601_100000.csv", "vm-b/deep/monitoring-77_3_1748772000.csv"}
    meta = {r["path"] for r in list_capture_folder(spark, str(root) + "/").collect()}
    assert "vm a+bé/monitoring-20250601_100000.csv" in meta
    samples = samples_from_files(read_capture_folder(spark, str(root)))
    assert {r["vm_name"] for r in samples.collect()} == {"vm a+bé", "vm-b"}


def test_publishing_leaves_other_dates_as_they_are(spark, tmp_path):
    archive_dir, staging = fresh(tmp_path, "archive"), fresh(tmp_path, "staging")
    A.initialise_archive(spark, A.with_job_date(samples_from_files(two_jobs(spark))), archive_dir)
    untouched = sorted(os.listdir(f"{archive_dir}/job_date=2025-06-01"))
    moved = HEADER + "\n2025-06-09 08:00:00,1,1,98,0,500,500,500,15.5,1,1,12.5,3\n"
    batch = samples_from_files(job_files(spark, [("vm-b/monitoring-20250602_080000.csv", moved)]))
    after = A.publish_jobs(spark, batch, archive_dir, staging)
    counts = {str(r.job_date): r["count"] for r in after.groupBy("job_date").count().collect()}
    assert counts == {"2025-06-01": 5, "2025-06-09": 1}
    assert sorted(os.listdir(f"{archive_dir}/job_date=2025-06-01")) == untouched


def test_publishing_reads_only_the_dates_of_its_jobs(spark, tmp_path):
    archive_dir, staging = fresh(tmp_path, "archive"), fresh(tmp_path, "staging")
    A.initialise_archive(spark, A.with_job_date(samples_from_files(two_jobs(spark))), archive_dir)
    # A date that cannot be read, made for the test, does not hinder jobs of other dates.
    with open(f"{archive_dir}/job_date=2025-06-01/part-broken.parquet", "w") as broken:
        broken.write("not a table")
    untimed = HEADER + "\nno time,1,1,98,0,500,500,500,15.5,1,1,12.5,3\n"
    for body in (untimed, untimed, two_jobs(spark).where("path like 'vm-b%'").first().body):
        A.replace_jobs(spark, samples_from_files(job_files(spark, [("vm-b/monitoring-20250602_080000.csv", body)])), archive_dir, staging)
    dates = {d: len([f for f in os.listdir(f"{archive_dir}/{d}") if f.endswith(".parquet")]) for d in os.listdir(archive_dir) if "=" in d}
    assert set(dates) == {"job_date=2025-06-01", "job_date=2025-06-02", "job_date=__HIVE_DEFAULT_PARTITION__"}
    rows = spark.read.parquet(f"{archive_dir}/job_date=2025-06-02")
    assert rows.count() == 3
    assert spark.read.parquet(f"{archive_dir}/job_date=__HIVE_DEFAULT_PARTITION__").count() == 0
