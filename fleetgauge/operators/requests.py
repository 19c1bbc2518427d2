"""The job-document endpoint as batch queries: request outcomes and lookups.

Paths are keys into the listing, compared exactly: no trimming, case folding
or resolution of ``.`` and ``..``.  Nothing outside the listing is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.samples import parse_files

OK, PARSE_FAILED, NOT_FOUND = "ok", "parse_failed", "not_found"


def file_outcomes(job_files: DataFrame) -> DataFrame:
    """``path, status`` for every listed file: ``ok`` when it yields sample
    rows, else ``parse_failed`` (empty, header only, odd quote count)."""
    parsed = parse_files(job_files).where("listed")
    return parsed.select(
        "path",
        F.when(~F.col("bad_quote") & (F.size("data_lines") > 0), F.lit(OK))
        .otherwise(F.lit(PARSE_FAILED))
        .alias("status"),
    )


def classify_requests(requests: DataFrame, job_files: DataFrame) -> DataFrame:
    """Every request row with ``status``: ok, parse_failed or not_found.

    One bad file only affects its own requests.  Only requested files are
    parsed.
    """
    outcomes = file_outcomes(job_files.join(requests.select("path").distinct(), on="path", how="left_semi"))
    return requests.join(outcomes, on="path", how="left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit(NOT_FOUND))
    )


def job_status(requests: DataFrame, job_files: DataFrame) -> DataFrame:
    """``path, status`` per distinct requested path (the endpoint's 200, 500, 404)."""
    paths = requests.select("path").distinct()
    return classify_requests(paths, job_files).select("path", "status")


def request_outcomes_daily(requests: DataFrame, job_files: DataFrame) -> DataFrame:
    """Per day and outcome: requests (repeats count) and distinct paths."""
    classed = classify_requests(requests.select("path", "requested_at"), job_files)
    return classed.groupBy(F.to_date("requested_at").alias("day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count_distinct("path").cast("bigint").alias("n_paths"),
    )


def select_job(samples: DataFrame, path: str) -> DataFrame:
    """The samples of one job, by exact path key.  On an archive partitioned
    by date the filter still reaches the Parquet scan as a pushed predicate."""
    return samples.where(F.col("path") == F.lit(path))
