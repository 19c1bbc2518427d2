"""Validation of every file in a capture folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.schema import CSV_COLUMNS
from fleetgauge.sources.samples import parse_files

NOT_LISTED, EMPTY, BAD_QUOTE, HEADER_ONLY, OK = (
    "not_listed",
    "empty",
    "bad_quote",
    "header_only",
    "ok",
)


def file_validation_report(job_files: DataFrame) -> DataFrame:
    """One row per file: is it listed, does it parse, how does its header
    depart from the 13 standard columns.

    ``path, listed, status, n_rows, missing_columns, extra_columns``.  Status is
    ``not_listed``, ``empty`` (no bytes or no header), ``bad_quote`` (a line
    with an odd number of quotes), ``header_only`` or ``ok``; ``n_rows`` is the
    number of sample rows the file yields.
    """
    standard = F.array(*[F.lit(c) for c in CSV_COLUMNS])
    parsed = parse_files(job_files)
    status = (
        F.when(~F.col("listed"), F.lit(NOT_LISTED))
        .when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit(EMPTY))
        .when(F.col("bad_quote"), F.lit(BAD_QUOTE))
        .when(F.size("data_lines") == 0, F.lit(HEADER_ONLY))
        .otherwise(F.lit(OK))
    )
    no_header = F.col("status").isin(NOT_LISTED, EMPTY)
    empty = F.array().cast("array<string>")
    return parsed.withColumn("status", status).select(
        "path",
        "listed",
        "status",
        F.when(F.col("status") == OK, F.size("data_lines")).otherwise(0).cast("bigint").alias("n_rows"),
        F.when(no_header, empty)
        .otherwise(F.filter(standard, lambda c: ~F.array_contains(F.col("header"), c)))
        .alias("missing_columns"),
        F.when(no_header, empty)
        .otherwise(F.filter(F.col("header"), lambda c: ~F.array_contains(standard, c)))
        .alias("extra_columns"),
    )
