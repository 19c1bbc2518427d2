"""Parse capture CSV bodies into job-keyed sample rows.

A capture file is headed CSV written by a shell collector: unquoted, one line
per sample.  Files in the wild carry CRLF endings, blank lines, reordered or
missing columns, quoted numbers, junk values and cut-off last lines, so:

* columns bind by header name, never by position;
* row order is file order, kept as ``seq`` (the 0-based data-line number);
* a file in which any line has an odd number of ``"`` gives no rows at all;
* gauges are typed leniently, so junk never fails a file.

Whole-file bodies are split and exploded inside each task: a file is never
split across tasks, and parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import lenient_number
from fleetgauge.functions.paths import is_listed, vm_from_path
from fleetgauge.functions.text import has_odd_quote_line, non_blank_lines
from fleetgauge.schema import CSV_COLUMNS, GAUGES

TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _csv_fields(line: Column) -> Column:
    return F.transform(F.split(line, ","), _unquote)


def _position(column: str) -> Column:
    """The 0-based place of a column in the file's header, negative without it."""
    return (F.array_position(F.col("header"), F.lit(column)) - 1).cast("int")


def _cell(fields: Column, position: Column) -> Column:
    return F.when(position >= 0, _unquote(F.get(fields, position)))


def parse_files(job_files: DataFrame) -> DataFrame:
    """One row per file with what parsing needs and what validation reports.

    Returns ``path, listed, size_bytes, header (array<string> or null),
    data_lines (array<string>), bad_quote``.  ``header`` is null when the body
    has no non-blank line.
    """
    kept = non_blank_lines(F.col("body"))
    return job_files.select(
        "path",
        is_listed(F.col("path"), F.col("size_bytes")).alias("listed"),
        "size_bytes",
        F.when(F.size(kept) > 0, _csv_fields(F.get(kept, 0))).alias("header"),
        F.when(F.size(kept) > 1, F.slice(kept, 2, F.size(kept) - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("data_lines"),
        has_odd_quote_line(F.col("body")).alias("bad_quote"),
    )


def scan_samples(job_files: DataFrame, previous: Sequence[str] = (), first: bool = False) -> DataFrame:
    """Raw string rows of every listed capture file, bound by header name.

    A file's lines are still together here, so a row can take along what would
    otherwise need a join of all samples with themselves: ``prev_<c>`` of the line
    before for each column of ``previous``, and with ``first`` the first line's
    timestamp as ``first_timestamp``.

    Returns ``path, seq, vm_name`` and the 13 CSV columns as strings.  A column
    missing from the header, or a line too short to reach it, reads as null;
    extra columns are ignored.  Files with an odd quote count on any line, and
    header-only files, give no rows.
    """

    def with_line_before(line: Column, i: Column) -> Column:
        return F.struct(line.alias("own"), F.get("data_lines", i - 1).alias("before"))

    parsed = parse_files(job_files).where(F.col("listed") & ~F.col("bad_quote"))
    positions = parsed.select(
        "path",
        *[_position(c).alias(f"_p_{c}") for c in CSV_COLUMNS],
        *([_cell(F.split(F.get("data_lines", 0), ","), _position("timestamp")).alias("first_timestamp")] if first else []),
        F.posexplode(F.transform("data_lines", with_line_before) if previous else F.col("data_lines")).alias("seq", "line"),
    )
    extra = ["first_timestamp"] if first else []
    line = F.col("line.own") if previous else F.col("line")
    cells = positions.select(
        "path",
        F.col("seq").cast("bigint").alias("seq"),
        vm_from_path(F.col("path")).alias("vm_name"),
        F.split(line, ",").alias("_fields"),
        *([F.split("line.before", ",").alias("_before")] if previous else []),
        *extra,
        *[f"_p_{c}" for c in CSV_COLUMNS],
    )
    # Only the 13 selected fields are unquoted, not every field of the line.
    return cells.select(
        "path",
        "seq",
        "vm_name",
        *[_cell(F.col("_fields"), F.col(f"_p_{c}")).alias(c) for c in CSV_COLUMNS],
        *[_cell(F.col("_before"), F.col(f"_p_{c}")).alias(f"prev_{c}") for c in previous],
        *extra,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` and nothing else into a zone-less
    timestamp; text that is not a valid calendar time gives null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_PATTERN, i).cast("int")

    return F.when(
        text.rlike(TIMESTAMP_PATTERN) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def coerce_samples(raw: DataFrame) -> DataFrame:
    """Type raw sample strings: gauges leniently to doubles, ``ts`` strictly.

    Missing or junk gauges become 0.0 (see
    :func:`fleetgauge.functions.numbers.lenient_number`); ``timestamp`` is
    kept as read and ``ts`` is null when it is not a valid time.  Columns taken
    along from the first line and the one before are typed alike; those of the
    line before are null on a file's first row.
    """
    extra = []
    for name in raw.columns:
        if name == "first_timestamp":
            extra += [F.col(name), parse_timestamp(F.col(name)).alias("first_ts")]
        elif name == "prev_timestamp":
            extra.append(parse_timestamp(F.col(name)).alias("prev_ts"))
        elif name.startswith("prev_"):
            extra.append(F.when(F.col("seq") > 0, lenient_number(F.col(name))).alias(name))
    return raw.select(
        "path",
        "seq",
        "vm_name",
        "timestamp",
        parse_timestamp(F.col("timestamp")).alias("ts"),
        *[lenient_number(F.col(g)).alias(g) for g in GAUGES],
        *extra,
    )


def samples_from_files(job_files: DataFrame, previous: Sequence[str] = (), first: bool = False) -> DataFrame:
    """Typed samples of every listed capture file (scan, then coerce), with what
    :func:`scan_samples` can take along from other lines of the file."""
    return coerce_samples(scan_samples(job_files, previous, first))


def sample_counts(job_files: DataFrame) -> DataFrame:
    """``path, n``: how many samples each listed file holds, without typing them."""
    parsed = parse_files(job_files).where(F.col("listed") & ~F.col("bad_quote"))
    return parsed.select("path", F.size("data_lines").cast("bigint").alias("n"))


def failed_files(job_files: DataFrame) -> DataFrame:
    """Listed files that yield no sample rows: empty after the header, header
    only, or rejected for an odd quote count.  Returns ``path, reason``."""
    parsed = parse_files(job_files).where("listed")
    return parsed.where(F.col("bad_quote") | (F.size("data_lines") == 0)).select(
        "path",
        F.when(F.col("bad_quote"), F.lit("bad_quote"))
        .when(F.col("header").isNull(), F.lit("empty"))
        .otherwise(F.lit("header_only"))
        .alias("reason"),
    )
