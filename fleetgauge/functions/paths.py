"""Job-file path helpers: base names, VM attribution, job ids and start times.

A job file lives at ``<vm>/monitoring-<id>.csv`` relative to the capture
root.  The id is ``<run id>_<run number>_<epoch seconds>`` when the job was
detected with a CI run id, otherwise the detection time as
``yyyyMMdd_HHmmss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_VM = "unknown"

# A job id that is a detection time: 8 digits, '_', 6 digits.
DATETIME_ID_PATTERN = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$"
# A job id that carries a run id, a run number and a 10-digit epoch second.
RUN_ID_PATTERN = r"^(\d+)_(\d+)_(\d{10})$"
# A run-dated job id whose run number may be missing (``id__epoch``).
RUN_ID_LOOSE_PATTERN = r"^(\d+)_(\d*)_(\d{10})$"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """Text before the last '/'; empty for a file in the root."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_listed(path: Column, size_bytes: Column) -> Column:
    """Whether a file counts as a job capture.

    Its base name starts with ``monitoring-`` and ends with ``.csv``
    (case-sensitive), it is not empty, and no directory on its path starts
    with ``_`` or ``.`` (staging and hidden folders).
    """
    name = base_name(path)
    return (
        name.startswith("monitoring-")
        & name.endswith(".csv")
        & (size_bytes > 0)
        & ~directory(path).rlike(r"(^|/)[_.]")
    )


def vm_from_path(path: Column) -> Column:
    """The first directory of ``path``, or ``unknown`` for a file in the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(
        F.lit(UNKNOWN_VM)
    )


def vm_pool(vm_name: Column) -> Column:
    """The pool a VM belongs to: its name without the last ``-`` part
    (``ci-m4p14-3fa09c21`` is in ``ci-m4p14``).  A name without ``-`` is
    its own pool."""
    prefix = F.regexp_extract(vm_name, r"^(.+)-[^-]*$", 1)
    return F.when(prefix == "", vm_name).otherwise(prefix)


def job_id_from_name(name: Column) -> Column:
    """The job id of a file name: no final ``.csv``, no leading ``monitoring-``."""
    return F.regexp_replace(F.regexp_replace(name, r"\.csv$", ""), r"^monitoring-", "")


def epoch_to_text(epoch_seconds: Column) -> Column:
    """Render epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, zone-free."""
    return F.date_format(
        F.timestamp_add("SECOND", epoch_seconds, epoch_ntz()), "yyyy-MM-dd HH:mm:ss"
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, floored."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def job_start_from_name(name: Column, mtime: Column) -> Column:
    """Date a job from its file name, first rule that fits, plus `` GMT``.

    1. A ``yyyyMMdd_HHmmss`` id: the digits regrouped, without validation, so
       an impossible month survives as text.
    2. A ``digits_digits_epoch`` id with a 10-digit epoch: that second in UTC.
    3. Anything else: the modification time truncated to the second.
    """
    job_id = job_id_from_name(name)
    rendered = (
        F.when(
            job_id.rlike(DATETIME_ID_PATTERN),
            F.regexp_replace(job_id, DATETIME_ID_PATTERN, "$1-$2-$3 $4:$5:$6"),
        )
        .when(
            job_id.rlike(RUN_ID_PATTERN),
            epoch_to_text(F.regexp_extract(job_id, RUN_ID_PATTERN, 3).cast("bigint")),
        )
        .otherwise(F.date_format(mtime, "yyyy-MM-dd HH:mm:ss"))
    )
    return F.concat(rendered, F.lit(" GMT"))


def run_id_from_name(name: Column) -> Column:
    """The CI run id of a run-dated file name, null for other names."""
    job_id = job_id_from_name(name)
    return F.when(
        job_id.rlike(RUN_ID_LOOSE_PATTERN),
        F.regexp_extract(job_id, RUN_ID_LOOSE_PATTERN, 1),
    )
