"""Session settings the jobs rely on, and the shared folder they write into.

Jobs that write outputs (archives, exports, stream checkpoints) write under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which every
executor can reach and which survives the loss of any one of them.  A local
session without that setting gets a fresh private folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SHARED = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: capture times are zone-less wall clock,
    and epochs and file times render in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, as in tests, a new temporary
    folder is created and registered as the checkpoint folder.  A cluster's
    machines do not share such a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(sc)
    if key not in _LOCAL_SHARED:
        folder = tempfile.mkdtemp(prefix="fleetgauge-")
        sc.setCheckpointDir(folder)
        _LOCAL_SHARED[key] = sc.getCheckpointDir() or folder
    return _LOCAL_SHARED[key].rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/fleetgauge/{job}/run-{uuid.uuid4().hex}"
