"""Load the telemetry tables that a fleet store keeps as Parquet.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads are lazy, so projections and filters of later steps reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

TABLES = ("probes", "polls", "job_files", "archive_samples", "completions", "requests")

# Tables whose rows carry raw text that is expensive to parse.
TEXT_TABLES = ("probes", "job_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Raw capture text costs far more to parse than to move, so a table stored
    in a few large row groups is dealt round-robin across the cluster first.
    A table already in many splits (the normal case at scale) is left as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``; text tables are
    spread for parsing (see :func:`spread`)."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in TEXT_TABLES else df


def read_if_stored(spark: SparkSession, table: str, schema: T.StructType | str, *paths: str) -> DataFrame:
    """The Parquet table at ``table``, or only its parts at ``paths``; no rows
    while nothing is stored there."""
    try:
        return spark.read.schema(schema).option("basePath", table).parquet(*(paths or [table]))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, table: str, column: str, values: Iterable, schema: T.StructType | str) -> DataFrame:
    """The rows of ``table`` whose partition ``column`` has one of ``values``.

    Only those partitions' folders are listed, so the cost does not grow with
    the table.  Values that are not stored give no rows."""
    names = ["__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values]
    if not names:
        return spark.createDataFrame([], schema)
    folders = ",".join(f"/{column}={name}" for name in sorted(names))
    return read_if_stored(spark, table.rstrip("/"), schema, f"{table.rstrip('/')}{{{folders}}}")
