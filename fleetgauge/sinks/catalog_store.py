"""A stored job catalog kept current from repeated folder listings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetgauge.operators.catalog import job_catalog
from fleetgauge.sources.files import listed_files

STORED_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("vm_name", T.StringType()),
        T.StructField("job_start", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("mtime", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)
_COLUMNS = [f.name for f in STORED_CATALOG_SCHEMA.fields]


def read_stored_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored catalog, or an empty one when the table does not exist yet."""
    try:
        return spark.read.schema(STORED_CATALOG_SCHEMA).parquet(table_dir).select(*_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_CATALOG_SCHEMA)


def catalog_rows(job_files: DataFrame) -> DataFrame:
    """What the stored catalog should hold for a listing: the catalog record
    of every listed file plus its mtime and size."""
    listed = listed_files(job_files)
    return job_catalog(listed).join(listed.select("path", "mtime", "size_bytes"), on="path").select(
        *_COLUMNS
    )


def catalog_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``path, change``: ``added``, ``updated`` (mtime or size differs) or
    ``removed`` (no longer listed).  Unchanged paths are absent."""
    s = stored.select("path", F.struct("mtime", "size_bytes").alias("old"))
    c = current.select("path", F.struct("mtime", "size_bytes").alias("new"))
    joined = s.join(c, on="path", how="full")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("updated"))
    )
    return joined.select("path", change.alias("change")).where(F.col("change").isNotNull())


def refresh_catalog(spark: SparkSession, job_files: DataFrame, table_dir: str, staging_root: str) -> DataFrame:
    """Merge a new listing into the stored catalog at ``table_dir``.

    Unchanged rows are kept as stored, new and changed files get fresh
    records, and files no longer listed are removed.  When nothing changed,
    the table is left untouched, so a repeat run is a no-op.  Returns the
    table as stored afterwards.
    """
    stored = read_stored_catalog(spark, table_dir)
    current = catalog_rows(job_files)
    changes = catalog_changes(stored, current)
    if changes.limit(1).count() == 0:
        return stored
    changed_paths = changes.select("path")
    merged = stored.join(changed_paths, on="path", how="left_anti").unionByName(
        current.join(changes.where(F.col("change") != "removed").select("path"), on="path", how="left_semi")
    )
    staged = f"{staging_root.rstrip('/')}/catalog-{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staged)
    spark.read.schema(STORED_CATALOG_SCHEMA).parquet(staged).write.mode("overwrite").parquet(table_dir)
    return read_stored_catalog(spark, table_dir)
