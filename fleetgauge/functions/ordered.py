"""Ordered per-entity computations that stay parallel when one entity is hot.

Telemetry is ordered per VM (polls, probes) or per job (samples).  A plain
``Window.partitionBy(vm).orderBy(ts)`` sends every row of one VM to a single
task; a long-lived host that holds a large share of the fleet's rows would then
serialise the whole job.  These helpers window within ``keys + bucket`` (a day
of polls, a block of sample positions), which bounds every window partition
by the sampling rate, and then repair the first row of each bucket from a
small per-bucket summary.  The summary has one row per entity and bucket, so
its own window is cheap; joining it back is a shuffle join that adaptive
execution turns into a broadcast once it has measured the summary's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.session import run_dir

_BUCKET = "_bucket"


def day_bucket(ts: str = "ts") -> Column:
    """A bucket per calendar day of ``ts``: a VM polls at most 17,280 times a day."""
    return F.to_date(F.col(ts))


def position_bucket(seq: str = "seq", width: int = 8192) -> Column:
    """A bucket per ``width`` consecutive sample positions of a job."""
    return F.floor(F.col(seq) / F.lit(width)).cast("bigint")


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<value>``: the value of the row before, within ``keys`` in
    ``order``.  The first row of an entity gets nulls.

    Also adds ``has_prev`` (false on an entity's first row), so that a null
    previous value can be told apart from no previous row.
    """
    keys = list(keys)
    part = [*keys, _BUCKET]
    staged = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    local = staged.withColumn("_first_in_bucket", F.lag(F.lit(True)).over(w).isNull())
    for v in values:
        local = local.withColumn(prefix + v, F.lag(F.col(v)).over(w))

    # Summarise the windowed rows: they are already partitioned by the bucket.
    last_of_bucket = local.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = last_of_bucket.select(
        *part,
        F.lag("_last").over(wb).alias("_carry"),
        F.lag(F.lit(True)).over(wb).isNotNull().alias("_bucket_has_prev"),
    )
    out = local.join(carried, on=part, how="left")
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_first_in_bucket"), F.col("_carry")[v]).otherwise(F.col(prefix + v)),
        )
    out = out.withColumn(
        "has_prev", ~F.col("_first_in_bucket") | F.coalesce(F.col("_bucket_has_prev"), F.lit(False))
    )
    return out.drop(_BUCKET, "_first_in_bucket", "_carry", "_bucket_has_prev")


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in a total ``order``.

    A range-partitioned sort puts rows in order across partitions; each row's
    position is its index within its partition plus the row count of all
    earlier partitions.  The count table has one row per partition, so it is
    broadcast; no step gathers the rows themselves into one task.

    The sorted rows are written once to the shared folder with their places.
    Two runs of the sort may cut the partitions at different rows, so counts
    and places must come from the same one.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "positions")
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged.write.parquet(folder)
    tagged = spark.read.schema(tagged.schema).parquet(folder)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), on="_pid", how="left")
        .withColumn(out, (local + F.col("_offset") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "seq",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` in ``order``.

    Rows are numbered within ``keys + bucket``; each bucket is then offset by
    the row count of the entity's earlier buckets, taken from a per-bucket
    count table.  Buckets must follow ``order`` (a later bucket never holds an
    earlier row).
    """
    keys = list(keys)
    part = [*keys, _BUCKET]
    staged = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(w) - 1)
    counts = local.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    wb = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, on=part, how="left")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop(_BUCKET, "_local", "_offset")
    )


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, within
    ``keys`` in ``order`` (a forward fill across the entity's whole history)."""
    return carry_forward_columns(df, keys, order, bucket, {value: out})


def carry_forward_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    outputs: dict[str, str],
) -> DataFrame:
    """:func:`carry_forward` for several columns at once (``{value: out}``),
    in one windowed pass, one per-bucket summary and one join."""
    keys = list(keys)
    part = [*keys, _BUCKET]
    staged = df.withColumn(_BUCKET, bucket)
    w = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.select(
        "*", *[F.last(F.col(v), ignorenulls=True).over(w).alias(o) for v, o in outputs.items()]
    )
    last_of_bucket = local.groupBy(*part).agg(
        *[
            F.max_by(F.col(v), F.when(F.col(v).isNotNull(), _order_struct(order))).alias(f"_last_{o}")
            for v, o in outputs.items()
        ]
    )
    wb = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = last_of_bucket.select(
        *part,
        *[F.last(f"_last_{o}", ignorenulls=True).over(wb).alias(f"_carry_{o}") for o in outputs.values()],
    )
    joined = local.join(carried, on=part, how="left")
    for o in outputs.values():
        joined = joined.withColumn(o, F.coalesce(F.col(o), F.col(f"_carry_{o}")))
    return joined.drop(_BUCKET, *[f"_carry_{o}" for o in outputs.values()])
