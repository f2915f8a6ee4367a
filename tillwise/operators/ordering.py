"""Operations that follow one global order without sending all rows to one task.

A window with no partition runs in a single task. Instead, rows are range-partitioned
on the order key into a fixed number of buckets (``repartitionByRange`` keeps bucket
ids in key order), each bucket does its own windowed work, and only one row per bucket
crosses bucket boundaries. That boundary table is bounded by the bucket count, not by
the data, which is what makes broadcasting it safe.

The bucketed rows are written once with a reliable checkpoint in the shared
checkpoint folder. Every consumer then reads the same bucket ids (a recomputed range
exchange could draw other bounds), and the lineage is cut so a lost executor only
costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import checkpoint_root

BUCKET = "_bucket"


def default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(df: DataFrame, order_cols: list[str], buckets: int | None = None) -> DataFrame:
    """Range-partition on ``order_cols``, tag each row with its bucket id, checkpoint."""
    n = buckets or default_buckets(df)
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(n, *order_cols).withColumn(BUCKET, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def with_next(df: DataFrame, order_cols: list[str], value_cols: list[str],
              buckets: int | None = None, prefix: str = "next_") -> DataFrame:
    """Add, for every row, the ``value_cols`` of the row that follows it in global order.

    The last row overall gets NULLs. Within a bucket this is ``lead``; the last row of
    a bucket takes the first row of the next non-empty bucket from the boundary table.
    """
    tagged = range_buckets(df, order_cols, buckets)
    order = [F.col(c) for c in order_cols]
    w = Window.partitionBy(BUCKET).orderBy(*order)
    local = tagged.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in value_cols],
                          F.lead(F.lit(1)).over(w).isNull().alias("_last_in_bucket"))
    firsts = (tagged.groupBy(BUCKET)
              .agg(F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order)).alias("_first")))
    # One row per non-empty bucket: ordered in a single small window, then broadcast.
    bound = Window.orderBy(BUCKET)
    boundary = firsts.select(BUCKET, F.lead("_first").over(bound).alias("_following"))
    joined = local.join(F.broadcast(boundary), BUCKET, "left")
    fixes = [F.when(F.col("_last_in_bucket"), F.col(f"_following.{c}")).otherwise(F.col(prefix + c))
             .alias(prefix + c) for c in value_cols]
    keep = [c for c in df.columns]
    return joined.select(*keep, *fixes)


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str], weight: str,
                  buckets: int | None = None, name: str = "running") -> DataFrame:
    """Add the cumulative sum of ``weight`` up to and including each row, per group.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``. Each bucket
    sums locally; per-(bucket, group) totals are then offset by the totals of earlier
    buckets of the same group, a table bounded by buckets plus groups.
    """
    keys = list(group_cols) + list(order_cols)
    tagged = range_buckets(df, keys, buckets)
    part = [BUCKET] + list(group_cols)
    w = (Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum(weight).over(w))
    totals = tagged.groupBy(*part).agg(F.sum(weight).alias("_bucket_total"))
    before = (Window.partitionBy(*group_cols).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, part, "left")
    return out.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name))
