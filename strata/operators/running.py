"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket``, then by ``order``.  Buckets must cut a group
    into parts that one task can sort; only the buckets' sums are put in order
    across a group.  Null groups are a group.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    sums = rows.groupBy(F.col(group).alias("_group"), "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", F.col("_bucket").alias("_at"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_value", "_group", "_at", "_start", "_inside"))
