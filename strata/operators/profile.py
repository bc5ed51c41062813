"""Describe the columns of a table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVIATION = 0.02


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``position`` from 1, ``data_type``,
    ``row_count``, ``null_count`` and ``distinct_est``.

    The number of distinct values comes from a sketch of fixed size (HyperLogLog++ with a
    standard deviation of 2 %); nulls do not count, and text is compared exactly.  The
    sketches are merged, so the table is read once and its rows are never shuffled.
    """
    columns = [(f"`{f.name}`", f.name, f.dataType.simpleString()) for f in df.schema.fields]
    facts = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(column).alias("known"), F.approx_count_distinct(column, DEVIATION).alias("distinct")
                 ).alias(f"c{i}") for i, (column, _, _) in enumerate(columns)])
    described = [F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                          F.lit(kind).alias("data_type"), F.col("rows").alias("row_count"),
                          (F.col("rows") - F.col(f"c{i}.known")).alias("null_count"),
                          F.col(f"c{i}.distinct").alias("distinct_est"))
                 for i, (_, name, kind) in enumerate(columns)]
    return facts.select(F.explode(F.array(*described)).alias("c")).select("c.*")
