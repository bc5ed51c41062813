"""Approximate aggregates with stated error bounds.

All of them are mergeable sketches or plain counts, computed with partial
aggregation: each task summarises its rows, and only the summaries move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group: Sequence[str], col: str,
                      relative_sd: float = 0.01, name: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per group (HyperLogLog++).

    ``relative_sd`` is the relative standard deviation of the estimate;
    small counts are exact in the sketch's sparse mode.  A group whose values
    are all NULL estimates 0.

    A sketch takes some 13 KB at a deviation of 1 %, so tasks that met every group would
    need memory for all of them.  Rows are first brought together by group; a group with
    very many rows is still split over several tasks.
    """
    # By a hash, so that Spark may split a large group and merge its sketches later.
    near = df.select(*group, col, F.hash(*group).alias("_near")).hint("rebalance", "_near")
    return near.groupBy(*group).agg(
        F.approx_count_distinct(col, rsd=relative_sd).cast("bigint").alias(name))


def quantile_estimates(df: DataFrame, group: Sequence[str], col: str,
                       quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count ``n`` and values at ``quantiles``
    (Greenwald-Khanna summaries; rank error at most ``n / accuracy``).

    Adds columns ``n`` and ``q0, q1, ...`` in the order of ``quantiles``.
    """
    est = F.percentile_approx(col, list(quantiles), accuracy)
    out = df.filter(F.col(col).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return out.select(*group, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(quantiles))])


def heavy_hitters(df: DataFrame, col: str, share: float, name: str = "count") -> DataFrame:
    """Values of ``col`` on at least ``share`` of all rows, with their counts.

    Counts are exact: a per-value count combined map-side moves one row per
    distinct value and task, which is no more than a sketch would.  NULL is
    not a value.
    """
    total: Column = df.agg(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.filter(F.col(name) >= F.lit(share) * total)
