"""Version histories: validity ranges and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import next_in_group

EARLIEST = "0001-01-01"


def close_validity_ranges(df: DataFrame, group_key: Column, start: str, tiebreak: str,
                          end: str) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start`` in its group.

    Versions are ordered by ``start`` (NULLs first) and then ``tiebreak``; the
    last version of a group gets a NULL end, meaning current.  Any existing
    ``end`` value is replaced.  Two versions starting on the same day give the
    earlier one an end before its start, which the date-order check reports.

    The next version is found with ``next_in_group`` (a distributed lead), so
    a key with a very large number of versions is not handled by one task.
    """
    cols = [c for c in df.columns if c != end]
    with_next = next_in_group(df.select(*cols), group_key, [start, tiebreak], start, "_next_start")
    out = with_next.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")
    return out.select(*df.columns) if end in df.columns else out


def valid_version_join(events: DataFrame, versions: DataFrame, event_key: Column,
                       version_key: Column, event_time: Column, start: Column,
                       end: Column) -> DataFrame:
    """Left-join each event to the versions valid at its time.

    A version matches when the keys are equal, ``start <= event_time`` and
    ``end`` is NULL or ``end >= event_time``.  Events without a valid version,
    or without a time, keep one row with NULL version columns; overlapping
    versions give one row each.  The equality lets Spark hash- or
    broadcast-partition the join; the range test is a join condition.
    """
    cond = ((event_key == version_key) & (start <= event_time)
            & (end.isNull() | (end >= event_time)))
    return events.join(versions, cond, "left")


def as_of_ranges(versions: DataFrame, key: str, start: str, order: str, value: str) -> DataFrame:
    """The ``value`` that counts on each day: ranges ``begins`` to ``ends`` that cover all
    days exactly once per ``key``, the last one without end (null).

    On a day counts the greatest version by ``order`` that has started by then; a null
    ``start`` always has.  Before the first start counts the least version.  ``order`` and
    ``value`` must not repeat within a key.  What starts on the same day is reduced first,
    so a key has no more rows to sort than days.
    """
    version = F.struct(order, value)
    days = versions.withColumn("_day", F.coalesce(start, F.lit(EARLIEST).cast("date"))).groupBy(key, "_day").agg(
        F.max(version).alias("_last"), F.min(version).alias("_first"))
    in_order = Window.partitionBy(key).orderBy("_day")
    ranges = days.select(key, F.max("_last").over(in_order)[value].alias(value), F.col("_day").alias("begins"),
                         F.date_sub(F.lead("_day").over(in_order), 1).alias("ends"))
    before = days.groupBy(key).agg(F.min("_first")[value].alias(value), F.min("_day").alias("_day")).filter(
        F.col("_day") > F.lit(EARLIEST).cast("date"))
    return ranges.unionByName(before.select(
        key, value, F.lit(EARLIEST).cast("date").alias("begins"), F.date_sub("_day", 1).alias("ends")))
