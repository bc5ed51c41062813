"""Sweep over validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uneven_cover(rows: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """The runs of days that no interval of a group covers, or two or more do.

    An interval covers the days from ``start`` to ``end``, both included, without end if
    ``end`` is null; it covers none if ``start`` is null or after ``end``.  Examined are
    all days from the group's earliest ``start`` on.  Returns ``group``, ``issue`` (``gap``
    or ``overlap``), ``from_date``, ``to_date`` (null: without end) and ``versions``, the
    number of intervals that cover a day of the run.  Null groups are one group.

    A sweep adds up what starts and ends on each day; only days on which something
    happens are looked at, so even a group of very many intervals has few rows to sort.
    """
    covers = F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start)))

    def event(day, starts, ends):
        return F.struct(day.alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    events = rows.filter(F.col(start).isNotNull()).select(group, F.explode(F.concat(
        F.array(event(F.col(start), 0, 0)),  # The examined days begin here, covered or not.
        F.when(covers, F.array(event(F.col(start), 1, 0))).otherwise(F.array().cast(
            "array<struct<day:date,starts:int,ends:int>>")),
        F.when(covers & F.col(end).isNotNull(), F.array(event(F.date_add(end, 1), 0, 1))).otherwise(F.array().cast(
            "array<struct<day:date,starts:int,ends:int>>")))).alias("event"))
    days = events.groupBy(group, "event.day").agg(F.sum("event.starts").alias("starts"), F.sum("event.ends").alias("ends"))
    in_order = Window.partitionBy(group).orderBy("day")
    # 0: gap, 1: covered once, 2: overlap.
    level = F.least(F.sum(F.col("starts") - F.col("ends")).over(in_order), F.lit(2))
    days = days.withColumn("cover", F.sum(F.col("starts") - F.col("ends")).over(in_order)).withColumn("level", level)
    changes = F.when(F.col("level").eqNullSafe(F.lag("level").over(in_order)), 0).otherwise(1)
    days = days.withColumn("change", changes).withColumn("run", F.sum("change").over(in_order))
    runs = days.groupBy(group, "run", "level").agg(
        F.min("day").alias("from_date"),
        # Those that cover the first day, and those that start later.
        F.sum(F.when(F.col("change") == 1, F.col("cover")).otherwise(F.col("starts"))).alias("versions"))
    following = Window.partitionBy(group).orderBy("run")
    runs = runs.withColumn("to_date", F.date_sub(F.lead("from_date").over(following), 1))
    return runs.filter("level != 1").select(
        group, F.when(F.col("level") == 0, "gap").otherwise("overlap").alias("issue"), "from_date", "to_date",
        F.when(F.col("level") == 0, 0).otherwise(F.col("versions")).cast("bigint").alias("versions"))
