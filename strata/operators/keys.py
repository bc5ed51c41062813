"""Dense surrogate keys 1..N in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_PART, _POS, _TIE, _OFFSET = "_nr_part", "_nr_pos", "_nr_tie", "_nr_offset"


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str,
                reuse_input: bool = False) -> DataFrame:
    """Add column ``name`` numbering all rows 1 to N, without gaps, in the order
    of ``order_by``.  A column name sorts ascending with NULLs first; a sort
    Column (``desc()``, ...) is used as given.  The new column comes first.

    ``row_number()`` over an unpartitioned window would move every row into one
    task.  Instead the rows are range-partitioned and sorted by the ordering,
    each row is tagged with its partition and position, and that tagged result
    is checkpointed to the session's shared checkpoint folder so that the
    partition contents are fixed.  A second pass counts rows per partition (one
    small row per partition), turns the counts into starting offsets and
    broadcasts them; each key is its partition's offset plus its position.

    Rows that are equal in the whole ordering are interchangeable; an input
    position is added as a last sort key so that even a large group of equal
    rows is spread over several partitions instead of landing in one.

    Range partitioning reads its input twice (once to sample boundaries, once
    to sort).  With ``reuse_input`` the input is cached for the duration, which
    pays off when it is costly to compute (joins) and small enough to keep,
    as for dimensions; a plain scan is cheaper to read twice.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = list(df.columns)
    if reuse_input:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    orders = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    tagged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .orderBy(*orders, F.col(_TIE).asc())
              .select(*cols, F.spark_partition_id().alias(_PART),
                      F.monotonically_increasing_id().alias(_POS)))
    fixed = tagged.checkpoint(eager=True)
    if reuse_input:
        df.unpersist()
    counts = fixed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (fixed.join(F.broadcast(offsets), _PART)
            .select((F.col(_OFFSET) + local + F.lit(1)).cast("bigint").alias(name), *cols))


def next_in_group(df: DataFrame, group: Column, order_by: Sequence[str | Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``group`` in the order
    ``order_by``, NULL for a group's last row (a ``lead`` by one).

    A ``lead`` window puts each group into one task.  Here all rows are
    numbered in the order (group, order_by) with ``number_rows``, and each row
    is joined to the row numbered one higher; the result is kept when that
    row is in the same group (NULL groups count as one group).  The join key
    is unique, so however large a group is, its rows spread evenly.
    """
    keyed = number_rows(df.withColumn("_ng_group", group), ["_ng_group", *order_by], "_ng_rn")
    following = keyed.select((F.col("_ng_rn") - 1).alias("_ng_rn"),
                             F.col("_ng_group").alias("_ng_next_group"),
                             F.col(value).alias("_ng_next_value"))
    joined = keyed.join(following, "_ng_rn", "left")
    same = F.col("_ng_group").eqNullSafe(F.col("_ng_next_group"))
    return joined.select(*df.columns, F.when(same, F.col("_ng_next_value")).alias(name))


def rank_in_group(df: DataFrame, group: str, value: str, name: str,
                  descending: bool = True) -> DataFrame:
    """Add ``name``: the rank of each row within ``group`` by ``value``
    (descending by default, NULLs last): 1 plus the number of rows of the
    group ordered strictly before it; ties share a rank and leave gaps.
    NULL groups form one group.

    Rows are numbered globally in the order (group, value) with
    ``number_rows``; a row's rank is the first number of its value minus the
    first number of its group, plus one.  Both firsts are partial-then-final
    aggregates, so a group holding a large share of the rows is combined
    map-side instead of being ranked in one task.
    """
    sort = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    keyed = number_rows(df, [group, sort], "_rk_rn")
    firsts = (keyed.groupBy(F.col(group).alias("_rk_g"), F.col(value).alias("_rk_v"))
              .agg(F.min("_rk_rn").alias("_rk_value_first")))
    starts = keyed.groupBy(F.col(group).alias("_rk_g2")).agg(F.min("_rk_rn").alias("_rk_start"))
    out = keyed.join(firsts, F.col(group).eqNullSafe(F.col("_rk_g"))
                     & F.col(value).eqNullSafe(F.col("_rk_v")), "left")
    out = out.join(starts, F.col(group).eqNullSafe(F.col("_rk_g2")), "left")
    return out.select(*df.columns,
                      (F.col("_rk_value_first") - F.col("_rk_start") + 1).cast("int").alias(name))
