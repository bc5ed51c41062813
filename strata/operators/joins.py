"""Lookup joins that keep every left row and stay balanced under skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def left_lookup(left: DataFrame, right: DataFrame, condition: Column,
                split_hot_right: bool = False) -> DataFrame:
    """Left outer join: every left row survives, once per matching right row,
    or once with NULL right columns when nothing matches.

    The join algorithm is left to Spark: adaptive execution broadcasts the
    right side when its measured size is below the broadcast threshold and
    otherwise sort-merges, splitting oversized left partitions.

    A left outer join can only split the left side.  With ``split_hot_right``
    the join is written as an inner join, which can split either side, plus
    an anti join for the unmatched left rows; use it when one right key may
    repeat on a large share of the right rows.
    """
    if not split_hot_right:
        return left.join(right, condition, "left")
    matched = left.join(right, condition, "inner")
    unmatched = left.join(right, condition, "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(unmatched.select(*left.columns, *padding))


def whole_if_small(right: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``right``, to be copied to every executor by the next join if it has at most ``most`` rows.

    The other side then stays where it is.  Spark's own estimate of a joined or numbered
    table is far too high to do so, and after a shuffle it is too late."""
    return F.broadcast(right) if right.count() <= most else right


def whole_or_hashed(right: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``right``, to be copied to every executor by the next join if it has at most ``most`` rows,
    else to be hashed in parts.

    Either way the other side is not sorted.  Use it for a narrow table that is looked up by very many rows:
    sorting these takes memory, and disk once they outgrow it."""
    whole = whole_if_small(right, most)
    return right.hint("shuffle_hash") if whole is right else whole


@dataclass(frozen=True)
class PackedNumbers:
    """A table of keys and numbers, small enough to be copied to every executor.

    A row of ``packed`` holds which of 64 neighbouring keys exist and the number of the first.  The others
    mostly follow in the order of the keys, as those of a dimension do, and are listed where they don't.
    ``several`` has all rows of the keys found on more than one."""

    packed: DataFrame
    several: DataFrame


def pack_numbers(right: DataFrame, key: str, number: str, least: int = 1_000_000,
                 most: int = 1_000_000) -> PackedNumbers | None:
    """The integer columns ``key`` and ``number`` of ``right``, packed for ``lookup_packed``.

    None if ``right`` has at most ``least`` rows, or if its keys are so scattered that more than ``most`` are left."""
    if right.count() <= least:
        return None
    checkpoint_dir(right.sparkSession)
    right = right.select(F.col(key).cast("long").alias("_key"), F.col(number).cast("long").alias("_number"))
    keys = right.filter("_key is not null").groupBy("_key").agg(F.min("_number").alias("_low"), F.count("*").alias("_n"))
    packed = keys.groupBy(F.shiftright("_key", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_key & 63 as int)))").alias("_bits"), F.min("_low").alias("_first"),
        F.sort_array(F.collect_list(F.struct("_key", "_low"))).alias("_all"))
    steps = F.expr("transform(_all, x -> x._low - _first)")
    packed = packed.select("_word", "_bits", "_first", F.when(
        steps != F.expr("transform(_all, (x, i) -> cast(i as long))"), steps).alias("_steps")).checkpoint()
    several = right.join(keys.filter("_n > 1").select("_key"), "_key", "left_semi").checkpoint()
    return PackedNumbers(packed, several) if packed.count() + several.count() <= most else None


def lookup_packed(left: DataFrame, right: PackedNumbers, key: str, name: str) -> DataFrame:
    """``left`` with the number of its ``key`` as ``name``: a left outer join that leaves ``left`` where it is."""
    on = F.col(key).cast("long")
    found = left.withColumn("_bit", on.bitwiseAND(F.lit(63)).cast("int"))
    found = left_lookup(found, F.broadcast(right.packed), F.shiftright(on, 6) == F.col("_word"))
    place = F.expr("bit_count(_bits & ~shiftleft(-1L, _bit))")
    single = F.when(F.expr("shiftrightunsigned(_bits, _bit) & 1 = 1"),
                    F.col("_first") + F.coalesce(F.get("_steps", place), place))
    found = left_lookup(found.select(*left.columns, single.alias("_single")), F.broadcast(right.several),
                        on == F.col("_key"))
    return found.select(*left.columns, F.coalesce("_number", "_single").alias(name))


def repeats(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` found on several rows, as often as they are found.

    A left join to these gives as many rows as one to ``df``, whose single matches
    add none."""
    several = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1 and " + key + " is not null")
    return several.select(key, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_n")).select(key)
