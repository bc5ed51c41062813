"""Reusable data-quality checks.  Each returns the offending rows; empty passes.

A predicate that is unknown because of a NULL reports nothing, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import strip_spaces


def key_violations(df: DataFrame, keys: Sequence[str], allow_null: bool = False,
                   count_name: str = "row_count") -> DataFrame:
    """Key values on more than one row, with their row counts.

    Unless ``allow_null`` a NULL key is reported even when it occurs once.
    Counting is a partial-then-final aggregate, so hot keys are combined
    map-side.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if not allow_null:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        bad = bad | any_null
    return counted.filter(bad)


def untrimmed(df: DataFrame, cols: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` differs from its form without outer spaces.

    The comparison is binary, so trailing spaces count.  NULL values are not
    reported.  ``keep`` selects the columns returned (all by default).
    """
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) != strip_spaces(c), F.lit(False))
    out = df.filter(cond)
    return out.select(*keep) if keep else out


def domain(df: DataFrame, col: str, sort: bool = False) -> DataFrame:
    """Distinct values of ``col``, NULL included; sorted ascending (NULL first) if asked."""
    out = df.select(col).distinct()
    return out.orderBy(F.col(col).asc_nulls_first()) if sort else out


def null_or_negative(df: DataFrame, col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL or below zero (zero passes)."""
    out = df.filter(F.col(col).isNull() | (F.col(col) < 0))
    return out.select(*keep) if keep else out


def out_of_order(df: DataFrame, first: str, later: Sequence[str],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``first`` is after any of ``later``; equal values pass."""
    cond = F.lit(False)
    for c in later:
        cond = cond | F.coalesce(F.col(first) > F.col(c), F.lit(False))
    out = df.filter(cond)
    return out.select(*keep) if keep else out


def bad_int_dates(df: DataFrame, col: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """Raw ``yyyymmdd`` integers that are not positive, not eight characters
    long, or outside ``low``..``high``; 0 is shown as NULL.

    NULLs pass, and so do impossible dates inside the range.
    """
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return df.filter(F.coalesce(bad, F.lit(False))).select(F.nullif(c, F.lit(0)).alias(col))


def inconsistent_measures(df: DataFrame, sales: str, quantity: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) triples that are NULL, not positive, or
    where sales is not quantity times price (computed in 64 bits), sorted
    ascending with NULLs first.
    """
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
           | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
    return (df.filter(bad).select(sales, quantity, price).distinct()
            .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first()))


def out_of_range(df: DataFrame, col: str, low: date | datetime, high: date | datetime) -> DataFrame:
    """Distinct values of ``col`` before ``low`` or after ``high``; NULLs pass."""
    c = F.col(col)
    return df.filter((c < F.lit(low)) | (c > F.lit(high))).select(col).distinct()


def orphans(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows whose dimension keys (resolved by left joins) are NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return fact.filter(cond)


def unmatched_keys(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right`` (NULL never matches)."""
    return left.join(right, left_key == right_key, "left_anti")


__all__ = [
    "bad_int_dates", "domain", "inconsistent_measures", "key_violations",
    "null_or_negative", "orphans", "out_of_order", "out_of_range", "unmatched_keys",
    "untrimmed",
]
