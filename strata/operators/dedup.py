"""Keep one row per key, chosen by an ordering (top 1 per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
             keep: str = "first") -> DataFrame:
    """Keep one row per ``keys``: the first or last by ``order_by`` ascending.

    NULLs order first, so with ``keep='first'`` an undated row beats every dated
    one, and with ``keep='last'`` it is chosen only when its group has no dated
    row.  Ties are broken by the remaining columns in column order, compared in
    binary with NULLs first, so the result never depends on input order.

    The choice is an aggregate of the whole row packed as a struct (structs
    compare field by field), so Spark combines each key's rows map-side before
    the shuffle: a key that holds a large share of all rows is reduced to one
    row per input partition before it moves.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    chosen = F.min(packed) if keep == "first" else F.max(packed)
    return (df.groupBy(*keys).agg(chosen.alias("_chosen"))
            .select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in order_by + rest])
            .select(*df.columns))
