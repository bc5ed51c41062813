"""Small shaping operators: business names, key filters, current versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``mapping`` goes from source column
    to output name, in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def require_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present (not NULL)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions still valid: those without an end date."""
    return df.filter(F.col(end).isNull())
