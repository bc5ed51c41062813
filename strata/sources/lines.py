"""Parsing of delivered CSV files held as raw text lines.

A delivery is a table of (file_name, line_no, line).  Files may be
delivered more than once, so a (file_name, line_no) pair is taken once.
Line 1 of each file is its header and is skipped; empty lines are ignored.
Every other line is split at every comma (quotes are ordinary characters)
and bound by position to its file kind's declared schema.  A line is good
when it has exactly the expected number of fields and every typed field is
empty or a valid value of its type; otherwise it is quarantined with a
reason instead of failing the load.

All parsing uses Spark's built-in string, regex and cast functions, so it
runs inside generated code on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS

BYTE_ORDER_MARK = "﻿"
INTEGER_TEXT = r"^-?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file: its name prefix and declared schema."""
    name: str
    prefix: str
    schema: StructType

    @property
    def header(self) -> str:
        return ",".join(self.schema.fieldNames())


SALES_FILES = FileKind("sales", "crm/sales_details_", CRM_SALES_DETAILS)
CUSTOMER_FILES = FileKind("customers", "crm/cust_info_", CRM_CUST_INFO)
FILE_KINDS = (SALES_FILES, CUSTOMER_FILES)


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with the number of ``copies`` delivered.

    Copies of a line are equal, so any one stands for all; the aggregate is
    combined map-side, so a file delivered many times costs one row per task.
    """
    return (lines.groupBy("file_name", "line_no")
            .agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("copies")))


def _field(fields: Column, i: int) -> Column:
    return F.nullif(F.get(fields, i - 1), F.lit(""))


def _typed(text: Column, dtype) -> tuple[Column, Column]:
    """(value, ok) for one field: ok when empty or a valid value of ``dtype``."""
    type_name = dtype.simpleString()
    if type_name in ("int", "bigint"):
        value = text.try_cast(type_name)
        ok = text.isNull() | (text.rlike(INTEGER_TEXT) & value.isNotNull())
    elif type_name == "date":
        value = F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        ok = text.isNull() | value.isNotNull()
    else:
        value, ok = text, F.lit(True)
    return value, ok


def classify(lines: DataFrame) -> DataFrame:
    """Each distinct line with its file kind and status (see ``classify_rows``)."""
    return classify_rows(unique_lines(lines))


def classify_rows(u: DataFrame) -> DataFrame:
    """Each line with its file kind and status, row by row.

    Works on batch and streaming DataFrames alike; the input should hold each
    (file_name, line_no) once, and may carry a ``copies`` count.

    Adds ``kind`` (``sales``, ``customers`` or NULL for unknown files),
    ``status`` (``header``, ``blank``, ``good`` or ``bad``), ``reason`` for bad
    lines (``unknown_file``, ``field_count`` or ``bad_value``), ``header_ok``
    for line 1 and ``copies``.  Typed values of good lines are in a struct
    column per kind (``sales`` and ``customers``).

    The work is laid out in successive projections (split once, parse each
    field once for the line's own kind, then decide), so no parsing
    expression is evaluated twice.
    """
    if "copies" not in u.columns:
        u = u.withColumn("copies", F.lit(1).cast("bigint"))
    kind = F.lit(None).cast("string")
    for k in reversed(FILE_KINDS):
        kind = F.when(F.col("file_name").startswith(k.prefix), F.lit(k.name)).otherwise(kind)
    split = u.select("file_name", "line_no", "line", "copies", kind.alias("kind"),
                     F.split(F.col("line"), ",", -1).alias("_fields"))

    parsed_cols, flags = [], []
    for k in FILE_KINDS:
        mine = F.col("kind") == k.name
        oks = []
        for i, field in enumerate(k.schema.fields, start=1):
            value, ok = _typed(_field(F.col("_fields"), i), field.dataType)
            parsed_cols.append(F.when(mine, value).alias(f"_{k.name}_{field.name}"))
            oks.append(ok)
        all_ok = oks[0]
        for ok in oks[1:]:
            all_ok = all_ok & ok
        flags.append(F.when(mine, (F.size("_fields") == len(k.schema.fields))).alias(
            f"_{k.name}_count_ok"))
        flags.append(F.when(mine, all_ok).alias(f"_{k.name}_values_ok"))
    header_text = F.regexp_replace(F.col("line"), f"^{BYTE_ORDER_MARK}", "")
    expected = F.lit(None).cast("string")
    for k in FILE_KINDS:
        expected = F.when(F.col("kind") == k.name, F.lit(k.header)).otherwise(expected)
    parsed = split.select("file_name", "line_no", "line", "copies", "kind", *parsed_cols, *flags,
                          F.when(F.col("line_no") == 1,
                                 F.coalesce(header_text == expected, F.lit(False)))
                          .alias("header_ok"))

    counted = F.coalesce(*[F.col(f"_{k.name}_count_ok") for k in FILE_KINDS], F.lit(False))
    valued = F.coalesce(*[F.col(f"_{k.name}_values_ok") for k in FILE_KINDS], F.lit(False))
    decided = parsed.select(
        "*",
        F.when(F.col("line_no") == 1, "header").when(F.col("line") == "", "blank")
        .when(F.col("kind").isNotNull() & counted & valued, "good").otherwise("bad")
        .alias("status"),
        F.when(F.col("kind").isNull(), "unknown_file").when(~counted, "field_count")
        .otherwise("bad_value").alias("_why"))
    return decided.select(
        "file_name", "line_no", "line", "copies", "kind", "status",
        F.when(F.col("status") == "bad", F.col("_why")).alias("reason"), "header_ok",
        *[F.when((F.col("kind") == k.name) & (F.col("status") == "good"),
                 F.struct(*[F.col(f"_{k.name}_{c}").alias(c) for c in k.schema.fieldNames()]))
          .alias(k.name) for k in FILE_KINDS])


def good_rows(classified: DataFrame, kind: FileKind) -> DataFrame:
    """Typed rows of the good lines of one file kind: file_name, line_no, columns."""
    return (classified.filter((F.col("kind") == kind.name) & (F.col("status") == "good"))
            .select("file_name", "line_no", *[F.col(f"{kind.name}.{c}").alias(c)
                                              for c in kind.schema.fieldNames()]))


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, the raw line and the reason."""
    return (classified.filter(F.col("status") == "bad")
            .select("file_name", "line_no", "line", "reason"))


def file_audit(classified: DataFrame) -> DataFrame:
    """One row per delivered file: distinct lines, deliveries (copies of line
    1), whether the header is the expected one, good, bad and blank lines."""
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.when(F.col("line_no") == 1, F.col("copies"))), F.lit(0))
                 .cast("bigint").alias("deliveries"),
                 F.coalesce(F.max("header_ok"), F.lit(False)).alias("header_ok"),
                 F.count_if(F.col("status") == "good").alias("good_rows"),
                 F.count_if(F.col("status") == "bad").alias("bad_rows"),
                 F.count_if(F.col("status") == "blank").alias("blank_lines")))
