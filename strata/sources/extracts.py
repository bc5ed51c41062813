"""Readers for source extracts: delimited files and columnar tables.

Both bind columns to a declared schema by position, so a renamed or
differently-cased header cannot silently change what lands in bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position and cast to its types.

    Raises ``ValueError`` when the column counts differ.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}: "
                         f"{df.columns}")
    return df.select([F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                      for src, field in zip(df.columns, schema.fields)])


def read_extract_csv(spark: SparkSession, path: str, schema: StructType,
                     on_error: str = "fail") -> DataFrame:
    """Read a comma-separated extract from row 2 on into ``schema`` by position.

    Quoting is off, so quotes are ordinary characters; an empty field is NULL
    and spaces survive.  ``on_error='fail'`` aborts on the first malformed row;
    ``'quarantine'`` keeps every row and adds ``_corrupt_record`` holding the
    raw text of rows that did not fit (NULL for good rows).
    """
    reader = (spark.read.option("header", "true").option("enforceSchema", "true")
              .option("quote", "\u0000").option("escape", "\u0000")
              .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "")
              .option("dateFormat", "yyyy-MM-dd").option("multiLine", "false"))
    if on_error == "fail":
        return reader.option("mode", "FAILFAST").schema(schema).csv(path)
    if on_error == "quarantine":
        wide = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
        return (reader.option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).schema(wide).csv(path))
    raise ValueError(f"unknown on_error: {on_error}")


def read_extract_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet extract with its declared schema.

    Parquet columns carry names, so they bind by name; giving the schema up
    front also spares Spark a job to infer it from the file footers."""
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of extract ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, conformed to ``schema`` when given."""
    path = table_path(data_dir, name)
    return read_extract_table(spark, path, schema) if schema is not None else spark.read.parquet(path)
