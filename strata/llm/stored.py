"""Tables written between the steps of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written as Parquet in the session's checkpoint folder and read back.

    Like a checkpoint this cuts the lineage, but columns are compressed: for tables of
    many narrow rows it takes a fraction of the disk.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
