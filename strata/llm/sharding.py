"""Assign documents to shards by jump consistent hashing.

A document's shard depends on its key and the number of shards alone; no ring or
table is kept.  When shards are appended, only the rows that the new shards take
move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.running import running_total

SHARDS = 24
BUCKET_ROWS = 50_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    keys = keys.astype(np.uint64)
    landed, ahead = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
    live = np.arange(len(keys))
    while len(live):
        landed[live] = ahead[live]
        keys[live] = keys[live] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((keys[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[live] = ((landed[live] + 1) * scale).astype(np.int64)
        live = live[ahead[live] < shards]
    return landed


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column; null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().astype(np.int64).view(np.uint64), shards))
    return place(F.xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, id_column: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to the documents.

    ``slot`` numbers a shard's rows from 0 without gaps, in a fixed order;
    ``grown_shard`` is the shard the row would have if there were one more.
    Columns of these names in the input are replaced.  Rows are never dropped;
    those with equal or null ids go to one shard.
    """
    buckets = max(1, -(-docs.count() // (BUCKET_ROWS * shards)))
    placed = docs.withColumns({"shard": shard_of(F.col(id_column), shards),
                               "grown_shard": shard_of(F.col(id_column), shards + 1)})
    bucket = F.pmod(F.xxhash64(F.col(id_column), F.lit("slot")), F.lit(buckets))
    numbered = running_total(placed.drop("slot"), "shard", bucket, [id_column], F.lit(1), "slot")
    return numbered.withColumn("slot", F.col("slot").cast("long"))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard manifest of all documents: sizes, checksums and places in 24 shards."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                                      "shard", "slot", "grown_shard")
