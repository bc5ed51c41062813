"""Prepare a document corpus for training, stage by stage.

Every stage takes the documents that the one before it kept.  ``run`` writes each
stage's result as Parquet in the session's checkpoint folder and goes on from
there, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import find_leaks
from strata.llm.mixing import mix_sources, word_count
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.sharding import assign_shards
from strata.llm.toxicity import toxic_documents
from strata.session import checkpoint_dir


def _content(docs: DataFrame) -> Column:
    """Tells rows apart by all their columns: 128 bits of hashes.  Hashes pass over
    nulls, so where these stand is hashed, too."""
    columns = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    return F.concat_ws(" ", F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    verdicts = toxic_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(verdicts.filter("rejected").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every near-duplicate group.

    Rows that are equal in all columns are one document."""
    marks = near_duplicate_groups(docs).groupBy("doc_id").agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("_copy"), (F.count("*") > 1).alias("_again")
    ).filter("_copy or _again")
    kept = docs.join(marks, "doc_id", "left").filter("not coalesce(_copy, false)")
    # Only rows whose id repeats, or is missing, need to be told apart.
    again = F.coalesce("_again", F.lit(False)) | F.col("doc_id").isNull()
    repeated = kept.filter(again).withColumn("_row", _content(docs)).dropDuplicates(["_row"])
    return kept.filter(~again).select(docs.columns).unionByName(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, rounded to whole documents.

    Rows that are equal in all columns are one document, and need no id.  Documents
    without words have nothing to add to the mix and are left out."""
    rows = docs.withColumn("_row", _content(docs)).dropDuplicates(["_row"])
    sized = rows.select(F.col("_row").alias("doc_id"), "source", word_count(F.col("text")).alias("size")
                        ).filter("size > 0").checkpoint()
    copies = mix_sources(sized).groupBy(F.col("doc_id").alias("_row")).agg(
        F.round(F.sum("taken") / F.first("size")).cast("int").alias("_copies")).filter("_copies > 0")
    return rows.join(copies, "_row").withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and place in it."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the sharded corpus."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
