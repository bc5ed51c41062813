"""Surrogate keys that never change.

The dimensions number their rows anew on every build.  What is stored or exported
elsewhere needs keys that stay: ``audit.dimension_keys`` remembers the key of every
customer and product ever seen, and new ones get the next numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import fold_key
from strata.operators.keys import number_rows
from strata.plans.context import extract, reporting_time
from strata.plans.deliveries import INGEST_CUSTOMER_EXTRACTS_SQL, build_ingest_customers, extract_lines
from strata.plans.silver import build_silver_customers, build_silver_products
from strata.sources.warehouse import Warehouse, warehouse_for

DIMENSION_KEYS = "dimension_keys"
COLUMNS = "entity string, natural_id string, stable_key bigint, first_file string"


def dimension_keys(warehouse: Warehouse) -> DataFrame:
    """The keys given so far."""
    if warehouse.exists("audit", DIMENSION_KEYS):
        return warehouse.read("audit", DIMENSION_KEYS)
    return warehouse.spark.createDataFrame([], COLUMNS)


def register_keys(warehouse: Warehouse, customers: DataFrame, products: DataFrame,
                  delivered: DataFrame) -> DataFrame:
    """Give every customer and product without a key the next one; return all keys.

    New customers (``cst_id``) are numbered in ascending order, those of the silver table
    before delivered ones, and these by the first file (``file_name``) that brings them.
    New products are numbered by their folded ``prd_key``.  The registry is published as a
    whole, so a run that stops has given no key, and a rerun adds nothing."""
    spark = warehouse.spark
    known = dimension_keys(warehouse)
    sources = customers.select("cst_id", F.lit(None).cast("string").alias("file_name")).unionByName(
        delivered.select("cst_id", "file_name")).filter("cst_id is not null")
    new = {
        "customer": (sources.groupBy(F.col("cst_id").alias("id")).agg(F.when(
            F.count("file_name") == F.count("*"), F.min("file_name")).alias("first_file"))),
        "product": (products.select(fold_key("prd_key").alias("id"), F.lit(None).cast("string").alias("first_file"))
                    .filter("id is not null").distinct()),
    }
    registry = known
    for entity, ids in new.items():
        given = known.filter(F.col("entity") == entity)
        ids = ids.withColumn("natural_id", F.col("id").cast("string")).join(given, "natural_id", "left_anti")
        last = given.agg(F.coalesce(F.max("stable_key"), F.lit(0))).first()[0]
        numbered = number_rows(ids, ["first_file", "id"], "number")
        registry = registry.unionByName(numbered.select(
            F.lit(entity).alias("entity"), "natural_id", (F.col("number") + last).alias("stable_key"), "first_file"))
    warehouse.refresh(registry.to(spark.createDataFrame([], COLUMNS).schema), "audit", DIMENSION_KEYS)
    return warehouse.read("audit", DIMENSION_KEYS)


def stable_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of all customers and products, delivered customers included."""
    warehouse, as_of = warehouse_for(spark, data_dir), reporting_time(spark)
    warehouse.setup()
    return register_keys(warehouse, build_silver_customers(extract(spark, data_dir, "crm_cust_info"), as_of),
                         build_silver_products(extract(spark, data_dir, "crm_prd_info"), as_of),
                         build_ingest_customers(extract_lines(spark, data_dir)))


STABLE_DIMENSION_KEYS_SQL = f"""
WITH delivered AS ({INGEST_CUSTOMER_EXTRACTS_SQL}),
c AS (SELECT cst_id, CASE WHEN bool_or(file_name IS NULL) THEN NULL ELSE min(file_name) END AS first_file
      FROM (SELECT cst_id, NULL AS file_name FROM crm_cust_info UNION ALL SELECT cst_id, file_name FROM delivered)
      WHERE cst_id IS NOT NULL GROUP BY cst_id),
p AS (SELECT DISTINCT upper(rtrim(substring(prd_key, 7), ' ')) AS k FROM crm_prd_info WHERE prd_key IS NOT NULL)
SELECT 'customer' AS entity, CAST(cst_id AS VARCHAR) AS natural_id,
       row_number() OVER (ORDER BY first_file ASC NULLS FIRST, cst_id) AS stable_key, first_file FROM c
UNION ALL
SELECT 'product', k, row_number() OVER (ORDER BY k), NULL FROM p"""
