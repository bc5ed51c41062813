"""Checks of what the sources deliver, before or behind the cleansing that hides it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import fold_key, int_to_date
from strata.operators.drift import distribution_distance
from strata.operators.intervals import uneven_cover
from strata.operators.near_keys import one_edit_apart
from strata.plans.context import extract, reporting_time
from strata.plans.deliveries import build_ingest_sales, extract_lines
from strata.plans.silver import (
    SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL, SILVER_LOCATIONS_SQL, build_silver_customers,
    build_silver_demographics, build_silver_locations,
)

COMPARED = ["sls_prd_key", "sls_sales", "sls_quantity", "sls_price", "days_to_ship", "days_to_due"]


def near_matches(customers: DataFrame, records: DataFrame, source: str) -> DataFrame:
    """Customers without a record in an ERP table, and records without a customer, whose
    ids are one typing error apart.

    ``cid_candidates`` and ``customer_candidates`` tell how many partners each has: a pair
    in which both are 1 is the likeliest."""
    c = customers.select("cst_id", "cst_key", fold_key("cst_key").alias("_key")).filter("_key is not null")
    r = records.select(fold_key("cid").alias("_key")).filter("_key is not null").distinct()
    unmatched, orphans = c.join(r, "_key", "left_anti"), r.join(c, "_key", "left_anti")
    pairs = unmatched.join(one_edit_apart(unmatched, orphans, "_key"), "_key")
    return pairs.select(
        F.lit(source).alias("source"), F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("near").alias("cid"),
        F.count("*").over(Window.partitionBy("cst_id")).alias("cid_candidates"),
        F.count("*").over(Window.partitionBy("near")).alias("customer_candidates"))


def customer_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely ERP partners of customers without an ERP record."""
    as_of = reporting_time(spark)
    customers = build_silver_customers(extract(spark, data_dir, "crm_cust_info"), as_of)
    demographics = build_silver_demographics(extract(spark, data_dir, "erp_cust_az12"), as_of)
    locations = build_silver_locations(extract(spark, data_dir, "erp_loc_a101"), as_of)
    return near_matches(customers, demographics, "demographics").unionByName(
        near_matches(customers, locations, "locations"))


def check_source_product_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps in the validity dates that the source gives its product versions."""
    versions = extract(spark, data_dir, "crm_prd_info").withColumn("prd_key", fold_key("prd_key"))
    return uneven_cover(versions, "prd_key", "prd_start_dt", "prd_end_dt")


def compared_values(sales: DataFrame) -> DataFrame:
    """Raw sales rows with the days from order to shipping and to the due date."""
    ordered = int_to_date("sls_order_dt")
    return sales.withColumns({"days_to_ship": F.datediff(int_to_date("sls_ship_dt"), ordered),
                              "days_to_due": F.datediff(int_to_date("sls_due_dt"), ordered)})


def check_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered sales file, how far its values are distributed from the history's."""
    return distribution_distance(
        compared_values(extract(spark, data_dir, "crm_sales_details")),
        compared_values(build_ingest_sales(extract_lines(spark, data_dir))), COMPARED, "file_name")


def _near_sql(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source, cst_id AS customer_id, cst_key AS customer_number, o.k AS cid,
       count(*) OVER (PARTITION BY cst_id) AS cid_candidates, count(*) OVER (PARTITION BY o.k) AS customer_candidates
FROM (SELECT * FROM c WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM {table} WHERE k IS NOT NULL)) u
JOIN (SELECT DISTINCT k FROM {table} WHERE k NOT IN (SELECT k FROM c WHERE k IS NOT NULL)) o
  ON levenshtein(u.k, o.k) = 1"""


CUSTOMER_NEAR_MATCHES_SQL = f"""
WITH c AS (SELECT *, upper(rtrim(cst_key, ' ')) AS k FROM ({SILVER_CUSTOMERS_SQL})),
d AS (SELECT upper(rtrim(cid, ' ')) AS k FROM ({SILVER_DEMOGRAPHICS_SQL})),
l AS (SELECT upper(rtrim(cid, ' ')) AS k FROM ({SILVER_LOCATIONS_SQL}))
{_near_sql('demographics', 'd')} UNION ALL {_near_sql('locations', 'l')}"""
