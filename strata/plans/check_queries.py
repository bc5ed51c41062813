"""Each quality check as a query over a folder of extracts.

The extracts are loaded through silver and gold in one plan, and the check
runs over the layer it audits.  See ``checks`` for what each one reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import checks
from strata.plans.checks import layers_from_extracts


def check_silver_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_silver_customer_ids(layers_from_extracts(spark, data_dir))


def check_customer_key_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_customer_key_untrimmed(layers_from_extracts(spark, data_dir))


def profile_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.profile_marital_status(layers_from_extracts(spark, data_dir))


def check_silver_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_silver_product_ids(layers_from_extracts(spark, data_dir))


def check_product_name_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_product_name_untrimmed(layers_from_extracts(spark, data_dir))


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_product_cost(layers_from_extracts(spark, data_dir))


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.profile_product_line(layers_from_extracts(spark, data_dir))


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_product_date_order(layers_from_extracts(spark, data_dir))


def check_raw_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_raw_due_dates(layers_from_extracts(spark, data_dir))


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_sales_date_order(layers_from_extracts(spark, data_dir))


def check_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_sales_measures(layers_from_extracts(spark, data_dir))


def check_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_birthdate_range(layers_from_extracts(spark, data_dir))


def profile_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.profile_erp_gender(layers_from_extracts(spark, data_dir))


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.profile_country(layers_from_extracts(spark, data_dir))


def check_category_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_category_untrimmed(layers_from_extracts(spark, data_dir))


def profile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.profile_maintenance(layers_from_extracts(spark, data_dir))


def check_customer_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_customer_key_unique(layers_from_extracts(spark, data_dir))


def check_product_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_product_key_unique(layers_from_extracts(spark, data_dir))


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_fact_orphans(layers_from_extracts(spark, data_dir))


def check_bronze_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_bronze_customer_ids(layers_from_extracts(spark, data_dir))


def check_erp_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_erp_duplicate_ids(layers_from_extracts(spark, data_dir))


def check_unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unmatched_categories(layers_from_extracts(spark, data_dir))


def check_dim_customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_dim_customer_fanout(layers_from_extracts(spark, data_dir))


def check_sales_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_sales_unknown_products(layers_from_extracts(spark, data_dir))
