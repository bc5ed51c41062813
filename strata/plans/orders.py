"""Orders, margins and money across the layers, over the cleansed sales.

Lines are combined before anything is joined to them, so a product that holds a
large share of all lines is summed on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import fold_key, int_to_date, repair_sales
from strata.operators.history import valid_version_join
from strata.plans.context import extract, reporting_time
from strata.plans.gold import STAR_CTES_SQL, star_from_extracts
from strata.plans.silver import build_silver_products, build_silver_sales


def _total(values: Column | str) -> Column:
    """The sum of the non-NULL values, 0 without any."""
    return F.coalesce(F.sum(values), F.lit(0)).cast("long")


# Margins at the cost that was valid when the order was placed.

def build_product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per folded product number and order year.

    A line costs its quantity times the cost of the product version valid on its
    order date; of several versions the latest start, then the greatest id counts.
    Lines without a version, an amount or a quantity are counted as uncosted.
    Versions are looked up once per product and day, not per line.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(fold_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), F.count_if(whole).alias("whole_lines"), _total("sls_sales").alias("amount"),
        _total(F.when(whole, F.col("sls_sales"))).alias("whole_amount"),
        _total(F.when(whole, F.col("sls_quantity"))).alias("pieces"))
    versions = products.select(fold_key("prd_key").alias("_number"), "prd_start_dt", "prd_end_dt",
                               F.struct("prd_start_dt", "prd_id", "prd_cost").alias("version"))
    matched = valid_version_join(days, versions, F.col("product_number"), F.col("_number"), F.col("day"),
                                 F.col("prd_start_dt"), F.col("prd_end_dt"))
    measures = ["lines", "whole_lines", "amount", "whole_amount", "pieces"]
    costed = matched.groupBy("product_number", "day", *measures).agg(F.max("version").alias("version"))
    known = F.col("version").isNotNull()
    sums = costed.groupBy("product_number", F.year("day").alias("order_year")).agg(
        _total(F.when(known, F.col("whole_amount"))).alias("sales"),
        _total(F.when(known, F.col("pieces") * F.col("version.prd_cost"))).alias("cost"),
        _total(F.col("lines") - F.when(known, F.col("whole_lines")).otherwise(0)).alias("uncosted_lines"),
        _total(F.col("amount") - F.when(known, F.col("whole_amount")).otherwise(0)).alias("uncosted_sales"))
    margin = F.col("sales") - F.col("cost")
    return sums.select("product_number", "order_year", "sales", "cost", margin.alias("margin"),
                       F.when(F.col("sales") != 0, margin / F.col("sales")).alias("margin_rate"),
                       "uncosted_lines", "uncosted_sales")


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = reporting_time(spark)
    return build_product_margins(build_silver_sales(extract(spark, data_dir, "crm_sales_details"), as_of),
                                 build_silver_products(extract(spark, data_dir, "crm_prd_info"), as_of))


# Whole orders.

def build_order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: its customer and date where its lines agree on them, its
    value, and how much of it comes from surplus copies of equal lines.

    The lines move once, to their order, and are sorted there: copies then follow each
    other, and so do the lines of a product."""
    columns = ["sls_prd_key", *[name for name in sales.columns if name not in ("sls_ord_num", "sls_prd_key")]]
    in_order = Window.partitionBy("sls_ord_num").orderBy(*columns)

    def repeats(name: str) -> Column:
        return F.col(name).eqNullSafe(F.lag(name).over(in_order))
    again = reduce(Column.__and__, map(repeats, columns), F.row_number().over(in_order) > 1)
    lines = sales.withColumns({"_again": again, "_new": F.col("sls_prd_key").isNotNull() & ~repeats("sls_prd_key")})
    orders = lines.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        *[side(name).alias(f"_{at}_{name}") for name in ("sls_cust_id", "sls_order_dt")
          for at, side in (("low", F.min), ("high", F.max))],
        F.count("*").alias("lines"), F.count_if("_new").alias("products"),
        _total("sls_sales").alias("total_sales"), _total("sls_quantity").alias("total_quantity"),
        F.count_if("_again").alias("repeated_lines"),
        _total(F.when(F.col("_again"), F.col("sls_sales"))).alias("repeated_sales"))

    def agreed(name: str) -> Column:
        return F.when(F.col(f"_low_{name}") == F.col(f"_high_{name}"), F.col(f"_low_{name}"))

    def disputed(name: str) -> Column:
        return F.coalesce(F.col(f"_low_{name}") != F.col(f"_high_{name}"), F.lit(False))
    return orders.select(
        "order_number", agreed("sls_cust_id").alias("customer_id"), agreed("sls_order_dt").alias("order_date"),
        (disputed("sls_cust_id") | disputed("sls_order_dt")).alias("has_conflict"),
        "lines", "products", "total_sales", "total_quantity", "repeated_lines", "repeated_sales")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order_summary(build_silver_sales(extract(spark, data_dir, "crm_sales_details"),
                                                  reporting_time(spark)))


# Lines and money from layer to layer.

def build_reconcile_sales_layers(loaded: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and amounts per order year as loaded, after cleansing and in the fact.

    ``loaded`` are raw sales lines, ``fact`` the sales fact built from them."""
    before, after = F.col("sls_sales"), repair_sales("sls_sales", "sls_quantity", "sls_price")
    none = F.lit(0).cast("long")
    lines = loaded.select(F.year(int_to_date("sls_order_dt")).alias("order_year"),
                          before.alias("before"), after.alias("after"))
    silver = lines.groupBy("order_year").agg(
        F.count("*").alias("lines"), none.alias("gold_lines"), _total("before").alias("loaded_amount"),
        _total("after").alias("cleansed_amount"), none.alias("gold_amount"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("repaired_lines"))
    gold = fact.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("gold_lines"), _total("sales_amount").alias("gold_amount")).withColumns(
        {name: none for name in ("lines", "loaded_amount", "cleansed_amount", "repaired_lines")})
    return silver.unionByName(gold).groupBy("order_year").agg(
        *[F.sum(name).alias(name) for name in silver.columns[1:]])


def reconcile_sales_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reconcile_sales_layers(extract(spark, data_dir, "crm_sales_details"),
                                        star_from_extracts(spark, data_dir).fact_rows())


# The same results in plain SQL over the extracts.

PRODUCT_MARGINS_SQL = f"""WITH {STAR_CTES_SQL},
numbered AS (SELECT *, row_number() OVER () AS line FROM silver_sales),
matched AS (
  SELECT s.*, v.prd_id, v.prd_cost,
         row_number() OVER (PARTITION BY s.line ORDER BY v.prd_start_dt DESC, v.prd_id DESC) AS place
  FROM numbered s LEFT JOIN silver_products v
    ON upper(rtrim(v.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
   AND v.prd_start_dt <= s.sls_order_dt AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= s.sls_order_dt)),
lines AS (SELECT *, prd_id IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
          FROM matched WHERE place = 1),
sums AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, year(sls_order_dt) AS order_year,
         coalesce(sum(sls_sales) FILTER (costed), 0) AS sales,
         coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (costed), 0) AS cost,
         count(*) FILTER (NOT costed) AS uncosted_lines,
         coalesce(sum(sls_sales) FILTER (NOT costed), 0) AS uncosted_sales
  FROM lines GROUP BY 1, 2)
SELECT product_number, order_year, sales, cost, sales - cost AS margin,
       CAST(sales - cost AS DOUBLE) / nullif(sales, 0) AS margin_rate, uncosted_lines, uncosted_sales
FROM sums"""

ORDER_SUMMARY_SQL = f"""WITH {STAR_CTES_SQL},
copies AS (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt,
                                        sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price) AS copy
           FROM silver_sales)
SELECT sls_ord_num AS order_number,
       CASE WHEN count(DISTINCT sls_cust_id) = 1 THEN any_value(sls_cust_id) END AS customer_id,
       CASE WHEN count(DISTINCT sls_order_dt) = 1 THEN any_value(sls_order_dt) END AS order_date,
       count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT sls_order_dt) > 1 AS has_conflict,
       count(*) AS lines, count(DISTINCT sls_prd_key) AS products,
       coalesce(sum(sls_sales), 0) AS total_sales, coalesce(sum(sls_quantity), 0) AS total_quantity,
       count(*) FILTER (copy > 1) AS repeated_lines,
       coalesce(sum(sls_sales) FILTER (copy > 1), 0) AS repeated_sales
FROM copies GROUP BY 1"""
