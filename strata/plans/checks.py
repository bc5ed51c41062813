"""Data-quality checks of the warehouse, each returning its offending rows.

Nineteen checks audit the layers after a load (the ``SUITE``): fourteen
look for violations and pass when empty; five profile coded columns for a
person to inspect.  Five more checks expose defects that the suite cannot
see: repeated raw ids, repeated ERP ids, unknown category codes, customers
multiplied in the dimension and sales of products without any version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import fold_key
from strata.operators import quality as q
from strata.plans.context import extracts, reporting_time
from strata.plans.gold import FACT_COLUMNS, STAR_CTES_SQL, Star, build_star
from strata.plans.silver import build_silver

OLDEST_BIRTHDATE = date(1924, 1, 1)


@dataclass
class Layers:
    """The tables a check can read: bronze, silver and the gold star schema."""
    bronze: dict[str, DataFrame]
    star: Star
    as_of: datetime

    @property
    def silver(self) -> dict[str, DataFrame]:
        return self.star.silver


def layers_from_extracts(spark: SparkSession, data_dir: str) -> Layers:
    as_of = reporting_time(spark)
    bronze = extracts(spark, data_dir)
    return Layers(bronze, build_star(build_silver(bronze, as_of)), as_of)


# The nineteen post-load checks.

def check_silver_customer_ids(t: Layers) -> DataFrame:
    return q.key_violations(t.silver["crm_cust_info"], ["cst_id"])


def check_customer_key_untrimmed(t: Layers) -> DataFrame:
    return q.untrimmed(t.silver["crm_cust_info"], ["cst_key"], keep=["cst_id", "cst_key"])


def profile_marital_status(t: Layers) -> DataFrame:
    return q.domain(t.silver["crm_cust_info"], "cst_marital_status")


def check_silver_product_ids(t: Layers) -> DataFrame:
    return q.key_violations(t.silver["crm_prd_info"], ["prd_id"])


def check_product_name_untrimmed(t: Layers) -> DataFrame:
    return q.untrimmed(t.silver["crm_prd_info"], ["prd_nm"], keep=["prd_id", "prd_nm"])


def check_product_cost(t: Layers) -> DataFrame:
    return q.null_or_negative(t.silver["crm_prd_info"], "prd_cost", keep=["prd_id", "prd_cost"])


def profile_product_line(t: Layers) -> DataFrame:
    return q.domain(t.silver["crm_prd_info"], "prd_line")


def check_product_date_order(t: Layers) -> DataFrame:
    return q.out_of_order(t.silver["crm_prd_info"], "prd_start_dt", ["prd_end_dt"],
                          keep=["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"])


def check_raw_due_dates(t: Layers) -> DataFrame:
    return q.bad_int_dates(t.bronze["crm_sales_details"], "sls_due_dt")


def check_sales_date_order(t: Layers) -> DataFrame:
    return q.out_of_order(t.silver["crm_sales_details"], "sls_order_dt",
                          ["sls_ship_dt", "sls_due_dt"],
                          keep=["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                                "sls_ship_dt", "sls_due_dt"])


def check_sales_measures(t: Layers) -> DataFrame:
    return q.inconsistent_measures(t.silver["crm_sales_details"], "sls_sales", "sls_quantity",
                                   "sls_price")


def check_birthdate_range(t: Layers) -> DataFrame:
    return q.out_of_range(t.silver["erp_cust_az12"], "bdate", OLDEST_BIRTHDATE, t.as_of.date())


def profile_erp_gender(t: Layers) -> DataFrame:
    return q.domain(t.silver["erp_cust_az12"], "gen")


def profile_country(t: Layers) -> DataFrame:
    return q.domain(t.silver["erp_loc_a101"], "cntry", sort=True)


def check_category_untrimmed(t: Layers) -> DataFrame:
    return q.untrimmed(t.silver["erp_px_cat_g1v2"], ["cat", "subcat", "maintenance"],
                       keep=["id", "cat", "subcat", "maintenance"])


def profile_maintenance(t: Layers) -> DataFrame:
    return q.domain(t.silver["erp_px_cat_g1v2"], "maintenance")


def check_customer_key_unique(t: Layers) -> DataFrame:
    return q.key_violations(t.star.dim_customers, ["customer_key"], allow_null=True,
                            count_name="duplicate_count")


def check_product_key_unique(t: Layers) -> DataFrame:
    return q.key_violations(t.star.dim_products, ["product_key"], allow_null=True,
                            count_name="duplicate_count")


def check_fact_orphans(t: Layers) -> DataFrame:
    return t.star.orphans().select(*FACT_COLUMNS)


# Checks beyond the post-load suite.

def check_bronze_customer_ids(t: Layers) -> DataFrame:
    return q.key_violations(t.bronze["crm_cust_info"], ["cst_id"])


def check_erp_duplicate_ids(t: Layers) -> DataFrame:
    """ERP ids (folded) on more than one row of their table: each would
    multiply the customer dimension and the fact."""
    def repeated(df: DataFrame, source: str) -> DataFrame:
        return (q.key_violations(df.select(fold_key("cid").alias("cid")), ["cid"], allow_null=True)
                .select(F.lit(source).alias("source"), "cid", "row_count"))
    return (repeated(t.silver["erp_cust_az12"], "demographics")
            .unionByName(repeated(t.silver["erp_loc_a101"], "locations")))


def check_unmatched_categories(t: Layers) -> DataFrame:
    """Category codes used by products that the category table does not know."""
    products = t.silver["crm_prd_info"]
    ids = t.silver["erp_px_cat_g1v2"].select(fold_key("id").alias("_id"))
    unknown = q.unmatched_keys(products, ids, fold_key(products["cat_id"]), F.col("_id"))
    return (unknown.groupBy("cat_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct("prd_key").cast("bigint").alias("products")))


def check_sales_unknown_products(t: Layers) -> DataFrame:
    """Sales lines whose product number has no version, neither current nor ended."""
    known = t.silver["crm_prd_info"].select(fold_key("prd_key").alias("_known")).distinct()
    sales = t.silver["crm_sales_details"].drop("dwh_create_date")
    return sales.join(known, fold_key("sls_prd_key") == F.col("_known"), "left_anti")


def check_dim_customer_fanout(t: Layers) -> DataFrame:
    """Customers on more than one dimension row because of repeated ERP records."""
    return q.key_violations(t.star.dim_customers, ["customer_id"], allow_null=True)


# Check name -> (check, kind).  Profiles are for inspection, never pass/fail.
SUITE = {
    "check_silver_customer_ids": check_silver_customer_ids,
    "check_customer_key_untrimmed": check_customer_key_untrimmed,
    "profile_marital_status": profile_marital_status,
    "check_silver_product_ids": check_silver_product_ids,
    "check_product_name_untrimmed": check_product_name_untrimmed,
    "check_product_cost": check_product_cost,
    "profile_product_line": profile_product_line,
    "check_product_date_order": check_product_date_order,
    "check_raw_due_dates": check_raw_due_dates,
    "check_sales_date_order": check_sales_date_order,
    "check_sales_measures": check_sales_measures,
    "check_birthdate_range": check_birthdate_range,
    "profile_erp_gender": profile_erp_gender,
    "profile_country": profile_country,
    "check_category_untrimmed": check_category_untrimmed,
    "profile_maintenance": profile_maintenance,
    "check_customer_key_unique": check_customer_key_unique,
    "check_product_key_unique": check_product_key_unique,
    "check_fact_orphans": check_fact_orphans,
}

EXTRA_CHECKS = {
    "check_bronze_customer_ids": check_bronze_customer_ids,
    "check_erp_duplicate_ids": check_erp_duplicate_ids,
    "check_unmatched_categories": check_unmatched_categories,
    "check_dim_customer_fanout": check_dim_customer_fanout,
    "check_sales_unknown_products": check_sales_unknown_products,
}


def check_report(t: Layers, checks: dict | None = None) -> DataFrame:
    """One row per check: its name, how many rows it returned, and its status
    (``inspect`` for profiles, else ``pass`` when empty and ``fail`` when not).

    All counts are branches of one union, so Spark runs them as one job.
    """
    checks = checks or SUITE
    counts = None
    for name, check in checks.items():
        one = check(t).agg(F.count(F.lit(1)).cast("bigint").alias("result_rows")) \
            .select(F.lit(name).alias("check_name"), "result_rows")
        counts = one if counts is None else counts.unionByName(one)
    status = (F.when(F.col("check_name").startswith("profile_"), "inspect")
              .when(F.col("result_rows") == 0, "pass").otherwise("fail"))
    return counts.select("check_name", "result_rows", status.alias("status"))


def _distinct_with_null(c: str):
    """Distinct values of ``c``, NULL counted as one value when present."""
    return (F.countDistinct(c) + F.when(F.count_if(F.col(c).isNull()) > 0, 1).otherwise(0))


def _untrimmed_count(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))
    return F.count_if(cond)


def _as_rows(one_row: DataFrame) -> DataFrame:
    """A one-row frame of named counts as (check_name, result_rows) rows."""
    names = one_row.columns
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("result_rows"))
        for n in names])).alias("r")).select("r.*")


def suite_report(t: Layers) -> DataFrame:
    """The nineteen-check report, with each table scanned once.

    Row-level checks and value profiles of one table are computed together in
    a single aggregate (conditional counts and distinct counts), so a large
    table is read once for all its checks; the key checks add one grouped
    count each.  Gives the same counts as ``check_report`` over ``SUITE``.
    """
    s = t.silver
    cust, prod, sales = s["crm_cust_info"], s["crm_prd_info"], s["crm_sales_details"]
    demo, loc, cats = s["erp_cust_az12"], s["erp_loc_a101"], s["erp_px_cat_g1v2"]
    sv, sq, sp = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad_measure = (sv.isNull() | sq.isNull() | sp.isNull() | (sv <= 0) | (sq <= 0) | (sp <= 0)
                   | (sv.cast("bigint") != sq.cast("bigint") * sp.cast("bigint")))
    due = F.col("sls_due_dt")
    bad_due = F.coalesce((due <= 0) | (F.length(due.cast("string")) != 8)
                         | (due > 20500101) | (due < 19000101), F.lit(False))
    order = F.col("sls_order_dt")
    late_order = F.coalesce(order > F.col("sls_ship_dt"), F.lit(False)) | \
        F.coalesce(order > F.col("sls_due_dt"), F.lit(False))
    bdate = F.col("bdate")
    parts = [
        cust.agg(_untrimmed_count("cst_key").alias("check_customer_key_untrimmed"),
                 _distinct_with_null("cst_marital_status").alias("profile_marital_status")),
        prod.agg(_untrimmed_count("prd_nm").alias("check_product_name_untrimmed"),
                 F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0))
                 .alias("check_product_cost"),
                 _distinct_with_null("prd_line").alias("profile_product_line"),
                 F.count_if(F.coalesce(F.col("prd_start_dt") > F.col("prd_end_dt"), F.lit(False)))
                 .alias("check_product_date_order")),
        t.bronze["crm_sales_details"].agg(F.count_if(bad_due).alias("check_raw_due_dates")),
        sales.agg(F.count_if(late_order).alias("check_sales_date_order"),
                  F.countDistinct(F.when(bad_measure, F.struct(sv, sq, sp)))
                  .alias("check_sales_measures")),
        demo.agg(F.countDistinct(F.when((bdate < F.lit(OLDEST_BIRTHDATE))
                                        | (bdate > F.lit(t.as_of.date())), bdate))
                 .alias("check_birthdate_range"),
                 _distinct_with_null("gen").alias("profile_erp_gender")),
        loc.agg(_distinct_with_null("cntry").alias("profile_country")),
        cats.agg(_untrimmed_count("cat", "subcat", "maintenance").alias("check_category_untrimmed"),
                 _distinct_with_null("maintenance").alias("profile_maintenance")),
        t.star.fact().agg(F.count_if(F.col("product_key").isNull() | F.col("customer_key").isNull())
                          .alias("check_fact_orphans")),
    ]
    keyed = {
        "check_silver_customer_ids": check_silver_customer_ids,
        "check_silver_product_ids": check_silver_product_ids,
        "check_customer_key_unique": check_customer_key_unique,
        "check_product_key_unique": check_product_key_unique,
    }
    rows = None
    for part in parts:
        rows = _as_rows(part) if rows is None else rows.unionByName(_as_rows(part))
    for name, check in keyed.items():
        rows = rows.unionByName(check(t).agg(F.count(F.lit(1)).cast("bigint").alias("result_rows"))
                                .select(F.lit(name).alias("check_name"), "result_rows"))
    status = (F.when(F.col("check_name").startswith("profile_"), "inspect")
              .when(F.col("result_rows") == 0, "pass").otherwise("fail"))
    return rows.select("check_name", "result_rows", status.alias("status"))


def run_check(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one named check over the extracts in ``data_dir``."""
    return {**SUITE, **EXTRA_CHECKS}[name](layers_from_extracts(spark, data_dir))


# The same checks in plain SQL over the extracts.

def _with_star(body: str) -> str:
    return f"WITH {STAR_CTES_SQL}\n{body}"


CHECK_BODY_SQL = {
    "check_silver_customer_ids": ("SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id "
        "HAVING count(*) > 1 OR cst_id IS NULL"),
    "check_customer_key_untrimmed": ("SELECT cst_id, cst_key FROM silver_customers WHERE cst_key != trim(cst_key, ' ')"),
    "profile_marital_status": ("SELECT DISTINCT cst_marital_status FROM silver_customers"),
    "check_silver_product_ids": ("SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id "
        "HAVING count(*) > 1 OR prd_id IS NULL"),
    "check_product_name_untrimmed": ("SELECT prd_id, prd_nm FROM silver_products WHERE prd_nm != trim(prd_nm, ' ')"),
    "check_product_cost": ("SELECT prd_id, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL"),
    "profile_product_line": ("SELECT DISTINCT prd_line FROM silver_products"),
    "check_product_date_order": ("SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products "
        "WHERE prd_end_dt < prd_start_dt"),
    "check_raw_due_dates": """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101""",
    "check_sales_date_order": ("SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt "
        "FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    "check_sales_measures": ("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""),
    "check_birthdate_range": ("SELECT DISTINCT bdate FROM silver_demographics "
        "WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-15'"),
    "profile_erp_gender": ("SELECT DISTINCT gen FROM silver_demographics"),
    "profile_country": ("SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry NULLS FIRST"),
    "check_category_untrimmed": ("SELECT id, cat, subcat, maintenance FROM silver_categories "
        "WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ') "
        "OR maintenance != trim(maintenance, ' ')"),
    "profile_maintenance": ("SELECT DISTINCT maintenance FROM silver_categories"),
    "check_customer_key_unique": ("SELECT customer_key, count(*) AS duplicate_count FROM dim_customers "
        "GROUP BY customer_key HAVING count(*) > 1"),
    "check_product_key_unique": ("SELECT product_key, count(*) AS duplicate_count FROM dim_products "
        "GROUP BY product_key HAVING count(*) > 1"),
    "check_fact_orphans": ("SELECT * FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL"),
    "check_bronze_customer_ids": """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL""",
    "check_erp_duplicate_ids": ("""
SELECT 'demographics' AS source, upper(rtrim(cid, ' ')) AS cid, count(*) AS row_count
FROM silver_demographics GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'locations' AS source, upper(rtrim(cid, ' ')) AS cid, count(*) AS row_count
FROM silver_locations GROUP BY 2 HAVING count(*) > 1"""),
    "check_unmatched_categories": ("""
SELECT cat_id, count(*) AS versions, count(DISTINCT prd_key) AS products
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories k
                  WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY cat_id"""),
    "check_sales_unknown_products": """
SELECT s.* EXCLUDE (dwh_create_date) FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_products p
                  WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))""",
    "check_dim_customer_fanout": ("SELECT customer_id, count(*) AS row_count FROM dim_customers "
        "GROUP BY customer_id HAVING count(*) > 1"),
}

CHECK_SQL = {name: _with_star(body) for name, body in CHECK_BODY_SQL.items()}

QUALITY_SUITE_SQL = _with_star("\nUNION ALL\n".join(
    f"""SELECT '{name}' AS check_name, count(*) AS result_rows,
       CASE WHEN '{name}' LIKE 'profile_%' THEN 'inspect'
            WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({CHECK_BODY_SQL[name].strip()}) x"""
    for name in SUITE))
