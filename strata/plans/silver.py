"""Silver layer: cleansed, standardised copies of the six extracts.

Each ``build_*`` function is a pure transformation from a bronze DataFrame
to its silver DataFrame, stamped with the run's logical time.  Only the
customer table changes the row count (one row per customer id); products
need one shuffle for their validity ranges; sales and the ERP tables are a
single projection with no shuffle.

The ``*_SQL`` constants state the same results in plain SQL over the extract
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    category_of_key, decode_crm_gender, decode_erp_gender, decode_marital_status,
    decode_product_line, default_to, derive_price, fold_key, int_to_date, normalise_country,
    null_after, number_of_key, remove_chars, repair_sales, strip_prefix, strip_spaces,
)
from strata.operators.dedup import keep_one
from strata.operators.history import close_validity_ranges
from strata.operators.shape import require_key
from strata.plans.context import extract, in_utc, reporting_time
from strata.sources.warehouse import warehouse_for

CUSTOMER_ORDER = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                  "cst_marital_status", "cst_gndr"]


def stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the load time ``dwh_create_date`` as the last column."""
    return df.withColumn("dwh_create_date", F.lit(in_utc(as_of)))


def standardise_customers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleansed customer records, with the columns named in ``keep`` as they are."""
    return df.select(
        "cst_id", "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date", *keep)


def build_silver_customers(crm_cust_info: DataFrame, as_of: datetime) -> DataFrame:
    """One clean row per customer id: the earliest record (undated first),
    names trimmed, marital status and gender decoded.  Rows without an id are
    dropped."""
    keyed = require_key(crm_cust_info, ["cst_id"])
    earliest = keep_one(keyed, ["cst_id"], CUSTOMER_ORDER, keep="first")
    return stamp(standardise_customers(earliest), as_of)


def build_customers_latest_record(crm_cust_info: DataFrame) -> DataFrame:
    """As the silver customers, but keeping each id's most recent record; an
    undated record is kept only when the id has no dated one."""
    keyed = require_key(crm_cust_info, ["cst_id"])
    return standardise_customers(keep_one(keyed, ["cst_id"], CUSTOMER_ORDER, keep="last"))


def build_silver_products(crm_prd_info: DataFrame, as_of: datetime) -> DataFrame:
    """Product version history: validity end dates rebuilt from the next
    version's start (grouped by the raw key), the composite key split into
    category id and product number, missing costs set to 0, lines decoded."""
    ranged = close_validity_ranges(crm_prd_info, fold_key("prd_key"), "prd_start_dt",
                                   "prd_id", "prd_end_dt")
    return stamp(ranged.select(
        "prd_id",
        category_of_key("prd_key").alias("cat_id"),
        number_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        default_to("prd_cost", 0).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt", "prd_end_dt"), as_of)


def build_silver_sales(crm_sales_details: DataFrame, as_of: datetime) -> DataFrame:
    """Sales lines with real dates and repaired measures, in one projection.

    Both repairs read the raw amount and price, so a repaired line can still
    be inconsistent; the measures check reports those."""
    return stamp(crm_sales_details.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price")), as_of)


def build_silver_demographics(erp_cust_az12: DataFrame, as_of: datetime) -> DataFrame:
    """ERP demographics under a joinable id (``NAS`` prefix removed), future
    birth dates removed and gender synonyms standardised."""
    return stamp(erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen")), as_of)


def build_silver_locations(erp_loc_a101: DataFrame, as_of: datetime) -> DataFrame:
    """ERP locations under a joinable id (hyphens removed), country codes
    mapped to names and blanks marked ``n/a``."""
    return stamp(erp_loc_a101.select(
        remove_chars("cid", "-").alias("cid"),
        normalise_country("cntry").alias("cntry")), as_of)


def build_silver_categories(erp_px_cat_g1v2: DataFrame, as_of: datetime) -> DataFrame:
    """The product categories, unchanged, with the load stamp."""
    return stamp(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), as_of)


SILVER_BUILDERS = {
    "crm_cust_info": build_silver_customers,
    "crm_prd_info": build_silver_products,
    "crm_sales_details": build_silver_sales,
    "erp_cust_az12": build_silver_demographics,
    "erp_loc_a101": build_silver_locations,
    "erp_px_cat_g1v2": build_silver_categories,
}


class OnFirstUse(Mapping):
    """Tables by name, each built when it is first asked for."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders, self._built = builders, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_silver(bronze: Mapping[str, DataFrame], as_of: datetime) -> Mapping[str, DataFrame]:
    """All six silver tables from the six bronze tables."""
    return OnFirstUse({name: (lambda n=name: SILVER_BUILDERS[n](bronze[n], as_of))
                       for name in SILVER_BUILDERS})


# Query entry points over a folder of extracts.  Each refreshes its table in the
# folder's warehouse and returns the stored rows.

def _refreshed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = warehouse_for(spark, data_dir)
    warehouse.setup()
    rows = SILVER_BUILDERS[name](extract(spark, data_dir, name), reporting_time(spark))
    warehouse.refresh(rows, "silver", name)
    return warehouse.read("silver", name)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "crm_cust_info")


def customers_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customers_latest_record(extract(spark, data_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "erp_px_cat_g1v2")


# The same tables in plain SQL over the extracts, run at 2026-01-15 00:00:00.

AS_OF_SQL = "TIMESTAMP '2026-01-15 00:00:00'"

_CUSTOMER_COLUMNS_SQL = """
    cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
         ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
         ELSE 'n/a' END AS cst_gndr,
    cst_create_date"""

SILVER_CUSTOMERS_SQL = f"""
SELECT {_CUSTOMER_COLUMNS_SQL}, {AS_OF_SQL} AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY
          cst_create_date ASC NULLS FIRST, cst_key ASC NULLS FIRST,
          cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
          cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1"""

CUSTOMERS_LATEST_RECORD_SQL = f"""
SELECT {_CUSTOMER_COLUMNS_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY
          cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
          cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
          cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_prd_info"""


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


def silver_sales_sql(source: str) -> str:
    """Silver sales cleansing in SQL over any relation with the bronze sales columns."""
    return f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
            ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN TRY_CAST(abs(CAST(sls_sales AS BIGINT)) // CAST(nullif(sls_quantity, 0) AS BIGINT) AS INTEGER)
            ELSE sls_price END AS sls_price,
       {AS_OF_SQL} AS dwh_create_date
FROM {source}"""


SILVER_SALES_SQL = silver_sales_sql("crm_sales_details")

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-15' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(rtrim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(rtrim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2"""
