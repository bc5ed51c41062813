"""Delivered extract files: ingest, quarantine, audit and incremental loads.

Files arrive as raw lines (see ``sources.lines``).  Sales files append new
orders to the silver sales, each file exactly once; customer files carry new
customers and changed records, merged into the silver customers.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    decode_crm_gender, decode_marital_status, derive_price, int_to_date, repair_sales,
    strip_spaces,
)
from strata.plans.context import extract, in_utc, reporting_time, resolve_as_of
from strata.plans.gold import (
    DIM_CUSTOMERS_BODY_SQL, DIM_PRODUCTS_BODY_SQL, FACT_SALES_BODY_SQL, SILVER_CTES_SQL,
)
from strata.plans.silver import (
    SILVER_CUSTOMERS_SQL, build_silver_customers, build_silver_sales, silver_sales_sql,
)
from strata.session import checkpoint_dir
from strata.sources.extracts import read_table
from strata.sources.lines import (
    CUSTOMER_FILES, SALES_FILES, bad_lines, classify, file_audit, good_rows,
)
from strata.sources.schemas import EXTRACT_LINES
from strata.sources.warehouse import Warehouse, warehouse_for

INCREMENTAL_SALES = "crm_sales_details_incremental"
QUARANTINE = "quarantined_lines"
LOADED_FILES = "loaded_files"
WITHDRAWN_FILES = "withdrawn_files"
DELIVERED_CUSTOMERS = "delivered_customers"
FILE_ROWS = 1_000_000
SILVER_SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                        "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
INCREMENTAL_SCHEMA = """sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date,
sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp,
source_file string"""
CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date"]


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines held in ``data_dir``."""
    return read_table(spark, data_dir, "extract_lines", EXTRACT_LINES)


# Builders over a table of delivered lines.

def build_ingest_sales(lines: DataFrame) -> DataFrame:
    """Typed bronze sales rows of the good lines of delivered sales files."""
    return good_rows(classify(lines), SALES_FILES)


def build_ingest_customers(lines: DataFrame) -> DataFrame:
    """Typed customer rows of the good lines of delivered customer files."""
    return good_rows(classify(lines), CUSTOMER_FILES)


def build_quarantine(lines: DataFrame) -> DataFrame:
    """Every delivered line that cannot be loaded, with its reason."""
    return bad_lines(classify(lines))


def build_file_audit(lines: DataFrame) -> DataFrame:
    return file_audit(classify(lines))


def cleanse_sales(rows: DataFrame) -> DataFrame:
    """Silver sales rules for dates and measures, other columns kept."""
    return rows.select(
        *[c for c in rows.columns if c not in SILVER_SALES_COLUMNS[3:]],
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"))


def cleanse_customers(rows: DataFrame) -> DataFrame:
    """Silver customer rules: names trimmed, status and gender decoded."""
    return rows.select(
        *[c for c in rows.columns if c not in CUSTOMER_COLUMNS],
        "cst_id", "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date")


def keep_quarantined(warehouse: Warehouse, bad: DataFrame) -> DataFrame:
    """Add bad lines to ``audit.quarantined_lines``, where each line of a file stands
    once and earlier ones stay.  Returns the table, which is written only if a line is new."""
    line = ["file_name", "line_no"]
    if warehouse.exists("audit", QUARANTINE):
        known = warehouse.read("audit", QUARANTINE)
        bad = bad.join(known, line, "left_anti")
        if bad.isEmpty():
            return known
        bad = known.select(bad.columns).unionByName(bad)
    warehouse.refresh(bad.dropDuplicates(line), "audit", QUARANTINE)
    return warehouse.read("audit", QUARANTINE)


# Incremental sales: each delivered file appended exactly once.

def loaded_files(warehouse: Warehouse) -> DataFrame:
    """The sources in the incremental sales: file names, and NULL for the history."""
    if warehouse.exists("audit", LOADED_FILES):
        return warehouse.read("audit", LOADED_FILES)
    return warehouse.spark.createDataFrame([], "source_file string")


def withdrawn_files(warehouse: Warehouse) -> DataFrame:
    """The sales files that were taken back and must not be loaded."""
    if warehouse.exists("audit", WITHDRAWN_FILES):
        return warehouse.read("audit", WITHDRAWN_FILES)
    return warehouse.spark.createDataFrame([], "source_file string")


def append_sales_files(spark: SparkSession, warehouse: Warehouse, history: DataFrame | None,
                       lines: DataFrame, as_of: datetime | None = None,
                       run_time: datetime | None = None) -> DataFrame:
    """Append newly delivered sales files to the incremental silver sales.

    The table is partitioned by ``source_file``; history rows sit in the
    NULL partition and are written only when the table has none.  Without
    ``history`` only the files are appended.
    Each delivered file becomes its own partition, written with dynamic
    partition overwrite.  ``audit.loaded_files`` names the files once their rows
    are committed; a file that it does not name, because a run was stopped, is
    simply written again.  Bad lines are quarantined to
    ``audit.quarantined_lines``.  Returns the table.
    """
    as_of = resolve_as_of(spark, as_of)
    run_time = run_time or datetime.now(timezone.utc)
    warehouse.setup()
    path = f"{warehouse.root}/silver/{INCREMENTAL_SALES}"
    loaded = loaded_files(warehouse)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if history is not None and loaded.filter(F.col("source_file").isNull()).isEmpty():
        base = (build_silver_sales(history, as_of)
                .withColumn("source_file", F.lit(None).cast("string")))
        (base.write.mode("overwrite").options(**writer_opts)
         .partitionBy("source_file").parquet(path))
    classified = classify(lines)
    keep_quarantined(warehouse, bad_lines(classified))
    new_rows = good_rows(classified, SALES_FILES).join(
        loaded.filter(F.col("source_file").isNotNull()),
        F.col("file_name") == F.col("source_file"), "left_anti")
    appended = (cleanse_sales(new_rows)
                .select(*SILVER_SALES_COLUMNS,
                        F.lit(in_utc(run_time)).alias("dwh_create_date"),
                        F.col("file_name").alias("source_file"), F.col("line_no").alias("_line")))
    # A file's rows go to as many tasks as it is long, not to every task.
    spread = F.floor(F.col("_line") / FILE_ROWS)
    appended = appended.repartition("source_file", spread).drop("_line")
    appended.write.mode("overwrite").options(**writer_opts).partitionBy("source_file").parquet(path)
    sources = loaded.unionByName(new_rows.select(F.col("file_name").alias("source_file")))
    if history is not None:
        sources = sources.unionByName(spark.createDataFrame([(None,)], "source_file string"))
    warehouse.refresh(sources.distinct(), "audit", LOADED_FILES)
    return read_incremental_sales(spark, warehouse)


def delivered_sales(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The silver sales rows of all loaded files but the withdrawn ones."""
    rows = read_incremental_sales(spark, warehouse).filter("source_file is not null")
    return rows.join(withdrawn_files(warehouse), "source_file", "left_anti").select(
        *SILVER_SALES_COLUMNS, "dwh_create_date")


def read_incremental_sales(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    # Declared, as a table without rows has no file to take the columns from.
    table = spark.read.schema(INCREMENTAL_SCHEMA).parquet(f"{warehouse.root}/silver/{INCREMENTAL_SALES}")
    return table.select(*SILVER_SALES_COLUMNS, "source_file", "dwh_create_date")


# Customer upsert: delivered records replace or extend the silver customers.

def merge_customers(current: DataFrame, delivered: DataFrame, run_time: datetime) -> DataFrame:
    """One row per customer id of ``current`` or of a delivered row.

    An id with delivered records takes the one from the greatest file name,
    then the greatest line number (source ``delivery``); otherwise it keeps
    its current row (source ``base``).  The winning record's file and line are
    kept in ``source_file`` and ``source_line``, so merging batches one after
    another gives the same table as merging them all at once, in any order.
    A winner identical to the current row keeps the current load stamp, so
    re-applying the same files changes nothing.  The choice is one aggregate
    over a packed struct, combined map-side.
    """
    cols = CUSTOMER_COLUMNS
    has_lineage = "source_file" in current.columns
    cur_file = F.col("source_file") if has_lineage else F.lit(None).cast("string")
    cur_line = F.col("source_line") if has_lineage else F.lit(None).cast("int")
    b = current.select(*cols, "dwh_create_date",
                       F.when(cur_file.isNotNull(), 1).otherwise(0).alias("_rank"),
                       cur_file.alias("_file"), cur_line.alias("_line"),
                       F.lit(True).alias("_current"))
    d = (cleanse_customers(delivered.filter(F.col("cst_id").isNotNull()))
         .select(*cols, F.lit(in_utc(run_time)).alias("dwh_create_date"),
                 F.lit(1).alias("_rank"), F.col("file_name").alias("_file"),
                 F.col("line_no").alias("_line"), F.lit(False).alias("_current")))
    content = cols[1:]
    packed = F.struct("_rank", "_file", "_line", *content, "dwh_create_date")
    chosen = (b.unionByName(d).groupBy("cst_id")
              .agg(F.max(packed).alias("_w"),
                   F.max(F.when(F.col("_current"), F.struct("_file", "_line", *content,
                                                             "dwh_create_date"))).alias("_c")))
    same = F.struct(*[F.col(f"_w.{c}") for c in ["_file", "_line", *content]]) == \
        F.struct(*[F.col(f"_c.{c}") for c in ["_file", "_line", *content]])
    stamp = F.when(F.coalesce(same, F.lit(False)), F.col("_c.dwh_create_date")) \
        .otherwise(F.col("_w.dwh_create_date"))
    return chosen.select(
        "cst_id", *[F.col(f"_w.{c}").alias(c) for c in content],
        stamp.alias("dwh_create_date"),
        F.col("_w._file").alias("source_file"), F.col("_w._line").alias("source_line"),
        F.when(F.col("_w._rank") == 1, "delivery").otherwise("base").alias("source"))


def upsert_customers(spark: SparkSession, warehouse: Warehouse, crm_cust_info: DataFrame, lines: DataFrame,
                     as_of: datetime | None = None) -> DataFrame:
    """Merge delivered customer files into the silver customers built from the CRM extract.

    ``silver.delivered_customers`` keeps the latest delivered record of each customer and
    its file and line, so later runs need not bring earlier files again.  It is published
    together with ``silver.crm_cust_info``, which has its declared columns only.  Bad lines
    go to ``audit.quarantined_lines``.  Returns the merged rows with their ``source``."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    classified = classify(lines)
    keep_quarantined(warehouse, bad_lines(classified))
    current = build_silver_customers(crm_cust_info, as_of)
    if warehouse.exists("silver", DELIVERED_CUSTOMERS):
        current = current.unionByName(warehouse.read("silver", DELIVERED_CUSTOMERS), allowMissingColumns=True)
    checkpoint_dir(spark)
    merged = merge_customers(current, good_rows(classified, CUSTOMER_FILES), as_of).checkpoint()
    silver = merged.select(*CUSTOMER_COLUMNS, "dwh_create_date")
    delivered = merged.filter("source_file is not null").drop("source")
    warehouse.publish(warehouse.write(silver, "silver", "crm_cust_info"),
                      warehouse.write(delivered, "silver", DELIVERED_CUSTOMERS))
    return merged.select(*CUSTOMER_COLUMNS, "source")


# Query entry points over a folder of extracts.

def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the bad delivered lines aside, with their reason, and return all that are."""
    warehouse = warehouse_for(spark, data_dir)
    warehouse.setup()
    return keep_quarantined(warehouse, build_quarantine(extract_lines(spark, data_dir)))


def ingest_sales_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered sales files; bad lines are set aside."""
    quarantine_bad_lines(spark, data_dir)
    return build_ingest_sales(extract_lines(spark, data_dir))


def ingest_customer_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered customer files; bad lines are set aside."""
    quarantine_bad_lines(spark, data_dir)
    return build_ingest_customers(extract_lines(spark, data_dir))


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_file_audit(extract_lines(spark, data_dir))


def incremental_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, then append every delivered sales file once."""
    return append_sales_files(spark, warehouse_for(spark, data_dir),
                              extract(spark, data_dir, "crm_sales_details"),
                              extract_lines(spark, data_dir))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered customer files into the silver customers."""
    return upsert_customers(spark, warehouse_for(spark, data_dir), extract(spark, data_dir, "crm_cust_info"),
                            extract_lines(spark, data_dir), reporting_time(spark))


# The same results in plain SQL over the extract tables.

def _typed_sql(f: str, dtype: str) -> tuple[str, str]:
    if dtype in ("INTEGER", "BIGINT"):
        return (f"TRY_CAST(nullif({f}, '') AS {dtype})",
                f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') "
                f"AND TRY_CAST({f} AS {dtype}) IS NOT NULL))")
    if dtype == "DATE":
        return (f"CAST(try_strptime(nullif({f}, ''), '%Y-%m-%d') AS DATE)",
                f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL))")
    return f"nullif({f}, '')", "TRUE"


_SALES_TYPES = ["VARCHAR", "VARCHAR", "BIGINT", "INTEGER", "INTEGER", "INTEGER", "INTEGER",
                "INTEGER", "INTEGER"]
_CUSTOMER_TYPES = ["BIGINT", "VARCHAR", "VARCHAR", "VARCHAR", "VARCHAR", "VARCHAR", "DATE"]


def _kind_sql(prefix: str, names: list[str], types: list[str]) -> tuple[str, str]:
    values, oks = [], []
    for i, (name, dtype) in enumerate(zip(names, types), start=1):
        v, ok = _typed_sql(f"f[{i}]", dtype)
        values.append(f"{v} AS {name}")
        oks.append(ok)
    rows = (f"SELECT file_name, line_no, {', '.join(values)} FROM parsed "
            f"WHERE starts_with(file_name, '{prefix}') AND len(f) = {len(names)} "
            f"AND {' AND '.join(oks)}")
    good = f"(len(f) = {len(names)} AND {' AND '.join(oks)})"
    return rows, good


_LINES_SQL = """
WITH u AS (SELECT file_name, line_no, any_value(line) AS line, count(*) AS copies
           FROM extract_lines GROUP BY 1, 2),
parsed AS (SELECT *, string_split(line, ',') AS f FROM u WHERE line_no <> 1 AND line <> '')"""

_SALES_NAMES = list(SILVER_SALES_COLUMNS)
_SALES_ROWS_SQL, _SALES_GOOD_SQL = _kind_sql("crm/sales_details_", _SALES_NAMES, _SALES_TYPES)
_CUSTOMER_ROWS_SQL, _CUSTOMER_GOOD_SQL = _kind_sql("crm/cust_info_", CUSTOMER_COLUMNS,
                                                   _CUSTOMER_TYPES)

INGEST_SALES_EXTRACTS_SQL = f"{_LINES_SQL}\n{_SALES_ROWS_SQL}"
INGEST_CUSTOMER_EXTRACTS_SQL = f"{_LINES_SQL}\n{_CUSTOMER_ROWS_SQL}"

QUARANTINE_BAD_LINES_SQL = f"""{_LINES_SQL}
SELECT file_name, line_no, line,
       CASE WHEN NOT (starts_with(file_name, 'crm/sales_details_')
                      OR starts_with(file_name, 'crm/cust_info_')) THEN 'unknown_file'
            WHEN starts_with(file_name, 'crm/sales_details_') AND len(f) <> 9 THEN 'field_count'
            WHEN starts_with(file_name, 'crm/cust_info_') AND len(f) <> 7 THEN 'field_count'
            ELSE 'bad_value' END AS reason
FROM parsed
WHERE NOT (starts_with(file_name, 'crm/sales_details_') AND {_SALES_GOOD_SQL})
  AND NOT (starts_with(file_name, 'crm/cust_info_') AND {_CUSTOMER_GOOD_SQL})"""

EXTRACT_FILE_AUDIT_SQL = f"""{_LINES_SQL},
good AS (SELECT file_name, line_no FROM ({_SALES_ROWS_SQL}) gs
          UNION ALL SELECT file_name, line_no FROM ({_CUSTOMER_ROWS_SQL}) gc),
bad AS (SELECT * FROM ({QUARANTINE_BAD_LINES_SQL.replace(_LINES_SQL, '')}) b)
SELECT u.file_name, count(*) AS lines,
       coalesce(sum(CASE WHEN u.line_no = 1 THEN copies END), 0) AS deliveries,
       coalesce(bool_or(u.line_no = 1 AND (
           (starts_with(u.file_name, 'crm/sales_details_') AND regexp_replace(u.line, '^﻿', '')
                = '{SALES_FILES.header}')
           OR (starts_with(u.file_name, 'crm/cust_info_') AND regexp_replace(u.line, '^﻿', '')
                = '{CUSTOMER_FILES.header}'))), FALSE) AS header_ok,
       count(g.line_no) AS good_rows, count(b.line_no) AS bad_rows,
       count(*) FILTER (WHERE u.line_no > 1 AND u.line = '') AS blank_lines
FROM u
LEFT JOIN (SELECT file_name, line_no FROM good) g ON g.file_name = u.file_name AND g.line_no = u.line_no
LEFT JOIN (SELECT file_name, line_no FROM bad) b ON b.file_name = u.file_name AND b.line_no = u.line_no
GROUP BY u.file_name"""

CUSTOMER_UPSERT_SQL = f"""{_LINES_SQL},
delivered AS ({_CUSTOMER_ROWS_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id
                                 ORDER BY file_name DESC, line_no DESC) AS rn
                          FROM delivered WHERE cst_id IS NOT NULL) t WHERE rn = 1),
base AS ({SILVER_CUSTOMERS_SQL})
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date, 'delivery' AS source
FROM latest
UNION ALL
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date, 'base' AS source
FROM base WHERE cst_id NOT IN (SELECT cst_id FROM latest)"""

REFRESH_WITH_DELIVERIES_SQL = f"""
WITH merged_customers AS ({CUSTOMER_UPSERT_SQL}),
delivered_sales AS ({silver_sales_sql(f"({INGEST_SALES_EXTRACTS_SQL})")}),
{SILVER_CTES_SQL.replace("silver_customers AS", "loaded_customers AS").replace("silver_sales AS", "loaded_sales AS")},
silver_customers AS (SELECT * FROM merged_customers),
silver_sales AS (SELECT * FROM loaded_sales UNION ALL SELECT * FROM delivered_sales),
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL})
{FACT_SALES_BODY_SQL}"""

STREAM_DAILY_SALES_SQL = f"""{_LINES_SQL},
ingested AS ({_SALES_ROWS_SQL}),
clean AS ({silver_sales_sql('ingested')})
SELECT sls_order_dt AS order_date, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity
FROM clean GROUP BY 1"""
