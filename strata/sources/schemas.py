"""Declared schemas of the six source extracts and the warehouse tables.

Extract files bind their fields by position to these schemas; nothing is
inferred.  Every column is nullable: keys are audited after loading, not
enforced while loading.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DateType(), TimestampType()

CRM_CUST_INFO = _schema(
    ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
    ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D))

CRM_PRD_INFO = _schema(
    ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
    ("prd_start_dt", D), ("prd_end_dt", D))

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
    ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
    ("sls_price", I))

ERP_CUST_AZ12 = _schema(("cid", S), ("bdate", D), ("gen", S))

ERP_LOC_A101 = _schema(("cid", S), ("cntry", S))

ERP_PX_CAT_G1V2 = _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S))

# Load order of the bronze layer: CRM extracts first, then ERP extracts.
EXTRACTS: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

AUDIT_COLUMN = StructField("dwh_create_date", T, True)


def with_audit(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [AUDIT_COLUMN])


SILVER_CUSTOMERS = with_audit(CRM_CUST_INFO)
SILVER_PRODUCTS = with_audit(_schema(
    ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
    ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D)))
SILVER_SALES = with_audit(_schema(
    ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
    ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
    ("sls_price", I)))
SILVER_DEMOGRAPHICS = with_audit(ERP_CUST_AZ12)
SILVER_LOCATIONS = with_audit(ERP_LOC_A101)
SILVER_CATEGORIES = with_audit(ERP_PX_CAT_G1V2)

DIM_CUSTOMERS = _schema(
    ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
    ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
    ("birthdate", D), ("create_date", D))

DIM_PRODUCTS = _schema(
    ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
    ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
    ("cost", I), ("product_line", S), ("start_date", D))

FACT_SALES = _schema(
    ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
    ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
    ("price", I))

DIM_CUSTOMERS_HISTORY = _schema(
    ("version_key", L), ("customer_id", L), ("version", I), ("valid_from", D), ("valid_to", D),
    ("customer_number", S), ("first_name", S), ("last_name", S), ("country", S), ("marital_status", S),
    ("gender", S), ("birthdate", D), ("create_date", D))

FACT_SALES_HISTORY = _schema(
    ("order_number", S), ("customer_version_key", L), ("product_id", L), ("order_date", D),
    ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I))

# The latest delivered record of each customer, and where it came from.
DELIVERED_CUSTOMERS = StructType([*SILVER_CUSTOMERS.fields, *_schema(("source_file", S), ("source_line", I)).fields])

# What every bronze, silver and gold table must look like, by layer and name.
DECLARED: dict[tuple[str, str], StructType] = {
    **{("bronze", name): schema for name, schema in EXTRACTS.items()},
    ("silver", "crm_cust_info"): SILVER_CUSTOMERS,
    ("silver", "crm_prd_info"): SILVER_PRODUCTS,
    ("silver", "crm_sales_details"): SILVER_SALES,
    ("silver", "erp_cust_az12"): SILVER_DEMOGRAPHICS,
    ("silver", "erp_loc_a101"): SILVER_LOCATIONS,
    ("silver", "erp_px_cat_g1v2"): SILVER_CATEGORIES,
    ("silver", "delivered_customers"): DELIVERED_CUSTOMERS,
    ("gold", "dim_customers"): DIM_CUSTOMERS,
    ("gold", "dim_products"): DIM_PRODUCTS,
    ("gold", "fact_sales"): FACT_SALES,
    ("gold", "dim_customers_history"): DIM_CUSTOMERS_HISTORY,
    ("gold", "fact_sales_history"): FACT_SALES_HISTORY,
}

LOAD_LOG = _schema(("layer", S), ("table_name", S), ("status", S), ("row_count", L),
                   ("seconds", DoubleType()))

PUBLICATION = _schema(("layer", S), ("table_name", S), ("row_count", L), ("misfit_rows", L),
                      ("published", BooleanType()))

CHECK_REPORT = _schema(("check_name", S), ("result_rows", L), ("status", S))

EXTRACT_LINES = _schema(("file_name", S), ("line_no", I), ("line", S))

__all__ = [
    "AUDIT_COLUMN", "BooleanType", "CHECK_REPORT", "CRM_CUST_INFO", "CRM_PRD_INFO",
    "CRM_SALES_DETAILS", "DECLARED", "DELIVERED_CUSTOMERS", "DIM_CUSTOMERS",
    "DIM_CUSTOMERS_HISTORY", "DIM_PRODUCTS", "ERP_CUST_AZ12", "ERP_LOC_A101",
    "ERP_PX_CAT_G1V2", "EXTRACTS", "EXTRACT_LINES", "FACT_SALES", "FACT_SALES_HISTORY", "LOAD_LOG", "PUBLICATION",
    "SILVER_CATEGORIES", "SILVER_CUSTOMERS", "SILVER_DEMOGRAPHICS", "SILVER_LOCATIONS",
    "SILVER_PRODUCTS", "SILVER_SALES", "with_audit",
]
