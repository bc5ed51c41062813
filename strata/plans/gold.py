"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys 1..N in a documented global order;
the numbering is distributed (see ``operators.keys.number_rows``).  The fact
replaces natural keys with surrogate keys; unmatched lines keep a NULL key.
Keys are renumbered on every build, so dimensions and fact are always built
together from the same silver data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import first_known, fold_key
from strata.operators.history import as_of_ranges, valid_version_join
from strata.operators.joins import (
    left_lookup, lookup_packed, pack_numbers, repeats, whole_if_small, whole_or_hashed,
)
from strata.operators.keys import number_rows
from strata.operators.quality import orphans, unmatched_keys
from strata.operators.shape import current_rows, project, require_key
from strata.plans.context import extracts, reporting_time
from strata.plans.silver import (
    AS_OF_SQL, CUSTOMER_ORDER, SILVER_CATEGORIES_SQL, SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL, SILVER_PRODUCTS_SQL, SILVER_SALES_SQL, build_silver,
    standardise_customers,
)
from strata.session import checkpoint_dir
from strata.sources.warehouse import Warehouse, warehouse_for

FIRST_DAY = date(1900, 1, 1)
CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id",
                 "category", "subcategory", "maintenance", "cost", "product_line"]
# Source column -> business name of the product dimension, in output order.
PRODUCT_NAMES = {"prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
                 "cat_id": "category_id", "cat": "category", "subcat": "subcategory",
                 "maintenance": "maintenance", "prd_cost": "cost", "prd_line": "product_line",
                 "prd_start_dt": "start_date"}
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def build_dim_customers(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country, with
    dense keys in order of customer id, then the other columns in order."""
    rows = customer_rows(customers, demographics, locations)
    return number_rows(rows, CUSTOMER_COLUMNS, "customer_key", reuse_input=True)


def customer_rows(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The customer dimension's rows, before numbering.

    ERP ids are matched in folded form (trailing spaces removed, upper case).
    Unmatched customers keep NULL birth date and country; repeated ERP ids
    give one row per match.  CRM gender wins unless unknown, then ERP gender.
    Customer columns named in ``keep`` are carried along.
    """
    c = customers.select("*", fold_key("cst_key").alias("_ck"))
    d = demographics.select(fold_key("cid").alias("_dk"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(fold_key("cid").alias("_lk"), "cntry")
    joined = left_lookup(c, d, F.col("_ck") == F.col("_dk"), split_hot_right=True)
    joined = left_lookup(joined, loc, F.col("_ck") == F.col("_lk"), split_hot_right=True)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"), *keep)
    return rows


def customer_versions(crm_cust_info: DataFrame) -> DataFrame:
    """Every distinct raw record of each customer id, with ``version`` (from 1, oldest
    first, undated before dated), ``valid_from`` and ``valid_to``.

    A version ends the day before the next one starts, the last one never; undated
    records start on 1900-01-01.  Versions are taken from one global numbering, so an
    id with very many records is not one task.
    """
    records = require_key(crm_cust_info, ["cst_id"]).select("cst_id", *CUSTOMER_ORDER).distinct()
    numbered = number_rows(records.withColumn("valid_from", F.coalesce(
        "cst_create_date", F.lit(FIRST_DAY))), ["cst_id", *CUSTOMER_ORDER], "_row")
    starts = numbered.groupBy(F.col("cst_id").alias("_id")).agg(F.min("_row").alias("_first"))
    following = numbered.select((F.col("_row") - 1).alias("_row"), F.col("cst_id").alias("_next_id"),
                                F.date_sub("valid_from", 1).alias("_end"))
    return (numbered.join(starts, F.col("cst_id") == F.col("_id")).join(following, "_row", "left")
            .select("cst_id", *CUSTOMER_ORDER, (F.col("_row") - F.col("_first") + 1).cast("int").alias("version"),
                    "valid_from", F.when(F.col("cst_id") == F.col("_next_id"), F.col("_end")).alias("valid_to")))


def build_dim_customers_history(crm_cust_info: DataFrame, demographics: DataFrame,
                                locations: DataFrame) -> DataFrame:
    """All versions of every customer, cleansed and enriched as in the customer dimension."""
    validity = ["version", "valid_from", "valid_to"]
    versions = standardise_customers(customer_versions(crm_cust_info), keep=validity)
    columns = ["customer_id", *validity, *CUSTOMER_COLUMNS[1:]]
    rows = customer_rows(versions, demographics, locations, keep=validity).select(columns)
    return number_rows(rows, columns, "version_key", reuse_input=True)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category data, with dense keys in
    order of start date, product number, then the other columns in order."""
    keyed = number_rows(product_rows(products, categories), PRODUCT_ORDER, "product_key",
                        reuse_input=True)
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's rows, before numbering: current versions (no
    end date); unknown category ids give NULL category data."""
    current = current_rows(products, "prd_end_dt")
    k = categories.select(fold_key("id").alias("_kk"), "cat", "subcat", "maintenance")
    joined = left_lookup(current, k, fold_key("cat_id") == F.col("_kk"))
    return project(joined, PRODUCT_NAMES)


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = (),
                     with_keys: bool = True, in_place: bool = False) -> DataFrame:
    """Every cleansed sales line with its product and customer surrogate keys.

    Products match on the folded product number, customers on the id; the
    current product is used whatever the order date.  No match gives a NULL
    key; several matches give several rows.  ``product_attrs`` and
    ``customer_attrs`` name dimension columns to carry along from the same
    matched rows, so reports need no second join on the surrogate keys.
    Without ``with_keys`` the dimensions may be un-numbered rows and the
    key columns are left out: the rows and attributes are the same.
    With ``in_place`` the lines stay where they were read, also with many
    customers: for a fact that is stored, or dealt anew by what follows.
    """
    p_key = ["product_key"] if with_keys else []
    c_key = ["customer_key"] if with_keys else []
    p = dim_products.select(fold_key("product_number").alias("_pn"), *p_key,
                            *[F.col(a).alias(f"p_{a}") for a in product_attrs])
    c = dim_customers.select(F.col("customer_id").alias("_cid"), *c_key,
                             *[F.col(a).alias(f"c_{a}") for a in customer_attrs])
    packed = pack_numbers(c, "_cid", "customer_key") if in_place and with_keys and not customer_attrs else None
    if not (with_keys or customer_attrs):
        checkpoint_dir(sales.sparkSession)
        c = whole_if_small(repeats(c, "_cid").checkpoint())
    elif with_keys and not packed:
        c = whole_or_hashed(c)
    joined = left_lookup(sales, whole_if_small(p), fold_key("sls_prd_key") == F.col("_pn"))
    joined = lookup_packed(joined, packed, "sls_cust_id", "customer_key") if packed else \
        left_lookup(joined, c, F.col("sls_cust_id") == F.col("_cid"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        *p_key, *c_key,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"p_{a}") for a in product_attrs],
        *[F.col(f"c_{a}") for a in customer_attrs])


def build_fact_orphans(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The rows of the sales fact that have no product or no customer.

    Only the lines that lack one are looked up.  To find them, the distinct customer ids
    of the sales are compared with the dimension, so the other lines stay where they are."""
    checkpoint_dir(sales.sparkSession)
    numbers = dim_products.select(fold_key("product_number").alias("_pn"), F.lit(True).alias("_sold")).distinct()
    unknown = unmatched_keys(sales.select(F.col("sls_cust_id").alias("_cid")).distinct(), dim_customers,
                             F.col("_cid"), F.col("customer_id")).withColumn("_lost", F.lit(True)).checkpoint()
    marked = left_lookup(sales, whole_if_small(numbers), fold_key("sls_prd_key") == F.col("_pn"))
    marked = left_lookup(marked, whole_if_small(unknown), F.col("sls_cust_id") == F.col("_cid"))
    lines = marked.filter("_sold is null or _lost or sls_cust_id is null").select(sales.columns)
    return orphans(build_fact_sales(lines, dim_products, dim_customers), ["product_key", "customer_key"])


def build_fact_sales_history(sales: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleansed sales line with the customer and product versions of its order date.

    ``history`` is the customer dimension with all record versions.  A line before the
    first version takes that one, and a line without a date the last."""
    versions = history.groupBy("customer_id", "version").agg(
        F.min("valid_from").alias("valid_from"), F.min("version_key").alias("customer_version_key"))
    customers = as_of_ranges(versions, "customer_id", "valid_from", "version", "customer_version_key")
    # Product versions are in order of their start, then their id.
    ordered = products.select(fold_key("prd_key").alias("_pk"), "prd_start_dt", F.col("prd_id").alias("product_id"),
                              F.struct("prd_start_dt", "prd_id").alias("_order")).filter("_pk is not null")
    numbers = as_of_ranges(ordered, "_pk", "prd_start_dt", "_order", "product_id")
    day = F.coalesce("sls_order_dt", F.lit("9999-12-31").cast("date"))
    # Products first: they are few, so the lines move for the customers only, and without product numbers.
    rows = sales
    for ranges, key, mine in ((whole_if_small(numbers), "_pk", fold_key("sls_prd_key")),
                              (customers, "customer_id", F.col("sls_cust_id"))):
        rows = valid_version_join(rows, ranges, mine, F.col(key), day, F.col("begins"), F.col("ends")).drop(
            key, "begins", "ends")
    return rows.select(
        F.col("sls_ord_num").alias("order_number"), "customer_version_key", "product_id",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))


class Star:
    """The silver tables and the gold star schema built from one set of extracts.

    Dimensions are numbered on first use, so a query that needs only one of
    them pays for one.  Stored dimensions and fact can be passed in instead.
    """

    def __init__(self, silver: dict[str, DataFrame], dim_customers: DataFrame | None = None,
                 dim_products: DataFrame | None = None, fact_table: DataFrame | None = None):
        self.silver = silver
        self._dim_customers = dim_customers
        self._dim_products = dim_products
        self.fact_table = fact_table

    @property
    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers = build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"],
                                                      s["erp_loc_a101"])
        return self._dim_customers

    @property
    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            s = self.silver
            self._dim_products = build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        return self._dim_products

    @property
    def sales(self) -> DataFrame:
        return self.silver["crm_sales_details"]

    def fact(self, product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = (),
             in_place: bool = False) -> DataFrame:
        """The sales fact, with dimension attributes carried along when named.

        A stored fact is looked up in the stored dimensions by surrogate key;
        otherwise the fact is built from silver sales and the dimensions."""
        if self.fact_table is not None:
            return _with_attributes(self.fact_table, self.dim_products, self.dim_customers,
                                    product_attrs, customer_attrs)
        return build_fact_sales(self.sales, self.dim_products, self.dim_customers,
                                product_attrs, customer_attrs, in_place=in_place)

    def orphans(self) -> DataFrame:
        """The fact's rows without a product or a customer."""
        if self.fact_table is not None:
            return orphans(self.fact_table, ["product_key", "customer_key"])
        return build_fact_orphans(self.sales, self.dim_products, self.dim_customers)

    def fact_rows(self, product_attrs: Sequence[str] = (),
                  customer_attrs: Sequence[str] = ()) -> DataFrame:
        """The fact's rows and the named attributes, without surrogate keys.

        Same rows as ``fact``; reports that never look at a key use it to skip
        numbering the dimensions."""
        if self.fact_table is not None:
            return self.fact(product_attrs, customer_attrs).drop("product_key", "customer_key")
        s = self.silver
        products = self.dim_products if self._dim_products is not None or "product_key" in product_attrs else \
            product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        customers = self._dim_customers if self._dim_customers is not None else \
            customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
        return build_fact_sales(self.sales, products, customers, product_attrs, customer_attrs,
                                with_keys=False)


def _with_attributes(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     product_attrs: Sequence[str], customer_attrs: Sequence[str]) -> DataFrame:
    """A stored fact with the named dimension columns, looked up by key."""
    out = fact
    if product_attrs:
        p = dim_products.select(F.col("product_key").alias("_pk"),
                                *[F.col(a).alias(f"p_{a}") for a in product_attrs])
        out = left_lookup(out, p, F.col("product_key") == F.col("_pk")).drop("_pk")
    if customer_attrs:
        c = dim_customers.select(F.col("customer_key").alias("_ck"),
                                 *[F.col(a).alias(f"c_{a}") for a in customer_attrs])
        out = left_lookup(out, c, F.col("customer_key") == F.col("_ck")).drop("_ck")
    return out


def star_from_warehouse(warehouse) -> Star:
    """The published silver and gold tables of a ``Warehouse`` as a star."""
    from strata.plans.silver import SILVER_BUILDERS
    silver = {name: warehouse.read("silver", name) for name in SILVER_BUILDERS}
    return Star(silver, warehouse.read("gold", "dim_customers"),
                warehouse.read("gold", "dim_products"), warehouse.read("gold", "fact_sales"))


def build_star(silver: dict[str, DataFrame]) -> Star:
    return Star(silver)


def star_from_extracts(spark: SparkSession, data_dir: str) -> Star:
    """Silver and gold built in one plan from the extracts in ``data_dir``."""
    return build_star(build_silver(extracts(spark, data_dir), reporting_time(spark)))


# Query entry points over a folder of extracts.

def _published(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """Build gold tables from the extracts, publish them, and return the last as stored."""
    warehouse, star = warehouse_for(spark, data_dir), star_from_extracts(spark, data_dir)
    warehouse.setup()
    builds = {}
    for table in tables:
        if table == "fact_sales":
            rows = build_fact_sales(star.silver["crm_sales_details"], warehouse.read_build(builds["dim_products"]),
                                    warehouse.read_build(builds["dim_customers"]), in_place=True)
        else:
            rows = getattr(star, table)
        builds[table] = warehouse.write(rows, "gold", table)
    warehouse.publish(*builds.values())
    return warehouse.read("gold", tables[-1])


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ("dim_customers",))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ("dim_products",))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ("dim_customers", "dim_products", "fact_sales"))


def _published_history(spark: SparkSession, data_dir: str, with_fact: bool) -> Warehouse:
    """Publish the customer dimension with every record version, and the fact that refers to it."""
    warehouse, bronze = warehouse_for(spark, data_dir), extracts(spark, data_dir)
    silver = build_silver(bronze, reporting_time(spark))
    warehouse.setup()
    builds = [warehouse.write(build_dim_customers_history(
        bronze["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]), "gold", "dim_customers_history")]
    if with_fact:
        builds.append(warehouse.write(build_fact_sales_history(
            silver["crm_sales_details"], warehouse.read_build(builds[0]), silver["crm_prd_info"]),
            "gold", "fact_sales_history"))
    warehouse.publish(*builds)
    return warehouse


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published_history(spark, data_dir, with_fact=False).read("gold", "dim_customers_history")


def fact_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact with the versions of its time, published with the customer history."""
    return _published_history(spark, data_dir, with_fact=True).read("gold", "fact_sales_history")


# The same tables in plain SQL over the extracts.

SILVER_CTES_SQL = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})"""

DIM_CUSTOMERS_BODY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
         marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
         create_date NULLS FIRST) AS BIGINT) AS customer_key, *
FROM (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
             c.cst_firstname AS first_name, c.cst_lastname AS last_name,
             l.cntry AS country, c.cst_marital_status AS marital_status,
             coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
             d.bdate AS birthdate, c.cst_create_date AS create_date
      FROM silver_customers c
      LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
      LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) t"""

DIM_PRODUCTS_BODY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
         product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
         category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
         cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key, *
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
             p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory,
             k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
             p.prd_start_dt AS start_date
      FROM silver_products p
      LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
      WHERE p.prd_end_dt IS NULL) t"""

FACT_SALES_BODY_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id"""

STAR_CTES_SQL = f"""{SILVER_CTES_SQL},
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL}),
fact_sales AS ({FACT_SALES_BODY_SQL})"""

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact_sales"

__all__ = ["star_from_warehouse", "AS_OF_SQL", "DIM_CUSTOMERS_SQL", "DIM_PRODUCTS_SQL", "FACT_SALES_SQL", "STAR_CTES_SQL",
           "Star", "build_dim_customers", "build_dim_products", "build_fact_sales", "build_star",
           "dim_customers", "dim_customers_history", "dim_products", "fact_sales", "star_from_extracts"]
