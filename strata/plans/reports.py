"""Reports over the gold star schema: customers, products and sales trends.

Every report aggregates the sales fact with Spark's partial-then-final
aggregation, so a hot customer, product or category is combined map-side
before it is shuffled.  Distinct counts use Spark's two-step distinct plan
(group by key and value first), which spreads a hot group over many tasks.
Windows only run over already-aggregated rows (months, years, categories),
never over raw sales lines.

Builders take a ``Star`` (silver plus gold built from one set of extracts);
the functions named after each report take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import rank_in_group
from strata.plans.gold import STAR_CTES_SQL, Star, star_from_extracts


def total(c: str) -> Column:
    """A sum that ignores NULLs and is 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def distinct_count(c: str) -> Column:
    return F.countDistinct(c).cast("bigint")


def whole_years(start: Column, end: Column) -> Column:
    """Whole years completed from ``start`` to ``end``; a birthday on ``end`` counts."""
    not_yet = ((F.month(end) < F.month(start))
               | ((F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))))
    return F.year(end) - F.year(start) - F.when(not_yet, 1).otherwise(0)


def months_apart(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


# Builders over a star schema.

def build_sales_by_category_year(star: Star) -> DataFrame:
    f = star.fact_rows(product_attrs=["category"])
    return (f.groupBy(F.col("p_category").alias("category"),
                      F.year("order_date").alias("order_year"))
            .agg(total("sales_amount").alias("total_sales"),
                 total("quantity").alias("total_quantity"),
                 F.count(F.lit(1)).alias("lines"),
                 distinct_count("order_number").alias("orders")))


def build_report_sales_by_subcategory_month(star: Star) -> DataFrame:
    """Sales per month, category and subcategory; unknown ones form groups of their own.

    Each line is sent once to its order, with the measures, and once to its customer, if known.  It is not
    combined with others before: few lines share an order or customer there, and looking for them takes memory."""
    f = star.fact(product_attrs=["category", "subcategory"], in_place=True)
    group, each = ["month", "category", "subcategory"], ["order_number", "customer_key"]
    lines = f.select(F.trunc("order_date", "month").alias("month"), F.col("p_category").alias("category"),
                     F.col("p_subcategory").alias("subcategory"), *each, "sales_amount", "quantity",
                     F.explode(F.array(F.lit(True), F.lit(False))).alias("of_order"))
    of_order = F.col("of_order")
    lines = lines.filter(of_order | F.col("customer_key").isNotNull()).select(
        *group, F.when(of_order, F.col("order_number")).alias("order_number"),
        F.when(~of_order, F.col("customer_key")).alias("customer_key"),
        *[F.when(of_order, F.col(c)).alias(c) for c in ("sales_amount", "quantity")])
    parts = lines.repartition(*group, *each).groupBy(*group, *each).agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    return parts.groupBy(*group).agg(
        total("sales_amount").alias("total_sales"), total("quantity").alias("total_quantity"),
        F.count("order_number").alias("orders"), F.count("customer_key").alias("customers"))


def build_report_customers(star: Star) -> DataFrame:
    per_key = (star.fact().filter(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(distinct_count("order_number").alias("orders"),
                    F.count(F.lit(1)).alias("lines"),
                    total("sales_amount").alias("total_sales"),
                    total("quantity").alias("total_quantity"),
                    F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date")))
    c = star.dim_customers.select("customer_key", "customer_id", "customer_number")
    return (c.join(per_key, "customer_key", "left")
            .select("customer_key", "customer_id", "customer_number",
                    *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                      for x in ("orders", "lines", "total_sales", "total_quantity")],
                    "first_order_date", "last_order_date"))


def _product_totals(star: Star) -> DataFrame:
    per_key = (star.fact().filter(F.col("product_key").isNotNull())
               .groupBy("product_key")
               .agg(total("sales_amount").alias("total_sales"),
                    total("quantity").alias("total_quantity"),
                    distinct_count("customer_key").alias("customers")))
    p = star.dim_products.select("product_key", "product_number", "category")
    return (p.join(per_key, "product_key", "left")
            .select("product_key", "product_number", "category",
                    *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                      for x in ("total_sales", "total_quantity", "customers")]))


def build_report_products(star: Star) -> DataFrame:
    """Per current product: totals, distinct customers and the rank by sales
    within its category (ties share a rank and leave gaps).

    The rank is computed without a per-category window (see
    ``operators.keys.rank_in_group``), so a category holding most products is
    not ranked in a single task."""
    return rank_in_group(_product_totals(star), "category", "total_sales", "category_rank")


def build_report_sales_trend(star: Star) -> DataFrame:
    monthly = (star.fact().filter(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(total("sales_amount").alias("total_sales"),
                    total("quantity").alias("total_quantity"),
                    distinct_count("customer_key").alias("customers")))
    # One row per month: a small, bounded input for an unpartitioned window.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.orderBy("month")
    return monthly.select(
        "month", "total_sales", "total_quantity", "customers",
        F.sum("total_sales").over(upto).cast("bigint").alias("running_total"),
        (F.col("total_sales") - F.lag("total_sales").over(prev)).cast("bigint").alias("prev_change"))


def build_top_products_per_category(star: Star, top: int = 5) -> DataFrame:
    """The ``top`` best-selling current products of each category.

    ``row_number() <= top`` lets Spark keep only each task's local top rows
    before the shuffle, so a large category costs no more than a small one.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(),
                                               F.col("product_number").asc_nulls_first(),
                                               F.col("product_key").asc())
    ranked = _product_totals(star).withColumn("position", F.row_number().over(w))
    return (ranked.filter(F.col("position") <= top)
            .select("category", "position", "product_key", "product_number", "total_sales"))


def build_category_share(star: Star) -> DataFrame:
    per_cat = (star.fact_rows(product_attrs=["category"])
               .groupBy(F.col("p_category").alias("category"))
               .agg(total("sales_amount").alias("total_sales")))
    # One row per category: the grand total is a window over a small input.
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select("category", "total_sales",
                          (F.col("total_sales") / F.nullif(grand, F.lit(0))).cast("double")
                          .alias("share"))


def _customer_months(star: Star) -> DataFrame:
    """One row per (customer_key, month) with sales, plus the customer's first month."""
    cm = (star.fact().filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
          .groupBy("customer_key", F.trunc("order_date", "month").alias("month"))
          .agg(F.sum("sales_amount").alias("sales")))
    # At most one row per calendar month per customer, so even a hot customer
    # contributes a bounded window partition.
    first = F.min("month").over(Window.partitionBy("customer_key"))
    return cm.withColumn("first_month", first)


def build_cohort_retention(star: Star) -> DataFrame:
    cm = _customer_months(star)
    active = (cm.groupBy(F.col("first_month").alias("cohort_month"),
                         months_apart(F.col("first_month"), F.col("month")).cast("int")
                         .alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (cm.filter(F.col("month") == F.col("first_month"))
             .groupBy(F.col("first_month").alias("cohort_month"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size"))


def build_new_vs_returning_sales(star: Star) -> DataFrame:
    cm = _customer_months(star)
    kind = F.when(F.col("month") == F.col("first_month"), "new").otherwise("returning")
    return (cm.groupBy("month", kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("customers"), total("sales").alias("total_sales")))


def build_shipping_performance(star: Star) -> DataFrame:
    f = star.fact_rows().filter(F.col("order_date").isNotNull()
                                & F.col("shipping_date").isNotNull())
    return (f.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(F.datediff("shipping_date", "order_date")).cast("double")
                 .alias("avg_days_to_ship"),
                 F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
                 F.count_if(F.col("shipping_date") < F.col("order_date"))
                 .alias("shipped_before_order")))


def build_sales_by_age_band(star: Star) -> DataFrame:
    f = star.fact(customer_attrs=["birthdate"])
    age = whole_years(F.col("c_birthdate"), F.col("order_date"))
    band = (F.floor(age / 10) * 10).cast("int")
    return (f.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("lines"), total("sales_amount").alias("total_sales"),
                 distinct_count("customer_key").alias("customers")))


def build_sales_by_gender_marital(star: Star) -> DataFrame:
    f = star.fact(customer_attrs=["gender", "marital_status"])
    return (f.groupBy(F.col("c_gender").alias("gender"),
                      F.col("c_marital_status").alias("marital_status"))
            .agg(total("sales_amount").alias("total_sales"),
                 distinct_count("order_number").alias("orders"),
                 distinct_count("customer_key").alias("customers")))


def build_sales_by_country(star: Star) -> DataFrame:
    f = star.fact(customer_attrs=["country"])
    return (f.groupBy(F.col("c_country").alias("country"))
            .agg(total("sales_amount").alias("total_sales"),
                 distinct_count("order_number").alias("orders"),
                 distinct_count("customer_key").alias("customers")))


def build_sales_cube(star: Star) -> DataFrame:
    """Sales totalled by every combination of order year, country and category.

    ``by_year``, ``by_country`` and ``by_category`` tell what a row is split by.  Each order
    and customer is counted once per total, at its first part (combination of all three
    columns) in that total, so the counts of the few combinations add up to all totals."""
    split = {"year": "order_year", "country": "country", "category": "category"}
    ways = [[c for i, c in enumerate(split.values()) if way >> i & 1] for way in range(8)]
    f = star.fact(product_attrs=["category"], customer_attrs=["country"]).select(
        F.year("order_date").alias("order_year"), F.col("c_country").alias("country"),
        F.col("p_category").alias("category"), "order_number", "customer_key", "sales_amount", "quantity")
    # Each line once for its order, with the measures, and once for its customer, if known.
    of_order = F.col("of_order")
    lines = f.withColumn("of_order", F.explode(F.array(F.lit(True), F.lit(False)))).filter(
        of_order | F.col("customer_key").isNotNull())
    parts = lines.groupBy(*split.values(), "of_order", F.when(of_order, F.col("order_number")).alias("order_number"),
                          F.when(~of_order, F.col("customer_key")).alias("customer_key")).agg(
        F.count_if(of_order).alias("lines"), F.sum(F.when(of_order, F.col("sales_amount"))).alias("sales"),
        F.sum(F.when(of_order, F.col("quantity"))).alias("quantity"))
    # A part is the first of its order or customer in a total if the part before it, in an
    # order that starts with the total's columns, differs in one of these.
    flags = {(): "first_0", tuple(split.values()): F.lit(True)}
    year, country, category = split.values()
    for one, two, three in ((year, country, category), (country, category, year), (category, year, country)):
        before = F.lag(F.struct(one, two)).over(Window.partitionBy("order_number", "customer_key").orderBy(one, two, three))
        parts = parts.withColumn("before", before)
        new = F.col("before").isNull() | ~F.col(f"before.{one}").eqNullSafe(F.col(one))
        flags |= {(one,): f"first_{one}", tuple(c for c in split.values() if c != three): f"first_{one}_{two}"}
        parts = parts.withColumns({"first_0": F.col("before").isNull(), f"first_{one}": new,
                                   f"first_{one}_{two}": new | ~F.col(f"before.{two}").eqNullSafe(F.col(two))})
    firsts = [F.col(flag) if isinstance(flag, str) else flag for flag in (flags[tuple(way)] for way in ways)]
    counted = parts.groupBy(*split.values()).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        *[F.count_if(first & F.col(key).isNotNull()).alias(f"{name}_{i}") for i, first in enumerate(firsts)
          for name, key in (("orders", "order_number"), ("customers", "customer_key"))])
    totals = counted.select("*", F.explode(F.array(*[F.struct(
        *[F.lit(column in way).alias(f"by_{name}") for name, column in split.items()],
        F.col(f"orders_{i}").alias("orders"), F.col(f"customers_{i}").alias("customers"))
        for i, way in enumerate(ways)])).alias("way")).select("*", "way.*")
    return totals.groupBy(*[f"by_{name}" for name in split], *[
        F.when(F.col(f"by_{name}"), F.col(column)).alias(column) for name, column in split.items()]).agg(
        total("lines").alias("lines"), total("sales").alias("total_sales"), total("quantity").alias("total_quantity"),
        total("orders").alias("orders"), total("customers").alias("customers"))


def build_product_yearly_performance(star: Star) -> DataFrame:
    f = (star.fact_rows(product_attrs=["product_key", "product_number", "product_name"])
         .filter(F.col("p_product_key").isNotNull() & F.col("order_date").isNotNull()))
    yearly = (f.groupBy(F.col("p_product_key").alias("product_key"), F.year("order_date").alias("order_year"),
                        F.col("p_product_number").alias("product_number"),
                        F.col("p_product_name").alias("product_name"))
              .agg(total("sales_amount").alias("total_sales")))
    # Windows over one row per product and year: bounded by the years covered.
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    avg_sales = F.avg("total_sales").over(per_product).cast("double")
    prev = F.lag("total_sales").over(by_year)
    return yearly.select(
        "product_key", "order_year", "product_number", "product_name", "total_sales",
        avg_sales.alias("avg_sales"),
        (F.col("total_sales") - avg_sales).alias("diff_from_avg"),
        prev.cast("bigint").alias("prev_year_sales"),
        (F.col("total_sales") - prev).cast("bigint").alias("yoy_change"))


# Query entry points over a folder of extracts.

def sales_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by product category and order year, from raw extracts through
    silver and gold: the warehouse's flagship report."""
    return build_sales_by_category_year(star_from_extracts(spark, data_dir))


def report_sales_by_subcategory_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_report_sales_by_subcategory_month(star_from_extracts(spark, data_dir))


def report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_report_customers(star_from_extracts(spark, data_dir))


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_report_products(star_from_extracts(spark, data_dir))


def report_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_report_sales_trend(star_from_extracts(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_products_per_category(star_from_extracts(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_category_share(star_from_extracts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cohort_retention(star_from_extracts(spark, data_dir))


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_new_vs_returning_sales(star_from_extracts(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_shipping_performance(star_from_extracts(spark, data_dir))


def sales_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_by_age_band(star_from_extracts(spark, data_dir))


def sales_by_gender_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_by_gender_marital(star_from_extracts(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_by_country(star_from_extracts(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_cube(star_from_extracts(spark, data_dir))


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_yearly_performance(star_from_extracts(spark, data_dir))


# The same reports in plain SQL over the extracts.

def _with_star(body: str) -> str:
    return f"WITH {STAR_CTES_SQL}\n{body}"


SALES_BY_CATEGORY_YEAR_SQL = _with_star("""
SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       count(*) AS lines, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2""")

REPORT_SALES_BY_SUBCATEGORY_MONTH_SQL = _with_star("""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.category, p.subcategory,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2, 3""")

REPORT_CUSTOMERS_SQL = _with_star("""
SELECT c.customer_key, c.customer_id, c.customer_number,
       count(DISTINCT f.order_number) AS orders, count(f.customer_key) AS lines,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3""")

_PRODUCT_TOTALS_SQL = """
product_totals AS (
  SELECT p.product_key, p.product_number, p.category,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
         count(DISTINCT f.customer_key) AS customers
  FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
  GROUP BY 1, 2, 3)"""

REPORT_PRODUCTS_SQL = f"""WITH {STAR_CTES_SQL}, {_PRODUCT_TOTALS_SQL}
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER)
          AS category_rank
FROM product_totals"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {STAR_CTES_SQL}, {_PRODUCT_TOTALS_SQL}
SELECT category, position, product_key, product_number, total_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC,
             product_number ASC NULLS FIRST, product_key) AS INTEGER) AS position
  FROM product_totals) t
WHERE position <= 5"""

REPORT_SALES_TREND_SQL = _with_star("""
SELECT month, total_sales, total_quantity, customers,
       CAST(sum(total_sales) OVER (ORDER BY month) AS BIGINT) AS running_total,
       CAST(total_sales - lag(total_sales) OVER (ORDER BY month) AS BIGINT) AS prev_change
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
             count(DISTINCT customer_key) AS customers
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m""")

CATEGORY_SHARE_SQL = _with_star("""
SELECT category, total_sales,
       CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER (), 0) AS share
FROM (SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
      GROUP BY 1) t""")

_CUSTOMER_MONTHS_SQL = """
firsts AS (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month
           FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
           GROUP BY 1),
lines AS (SELECT f.customer_key, f.sales_amount,
                 CAST(date_trunc('month', f.order_date) AS DATE) AS month, x.first_month
          FROM fact_sales f JOIN firsts x ON x.customer_key = f.customer_key
          WHERE f.order_date IS NOT NULL)"""

COHORT_RETENTION_SQL = f"""WITH {STAR_CTES_SQL}, {_CUSTOMER_MONTHS_SQL}
SELECT first_month AS cohort_month,
       CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS INTEGER)
           AS months_since,
       count(DISTINCT customer_key) AS active_customers,
       (SELECT count(*) FROM firsts x WHERE x.first_month = lines.first_month) AS cohort_size
FROM lines GROUP BY first_month, month"""

NEW_VS_RETURNING_SALES_SQL = f"""WITH {STAR_CTES_SQL}, {_CUSTOMER_MONTHS_SQL}
SELECT month, CASE WHEN month = first_month THEN 'new' ELSE 'returning' END AS customer_type,
       count(DISTINCT customer_key) AS customers,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM lines GROUP BY 1, 2"""

SHIPPING_PERFORMANCE_SQL = _with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       avg(CAST(shipping_date - order_date AS DOUBLE)) AS avg_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1""")

SALES_BY_AGE_BAND_SQL = _with_star("""
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS customers
FROM (SELECT f.*, year(f.order_date) - year(c.birthdate)
             - CASE WHEN month(f.order_date) < month(c.birthdate)
                      OR (month(f.order_date) = month(c.birthdate)
                          AND day(f.order_date) < day(c.birthdate)) THEN 1 ELSE 0 END AS age
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key) t
GROUP BY 1""")

SALES_BY_GENDER_MARITAL_SQL = _with_star("""
SELECT c.gender, c.marital_status,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1, 2""")

SALES_BY_COUNTRY_SQL = _with_star("""
SELECT c.country, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1""")

SALES_CUBE_SQL = _with_star("""
SELECT grouping(y) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       y AS order_year, country, category, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM (SELECT f.*, CAST(year(f.order_date) AS INTEGER) AS y, c.country, p.category FROM fact_sales f
      LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
      LEFT JOIN dim_products p ON p.product_key = f.product_key)
GROUP BY CUBE (y, country, category)""")

PRODUCT_YEARLY_PERFORMANCE_SQL = _with_star("""
SELECT product_key, order_year, product_number, product_name, total_sales,
       avg(total_sales) OVER (PARTITION BY product_key) AS avg_sales,
       total_sales - avg(total_sales) OVER (PARTITION BY product_key) AS diff_from_avg,
       CAST(lag(total_sales) OVER (PARTITION BY product_key ORDER BY order_year) AS BIGINT)
           AS prev_year_sales,
       CAST(total_sales - lag(total_sales) OVER (PARTITION BY product_key ORDER BY order_year)
            AS BIGINT) AS yoy_change
FROM (SELECT f.product_key, CAST(year(f.order_date) AS INTEGER) AS order_year,
             p.product_number, p.product_name,
             CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3, 4) t""")
