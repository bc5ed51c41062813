"""Reports against their SQL statements, on regular and odd data."""

from datetime import date

import pytest

from strata.operators.joins import left_lookup, repeats
from strata.plans import reports as r
from strata.plans.gold import Star, star_from_extracts
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (r.build_sales_by_category_year, r.SALES_BY_CATEGORY_YEAR_SQL),
    (r.build_report_sales_by_subcategory_month, r.REPORT_SALES_BY_SUBCATEGORY_MONTH_SQL),
    (r.build_report_customers, r.REPORT_CUSTOMERS_SQL),
    (r.build_report_products, r.REPORT_PRODUCTS_SQL),
    (r.build_report_sales_trend, r.REPORT_SALES_TREND_SQL),
    (r.build_top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (r.build_category_share, r.CATEGORY_SHARE_SQL),
    (r.build_cohort_retention, r.COHORT_RETENTION_SQL),
    (r.build_new_vs_returning_sales, r.NEW_VS_RETURNING_SALES_SQL),
    (r.build_shipping_performance, r.SHIPPING_PERFORMANCE_SQL),
    (r.build_sales_by_age_band, r.SALES_BY_AGE_BAND_SQL),
    (r.build_sales_by_gender_marital, r.SALES_BY_GENDER_MARITAL_SQL),
    (r.build_sales_by_country, r.SALES_BY_COUNTRY_SQL),
    (r.build_product_yearly_performance, r.PRODUCT_YEARLY_PERFORMANCE_SQL),
]

_stars = {}


def star_for(spark, data_dir):
    if data_dir not in _stars:
        _stars[data_dir] = star_from_extracts(spark, data_dir)
    return _stars[data_dir]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, build, sql):
    assert_same_rows(build(star_for(spark, data_dir)), sql, data_dir)


def test_category_shares_add_up(spark, data_dir):
    shares = r.build_category_share(star_for(spark, data_dir)).collect()
    assert abs(sum(row.share for row in shares) - 1.0) < 1e-9


@pytest.fixture(scope="module")
def small_star(spark):
    return star_from_extracts(spark, sf_dir("sf0.001"))


def optimised(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sales_cube_makes_no_copy_of_an_order_per_total(small_star):
    assert "Expand" not in optimised(r.build_sales_cube(small_star))


def test_yearly_performance_leaves_the_sales_lines_in_place(small_star):
    joins = [x for x in optimised(r.build_product_yearly_performance(small_star)).splitlines() if "Join " in x]
    assert joins and all("strategy=broadcast" in x for x in joins)


def test_repeats_multiply_rows_as_the_whole_table_does(spark):
    whole = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "k int")
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id int")
    joined = [left_lookup(left, right, left["id"] == right["k"]).groupBy("id").count().collect()
              for right in (whole, repeats(whole, "k"))]
    assert set(joined[0]) == set(joined[1]) and (2, 3) in {tuple(r) for r in joined[1]}


def test_subcategory_months_send_a_line_twice_at_most(spark):
    """Lines made up for the test: an order on two lines, an unknown customer, an unknown product and no date."""
    products = spark.createDataFrame([(1, "Bikes", "Road"), (2, "Bikes", None)],
                                     "product_key long, category string, subcategory string")
    customers = spark.createDataFrame([(5,), (6,)], "customer_key long")
    day = date(2024, 5, 7)
    fact = spark.createDataFrame([("A", 1, 5, day, 10, 1), ("A", 1, 5, day, 20, 2), ("B", 1, None, day, None, 1),
                                  ("B", 2, 6, day, 5, 1), ("C", None, 6, None, 7, None)],
                                 "order_number string, product_key long, customer_key long, order_date date, "
                                 "sales_amount int, quantity int")
    found = r.build_report_sales_by_subcategory_month(Star({}, customers, products, fact))
    may = date(2024, 5, 1)
    assert {tuple(row) for row in found.collect()} == {
        (may, "Bikes", "Road", 30, 4, 2, 1), (may, "Bikes", None, 5, 1, 1, 1), (None, None, None, 7, 0, 1, 1)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
