"""Orders, margins and the reconciliation of layers."""

from datetime import date

import pytest

from strata.plans import orders
from strata.plans.context import extract
from tests.conftest import assert_same_rows

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, "
         "sls_sales int, sls_quantity int")


@pytest.mark.parametrize("query,sql", [
    (orders.product_margins, orders.PRODUCT_MARGINS_SQL),
    (orders.order_summary, orders.ORDER_SUMMARY_SQL),
], ids=["margins", "orders"])
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_margin_uses_the_cost_of_the_order_date(spark):
    day = date(2024, 5, 1)
    sales = spark.createDataFrame([
        ("o1", "ab ", 1, day, 100, 2), ("o2", "AB", 1, day, 50, 1), ("o3", "AB", 1, date(2023, 1, 1), 30, 1),
        ("o4", "AB", 1, day, 7, None), ("o5", None, 1, None, 9, 1)], SALES)
    products = spark.createDataFrame([
        ("AB", 1, 10, date(2024, 1, 1), date(2024, 6, 1)), ("AB", 2, 20, date(2024, 4, 1), None),
        ("AB", 3, 99, date(2024, 6, 2), None)],
        "prd_key string, prd_id long, prd_cost int, prd_start_dt date, prd_end_dt date")
    got = {tuple(r) for r in orders.build_product_margins(sales, products).collect()}
    assert got == {("AB", 2024, 150, 60, 90, 0.6, 1, 7), ("AB", 2023, 0, 0, 0, None, 1, 30),
                   (None, None, 0, 0, 0, None, 1, 9)}


def test_orders_show_conflicts_and_repeated_lines(spark):
    day = date(2024, 5, 1)
    sales = spark.createDataFrame([
        ("a", "x", 1, day, 10, 1), ("a", "x", 1, day, 10, 1), ("a", "y", None, None, None, 2),
        ("b", "x", 1, day, 5, 1), ("b", "x", 2, day, 5, 1), ("c", None, None, None, None, None)], SALES)
    got = {tuple(r) for r in orders.build_order_summary(sales).collect()}
    assert got == {("a", 1, day, False, 3, 2, 20, 4, 1, 10), ("b", None, day, True, 2, 1, 10, 2, 0, 0),
                   ("c", None, None, False, 1, 0, 0, 0, 0, 0)}


def test_layers_reconcile(spark, data_dir):
    rows = orders.reconcile_sales_layers(spark, data_dir).collect()
    assert sum(r.lines for r in rows) == extract(spark, data_dir, "crm_sales_details").count()
    assert all(r.gold_lines >= r.lines for r in rows)


def test_reconciliation_by_year(spark):
    loaded = spark.createDataFrame([(20240101, 10, 1, 10), (20240102, 7, 2, 5), (20240102, None, None, 5), (0, 3, 1, 3)],
                                   "sls_order_dt int, sls_sales int, sls_quantity int, sls_price int")
    fact = spark.createDataFrame([(date(2024, 1, 1), 10), (date(2024, 1, 1), 10), (date(2024, 1, 2), 10),
                                  (date(2024, 1, 2), None), (None, 3)], "order_date date, sales_amount int")
    got = {tuple(r) for r in orders.build_reconcile_sales_layers(loaded, fact).collect()}
    assert got == {(2024, 3, 4, 17, 20, 30, 1), (None, 1, 1, 3, 3, 3, 0)}


def test_order_lines_move_once(spark):
    sales = spark.range(100).selectExpr(
        "concat('SO', id % 9) as sls_ord_num", "concat('P', id % 4) as sls_prd_key", "id % 9 as sls_cust_id",
        "date'2025-01-01' as sls_order_dt", "1 as sls_sales", "1 as sls_quantity")
    plan = orders.build_order_summary(sales)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
