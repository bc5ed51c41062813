"""Gold star schema against its SQL statements, on regular and odd data."""

from collections import Counter
from datetime import date
from functools import partial

import pytest

from strata.operators.joins import pack_numbers, whole_or_hashed
from strata.plans import gold, silver
from tests.conftest import assert_same_rows

CASES = [
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_sql(spark, data_dir, build, sql):
    assert_same_rows(build(spark, data_dir), sql, data_dir)


def test_customer_history(spark):
    """Records made up for the test: an undated first version, an exact repeat, a second
    customer with two ERP locations and a record without an id."""
    crm = spark.createDataFrame([
        (1, "CU1", " Ann ", "Lee", "m", "F", date(2024, 5, 1)),
        (1, "CU1", " Ann ", "Lee", "m", "F", date(2024, 5, 1)),
        (1, "CU1", "Ann", "Old", "S", None, None),
        (2, "CU2", "Bo", "Ray", None, "M", date(2023, 1, 9)),
        (None, "CU3", "No", "Id", "S", "M", date(2023, 1, 9)),
    ], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
       "cst_gndr string, cst_create_date date")
    demographics = spark.createDataFrame([("CU1", date(1990, 2, 3), "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("cu2 ", "France"), ("CU2", "Germany")], "cid string, cntry string")
    rows = gold.build_dim_customers_history(crm, demographics, locations).orderBy("version_key").collect()
    assert [tuple(r)[:6] + (r.last_name, r.country, r.gender) for r in rows] == [
        (1, 1, 1, date(1900, 1, 1), date(2024, 4, 30), "CU1", "Old", None, "Female"),
        (2, 1, 2, date(2024, 5, 1), None, "CU1", "Lee", None, "Female"),
        (3, 2, 1, date(2023, 1, 9), None, "CU2", "Ray", "France", "Male"),
        (4, 2, 1, date(2023, 1, 9), None, "CU2", "Ray", "Germany", "Male"),
    ]


def test_customer_history_agrees_with_the_kept_records(spark, data_dir):
    history = gold.dim_customers_history(spark, data_dir)
    names = ["customer_id", "customer_number", "first_name", "last_name", "create_date"]
    first = {tuple(r) for r in history.filter("version = 1").select(names).collect()}
    last = {tuple(r) for r in history.filter("valid_to is null").select(names).collect()}
    raw = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_create_date"]
    assert first == {tuple(r) for r in silver.silver_customers(spark, data_dir).select(raw).collect()}
    assert last == {tuple(r) for r in silver.customers_latest_record(spark, data_dir).select(raw).collect()}


def test_fact_sales_history(spark, data_dir):
    from datetime import date

    from strata.plans.context import extract, reporting_time
    from strata.plans.silver import build_silver_products, build_silver_sales
    found = gold.fact_sales_history(spark, data_dir)
    history, products = {}, {}
    for r in gold.dim_customers_history(spark, data_dir).collect():
        version = history.setdefault(r.customer_id, {}).setdefault(r.version, [r.valid_from, r.version_key])
        version[1] = min(version[1], r.version_key)
    for r in build_silver_products(extract(spark, data_dir, "crm_prd_info"), reporting_time(spark)).collect():
        if r.prd_key is not None:
            products.setdefault(r.prd_key.rstrip(" ").upper(), []).append((r.prd_start_dt or date.min, r.prd_id))

    def customer(key, day):
        versions = history.get(key)
        return versions and versions[max((v for v, (start, _) in versions.items() if start <= day), default=1)][1]

    def product(key, day):
        versions = sorted(products.get((key or "").rstrip(" ").upper(), []))
        return versions and max([v for v in versions if v[0] <= day], default=versions[0])[1] or None

    want = Counter()
    for r in build_silver_sales(extract(spark, data_dir, "crm_sales_details"), reporting_time(spark)).collect():
        day = r.sls_order_dt or date.max
        want[r.sls_ord_num, customer(r.sls_cust_id, day), product(r.sls_prd_key, day), r.sls_order_dt, r.sls_ship_dt,
             r.sls_due_dt, r.sls_sales, r.sls_quantity, r.sls_price] += 1
    assert Counter(map(tuple, found.collect())) == want


SALES = """sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date,
           sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"""


def _lines(spark):
    """Each product with each customer, twice."""
    return spark.createDataFrame([(f"SO{p}{c}", p, c, date(2025, 3, 1), None, None, 1, 1, 1)
                                  for p in ("a ", "B", "z", None) for c in (1, 2, 9, None)] * 2, SALES)


def test_orphans_are_the_unmatched_rows_of_the_fact(spark):
    sales = _lines(spark)
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "b")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "customer_key long, customer_id long")
    want = gold.build_fact_sales(sales, products, customers).filter("product_key is null or customer_key is null")
    got = gold.build_fact_orphans(sales, products, customers)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    # The sales themselves only meet tables that are copied to them.
    marked = got._jdf.queryExecution().optimizedPlan().toString()
    assert marked.count("rightHint=(strategy=broadcast)") >= 2


def test_history_fact_copies_the_products(spark):
    history = spark.createDataFrame([(1, 1, date(2024, 1, 1), 7), (1, 2, date(2025, 2, 1), 8)],
                                    "customer_id long, version int, valid_from date, version_key long")
    products = spark.createDataFrame([("A", date(2024, 1, 1), 5), ("A", date(2025, 4, 1), 6)],
                                     "prd_key string, prd_start_dt date, prd_id long")
    fact = gold.build_fact_sales_history(_lines(spark), history, products)
    assert fact.count() == 32
    assert {tuple(r) for r in fact.filter("order_number = 'SOa 1'").select(
        "customer_version_key", "product_id").collect()} == {(8, 5)}
    assert "rightHint=(strategy=broadcast)" in fact._jdf.queryExecution().optimizedPlan().toString()


def test_fact_does_not_sort_its_lines(spark, monkeypatch):
    """Lines made up for the test: a customer found twice, an unknown one and none; customers count as many."""
    monkeypatch.setattr(gold, "whole_or_hashed", partial(whole_or_hashed, most=1))
    day = date(2024, 1, 2)
    sales = spark.createDataFrame([(f"SO{i}", "P1 ", customer, day, day, day, 6, 2, 3) for i, customer in enumerate(
        [1, 2, 9, None])], "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    products = spark.createDataFrame([(7, "p1")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "customer_key long, customer_id int")
    fact = gold.build_fact_sales(sales, products, customers)
    assert sorted((r.order_number, r.product_key, r.customer_key or 0) for r in fact.collect()) == [
        ("SO0", 7, 1), ("SO1", 7, 2), ("SO1", 7, 3), ("SO2", 7, 0), ("SO3", 7, 0)]
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_fact_leaves_its_lines_in_place_for_many_customers(spark, monkeypatch):
    """Customers made up for the test count as many: ids in a row and apart, below zero, on several rows, with keys in
    another order, and one without an id."""
    monkeypatch.setattr(gold, "pack_numbers", partial(pack_numbers, least=0))
    day = date(2024, 1, 2)
    ids = [*range(-70, 200), 5, 5, 63, 10**12, -2**63, 2**63 - 1, None]
    numbered = [*enumerate(ids, 1), (900, 301), (800, 302), (850, 303)]
    bought = [*range(-80, 320), 10**12, 10**12 + 1, -2**63, 2**63 - 1, None]
    sales = spark.createDataFrame([(f"SO{c}", "P1 ", c, day, day, day, 6, 2, 3) for c in bought], SALES)
    products = spark.createDataFrame([(7, "p1")], "product_key long, product_number string")
    customers = spark.createDataFrame(numbered, "customer_key long, customer_id long")
    fact = gold.build_fact_sales(sales, products, customers, in_place=True)
    want = Counter((f"SO{c}", k) for c in bought for k in [k for k, i in numbered if i == c and c is not None] or [None])
    assert Counter((r.order_number, r.customer_key) for r in fact.collect()) == want
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
