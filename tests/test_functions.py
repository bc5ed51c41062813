"""Cleansing expressions and operators on small hand-built rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as c
from strata.operators import quality as q
from strata.operators.dedup import keep_one
from strata.operators.history import close_validity_ranges
from strata.plans import gold

AS_OF = datetime(2025, 1, 1)

# sales, quantity, price -> repaired sales, derived price, reported by the measures check
MEASURES = [
    (20, 2, 10, 20, 10, False), (None, 2, 10, 20, 10, False), (0, 2, 10, 20, 10, False),
    (-20, 2, 10, 20, 10, False), (25, 2, 10, 20, 10, False), (20, 2, -10, 20, 10, False),
    (20, 2, None, 20, 10, False), (30, 2, -10, 20, 15, True), (27, 2, None, 27, 13, True),
    (20, 2, 0, 0, 10, True), (-20, 2, None, None, 10, True), (None, 2, -10, 20, None, True),
    (None, 2, None, None, None, True), (20, 0, None, 20, None, True), (20, 0, 10, 0, 10, True),
    (20, None, 10, 20, 10, True), (7, -2, None, 7, -3, True),
]


def values(spark, col_values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in col_values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_measures_repair_and_check(spark):
    df = spark.createDataFrame([m[:3] for m in MEASURES], "s int, q int, p int")
    out = df.select(c.repair_sales("s", "q", "p").alias("s2"), "q",
                    c.derive_price("s", "q", "p").alias("p2")).collect()
    assert [(r.s2, r.p2) for r in out] == [(m[3], m[4]) for m in MEASURES]
    cleaned = spark.createDataFrame([(r.s2, r.q, r.p2) for r in out], "s int, q int, p int")
    reported = {tuple(r) for r in q.inconsistent_measures(cleaned, "s", "q", "p").collect()}
    expected = {(m[3], m[1], m[4]) for m in MEASURES if m[5]}
    assert reported == expected


def test_decoders(spark):
    assert values(spark, [" m ", "S", "X", "", None], "string", c.decode_marital_status) == \
        ["Married", "Single", "n/a", "n/a", "n/a"]
    assert values(spark, ["f", "Male", None, " M\t"], "string", c.decode_crm_gender) == \
        ["Female", "n/a", "n/a", "n/a"]
    assert values(spark, ["S ", "r", None, "T"], "string", c.decode_product_line) == \
        ["Other Sales", "Road", "n/a", "Touring"]
    assert values(spark, ["female", "F ", " F", None, "MALE"], "string", c.decode_erp_gender) == \
        ["Female", "Female", "n/a", "n/a", "Male"]
    assert values(spark, ["de", "USA ", " ", "", None, " France", "france"], "string",
                  c.normalise_country) == \
        ["Germany", "United States", "n/a", "n/a", "n/a", "France", "france"]


def test_keys(spark):
    assert values(spark, ["AA-BB-CC-123", "AA-BB", None], "string", c.category_of_key) == \
        ["AA_BB", "AA_BB", None]
    assert values(spark, ["AA-BB-CC-123", "AA-BB", None], "string", c.number_of_key) == \
        ["CC-123", "", None]
    assert values(spark, ["NASCU1", "NASNAS1", "XNAS1", "nasCU2"], "string",
                  lambda x: c.strip_prefix(x, "NAS")) == ["CU1", "NAS1", "XNAS1", "CU2"]
    assert values(spark, ["CU-00-1"], "string", lambda x: c.remove_chars(x, "-")) == ["CU001"]
    assert values(spark, [None, -5], "int", lambda x: c.default_to(x, 0)) == [0, -5]
    assert values(spark, [" a\t ", "cu1 "], "string", c.strip_spaces) == ["a\t", "cu1"]
    assert values(spark, [" cu1 ", "Cu1"], "string", c.fold_key) == [" CU1", "CU1"]


def test_int_dates(spark):
    got = values(spark, [20120229, 0, 2013011, None, 20130230, -2013011], "int", c.int_to_date)
    assert got == [date(2012, 2, 29), None, None, None, None, None]
    df = spark.createDataFrame([(20130230,)], "v int")
    with pytest.raises(Exception):
        df.select(c.int_to_date("v", strict=True)).collect()


def test_future_dates_and_precedence(spark):
    assert values(spark, [date(2025, 1, 2), date(2025, 1, 1), date(1916, 1, 1), None], "date",
                  lambda x: c.null_after(x, AS_OF)) == [None, date(2025, 1, 1), date(1916, 1, 1), None]
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
                               "crm string, erp string")
    assert [r[0] for r in df.select(c.first_known("crm", "erp")).collect()] == \
        ["Male", "Female", "n/a"]


def test_raw_due_date_check(spark):
    df = spark.createDataFrame([(0,), (1234,), (20500102,), (20500101,), (20130230,), (None,)],
                               "sls_due_dt int")
    assert sorted(q.bad_int_dates(df, "sls_due_dt").collect(), key=repr) == \
        sorted([(None,), (1234,), (20500102,)], key=repr)


def test_keep_first_and_last(spark):
    rows = [(1, date(2020, 1, 1), "a"), (1, date(2020, 2, 1), "b"), (2, date(2020, 1, 1), "x"),
            (2, None, "y"), (3, None, "z"), (4, date(2021, 1, 1), "q"), (4, date(2021, 1, 1), "p")]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    first = {r.id: r.v for r in keep_one(df, ["id"], ["d"], "first").collect()}
    last = {r.id: r.v for r in keep_one(df, ["id"], ["d"], "last").collect()}
    assert first == {1: "a", 2: "y", 3: "z", 4: "p"}
    assert last == {1: "b", 2: "x", 3: "z", 4: "q"}


def test_validity_ranges(spark):
    rows = [(1, "K", date(2011, 7, 1)), (2, "K ", date(2012, 7, 1)), (3, "k", date(2013, 7, 1)),
            (4, "J", date(2012, 7, 1)), (5, "J", date(2012, 7, 1))]
    df = spark.createDataFrame(rows, "id int, key string, start date")
    out = {r.id: r.end for r in close_validity_ranges(df, c.fold_key("key"), "start", "id", "end")
           .collect()}
    assert out == {1: date(2012, 6, 30), 2: date(2013, 6, 30), 3: None,
                   4: date(2012, 6, 30), 5: None}


def _silver(spark, customers=(), demographics=(), locations=(), products=(), categories=(),
            sales=()):
    ts = datetime(2025, 1, 1)
    return {
        "crm_cust_info": spark.createDataFrame(
            [(*r, ts) for r in customers],
            "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date, "
            "dwh_create_date timestamp"),
        "erp_cust_az12": spark.createDataFrame(
            [(*r, ts) for r in demographics],
            "cid string, bdate date, gen string, dwh_create_date timestamp"),
        "erp_loc_a101": spark.createDataFrame(
            [(*r, ts) for r in locations], "cid string, cntry string, dwh_create_date timestamp"),
        "crm_prd_info": spark.createDataFrame(
            [(*r, ts) for r in products],
            "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
            "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp"),
        "erp_px_cat_g1v2": spark.createDataFrame(
            [(*r, ts) for r in categories],
            "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp"),
        "crm_sales_details": spark.createDataFrame(
            [(*r, ts) for r in sales],
            "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
            "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
            "dwh_create_date timestamp"),
    }


def test_star_edge_cases(spark):
    d = date(2020, 1, 1)
    silver = _silver(
        spark,
        customers=[(1, "CU1", "A", "B", "Married", "n/a", d), (2, "CU2", "C", "D", "Single", "Male", d)],
        demographics=[("cu1 ", date(1980, 1, 1), "Female")],
        locations=[("CU1", "Germany"), ("CU1", "France")],
        products=[(10, "AA_BB", "X1", "p", 1, "Road", d, None),
                  (11, "CC_DD", "X1", "q", 2, "Road", d, None)],
        categories=[("AA_BB", "Bikes", "Road", "Yes")],
        sales=[("SO1", "X1", 2, d, d, d, 5, 1, 5), ("SO2", "ZZ", 9, d, d, d, 5, 1, 5)])
    star = gold.build_star(silver)
    customers = star.dim_customers.collect()
    by_id = {}
    for r in customers:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[1]) == 2 and {r.country for r in by_id[1]} == {"Germany", "France"}
    assert {r.gender for r in by_id[1]} == {"Female"}
    assert by_id[2][0].country is None and by_id[2][0].birthdate is None
    assert sorted(r.customer_key for r in customers) == [1, 2, 3]
    products = star.dim_products.collect()
    assert sorted(r.product_key for r in products) == [1, 2]
    assert {r.product_id: r.category for r in products} == {10: "Bikes", 11: None}
    fact = star.fact().collect()
    assert len(fact) == 3
    assert sum(1 for r in fact if r.order_number == "SO1") == 2
    orphans = q.orphans(star.fact(), ["product_key", "customer_key"]).collect()
    assert len(orphans) == 1 and orphans[0].product_key is None and orphans[0].customer_key is None
    assert q.key_violations(star.dim_customers, ["customer_key"], allow_null=True).count() == 0


def test_group_operators_match_windows_on_a_hot_group(spark):
    from pyspark.sql import Window

    from strata.operators.keys import next_in_group, rank_in_group
    # One group holds most rows, with ties; a NULL group and a single-row group.
    rows = [("hot", i % 37, i) for i in range(3000)] + [(None, 5, 1), (None, 5, 2), ("one", 1, 9)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = {(r.g, r.id): r.r for r in df.withColumn("r", F.rank().over(w)).collect()}
    got = {(r.g, r.id): r.r for r in rank_in_group(df, "g", "v", "r").collect()}
    assert got == want
    w2 = Window.partitionBy("g").orderBy("v", "id")
    want_next = {(r.g, r.id): r.n for r in df.withColumn("n", F.lead("id").over(w2)).collect()}
    got_next = {(r.g, r.id): r.n
                for r in next_in_group(df, F.col("g"), ["v", "id"], "id", "n").collect()}
    assert got_next == want_next


def test_split_lookup_equals_left_join_with_a_hot_right_key(spark):
    from strata.operators.joins import left_lookup
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "zz")], "id int, k string")
    # One right key holds most rows; NULL keys never match.
    right_rows = [("a", i) for i in range(500)] + [("b", 1), (None, 7), ("c", 2)]
    right = spark.createDataFrame(right_rows, "rk string, v int")
    cond = F.col("k") == F.col("rk")
    plain = sorted(map(tuple, left.join(right, cond, "left").collect()), key=repr)
    split = sorted(map(tuple, left_lookup(left, right, cond, split_hot_right=True).collect()),
                   key=repr)
    assert split == plain and len(split) == 503


def test_dates_are_computed_without_parsing_text(spark):
    df = spark.createDataFrame([(v,) for v in (20240229, 20230229, 20240431, 20240400, 20241301, 19000229,
                                               99991231, 99999999, 100000101, -1230101)], "v int").select(c.int_to_date("v"))
    assert [str(r[0]) for r in df.collect()] == ["2024-02-29", *["None"] * 5, "9999-12-31", *["None"] * 3]
    assert "yyyyMMdd" not in df._jdf.queryExecution().executedPlan().toString()
