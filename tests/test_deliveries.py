"""Delivered files: parsing, quarantine and audit against SQL; the laws that
tie them together."""

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries as dl
from tests.conftest import assert_same_rows, sf_dir


@pytest.mark.parametrize("build,sql", [
    (dl.ingest_sales_extracts, dl.INGEST_SALES_EXTRACTS_SQL),
    (dl.ingest_customer_extracts, dl.INGEST_CUSTOMER_EXTRACTS_SQL),
    (dl.quarantine_bad_lines, dl.QUARANTINE_BAD_LINES_SQL),
    (dl.extract_file_audit, dl.EXTRACT_FILE_AUDIT_SQL),
], ids=["ingest_sales", "ingest_customers", "quarantine", "audit"])
def test_matches_sql(spark, data_dir, build, sql):
    assert_same_rows(build(spark, data_dir), sql, data_dir)


def test_every_line_is_accounted_for(spark, data_dir):
    audit = dl.extract_file_audit(spark, data_dir).collect()
    for row in audit:
        if row.file_name.startswith(("crm/sales_details_", "crm/cust_info_")):
            # good + bad + ignored (header and blanks) = distinct line numbers
            assert row.good_rows + row.bad_rows + row.blank_lines + 1 == row.lines


def test_made_up_lines(spark):
    # Invented delivery lines covering each rule.
    rows = [
        ("crm/sales_details_x.csv", 1, "﻿sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,"
                                       "sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
        ("crm/sales_details_x.csv", 2, "SO1, AB-1 ,-7,20200101,,0,10,1,10"),
        ("crm/sales_details_x.csv", 2, "SO1, AB-1 ,-7,20200101,,0,10,1,10"),
        ("crm/sales_details_x.csv", 3, ""),
        ("crm/sales_details_x.csv", 4, "SO2,AB,1,2020-01-01,1,1,1,1,1"),
        ("crm/sales_details_x.csv", 5, "SO2,AB,1,1,1,1,1,1"),
        ("crm/sales_details_x.csv", 6, "SO2,AB,1,1,1,1,1,2147483648,1"),
        ("crm/sales_details_x.csv", 7, "SO3,AB,1,1,1,1,1,+1,1"),
        ("crm/sales_details_x.csv", 8, "SO4,AB,1,1,1,1,1,1,1,"),
        ("crm/cust_info_y.csv", 1, "cst_id"),
        ("crm/cust_info_y.csv", 2, "5,CU5, Ann ,Lee,m,F,2020-02-29"),
        ("crm/cust_info_y.csv", 3, "6,CU6,Bo,Ng,S,M,2021-02-29"),
        ("crm/cust_info_y.csv", 4, '7,"Smith, Jr",CU7,A,B,S,M,2020-01-01'),
        ("crm/cust_info_y.csv", 5, ",CU8,,,,,"),
        ("other/file.csv", 1, "h"),
        ("other/file.csv", 2, "anything"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    sales = {r.line_no: r for r in dl.build_ingest_sales(lines).collect()}
    assert list(sales) == [2]
    assert tuple(sales[2])[2:] == ("SO1", " AB-1 ", -7, 20200101, None, 0, 10, 1, 10)
    customers = {r.line_no: r for r in dl.build_ingest_customers(lines).collect()}
    assert sorted(customers) == [2, 5]
    assert customers[2].cst_firstname == " Ann " and str(customers[2].cst_create_date) == "2020-02-29"
    assert customers[5].cst_id is None and customers[5].cst_key == "CU8"
    bad = {(r.file_name, r.line_no): r.reason for r in dl.build_quarantine(lines).collect()}
    assert bad == {
        ("crm/sales_details_x.csv", 4): "bad_value", ("crm/sales_details_x.csv", 5): "field_count",
        ("crm/sales_details_x.csv", 6): "bad_value", ("crm/sales_details_x.csv", 7): "bad_value",
        ("crm/sales_details_x.csv", 8): "field_count", ("crm/cust_info_y.csv", 3): "bad_value",
        ("crm/cust_info_y.csv", 4): "field_count", ("other/file.csv", 2): "unknown_file"}
    audit = {r.file_name: r for r in dl.build_file_audit(lines).collect()}
    x = audit["crm/sales_details_x.csv"]
    assert (x.lines, x.deliveries, x.header_ok, x.good_rows, x.bad_rows, x.blank_lines) == \
        (8, 1, True, 1, 5, 1)
    assert audit["crm/cust_info_y.csv"].header_ok is False
    assert audit["other/file.csv"].header_ok is False


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_incremental_append_loads_each_file_once(spark, data_dir):
    import tempfile
    from uuid import uuid4

    from strata.plans.context import extract
    from strata.sources.warehouse import Warehouse
    history = extract(spark, data_dir, "crm_sales_details")
    lines = dl.extract_lines(spark, data_dir)
    first_file = lines.select(F.min("file_name")).first()[0]

    whole = Warehouse(spark, tempfile.mkdtemp(prefix="strata-inc-a-"), prefix=f"inc_{uuid4().hex}_")
    once = dl.append_sales_files(spark, whole, history, lines)
    expected = _rows(once, ["dwh_create_date"])
    again = dl.append_sales_files(spark, whole, history, lines)
    assert _rows(again) == _rows(once)

    # A run that only got as far as the first file, then a full run.
    resumed = Warehouse(spark, tempfile.mkdtemp(prefix="strata-inc-b-"), prefix=f"inc_{uuid4().hex}_")
    dl.append_sales_files(spark, resumed, history, lines.filter(F.col("file_name") == first_file))
    final = dl.append_sales_files(spark, resumed, history, lines)
    assert _rows(final, ["dwh_create_date"]) == expected

    per_file = {r.source_file: r["count"] for r in once.groupBy("source_file").count().collect()}
    assert per_file[None] == history.count()
    ingested = dl.build_ingest_sales(lines).groupBy("file_name").count().collect()
    for r in ingested:
        assert per_file[r.file_name] == r["count"]


def test_customer_upsert_matches_sql_and_is_stable(spark, data_dir):
    assert_same_rows(dl.customer_upsert(spark, data_dir), dl.CUSTOMER_UPSERT_SQL, data_dir)
    from strata.sources.warehouse import warehouse_for
    wh = warehouse_for(spark, data_dir)
    before = _rows(wh.read("silver", "crm_cust_info"))
    dl.customer_upsert(spark, data_dir)
    assert _rows(wh.read("silver", "crm_cust_info")) == before


def test_refresh_with_deliveries_matches_sql_and_is_stable(spark, data_dir):
    from strata.plans import jobs
    assert_same_rows(jobs.refresh_with_deliveries_job(spark, data_dir), dl.REFRESH_WITH_DELIVERIES_SQL, data_dir)
    assert_same_rows(jobs.refresh_with_deliveries_job(spark, data_dir), dl.REFRESH_WITH_DELIVERIES_SQL, data_dir)


def _delivery_warehouse(spark):
    import tempfile
    from uuid import uuid4

    from strata.sources.warehouse import Warehouse
    return Warehouse(spark, tempfile.mkdtemp(prefix="strata-refresh-"), prefix=f"ref_{uuid4().hex}_")


def test_refresh_with_deliveries_takes_a_changed_sales_extract(spark):
    from strata.plans import jobs
    from strata.plans.context import extracts
    src, wh = extracts(spark, sf_dir("sf0.001")), _delivery_warehouse(spark)
    lines, sales = dl.extract_lines(spark, sf_dir("sf0.001")), src["crm_sales_details"]
    delivered = {r.sls_ord_num for r in dl.build_ingest_sales(lines).collect()}
    for history in (sales.limit(5), sales, sales.limit(0)):
        jobs.refresh_with_deliveries(spark, wh, src | {"crm_sales_details": history}, lines)
        orders = {r.order_number for r in wh.read("gold", "fact_sales").collect()}
        assert orders == delivered | {r.sls_ord_num for r in history.collect()}


def test_refresh_with_deliveries_keeps_earlier_customers(spark):
    from strata.plans import jobs
    from strata.plans.context import extracts
    src, wh = extracts(spark, sf_dir("sf0.001")), _delivery_warehouse(spark)
    known = src["crm_cust_info"].filter("cst_id is not null").first().cst_id
    # Made-up customer files: a change of a known customer and two new customers.
    rows = [("crm/cust_info_1.csv", 1, "cst_id"), ("crm/cust_info_1.csv", 2, f"{known},CU1,Changed,Lee,M,F,2020-02-29"),
            ("crm/cust_info_1.csv", 3, "900001,CU2,First,Ng,S,M,2020-02-29"),
            ("crm/cust_info_2.csv", 1, "cst_id"), ("crm/cust_info_2.csv", 2, "900002,CU3,Second,Ray,S,M,2020-02-29")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    for number in (1, 2):
        jobs.refresh_with_deliveries(spark, wh, src, lines.filter(F.col("file_name").contains(f"_{number}.")))
    assert wh.read("silver", "crm_cust_info").columns == [*dl.CUSTOMER_COLUMNS, "dwh_create_date"]
    names = {r.cst_id: r.cst_firstname for r in wh.read("silver", "crm_cust_info").filter(
        F.col("cst_id").isin(known, 900001, 900002)).collect()}
    assert names == {known: "Changed", 900001: "First", 900002: "Second"}


def test_publishing_gold_alone_keeps_delivered_lines(spark):
    from strata.plans import jobs
    from strata.plans.context import extracts
    src, wh = extracts(spark, sf_dir("sf0.001")), _delivery_warehouse(spark)
    jobs.refresh_with_deliveries(spark, wh, src, dl.extract_lines(spark, sf_dir("sf0.001")))
    before = _rows(wh.read("gold", "fact_sales"))
    jobs.publish_gold(spark, wh)
    assert len(before) > src["crm_sales_details"].count() and _rows(wh.read("gold", "fact_sales")) == before


def test_a_withdrawn_file_stays_out(spark):
    from strata.plans import jobs
    from strata.plans.context import extracts
    src, wh, other = extracts(spark, sf_dir("sf0.001")), _delivery_warehouse(spark), _delivery_warehouse(spark)
    lines = dl.extract_lines(spark, sf_dir("sf0.001"))
    name = lines.filter("file_name like 'crm/sales_details_%'").agg(F.min("file_name")).first()[0]
    jobs.refresh_with_deliveries(spark, other, src, lines.filter(F.col("file_name") != name))
    want = _rows(other.read("gold", "fact_sales"))
    jobs.refresh_with_deliveries(spark, wh, src, lines)
    assert _rows(wh.read("gold", "fact_sales")) != want
    for take in (lambda: jobs.withdraw_sales_file(spark, wh, src, name),
                 lambda: jobs.withdraw_sales_file(spark, wh, src, "crm/sales_details_never_loaded.csv"),
                 lambda: jobs.refresh_with_deliveries(spark, wh, src, lines)):
        take()
        assert _rows(wh.read("gold", "fact_sales")) == want
