"""Load jobs: full refresh, logs, failure handling, idempotence, CSV input."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import checks, gold, jobs, silver
from strata.plans.context import extracts
from strata.plans.gold import build_fact_sales
from strata.sources.warehouse import KEPT_BUILDS, UndeclaredColumns, Warehouse
from tests.conftest import assert_same_rows, sf_dir

DATA = sf_dir("sf0.001")


def fresh_warehouse(spark, tag):
    root = tempfile.mkdtemp(prefix=f"strata-wh-{tag}-")
    return Warehouse(spark, root, prefix=f"t_{tag}_")


def log_rows(log):
    return {r.table_name: r for r in log.collect()}


def test_load_bronze_copies_extracts_and_replaces(spark):
    wh = fresh_warehouse(spark, "bronze")
    src = extracts(spark, DATA)
    for _ in range(2):
        log = log_rows(jobs.load_bronze(spark, wh, src))
        assert list(log) == list(src)
        for name, df in src.items():
            assert log[name].status == "ok"
            assert log[name].row_count == df.count()
            stored = wh.read("bronze", name)
            assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0


def test_failure_stops_and_keeps_previous(spark):
    wh = fresh_warehouse(spark, "fail")
    src = extracts(spark, DATA)
    jobs.load_bronze(spark, wh, src)
    before = wh.read("bronze", "crm_sales_details").count()
    broken = dict(src)
    sales = src["crm_sales_details"]
    broken["crm_sales_details"] = sales.withColumn(
        "sls_sales", F.when(F.col("sls_sales").isNotNull() | F.col("sls_sales").isNull(),
                            F.raise_error(F.lit("extract unreadable"))).cast("int"))
    log = log_rows(jobs.load_bronze(spark, wh, broken))
    assert [log[n].status for n in src] == ["ok", "ok", "failed", "skipped", "skipped", "skipped"]
    assert log["crm_sales_details"].row_count is None
    assert wh.read("bronze", "crm_sales_details").count() == before
    with pytest.raises(jobs.LoadFailed) as err:
        jobs.load_bronze(spark, wh, broken, on_failure="raise")
    assert err.value.log.count() == 6


@pytest.mark.parametrize("data", [DATA, sf_dir("odd")], ids=["sf0.001", "odd"])
def test_layers_match_sql(spark, data):
    wh = fresh_warehouse(spark, "layers")
    log = jobs.refresh_warehouse(spark, wh, extracts(spark, data))
    rows = log.collect()
    assert len(rows) == 15 and all(r.status == "ok" for r in rows)
    for name, sql in [("crm_cust_info", silver.SILVER_CUSTOMERS_SQL),
                      ("crm_prd_info", silver.SILVER_PRODUCTS_SQL),
                      ("crm_sales_details", silver.SILVER_SALES_SQL),
                      ("erp_cust_az12", silver.SILVER_DEMOGRAPHICS_SQL),
                      ("erp_loc_a101", silver.SILVER_LOCATIONS_SQL),
                      ("erp_px_cat_g1v2", silver.SILVER_CATEGORIES_SQL)]:
        assert_same_rows(wh.read("silver", name), sql, data)
    assert_same_rows(wh.read("gold", "dim_customers"), gold.DIM_CUSTOMERS_SQL, data)
    assert_same_rows(wh.read("gold", "dim_products"), gold.DIM_PRODUCTS_SQL, data)
    assert_same_rows(wh.read("gold", "fact_sales"), gold.FACT_SALES_SQL, data)
    assert_same_rows(wh.read("audit", jobs.QUALITY_REPORT), checks.QUALITY_SUITE_SQL, data)
    counts = {(r.layer, r.table_name): r.row_count for r in rows}
    assert counts[("gold", "fact_sales")] == wh.read("gold", "fact_sales").count()


def test_rerun_writes_identical_tables(spark):
    wh = fresh_warehouse(spark, "rerun")
    src = extracts(spark, DATA)
    jobs.refresh_warehouse(spark, wh, src)
    first = {(layer, t): wh.read(layer, t).collect()
             for layer, t in [("silver", "crm_cust_info"), ("gold", "dim_customers"),
                              ("gold", "fact_sales"), ("audit", jobs.QUALITY_REPORT)]}
    jobs.refresh_warehouse(spark, wh, src)
    for (layer, t), rows in first.items():
        assert sorted(map(tuple, wh.read(layer, t).collect()), key=repr) == \
            sorted(map(tuple, rows), key=repr)


def test_csv_extracts_bind_by_position(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    os.makedirs(f"{folder}/source_erp")
    # Made-up category file: upper-case header, an outer space kept, a CRLF end.
    with open(f"{folder}/source_erp/PX_CAT_G1V2.csv", "w", newline="") as fh:
        fh.write("ID,CAT,SUBCAT,MAINTENANCE\r\nQA_ZX,Lanterns,Paper,Yes\r\n"
                 "QA_ZY,Lanterns, Tin,No\r\nQB_WV,Kites,,No")
    df = jobs.read_extract_csv(spark, f"{folder}/source_erp/PX_CAT_G1V2.csv",
                               jobs.EXTRACTS["erp_px_cat_g1v2"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("QA_ZX", "Lanterns", "Paper", "Yes"),
                    ("QA_ZY", "Lanterns", " Tin", "No"),
                    ("QB_WV", "Kites", None, "No")]


def test_restart_after_stop_converges(spark):
    src = extracts(spark, DATA)
    whole = fresh_warehouse(spark, "whole")
    jobs.refresh_warehouse(spark, whole, src)
    stopped = fresh_warehouse(spark, "stopped")
    # An earlier run left other contents in bronze and silver and stopped before gold.
    jobs.load_bronze(spark, stopped, src)
    partial = {name: df for name, df in src.items()}
    partial["crm_sales_details"] = src["crm_sales_details"].filter(F.col("sls_sales") > 100)
    jobs.load_bronze(spark, stopped, partial)
    jobs.load_silver(spark, stopped)
    jobs.refresh_warehouse(spark, stopped, src)
    for layer, table in [("bronze", "crm_sales_details"), ("silver", "crm_sales_details"),
                         ("silver", "crm_cust_info"), ("gold", "dim_customers"),
                         ("gold", "dim_products"), ("gold", "fact_sales"),
                         ("audit", jobs.QUALITY_REPORT)]:
        a = stopped.read(layer, table).drop("dwh_create_date")
        b = whole.read(layer, table).drop("dwh_create_date")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, table)


def test_csv_quarantine_keeps_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="strata-csvq-")
    # Made-up sales file with one line that has a text quantity.
    with open(f"{folder}/sales.csv", "w") as fh:
        fh.write("sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
                 "sls_sales,sls_quantity,sls_price\n"
                 "SO1,AB-1,7,20200101,20200108,20200113,10,1,10\n"
                 "SO2,AB-1,7,20200101,20200108,20200113,10,one,10\n")
    schema = jobs.EXTRACTS["crm_sales_details"]
    df = jobs.read_extract_csv(spark, f"{folder}/sales.csv", schema, on_error="quarantine").cache()
    rows = {r.sls_ord_num: r for r in df.collect()}
    assert rows["SO1"]._corrupt_record is None and rows["SO1"].sls_quantity == 1
    assert rows["SO2"]._corrupt_record.startswith("SO2,")
    with pytest.raises(Exception):
        jobs.read_extract_csv(spark, f"{folder}/sales.csv", schema).collect()


def test_long_text_loads(spark):
    wh = fresh_warehouse(spark, "long")
    src = dict(extracts(spark, DATA))
    src["erp_loc_a101"] = src["erp_loc_a101"].withColumn("cntry", F.lit("x" * 60))
    assert {r.status for r in jobs.load_bronze(spark, wh, src).collect()} == {"ok"}
    assert wh.read("bronze", "erp_loc_a101").filter(F.length("cntry") == 60).count() == src["erp_loc_a101"].count()


def test_gold_is_replaced_as_a_whole_or_not_at_all(spark, monkeypatch):
    wh = fresh_warehouse(spark, "together")
    jobs.refresh_warehouse(spark, wh, extracts(spark, DATA))
    before = {table: wh.location("gold", table) for table in jobs.GOLD_TABLES}
    # Made up: sales lines that cannot be read.
    monkeypatch.setattr(jobs, "build_fact_sales", lambda sales, *_: build_fact_sales(sales.withColumn(
        "sls_sales", F.raise_error(F.lit("unreadable")).cast("int")), *_))
    log = log_rows(jobs.publish_gold(spark, wh))
    assert {table: row.status for table, row in log.items()} == {
        "dim_customers": "skipped", "dim_products": "skipped", "fact_sales": "failed"}
    assert all(row.row_count is None for row in log.values())
    assert before == {table: wh.location("gold", table) for table in jobs.GOLD_TABLES}


def seen_by_sql(spark, wh):
    """What a catalog user sees of the star schema: rows, and facts whose customer is known."""
    return spark.sql(f"""SELECT (SELECT count(*) FROM {wh.name('gold', 'dim_customers')}) AS customers,
        count(*) AS lines, count(c.customer_key) AS known FROM {wh.name('gold', 'fact_sales')} f
        LEFT JOIN {wh.name('gold', 'dim_customers')} c ON c.customer_key = f.customer_key""").first()


def test_a_stop_while_publishing_leaves_one_build(spark, monkeypatch):
    src, wh = extracts(spark, DATA), fresh_warehouse(spark, "stop")
    jobs.publish_declared_warehouse(spark, wh, src)
    old = seen_by_sql(spark, wh)
    few = src | {name: src[name].limit(40) for name in ("crm_cust_info", "crm_sales_details")}

    def stopped(*_):
        raise KeyboardInterrupt

    # Everything is written by then, and nothing has switched.
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.publish_declared_warehouse(spark, wh, few)
    assert seen_by_sql(spark, wh) == old
    assert all(row.published for row in jobs.publish_declared_warehouse(spark, wh, few).collect())
    new = seen_by_sql(spark, wh)
    assert new.lines == 40 and new.customers <= 40 and new != old
    assert Warehouse(spark, wh.root, wh.prefix).read("gold", "fact_sales").count() == 40


def test_a_long_text_keeps_the_previous_build(spark):
    src, wh = extracts(spark, DATA), fresh_warehouse(spark, "fits")
    first = jobs.publish_declared_warehouse(spark, wh, src).collect()
    assert [(r.layer, r.table_name) for r in first] == [
        *[("silver", name) for name in src], *[("gold", name) for name in jobs.GOLD_TABLES]]
    assert all(r.published and not r.misfit_rows for r in first)
    before = wh.published()
    # 50 characters of two bytes each fit, 51 do not.
    names = F.when(F.col("id") == "AC_BR", F.lit("é" * 51)).otherwise(F.lit("é" * 50))
    long = src["erp_px_cat_g1v2"].withColumn("subcat", names)
    misfits = long.filter(F.char_length("subcat") > 50).count()
    if not misfits:
        long, misfits = long.withColumn("subcat", F.lit("é" * 51)), long.count()
    second = {r.table_name: r for r in jobs.publish_declared_warehouse(spark, wh, src | {"erp_px_cat_g1v2": long}).collect()}
    assert second["erp_px_cat_g1v2"].misfit_rows == misfits
    assert not any(r.published for r in second.values())
    assert wh.published() == before


def test_undeclared_columns_fail_before_they_are_written(spark):
    wh = fresh_warehouse(spark, "declared")
    wh.setup()
    rows = silver.build_silver_locations(extracts(spark, DATA)["erp_loc_a101"], datetime(2026, 1, 1))
    for wrong in (rows.drop("cntry"), rows.withColumn("more", F.lit(1)), rows.withColumn("cid", F.lit(1)),
                  rows.select("cntry", "cid", "dwh_create_date")):
        with pytest.raises(UndeclaredColumns):
            wh.write(wrong, "silver", "erp_loc_a101")
    with pytest.raises(UndeclaredColumns):
        wh.write(rows, "gold", "no_such_table")
    assert not os.path.exists(f"{wh.root}/silver/erp_loc_a101") and not wh.published()


def test_older_builds_leave_the_catalog(spark):
    wh = fresh_warehouse(spark, "kept")
    wh.setup()
    for number in range(KEPT_BUILDS + 3):
        wh.refresh(spark.range(number).select(F.col("id").alias("n")), "audit", "numbers")
        assert spark.table(wh.name("audit", "numbers")).count() == number
    stored = [t.name for t in spark.catalog.listTables(wh.database("audit")) if t.name.startswith("numbers__")]
    assert spark.sql(f"SHOW PARTITIONS {wh.name('audit', stored[0])}").count() == KEPT_BUILDS
    wh.refresh(spark.range(4).select(F.lit("x").alias("text")), "audit", "numbers")
    assert spark.table(wh.name("audit", "numbers")).columns == ["text"]


def test_gold_views_follow_published_tables(spark):
    wh = fresh_warehouse(spark, "views")
    jobs.refresh_warehouse(spark, wh, extracts(spark, DATA))
    n = spark.sql("SELECT count(*) AS n FROM fact_sales").first().n
    assert n == wh.read("gold", "fact_sales").count()
    joined = spark.sql("SELECT count(*) AS n FROM fact_sales f "
                       "JOIN dim_products p ON p.product_key = f.product_key").first().n
    assert joined == wh.read("gold", "fact_sales").filter(F.col("product_key").isNotNull()).count()


def test_reports_over_the_stored_star(spark):
    from strata.plans import reports
    from strata.plans.gold import star_from_warehouse
    wh = fresh_warehouse(spark, "stored")
    jobs.refresh_warehouse(spark, wh, extracts(spark, DATA))
    star = star_from_warehouse(wh)
    for build, sql in [(reports.build_sales_by_category_year, reports.SALES_BY_CATEGORY_YEAR_SQL),
                       (reports.build_sales_by_country, reports.SALES_BY_COUNTRY_SQL),
                       (reports.build_report_products, reports.REPORT_PRODUCTS_SQL),
                       (reports.build_shipping_performance, reports.SHIPPING_PERFORMANCE_SQL)]:
        assert_same_rows(build(star), sql, DATA)


def test_bronze_from_csv_files_matches_the_extracts(spark):
    folder = tempfile.mkdtemp(prefix="strata-csvdrop-")
    src = extracts(spark, DATA)
    for name, df in src.items():
        (df.write.option("header", "true").option("quote", "\u0000")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("nullValue", "").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd")
         .csv(f"{folder}/{jobs.CSV_FILES[name]}"))
    wh = fresh_warehouse(spark, "csvdrop")
    log = log_rows(jobs.load_bronze(spark, wh, jobs.csv_sources(spark, folder)))
    assert all(r.status == "ok" for r in log.values())
    for name, df in src.items():
        # An empty field reads as NULL, so empty text compares as NULL.
        expected = df.select([F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                              if f.dataType.simpleString() == "string" else F.col(f.name)
                              for f in df.schema.fields])
        stored = wh.read("bronze", name)
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_run_without_a_time_uses_the_current_time(spark):
    from datetime import datetime, timezone
    from strata.plans.context import AS_OF_OPTION, resolve_as_of
    given = spark.conf.get(AS_OF_OPTION)
    spark.conf.unset(AS_OF_OPTION)
    try:
        assert abs((resolve_as_of(spark) - datetime.now(timezone.utc)).total_seconds()) < 60
    finally:
        spark.conf.set(AS_OF_OPTION, given)


def test_stamp_does_not_depend_on_the_drivers_time_zone(spark, monkeypatch):
    import time
    from datetime import datetime
    from strata.plans.silver import stamp
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = stamp(spark.range(1), datetime(2026, 1, 15)).selectExpr("cast(dwh_create_date as string)")
        assert stamped.first()[0] == "2026-01-15 00:00:00"
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()


def test_long_texts_load(spark):
    src = extracts(spark, DATA)
    row = src["crm_cust_info"].limit(1).withColumn("cst_lastname", F.lit("x" * 60))
    wh = fresh_warehouse(spark, "long")
    log = jobs.load_bronze(spark, wh, src | {"crm_cust_info": row})
    assert {r.status for r in log.collect()} == {"ok"}
    assert wh.read("bronze", "crm_cust_info").first().cst_lastname == "x" * 60
