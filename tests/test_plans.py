"""Physical plans: built-in expressions only, no needless shuffles, pruned scans."""

import contextlib
import io

import pytest

from strata.plans import deliveries, reports, silver
from strata.plans.context import extract, resolve_as_of
from strata.sources.extracts import conform, table_path
from strata.sources.schemas import CRM_SALES_DETAILS
from tests.conftest import sf_dir

DATA = sf_dir("sf0.01")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_sales_is_one_projection(spark):
    raw = conform(spark.read.parquet(table_path(DATA, "crm_sales_details")), CRM_SALES_DETAILS)
    plan = plan_of(silver.build_silver_sales(raw, resolve_as_of(spark)))
    assert "Exchange" not in plan and "Sort" not in plan
    assert "* Project" in plan  # "*" marks whole-stage code generation


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.report_sales_trend(spark, DATA))
    sales_scans = [line for line in plan.splitlines()
                   if "ReadSchema" in line and "sls_order_dt" in line]
    # The monthly trend needs neither order numbers nor ship and due dates.
    assert sales_scans
    for line in sales_scans:
        assert "sls_ship_dt" not in line and "sls_due_dt" not in line
        assert "sls_ord_num" not in line


def test_dedup_aggregates_map_side(spark):
    plan = plan_of(silver.build_silver_customers(extract(spark, DATA, "crm_cust_info"), resolve_as_of(spark)))
    assert "partial_min" in plan
