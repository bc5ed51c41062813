"""Shared fixtures: one local Spark session, the sample data folders and a
DuckDB connection over the same tables for SQL comparisons."""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from strata.session import local_session

# Python renders Spark timestamps in the process's zone; keep it UTC like the sessions.
os.environ["TZ"] = "UTC"
time.tzset()

PROJECT_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                  "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = local_session("strata-tests", cores="4", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "strata.asOf": "2026-01-15",
    })
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="strata-scratch-")


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return sf_dir(request.param)


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    if data_dir not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in PROJECT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        _duck_cache[data_dir] = con
    return _duck_cache[data_dir]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """Spark result equals the SQL result on DuckDB, as a multiset (or a list)."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = duck(data_dir).execute(sql)
    want_rows = res.fetchall()
    want_cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == \
            [tuple(_norm(v) for v in r) for r in want_rows]
    got, want = normalise_rows(got_rows), normalise_rows(want_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{len(got_rows)} vs {len(want_rows)} rows; "
                             f"missing {missing}; unexpected {extra}")


__all__ = ["assert_same_rows", "date", "duck", "sf_dir"]
