"""Silver tables against their SQL statements, on regular and odd data."""

import pytest

from strata.plans import silver
from tests.conftest import assert_same_rows

CASES = [
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.customers_latest_record, silver.CUSTOMERS_LATEST_RECORD_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_sales, silver.SILVER_SALES_SQL),
    (silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    (silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    (silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_matches_sql(spark, data_dir, build, sql):
    assert_same_rows(build(spark, data_dir), sql, data_dir)
