"""Quality checks against their SQL statements, on regular and odd data."""

import pytest

from strata.plans import checks as c
from tests.conftest import assert_same_rows

ALL = {**c.SUITE, **c.EXTRA_CHECKS}
ORDERED = {"check_sales_measures", "profile_country"}

_layers = {}


def layers_for(spark, data_dir):
    if data_dir not in _layers:
        _layers[data_dir] = c.layers_from_extracts(spark, data_dir)
    return _layers[data_dir]


@pytest.mark.parametrize("name", sorted(ALL))
def test_check_matches_sql(spark, data_dir, name):
    result = ALL[name](layers_for(spark, data_dir))
    assert_same_rows(result, c.CHECK_SQL[name], data_dir, ordered=name in ORDERED)


def test_check_report_matches_sql(spark, data_dir):
    assert_same_rows(c.check_report(layers_for(spark, data_dir)), c.QUALITY_SUITE_SQL, data_dir)


def test_suite_statuses(spark, data_dir):
    report = {r.check_name: r for r in c.check_report(layers_for(spark, data_dir)).collect()}
    assert len(report) == 19
    for name, row in report.items():
        if name.startswith("profile_"):
            assert row.status == "inspect"
        else:
            assert row.status == ("pass" if row.result_rows == 0 else "fail")
    # Deduplication and dense numbering guarantee these whatever the input.
    for name in ("check_silver_customer_ids", "check_customer_key_unique",
                 "check_product_key_unique"):
        assert report[name].status == "pass", name


def test_fused_suite_equals_per_check_report(spark, data_dir):
    t = layers_for(spark, data_dir)
    fused = sorted(tuple(r) for r in c.suite_report(t).collect())
    plain = sorted(tuple(r) for r in c.check_report(t).collect())
    assert fused == plain
