"""Analyses against SQL, brute force or their stated error bounds."""

import math

import pytest


def test_distinct_estimate_brings_groups_together_first(spark):
    """Else every task would hold a sketch of every group."""
    from strata.operators.sketches import distinct_estimate
    found = distinct_estimate(spark.range(3000).selectExpr("id % 300 as product", "id as customer"),
                              ["product"], "customer")
    assert {tuple(r) for r in found.collect()} == {(p, 10) for p in range(300)}
    assert "REBALANCE" in found._jdf.queryExecution().executedPlan().toString()
