"""Catalog, stable keys, checks of the sources and recommendations."""

import random
import tempfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from strata.operators.drift import distribution_distance
from strata.operators.intervals import uneven_cover
from strata.operators.near_keys import one_edit_apart
from strata.plans import catalog, registry, reports, source_checks
from strata.plans.context import extract
from strata.plans.deliveries import build_ingest_sales, extract_lines
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, duck


def test_warehouse_catalog(spark, data_dir):
    rows = catalog.warehouse_catalog(spark, data_dir).collect()
    assert len(rows) == 101
    assert {r.data_type for r in rows} == {"bigint", "int", "string", "date", "timestamp"}
    for r in rows:
        if r.layer == "bronze":
            n, known, distinct = duck(data_dir).execute(
                f"SELECT count(*), count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchone()
            assert (r.row_count, r.null_count) == (n, n - known)
            assert abs(r.distinct_est - distinct) <= 2 + 0.1 * distinct


def test_stable_dimension_keys(spark, data_dir):
    for _ in range(2):
        assert_same_rows(registry.stable_dimension_keys(spark, data_dir), registry.STABLE_DIMENSION_KEYS_SQL, data_dir)


def test_keys_stay_when_customers_go_and_come(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-keys-"), prefix=f"keys_{uuid4().hex}_")
    wh.setup()

    def run(customers, delivered=(), products=("a",)):
        found = registry.register_keys(
            wh, spark.createDataFrame([(c,) for c in customers], "cst_id long"),
            spark.createDataFrame([(p,) for p in products], "prd_key string"),
            spark.createDataFrame(list(delivered), "cst_id long, file_name string"))
        return {(r.entity, r.natural_id): r.stable_key for r in found.collect()}

    assert run([9, 10, None]) == {("customer", "9"): 1, ("customer", "10"): 2, ("product", "A"): 1}
    second = run([10], [(3, "f2"), (4, "f1"), (5, "f1"), (3, "f3"), (9, "f0")], ["B ", "a", None])
    assert second == {("customer", "9"): 1, ("customer", "10"): 2, ("customer", "4"): 3, ("customer", "5"): 4,
                      ("customer", "3"): 5, ("product", "A"): 1, ("product", "B"): 2}
    assert run([3, 4]) == second


def test_customer_near_matches(spark, data_dir):
    assert_same_rows(source_checks.customer_near_matches(spark, data_dir), source_checks.CUSTOMER_NEAR_MATCHES_SQL, data_dir)


def test_one_edit_apart(spark):
    draw = random.Random(3)
    keys = ["".join(draw.choice("aé1") for _ in range(draw.randrange(6))) for _ in range(160)]
    left, right = ([*keys[:80], None], [*keys[80:], None, ""])

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    want = {(a, b) for a in left for b in right if a is not None and b is not None and distance(a, b) == 1}
    found = one_edit_apart(*[spark.createDataFrame([(k,) for k in side], "k string") for side in (left, right)], "k")
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(want) and set(rows) == want


def plain_cover(versions):
    """Day by day over a short calendar; the last day stands for all that follow."""
    end, groups, found = date(2020, 3, 1), defaultdict(list), set()
    for key, start, stop in versions:
        groups[key].append((start, stop))
    for key, spans in groups.items():
        starts = [start for start, _ in spans if start]
        day, run = min(starts, default=end + timedelta(1)), None
        while day <= end:
            covering = {i for i, (start, stop) in enumerate(spans) if start and start <= day and (not stop or day <= stop)}
            issue = {0: "gap", 1: None}.get(len(covering), "overlap")
            if run and run[0] != issue:
                found.add((key, *run[:2], day - timedelta(1), len(run[2])))
                run = None
            if issue:
                run = run or (issue, day, set())
                run[2].update(covering)
            day += timedelta(1)
        if run:
            found.add((key, *run[:2], None, len(run[2])))
    return found


def test_uneven_cover(spark):
    draw = random.Random(9)

    def day():
        return draw.choice([None, *[date(2020, 1, 1) + timedelta(draw.randrange(30)) for _ in range(6)]])

    versions = [(draw.choice(["a", "b", "c", "d", "e", None]), day(), day()) for _ in range(24)] + [("none", None, None)]
    rows = spark.createDataFrame([(*v, 1) for v in versions], "k string, s date, e date, day int")
    found = list(map(tuple, uneven_cover(rows, "k", "s", "e").collect()))
    assert len(found) == len(set(found)) and set(found) == plain_cover(versions)


def test_check_source_product_validity(spark, data_dir):
    found = source_checks.check_source_product_validity(spark, data_dir)
    assert found.columns == ["prd_key", "issue", "from_date", "to_date", "versions"] and found.count() > 0


def plain_distance(history, delivered):
    order = sorted({*history, *delivered}, key=lambda v: (v is not None, v if v is not None else 0))
    a, b, low, high, best = Counter(history), Counter(delivered), 0, 0, 0
    for v in order:
        low, high = low + a[v], high + b[v]
        best = max(best, abs(low / len(history) - high / len(delivered)))
    return best


def test_delivery_drift(spark, data_dir):
    history = source_checks.compared_values(extract(spark, data_dir, "crm_sales_details"))
    delivered = source_checks.compared_values(build_ingest_sales(extract_lines(spark, data_dir)))
    columns = source_checks.COMPARED
    want, past = {}, {c: [r[c] for r in history.select(c).collect()] for c in columns}
    files = defaultdict(list)
    for r in delivered.collect():
        files[r.file_name].append(r)
    for name, rows in files.items():
        for c in columns:
            distance = plain_distance([v.encode() if isinstance(v, str) else v for v in past[c]],
                                      [r[c].encode() if isinstance(r[c], str) else r[c] for r in rows])
            want[name, c] = (len(past[c]), len(rows), pytest.approx(distance))
    found = source_checks.check_delivery_drift(spark, data_dir).collect()
    assert {(r.file_name, r.column_name): tuple(r)[2:5] for r in found} == want and len(found) == len(want)


def test_only_a_shifted_column_drifts(spark):
    history = spark.range(3000).select((F.col("id") % 100).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    same = history.withColumn("f", F.lit("same"))
    shifted = history.select((F.col("a") + 20).alias("a"), "b", F.lit("shifted").alias("f"))
    found = distribution_distance(history, same.unionByName(shifted), ["a", "b"], "f")
    assert {(r.f, r.column_name) for r in found.filter("drifted").collect()} == {("shifted", "a")}
    assert found.filter("f = 'same'").agg(F.max("distance")).first()[0] == 0
    assert distribution_distance(history.limit(0), same, ["a"], "f").count() == 0


def test_sales_cube(spark, data_dir):
    assert_same_rows(reports.sales_cube(spark, data_dir), reports.SALES_CUBE_SQL, data_dir)
