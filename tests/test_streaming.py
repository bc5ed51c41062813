"""Streams: equal to the batch results whatever the arrival order, and
neither losing nor repeating rows across restarts."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import deliveries as dl
from strata.streaming import deliveries as st
from tests.conftest import assert_same_rows


def split_lines(data_dir, parts=5, seed=7):
    """The delivered lines cut into shuffled chunks, one file delivered twice."""
    table = pq.read_table(f"{data_dir}/extract_lines.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    chunks.append(chunks[0][: len(chunks[0]) // 2])
    return [table.take(pa.array(c)) for c in chunks]


def write_chunks(folder, chunks, start=0):
    for i, chunk in enumerate(chunks, start=start):
        pq.write_table(chunk, os.path.join(folder, f"extract_lines_{i:03d}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def stream_data(request):
    from tests.conftest import sf_dir
    return sf_dir(request.param)


def test_sales_ingest_survives_restart(spark, stream_data):
    chunks = split_lines(stream_data)
    src = tempfile.mkdtemp(prefix="strata-src-")
    out = tempfile.mkdtemp(prefix="strata-out-")
    ck = tempfile.mkdtemp(prefix="strata-ck-")
    write_chunks(src, chunks[:3])
    st.start_sales_ingest(st.line_stream(spark, src, max_files_per_trigger=1), out, ck)
    write_chunks(src, chunks[3:], start=3)
    st.start_sales_ingest(st.line_stream(spark, src, max_files_per_trigger=1), out, ck)
    rows, quarantine = st.read_sales_ingest(spark, out)
    assert_same_rows(rows, dl.INGEST_SALES_EXTRACTS_SQL, stream_data)
    sales_bad = dl.QUARANTINE_BAD_LINES_SQL + " AND starts_with(file_name, 'crm/sales_details_')"
    assert_same_rows(quarantine, sales_bad, stream_data)


def test_daily_sales_counts_late_lines(spark, stream_data):
    chunks = split_lines(stream_data, seed=11)
    src = tempfile.mkdtemp(prefix="strata-src-")
    out = tempfile.mkdtemp(prefix="strata-out-")
    ck = tempfile.mkdtemp(prefix="strata-ck-")
    write_chunks(src, chunks[:2])
    st.start_daily_sales(st.line_stream(spark, src, max_files_per_trigger=2), out, ck)
    write_chunks(src, chunks[2:], start=2)
    st.start_daily_sales(st.line_stream(spark, src, max_files_per_trigger=2), out, ck)
    assert_same_rows(st.read_daily_sales(spark, out), dl.STREAM_DAILY_SALES_SQL, stream_data)


def test_customer_upsert_stream_equals_batch(spark, stream_data):
    from strata.plans.context import extract, resolve_as_of
    from strata.plans.silver import build_silver_customers
    chunks = split_lines(stream_data, seed=3)
    src = tempfile.mkdtemp(prefix="strata-src-")
    ck = tempfile.mkdtemp(prefix="strata-ck-")
    table_dir = tempfile.mkdtemp(prefix="strata-cust-") + "/customers"
    st.write_bucketed_customers(build_silver_customers(extract(spark, stream_data, "crm_cust_info"),
                                                       resolve_as_of(spark)), table_dir, buckets=8)
    # Later files first: the result must not depend on arrival order.
    write_chunks(src, list(reversed(chunks))[:3])
    st.start_customer_upsert(st.line_stream(spark, src, max_files_per_trigger=1), table_dir, ck,
                             buckets=8)
    write_chunks(src, list(reversed(chunks))[3:], start=3)
    st.start_customer_upsert(st.line_stream(spark, src, max_files_per_trigger=1), table_dir, ck,
                             buckets=8)
    from pyspark.sql import functions as F
    table = st.read_bucketed_customers(spark, table_dir)
    result = table.select(*dl.CUSTOMER_COLUMNS,
                          F.when(F.col("source_file").isNotNull(), "delivery")
                          .otherwise("base").alias("source"))
    assert_same_rows(result, dl.CUSTOMER_UPSERT_SQL, stream_data)


def test_a_stopped_bucket_write_loses_no_customer(spark, monkeypatch):
    from datetime import datetime

    from pyspark.sql import functions as F
    table_dir, src = (tempfile.mkdtemp(prefix="strata-stop-") + name for name in ("/customers", "/lines"))
    # Made-up customers, and a delivered change of one of them.
    base = spark.range(40).select(
        F.col("id").alias("cst_id"), *[F.lit("a").alias(c) for c in dl.CUSTOMER_COLUMNS[1:6]],
        F.lit(None).cast("date").alias("cst_create_date"), F.lit(datetime(2026, 1, 1)).alias("dwh_create_date"))
    st.write_bucketed_customers(base, table_dir, buckets=4)
    spark.createDataFrame([("crm/cust_info_1.csv", 1, "cst_id"), ("crm/cust_info_1.csv", 2, "7,K,New,Name,M,F,2020-01-01")],
                          "file_name string, line_no int, line string").write.parquet(src)
    progress = tempfile.mkdtemp(prefix="strata-stop-ck-")

    def run():
        st.start_customer_upsert(st.line_stream(spark, src), table_dir, progress, buckets=4)
        return {r.cst_id: r.cst_firstname for r in st.read_bucketed_customers(spark, table_dir).collect()}

    whole = st._write_buckets

    def stopped(customers, path, batch, buckets):
        # Half of a bucket's new version is there when the run stops.
        customers.limit(1).withColumn("bucket", F.lit(1)).write.partitionBy("bucket").parquet(f"{path}/rows/batch={batch}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(st, "_write_buckets", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert st.read_bucketed_customers(spark, table_dir).count() == 40
    monkeypatch.setattr(st, "_write_buckets", whole)
    assert run() == {i: "New" if i == 7 else "a" for i in range(40)}


def test_stream_queries_match_batch(spark):
    from tests.conftest import sf_dir
    data = sf_dir("sf0.001")
    assert_same_rows(st.stream_sales_ingest(spark, data), dl.INGEST_SALES_EXTRACTS_SQL, data)
    assert_same_rows(st.stream_daily_sales(spark, data), dl.STREAM_DAILY_SALES_SQL, data)
    assert_same_rows(st.stream_customer_upsert(spark, data), dl.CUSTOMER_UPSERT_SQL, data)


def test_stream_query_takes_up_new_lines_only(spark):
    import shutil
    from tests.conftest import sf_dir
    table = pq.read_table(f"{sf_dir('sf0.001')}/extract_lines.parquet")
    data = tempfile.mkdtemp(prefix="strata-folder-")
    folder = f"{data}/extract_lines.parquet"
    os.makedirs(folder)
    pq.write_table(table.slice(0, 60), f"{folder}/part-0.parquet")
    first = st.stream_sales_ingest(spark, data).count()
    pq.write_table(table.slice(60), f"{folder}/part-1.parquet")
    assert_same_rows(st.stream_sales_ingest(spark, data), dl.INGEST_SALES_EXTRACTS_SQL, sf_dir("sf0.001"))
    out, _ = st._stream_folders(spark, data, "sales_ingest")
    assert len([d for d in os.listdir(f"{out.removeprefix('file:')}/rows") if d.startswith("batch_id=")]) == 2
    assert first < st.stream_sales_ingest(spark, data).count()
    shutil.rmtree(data)
