"""Continuous ingestion of delivered files with Structured Streaming.

Delivered lines arrive as files of (file_name, line_no, line) rows in any
order and grouping, and a file may arrive twice.  Each stream keeps its
progress in a checkpoint folder, so a stopped stream resumes where it left
off.  Micro-batches are written with ``foreachBatch`` to folders named by the
batch id, overwritten on replay, so a batch re-run after a failure replaces
its own output instead of adding to it: together with the checkpoint this
makes every result exactly-once.

Readers get results that do not depend on arrival order: a line that came more
than once, in the same batch or later, is read once, so the streams keep no state
that grows with what was delivered; customer upserts pick the record
of the greatest (file_name, line_no), which is order-independent.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.deliveries import cleanse_sales, merge_customers
from strata.sources.lines import CUSTOMER_FILES, SALES_FILES, bad_lines, classify_rows, good_rows
from strata.sources.schemas import EXTRACT_LINES
from strata.sources.extracts import table_path
from strata.sources.warehouse import warehouse_for


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream of Parquet files: one file, or all in a folder."""
    reader = spark.readStream.schema(EXTRACT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; as a pattern it may also name one file.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(base).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# Sales ingest: good rows and quarantined lines of delivered sales files.

def start_sales_ingest(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Parse delivered sales lines as they arrive; good rows go to
    ``out_dir/rows``, bad lines to ``out_dir/quarantine``."""
    classified = classify_rows(lines.filter(F.col("file_name").startswith(SALES_FILES.prefix)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good_rows(batch, SALES_FILES).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/rows", batch_id))
        bad_lines(batch).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


SALES_ROWS_SCHEMA = ("file_name string, line_no int, sls_ord_num string, sls_prd_key string, "
                     "sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
                     "sls_sales int, sls_quantity int, sls_price int")
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"


def read_sales_ingest(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines) written so far by the sales ingest."""
    line = ["file_name", "line_no"]
    return (_read_batches(spark, f"{out_dir}/rows", SALES_ROWS_SCHEMA).dropDuplicates(line),
            _read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(line))


# Daily sales totals, late lines included.

def start_daily_sales(lines: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep the cleansed measures of delivered sales lines for the daily totals.

    No watermark: a line arriving late still lands in its day."""
    rows = good_rows(classify_rows(lines.filter(F.col("file_name").startswith(SALES_FILES.prefix))),
                     SALES_FILES)
    clean = cleanse_sales(rows).select("file_name", "line_no", "sls_order_dt", "sls_ord_num", "sls_sales",
                                       "sls_quantity")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/lines", batch_id))

    writer = clean.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily totals of all lines received so far, each counted once."""
    lines = _read_batches(spark, f"{out_dir}/lines", "file_name string, line_no int, sls_order_dt date, "
                          "sls_ord_num string, sls_sales int, sls_quantity int")
    return (lines.dropDuplicates(["file_name", "line_no"]).groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.countDistinct("sls_ord_num").cast("bigint").alias("orders"),
                 F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
                 F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))


# Customer upserts into a table bucketed by customer id.

def customer_bucket(buckets: int):
    """The bucket of a customer id: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col("cst_id")), F.lit(buckets)).cast("int")


def _write_buckets(customers: DataFrame, path: str, batch: int, buckets: int) -> None:
    """Write new versions of the customers' buckets, then say that they are complete."""
    rows = customers.withColumn("bucket", customer_bucket(buckets))
    # A batch that runs again replaces all that a stopped run left of it.
    (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("bucket").parquet(f"{path}/rows/batch={batch}"))
    written = customers.sparkSession.read.parquet(f"{path}/rows/batch={batch}").select("bucket").distinct()
    written.coalesce(1).write.mode("overwrite").parquet(f"{path}/complete/batch={batch}")


def write_bucketed_customers(customers: DataFrame, path: str, buckets: int = 64) -> None:
    """Write a customer table (one row per id) as the starting state of the
    upsert stream, partitioned into ``buckets`` by customer id."""
    if "source_file" not in customers.columns:
        customers = customers.select("*", F.lit(None).cast("string").alias("source_file"),
                                     F.lit(None).cast("int").alias("source_line"))
    _write_buckets(customers, path, 0, buckets)


def read_bucketed_customers(spark: SparkSession, path: str, before: int | None = None,
                            only: list[int] | None = None) -> DataFrame:
    """The latest complete version of every bucket: of batches below ``before``, and of the
    buckets in ``only``, if given."""
    complete = spark.read.parquet(f"{path}/complete")
    rows = spark.read.parquet(f"{path}/rows")
    if before is not None:
        complete = complete.filter(F.col("batch") < before)
    if only is not None:
        complete, rows = (table.filter(F.col("bucket").isin(only)) for table in (complete, rows))
    # One row per bucket, so the other versions' files are not read.
    latest = complete.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(latest), ["bucket", "batch"]).drop("bucket", "batch")


def start_customer_upsert(lines: DataFrame, path: str, checkpoint: str, buckets: int = 64,
                          available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Merge each batch of delivered customer records into the bucketed
    customer table at ``path``.

    Per batch only the buckets holding the delivered ids are read, merged
    (the record of the greatest file name and line number wins) and written as
    new versions, so a batch costs in proportion to what it changes, not to the
    table.  Nothing is overwritten that readers use: a version counts only once the
    batch is complete, so a stop at any point loses no customer, and a batch that
    runs again starts from what was there before it."""
    rows = good_rows(classify_rows(lines.filter(F.col("file_name").startswith(
        CUSTOMER_FILES.prefix))), CUSTOMER_FILES)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id + 1
        delivered = batch.filter(F.col("cst_id").isNotNull())
        # At most ``buckets`` numbers; as literals they keep other buckets unread.
        touched = [row.bucket for row in delivered.select(customer_bucket(buckets).alias("bucket")).distinct().collect()]
        if touched:
            current = read_bucketed_customers(spark, path, before=number, only=touched)
            merged = merge_customers(current, delivered, datetime.now(timezone.utc)).drop("source")
            _write_buckets(merged, path, number, buckets)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


# Query entry points over a folder of extracts.  Progress and output stay in the
# folder's warehouse, so a later call takes up only the lines that are new.

def _stream_folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Where the stream keeps its output and its progress."""
    warehouse = warehouse_for(spark, data_dir)
    return f"{warehouse.root}/streams/{name}/output", f"{warehouse.root}/streams/{name}/progress"


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good sales lines, ingested as a stream."""
    out, checkpoint = _stream_folders(spark, data_dir, "sales_ingest")
    start_sales_ingest(line_stream(spark, table_path(data_dir, "extract_lines")), out, checkpoint)
    return read_sales_ingest(spark, out)[0]


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the delivered sales lines, maintained as a stream."""
    out, checkpoint = _stream_folders(spark, data_dir, "daily_sales")
    start_daily_sales(line_stream(spark, table_path(data_dir, "extract_lines")), out, checkpoint)
    return read_daily_sales(spark, out)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver customers after streaming the delivered customer files
    into them, starting from the CRM extract."""
    from strata.plans.context import extract, reporting_time
    from strata.plans.deliveries import CUSTOMER_COLUMNS
    from strata.plans.silver import build_silver_customers
    out, checkpoint = _stream_folders(spark, data_dir, "customer_upsert")
    try:
        read_bucketed_customers(spark, out)
    except AnalysisException:
        write_bucketed_customers(build_silver_customers(extract(spark, data_dir, "crm_cust_info"),
                                                        reporting_time(spark)), out)
    start_customer_upsert(line_stream(spark, table_path(data_dir, "extract_lines")), out, checkpoint)
    table = read_bucketed_customers(spark, out)
    return table.select(*CUSTOMER_COLUMNS,
                        F.when(F.col("source_file").isNotNull(), "delivery").otherwise("base")
                        .alias("source"))
