"""Warehouse jobs: load bronze, load silver, publish gold, audit, refresh.

Each job refreshes whole tables through the versioned ``Warehouse`` store and
returns a log with one row per table: layer, table name, status
(``ok``, ``failed`` or ``skipped``), rows written and seconds taken.  A job
stops at its first failing table: that table keeps its previous contents,
earlier tables stay written and later ones are skipped.  With
``on_failure='raise'`` the job raises ``LoadFailed`` (carrying the log) after
logging; with ``'report'`` it only logs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.checks import Layers, suite_report
from strata.plans.context import extracts, reporting_time, resolve_as_of
from strata.plans.deliveries import (
    WITHDRAWN_FILES, append_sales_files, delivered_sales, extract_lines, upsert_customers, withdrawn_files,
)
from strata.sources.lines import SALES_FILES
from strata.plans.gold import (
    build_dim_customers, build_dim_products, build_fact_sales, star_from_warehouse,
)
from strata.plans.silver import SILVER_BUILDERS
from strata.sources.extracts import CORRUPT_COLUMN, read_extract_csv
from strata.sources.schemas import EXTRACTS, LOAD_LOG, PUBLICATION
from strata.sources.warehouse import Build, Warehouse, warehouse_for

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
QUALITY_REPORT = "quality_report"

# Where each extract sits in a delivery folder of CSV files.
CSV_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


class LoadFailed(RuntimeError):
    """A job stopped at a failing table; ``log`` holds the job's log."""

    def __init__(self, message: str, log: DataFrame, cause: BaseException):
        super().__init__(message)
        self.log = log
        self.__cause__ = cause


def describe_error(error: BaseException) -> str:
    """Error class, SQL state and message of a Spark or Python error."""
    parts = [type(error).__name__]
    for attr in ("getCondition", "getSqlState"):
        get = getattr(error, attr, None)
        if callable(get):
            try:
                value = get()
            except Exception:
                value = None
            if value:
                parts.append(str(value))
    return " ".join(parts) + f": {str(error).splitlines()[0] if str(error) else ''}"


def run_steps(spark: SparkSession, layer: str,
              steps: list[tuple[str, Callable[[], Build]]], warehouse: Warehouse,
              on_failure: str = "report", together: bool = False) -> DataFrame:
    """Run steps that each write a table, log them and publish what they wrote, all at
    once; stop at the first failure.

    With ``together`` the tables stand or fall as one: after a failure none is
    published, and those before it are logged as skipped too."""
    if on_failure not in ("report", "raise"):
        raise ValueError("on_failure must be 'report' or 'raise'")
    rows, builds, error, failed_table = [], [], None, None
    for table, step in steps:
        if error is not None:
            rows.append((layer, table, "skipped", None, None))
            continue
        t0 = time.perf_counter()
        try:
            builds.append(step())
            rows.append((layer, table, "ok", builds[-1].rows, time.perf_counter() - t0))
        except Exception as exc:
            error, failed_table = exc, table
            if together:
                rows = [(layer, done[1], "skipped", None, None) for done in rows]
            rows.append((layer, table, "failed", None, time.perf_counter() - t0))
    if error is None or not together:
        warehouse.publish(*builds)
    log = spark.createDataFrame(rows, LOAD_LOG)
    if error is not None and on_failure == "raise":
        raise LoadFailed(f"{layer}.{failed_table} failed: {describe_error(error)}", log, error)
    return log


# Sources.

def csv_sources(spark: SparkSession, source_dir: str, files: dict[str, str] | None = None,
                on_error: str = "fail") -> dict[str, DataFrame]:
    """The six extracts as CSV files under ``source_dir`` (header row skipped,
    fields bound by position to the declared schemas)."""
    files = files or CSV_FILES
    return {name: read_extract_csv(spark, f"{source_dir.rstrip('/')}/{files[name]}",
                                   EXTRACTS[name], on_error=on_error)
            for name in EXTRACTS}


# Jobs.

def load_bronze(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                on_failure: str = "report") -> DataFrame:
    """Refresh the six bronze tables with their extracts' rows, unchanged:
    CRM customers, products and sales first, then ERP demographics,
    locations and categories.

    Rows that a quarantining reader could not parse go to ``audit.rejected_<table>``
    with their raw text; only whole rows enter bronze."""
    warehouse.setup()

    def step(name: str) -> Build:
        rows = sources[name]
        if CORRUPT_COLUMN in rows.columns:
            broken = F.col(CORRUPT_COLUMN).isNotNull()
            warehouse.refresh(rows.filter(broken).select(
                F.col(CORRUPT_COLUMN).alias("line"), F.lit("malformed").alias("reason"),
                F.struct(*[c for c in rows.columns if c != CORRUPT_COLUMN]).alias("parsed")),
                "audit", f"rejected_{name}")
            rows = rows.filter(~broken).drop(CORRUPT_COLUMN)
        return warehouse.write(rows, "bronze", name)
    steps = [(name, (lambda n=name: step(n))) for name in EXTRACTS]
    return run_steps(spark, "bronze", steps, warehouse, on_failure)


def load_silver(spark: SparkSession, warehouse: Warehouse, as_of: datetime | None = None,
                on_failure: str = "report") -> DataFrame:
    """Rebuild the six silver tables from bronze, stamped with one run time."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()

    def step(name: str) -> Build:
        return warehouse.write(SILVER_BUILDERS[name](warehouse.read("bronze", name), as_of), "silver", name)
    steps = [(name, (lambda n=name: step(n))) for name in SILVER_BUILDERS]
    return run_steps(spark, "silver", steps, warehouse, on_failure)


def gold_steps(warehouse: Warehouse, silver: Mapping[str, DataFrame]) -> list[tuple[str, Callable[[], Build]]]:
    """Steps that write both dimensions and, from these very builds, the fact."""
    builds: dict[str, Build] = {}

    def write(table: str, build: Callable[[], DataFrame]) -> Build:
        builds[table] = warehouse.write(build(), "gold", table)
        return builds[table]

    return [("dim_customers", lambda: write("dim_customers", lambda: build_dim_customers(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))),
            ("dim_products", lambda: write("dim_products", lambda: build_dim_products(
                silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))),
            ("fact_sales", lambda: write("fact_sales", lambda: build_fact_sales(
                silver["crm_sales_details"], warehouse.read_build(builds["dim_products"]),
                warehouse.read_build(builds["dim_customers"]), in_place=True)))]


def publish_gold(spark: SparkSession, warehouse: Warehouse, on_failure: str = "report") -> DataFrame:
    """Rebuild both dimensions and the fact from current silver contents.

    The three are published in one metadata change, so readers never join dimensions
    with a fact of another build; if one fails, none is replaced.  The gold tables are
    also exposed as session views under their bare names."""
    warehouse.setup()
    silver = {name: warehouse.read("silver", name) for name in SILVER_BUILDERS}
    log = run_steps(spark, "gold", gold_steps(warehouse, silver), warehouse, on_failure, together=True)
    warehouse.publish_views("gold", [t for t in GOLD_TABLES if warehouse.exists("gold", t)])
    return log


def publish_declared_warehouse(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                               as_of: datetime | None = None) -> DataFrame:
    """Build all silver and gold tables and publish them together, if every row fits.

    Columns and types are held to their declaration, else the job fails.  A row is a
    misfit if it holds text of more than 50 characters; nothing is cut.  With a misfit
    in any table, all keep their previous build.  Returns a row per table: ``layer``,
    ``table_name``, ``row_count``, ``misfit_rows`` and ``published``."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    builds = {name: warehouse.write(build(sources[name], as_of), "silver", name)
              for name, build in SILVER_BUILDERS.items()}
    silver = {name: warehouse.read_build(build) for name, build in builds.items()}
    written = [*builds.values(), *[step() for _, step in gold_steps(warehouse, silver)]]
    fits = not any(build.misfits for build in written)
    if fits:
        warehouse.publish(*written)
    return spark.createDataFrame([(b.layer, b.table, b.rows, b.misfits, fits) for b in written], PUBLICATION)


def refresh_with_deliveries(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                            lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Take delivered sales and customer files into silver and rebuild the star schema.

    The six silver tables are rebuilt from the given extracts.  What was delivered stays:
    the sales history is followed by the lines of every sales file loaded so far, each
    once, and customers are merged with those of earlier deliveries.  So a second run, or
    one started again after a stop, ends with the same tables, and a run may bring new
    files only.  Returns the log of the gold tables."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    upsert_customers(spark, warehouse, sources["crm_cust_info"], lines, as_of)
    append_sales_files(spark, warehouse, None, lines, as_of)
    return rebuild_with_deliveries(spark, warehouse, sources, as_of)


def rebuild_with_deliveries(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                            as_of: datetime) -> DataFrame:
    """Silver tables from the extracts and what was delivered, and gold from them."""
    silver = {name: build(sources[name], as_of) for name, build in SILVER_BUILDERS.items()
              if name != "crm_cust_info"}
    silver["crm_sales_details"] = silver["crm_sales_details"].unionByName(delivered_sales(spark, warehouse))
    warehouse.publish(*[warehouse.write(rows, "silver", name) for name, rows in silver.items()])
    return publish_gold(spark, warehouse, on_failure="raise")


def withdraw_sales_file(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                        file_name: str, as_of: datetime | None = None) -> DataFrame:
    """Take a delivered sales file back out of the silver sales and the star schema.

    ``audit.withdrawn_files`` names it from then on, and neither this nor a later load
    takes its lines in, however often it is delivered.  All other rows stay, also those
    equal to a removed one.  Returns the log of the gold tables."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    withdrawn = withdrawn_files(warehouse).unionByName(spark.createDataFrame([(file_name,)], "source_file string"))
    warehouse.refresh(withdrawn.distinct(), "audit", WITHDRAWN_FILES)
    return rebuild_with_deliveries(spark, warehouse, sources, as_of)


def stored_layers(warehouse: Warehouse, as_of: datetime) -> Layers:
    """The warehouse's published tables as check inputs."""
    bronze = {name: warehouse.read("bronze", name) for name in EXTRACTS}
    return Layers(bronze, star_from_warehouse(warehouse), as_of)


def run_quality_suite(spark: SparkSession, warehouse: Warehouse,
                      as_of: datetime | None = None) -> DataFrame:
    """Run the nineteen post-load checks over the published tables, write the
    report to the audit layer and return it."""
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    report = suite_report(stored_layers(warehouse, as_of))
    warehouse.refresh(report, "audit", QUALITY_REPORT)
    return warehouse.read("audit", QUALITY_REPORT)


def refresh_warehouse(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                      as_of: datetime | None = None) -> DataFrame:
    """Setup, bronze, silver, gold and the quality report, with one run time.

    Every step replaces whole tables and publishes atomically, so a rerun on
    the same inputs writes identical tables, and a run stopped anywhere and
    started again converges to the uninterrupted result.  Returns one row per
    table written (15 rows); a failing layer stops the run with ``LoadFailed``.
    """
    as_of = resolve_as_of(spark, as_of)
    warehouse.setup()
    logs = [load_bronze(spark, warehouse, sources, on_failure="raise"),
            load_silver(spark, warehouse, as_of, on_failure="raise"),
            publish_gold(spark, warehouse, on_failure="raise")]
    run_quality_suite(spark, warehouse, as_of)
    log = logs[0].unionByName(logs[1]).unionByName(logs[2])
    return log.select("layer", "table_name", "status", "row_count")


# Query entry points over a folder of extracts; each uses the warehouse
# dedicated to that folder under the session's warehouse directory.

def load_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bronze(spark, warehouse_for(spark, data_dir), extracts(spark, data_dir))


def load_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    load_bronze(spark, wh, extracts(spark, data_dir), on_failure="raise")
    return load_silver(spark, wh, reporting_time(spark))


def publish_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    load_bronze(spark, wh, extracts(spark, data_dir), on_failure="raise")
    load_silver(spark, wh, reporting_time(spark), on_failure="raise")
    return publish_gold(spark, wh)


def refresh_with_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after the delivered files were taken in."""
    wh = warehouse_for(spark, data_dir)
    refresh_with_deliveries(spark, wh, extracts(spark, data_dir), extract_lines(spark, data_dir),
                            reporting_time(spark))
    return wh.read("gold", "fact_sales")


def withdraw_sales_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after all delivered files were taken in and the first one withdrawn.

    The folder's other queries keep its files, so this uses a warehouse of its own."""
    wh = warehouse_for(spark, f"{data_dir}/withdrawal")
    source, lines = extracts(spark, data_dir), extract_lines(spark, data_dir)
    first = lines.filter(F.col("file_name").startswith(SALES_FILES.prefix)).agg(F.min("file_name")).first()[0]
    refresh_with_deliveries(spark, wh, source, lines, reporting_time(spark))
    if first is not None:
        withdraw_sales_file(spark, wh, source, first, reporting_time(spark))
    return wh.read("gold", "fact_sales")


def publish_declared_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_declared_warehouse(spark, warehouse_for(spark, data_dir), extracts(spark, data_dir),
                                      reporting_time(spark))


def quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    refresh_warehouse(spark, wh, extracts(spark, data_dir), reporting_time(spark))
    return wh.read("audit", QUALITY_REPORT)


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_warehouse(spark, warehouse_for(spark, data_dir), extracts(spark, data_dir),
                             reporting_time(spark))


__all__ = ["CSV_FILES", "LoadFailed", "csv_sources",
           "load_bronze", "load_silver", "publish_gold", "read_extract_csv", "refresh_warehouse",
           "refresh_with_deliveries",
           "run_quality_suite", "run_steps"]
