"""Document the stored warehouse: one row per column of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import profile_columns
from strata.plans import jobs
from strata.plans.context import extracts, reporting_time
from strata.plans.silver import SILVER_BUILDERS
from strata.sources.schemas import EXTRACTS
from strata.sources.warehouse import Warehouse, warehouse_for

TABLES = [*[("bronze", name) for name in EXTRACTS], *[("silver", name) for name in SILVER_BUILDERS],
          *[("gold", name) for name in jobs.GOLD_TABLES]]


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Layer, table, column, position, type, rows, nulls and estimated distinct values of
    every column of the bronze, silver and gold tables.  Each table is read once."""
    profiles = [profile_columns(warehouse.read(layer, table)).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*") for layer, table in TABLES]
    return reduce(DataFrame.unionByName, profiles)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of the folder's warehouse after a full load."""
    warehouse = warehouse_for(spark, data_dir)
    jobs.load_bronze(spark, warehouse, extracts(spark, data_dir), on_failure="raise")
    jobs.load_silver(spark, warehouse, reporting_time(spark), on_failure="raise")
    jobs.publish_gold(spark, warehouse, on_failure="raise")
    return describe_warehouse(warehouse)
