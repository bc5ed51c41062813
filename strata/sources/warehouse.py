"""Versioned table storage: builds of tables behind one pointer.

A table is written as a new build, complete and in a folder of its own, which nobody
reads yet.  ``audit.published`` names the current build of every table.  Publishing
builds writes that small table anew and repoints it, in one metadata change: all the
given tables switch at once, and a run that stops anywhere leaves readers with the old
builds or with the new ones, never with a mixture.

In the session catalog (a Hive metastore on a cluster makes it visible to every
session) each layer is a database and each table a view, which finds the current build
through ``audit.published``.  Bronze, silver and gold tables are declared in
``sources.schemas``; a build with other columns or types fails before it is written.

One job at a time may publish.  The last ``KEPT_BUILDS`` builds of a table stay in the
catalog for rollback.  Folders of older ones are no longer referred to; removing them
is left to the storage's retention rules.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.sources.schemas import DECLARED

LAYERS = ("bronze", "silver", "gold", "audit")
PUBLISHED = "published"
PUBLISHED_COLUMNS = "layer string, table_name string, build string, columns string"
KEPT_BUILDS = 5
MAX_TEXT = 50


class UndeclaredColumns(ValueError):
    """A table's rows do not have the columns and types that it declares."""


@dataclass(frozen=True)
class Build:
    """A written build of a table: how many rows it has, and how many of them hold
    text of more than ``MAX_TEXT`` characters."""

    layer: str
    table: str
    name: str
    schema: StructType
    rows: int
    misfits: int


class Warehouse:
    """A warehouse rooted at ``root`` (shared storage), with one catalog
    database per layer, named ``<prefix><layer>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._known: tuple[str, dict] = ("", {})

    # Layout.

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def setup(self) -> None:
        """Create the layer databases and the pointer if missing; tables are kept."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/{layer}'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('audit', PUBLISHED)} ({PUBLISHED_COLUMNS}) "
                       f"USING parquet LOCATION '{self.root}/audit/{PUBLISHED}/none'")

    def _folder(self, layer: str, table: str, build: str) -> str:
        return f"{self.root}/{layer}/{table}/{build}"

    # Reading.

    def published(self) -> dict[tuple[str, str], tuple[str, str]]:
        """The build and the columns (as JSON) of every published table."""
        pointer = self.name("audit", PUBLISHED)
        if not self.spark.catalog.tableExists(pointer):
            return {}
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {pointer}").collect()
        location = next(row.data_type for row in about if row.col_name == "Location")
        if location != self._known[0]:
            rows = [] if location.endswith("/none") else self.spark.read.schema(PUBLISHED_COLUMNS).parquet(
                location).collect()
            self._known = location, {(r.layer, r.table_name): (r.build, r.columns) for r in rows}
        return self._known[1]

    def exists(self, layer: str, table: str) -> bool:
        return (layer, table) in self.published()

    def location(self, layer: str, table: str) -> str | None:
        """The folder of the current build, or None."""
        return self._folder(layer, table, self.published()[layer, table][0]) if self.exists(layer, table) else None

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current build.  The result stays with it when another is published."""
        if not self.exists(layer, table):
            raise LookupError(f"{self.name(layer, table)} is not published")
        build, columns = self.published()[layer, table]
        schema = StructType.fromJson(json.loads(columns))
        return self.spark.read.schema(schema).parquet(self._folder(layer, table, build))

    def read_build(self, build: Build) -> DataFrame:
        """A build's rows, published or not."""
        return self.spark.read.schema(build.schema).parquet(self._folder(build.layer, build.table, build.name))

    # Writing.

    def write(self, df: DataFrame, layer: str, table: str) -> Build:
        """Write ``df`` as a new, unpublished build of a table.

        Rows are counted while they are written, so no second pass is needed."""
        check_declared(df, layer, table)
        build = f"b{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        seen = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(has_long_text(df)).alias("misfits")
                   ).write.mode("errorifexists").parquet(self._folder(layer, table, build))
        return Build(layer, table, build, df.schema, int(seen.get["rows"]), int(seen.get["misfits"]))

    def publish(self, *builds: Build) -> None:
        """Make builds of one or more tables current, all in one metadata change."""
        if not builds:
            return
        later = [self._register(build) for build in builds]
        current = self.published() | {(b.layer, b.table): (b.name, json.dumps(b.schema.jsonValue())) for b in builds}
        location = f"{self.root}/audit/{PUBLISHED}/p{uuid.uuid4().hex}"
        self.spark.createDataFrame([(*key, *value) for key, value in current.items()], PUBLISHED_COLUMNS
                                   ).coalesce(1).write.parquet(location)
        self._switch(location)
        for statement in filter(None, later):
            self.spark.sql(statement)

    def _switch(self, location: str) -> None:
        pointer = self.name("audit", PUBLISHED)
        self.spark.sql(f"ALTER TABLE {pointer} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(pointer)

    def _register(self, build: Build) -> str | None:
        """Add a build to the catalog, unseen as yet.

        A view that is new is created at once and has no rows before the switch.  One
        whose columns change must wait for it: returns the statement to run then."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in build.schema.fields)
        view = self.name(build.layer, build.table)
        stored = f"{view}__{hashlib.sha1(columns.encode()).hexdigest()[:8]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({columns}, `_build` STRING) USING parquet "
                       f"PARTITIONED BY (`_build`) LOCATION '{self.root}/{build.layer}/{build.table}'")
        folder = self._folder(build.layer, build.table, build.name)
        self.spark.sql(f"ALTER TABLE {stored} ADD PARTITION (`_build`='{build.name}') LOCATION '{folder}'")
        builds = sorted(row.partition.split("=")[1] for row in self.spark.sql(f"SHOW PARTITIONS {stored}").collect())
        current = self.published().get((build.layer, build.table), ("", ""))[0]
        for old in builds[:-KEPT_BUILDS]:
            if old != current:
                self.spark.sql(f"ALTER TABLE {stored} DROP PARTITION (`_build`='{old}')")
        names = ", ".join(f"`{name}`" for name in build.schema.names)
        statement = (f"CREATE OR REPLACE VIEW {view} AS SELECT {names} FROM {stored} WHERE `_build` = ("
                     f"SELECT build FROM {self.name('audit', PUBLISHED)} "
                     f"WHERE layer = '{build.layer}' AND table_name = '{build.table}')")
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(statement)
        elif _columns(self.spark.table(view).schema) != _columns(build.schema):
            return statement
        return None

    def publish_views(self, layer: str, tables: tuple[str, ...] | list[str]) -> None:
        """Expose published tables of ``layer`` under their bare names as
        session views, so SQL can say ``FROM fact_sales``.  They always show
        the current build."""
        for table in tables:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {table} AS "
                           f"SELECT * FROM {self.name(layer, table)}")

    def refresh(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a table's contents with ``df``; return the rows written."""
        build = self.write(df, layer, table)
        self.publish(build)
        return build.rows


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType) for f in schema.fields]


def has_long_text(df: DataFrame) -> Column:
    """Whether a row holds a text value of more than ``MAX_TEXT`` characters."""
    long = [F.char_length(F.col(f"`{f.name}`")) > MAX_TEXT for f in df.schema.fields if f.dataType == StringType()]
    return F.coalesce(F.greatest(*long, F.lit(False), F.lit(False)), F.lit(False))


def check_declared(df: DataFrame, layer: str, table: str) -> None:
    """Raise ``UndeclaredColumns`` unless ``df`` has exactly the declared columns and types.

    The audit layer's tables are not declared."""
    if layer == "audit":
        return
    if (layer, table) not in DECLARED:
        raise UndeclaredColumns(f"{layer}.{table} is not declared")
    want, have = _columns(DECLARED[layer, table]), _columns(df.schema)
    if want != have:
        missing = [f"{name} {kind.simpleString()}" for name, kind in want if (name, kind) not in have]
        extra = [f"{name} {kind.simpleString()}" for name, kind in have if (name, kind) not in want]
        raise UndeclaredColumns(f"{layer}.{table}: missing {missing}, not declared {extra}"
                                if missing or extra else f"{layer}.{table}: columns are not in the declared order")


def data_tag(data_dir: str) -> str:
    """A short stable tag naming the extract folder ``data_dir``."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def warehouse_for(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """A warehouse dedicated to the extracts in ``data_dir``.

    It lives under ``root``, by default the session's warehouse directory, and
    its databases carry a prefix derived from ``data_dir`` so that warehouses
    built from different extract folders never share tables.
    """
    tag = data_tag(data_dir)
    base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return Warehouse(spark, f"{base}/strata_{tag}", prefix=f"strata_{tag}_")
