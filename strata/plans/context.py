"""Run settings shared by the warehouse plans: the logical run time and inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.sources.extracts import read_table
from strata.sources.schemas import EXTRACTS

# The reporting date of the extract folders that the queries run over.
REPORTING_TIME = datetime(2026, 1, 15, tzinfo=timezone.utc)
AS_OF_OPTION = "strata.asOf"


def in_utc(moment: datetime) -> datetime:
    """The moment with a time zone; one without is taken as UTC."""
    return moment.astimezone(timezone.utc) if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def resolve_as_of(spark: SparkSession, as_of: datetime | None = None) -> datetime:
    """A run's logical time: the argument, the session option (ISO format), or now.

    A run stamps its rows with it and compares birth dates to it, so one value per
    run keeps its tables consistent."""
    if as_of is not None:
        return in_utc(as_of)
    configured = spark.conf.get(AS_OF_OPTION, None)
    return in_utc(datetime.fromisoformat(configured)) if configured else datetime.now(timezone.utc)


def reporting_time(spark: SparkSession) -> datetime:
    """The logical time of queries over a folder of extracts: the session option, or
    the folder's reporting date."""
    return resolve_as_of(spark, None if spark.conf.get(AS_OF_OPTION, None) else REPORTING_TIME)


def extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Source extract ``name`` from ``data_dir``, bound to its declared schema."""
    return read_table(spark, data_dir, name, EXTRACTS[name])


def extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six source extracts from ``data_dir``, in load order."""
    return {name: extract(spark, data_dir, name) for name in EXTRACTS}
