"""Command line: refresh the warehouse or show a report.

    python -m strata refresh --warehouse ROOT (--csv FOLDER | --parquet FOLDER) [--as-of ISO]
    python -m strata report NAME --parquet FOLDER
"""

from __future__ import annotations

import argparse
from datetime import datetime

from strata.plans import jobs, reports
from strata.plans.context import extracts
from strata.session import local_session
from strata.sources.warehouse import Warehouse

REPORTS = {
    "sales_by_category_year": reports.sales_by_category_year,
    "report_customers": reports.report_customers,
    "report_products": reports.report_products,
    "report_sales_trend": reports.report_sales_trend,
    "sales_by_country": reports.sales_by_country,
    "top_products_per_category": reports.top_products_per_category,
}


def session():
    """The session spark-submit configured, or a local one when run directly."""
    from pyspark import SparkConf
    from pyspark.sql import SparkSession
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("strata").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver, gold and run the checks")
    refresh.add_argument("--warehouse", required=True, help="storage root of the warehouse")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder of delivered CSV extracts")
    source.add_argument("--parquet", help="folder of one Parquet file per extract")
    refresh.add_argument("--as-of", help="logical run time, ISO format")
    report = sub.add_parser("report", help="show a report built from extracts")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--parquet", required=True, help="folder of one Parquet file per extract")
    args = parser.parse_args(argv)

    spark = session()
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse)
        sources = (jobs.csv_sources(spark, args.csv) if args.csv
                   else extracts(spark, args.parquet))
        as_of = datetime.fromisoformat(args.as_of) if args.as_of else None
        jobs.refresh_warehouse(spark, wh, sources, as_of).show(truncate=False)
        spark.table(wh.name("audit", jobs.QUALITY_REPORT)).show(truncate=False)
    else:
        REPORTS[args.name](spark, args.parquet).show(50, truncate=False)


if __name__ == "__main__":
    main()
