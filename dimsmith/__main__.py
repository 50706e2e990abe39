"""Loads a night's staging export into the warehouse: ``python -m dimsmith STAGING WAREHOUSE``."""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from dimsmith.functions.columns import parse_run_ts
from dimsmith.plans.context import inputs
from dimsmith.plans.nightly import run_nightly, table_counts
from dimsmith.sources.sinks import Warehouse


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimsmith", description="Loads a night's staging export and lists the warehouse's tables.")
    parser.add_argument("staging", help="folder of <table>.parquet exports")
    parser.add_argument("warehouse", help="folder of the warehouse; made by the first night")
    parser.add_argument("--run-time", type=parse_run_ts, help="YYYY-MM-DD HH:MM:SS, stamped on all rows; now, if left out")
    parser.add_argument("--enrich", action="store_true", help="add the columns that come from optional staging tables")
    parser.add_argument("--since", metavar="STAGING", help="the export of the load before; only sales that changed since then are rebuilt")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("dimsmith").getOrCreate()
    run_ts = args.run_time or dt.datetime.now().replace(microsecond=0)
    last = inputs(spark, args.since) if args.since else None
    tables = run_nightly(inputs(spark, args.staging), Warehouse(spark, args.warehouse), run_ts, args.enrich, last)
    table_counts(tables).show(truncate=False)


if __name__ == "__main__":
    main()
