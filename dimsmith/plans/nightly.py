"""The nightly warehouse run: product summary, then sales fact; customer dimension alongside.

All three jobs share one run time, so every row written in a night carries
the same stamp, and a rerun after a stop with that run time leaves every
table as one run would. Sales reads the product summary the product job has
just committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.plans.context import DEFAULT_RUN_TS, PipelineInputs, inputs
from dimsmith.plans.customer import run_customer_job
from dimsmith.plans.orders import run_quarantine
from dimsmith.plans.product import KEY as PRODUCT_KEY
from dimsmith.plans.product import run_product_job
from dimsmith.plans.sales import run_sales_job
from dimsmith.plans.sales_changes import run_sales_changes
from dimsmith.sources.sinks import Warehouse


def run_nightly(
    inp: PipelineInputs, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS, enrich: bool = False, last: PipelineInputs | None = None
) -> dict[str, DataFrame]:
    """Runs the three jobs and the order-line quarantine; returns every written table.

    With ``enrich`` the customer dimension and product summary also carry the
    columns that come from optional staging tables. With ``last``, the export
    that the warehouse was loaded from before, only the sales fact's rows that
    a change since then touches are rebuilt.
    """
    tables = {}
    summary = warehouse.table("dwt_prod_summary", PRODUCT_KEY).read() if last else None
    tables.update(run_product_job(inp, warehouse, run_ts, enrich))
    if summary is None:
        tables.update(run_sales_job(inp, warehouse, tables["dwt_prod_summary"], run_ts))
    else:
        tables.update(run_sales_changes(last, inp, warehouse, summary, tables["dwt_prod_summary"], run_ts))
    tables.update(run_customer_job(inp, warehouse, run_ts, enrich))
    tables["stg_cust_ord_item_superseded"] = run_quarantine(inp.table("cust_ord_item"), warehouse, run_ts)
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per written table with its row count, as a Spark aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_nightly_run(
    spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS, warehouse_root: str | None = None
) -> DataFrame:
    """Runs the nightly jobs from a staging folder into ``warehouse_root``; returns table row counts.

    Without ``warehouse_root`` a fresh warehouse is made in the shared
    checkpoint folder.
    """
    warehouse = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark)
    return table_counts(run_nightly(inputs(spark, staging_dir), warehouse, run_ts))
