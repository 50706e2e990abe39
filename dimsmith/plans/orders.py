"""Order-line staging: typed scan, latest version per line, and quarantine of superseded rows.

The order-line export carries exact repeated rows and later versions of a
line (a newer ``udate`` with a new status). Latest-version selection keeps,
per ``cust_ord_item_id``, the rows with the greatest ``coalesce(udate, cdate)``,
each distinct row once; everything it discards goes to a quarantine table,
so that the two together give back the export exactly, as a bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import timestamp_ntz
from dimsmith.operators.lookup import may_match
from dimsmith.operators.selection import latest_rows
from dimsmith.operators.skew import heavy_keys, shared_join
from dimsmith.operators.timeline import load_timeline
from dimsmith.plans.context import DEFAULT_RUN_TS, inputs
from dimsmith.sources.sinks import Warehouse, run_tag

KEY = "cust_ord_item_id"


def version_time():
    return F.coalesce(F.col("udate"), F.col("cdate"))


def latest_versions(items: DataFrame) -> DataFrame:
    """Per line, the distinct rows stamped at its greatest ``coalesce(udate, cdate)``; ties all kept.

    Copies are removed first: the ``distinct`` is combined map-side, so even
    a row exported a huge number of times reaches the join with its line's
    latest time as one row.
    """
    return latest_rows(items.distinct(), [KEY], version_time())


def superseded_rows(items: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The stored rows minus one copy of each latest version (bag difference, NULL equal to NULL).

    A line with a single row has nothing to set aside. So without a given
    ``latest``, whole rows are compared only for lines with several.
    """
    if latest is None:
        items = lines_with_several_rows(items)
        latest = latest_versions(items)
    return items.exceptAll(latest.select(*items.columns))


def lines_with_several_rows(items: DataFrame) -> DataFrame:
    """The rows of order lines that have more than one, and those without a line id."""
    several = items.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1").select(KEY)
    likely = may_match(items, several, [KEY], "__likely").where("__likely").drop("__likely")
    found = shared_join(likely, several.withColumnRenamed(KEY, "__line"), KEY, "__line", heavy_keys(items, KEY), "left_semi")
    return found.unionByName(items.where(F.col(KEY).isNull()))


def run_quarantine(items: DataFrame, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Adds the superseded rows of ``items``, stamped ``etl_date``, to ``stg_cust_ord_item_superseded``; returns the table.

    A rerun with the same ``run_ts`` replaces only its own rows.
    """
    quarantine = warehouse.landing("stg_cust_ord_item_superseded")
    quarantine.append(superseded_rows(items).withColumn("etl_date", timestamp_ntz(run_ts)), run_tag(run_ts))
    return quarantine.read()


def run_item_history(items: DataFrame, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Adds the received versions of order lines to their history ``dwf_hstr_order_item``, late ones included; returns it."""
    return load_timeline(warehouse.table("dwf_hstr_order_item", KEY), items, version_time(), run_ts)


def order_item_scan_typed(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The order-line export read with its declared schema; fails on a missing or retyped column."""
    return inputs(spark, staging_dir).table("cust_ord_item")


def order_item_latest_version(spark: SparkSession, staging_dir: str) -> DataFrame:
    return latest_versions(inputs(spark, staging_dir).table("cust_ord_item"))


def order_item_superseded_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Writes the superseded order lines to the quarantine table of an empty warehouse and returns that table."""
    return run_quarantine(inputs(spark, staging_dir).table("cust_ord_item"), Warehouse.fresh(spark)).drop("etl_date")
