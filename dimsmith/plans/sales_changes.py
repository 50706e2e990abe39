"""Nightly sales load that rebuilds only the order lines touched by a change since the last night.

A fact row depends on its order line, order, interaction, order and line
attributes, customer, phone number, offer and product, with the product's
summary, addresses and prices. Each of these tables is compared with last
night's export, and the keys that changed lead to the lines that use them. A
bundle without a price takes the sum of its child lines' prices, so a changed
line also touches the lines of its plan. The code and specification tables are
small and seldom change; if one does, every line is rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.changes import changed_values
from dimsmith.plans.context import DEFAULT_RUN_TS, PipelineInputs
from dimsmith.plans.sales import KEY, ORDER_COLUMNS, build_sales_fact, load_sales_fact, loadable
from dimsmith.sources.sinks import Warehouse, materialize

# Tables whose changed keys lead to lines: the table, its key, the line's column with that key, and the columns the fact takes (None: all).
PARENTS = [
    ("cust_ord_item", KEY, KEY, None),
    ("cust_ord_item_char_val", KEY, KEY, None),
    ("cust_ord", "cust_ord_id", "cust_ord_id", ORDER_COLUMNS),
    ("cust_ord_char_val", "cust_ord_id", "cust_ord_id", None),
    ("bsn_inter", "bsn_inter_id", "bsn_inter_id", None),
    ("cust", "cust_id", "cust_id", None),
    ("dwt_msisdn_change_hstr", "bill_acct_id", "cust_bill_acct_id", None),
    ("prod_ofr", "prod_ofr_id", "prod_ofr_id", None),
    ("prod", "prod_id", "prod_id", ["prod_id"]),
    ("prod_prc", "prod_id", "prod_id", None),
    ("addr", "row_id", "prod_id", ["row_id", "addr_tp_id", "data_tp_id", "condo_unit_id", "udate"]),
]
SHARED = ["gnl_code", "prod_spec", "prod_spec_srvc_spec", "srvc_spec"]
SUMMARY_COLUMNS = ["prod_id", "product_category", "plan_prod_id"]


def shared_tables_differ(last: PipelineInputs, now: PipelineInputs) -> bool:
    """Whether a code or specification table has changed."""
    return any(
        not changed_values(*[inp.optional(name).withColumn("all", F.lit(1)) for inp in (last, now)], "all").isEmpty() for name in SHARED
    )


def touched_lines(last: PipelineInputs, now: PipelineInputs, last_summary: DataFrame, summary: DataFrame) -> DataFrame:
    """The keys of tonight's or last night's order lines whose fact rows may differ between the two nights."""
    columns = list(dict.fromkeys(column for _, _, column, _ in PARENTS))
    lines = last.table("cust_ord_item").select(*columns).unionByName(now.table("cust_ord_item").select(*columns))
    if shared_tables_differ(last, now):
        return lines.select(KEY).distinct()
    # The changed keys by the lines' column that has them, so that lines are searched once for each column.
    changes = {"prod_id": [changed_values(last_summary.select(*SUMMARY_COLUMNS), summary.select(*SUMMARY_COLUMNS), "prod_id")]}
    for name, key, column, used in PARENTS:
        before, after = [inp.optional(name).select(*(used or inp.optional(name).columns)) for inp in (last, now)]
        changes.setdefault(column, []).append(changed_values(before, after, key))
    found = [
        lines.join(reduce(DataFrame.union, keys).toDF("changed"), F.col(column) == F.col("changed"), "left_semi").select(KEY, "prod_id")
        for column, keys in changes.items()
    ]
    direct = materialize(reduce(DataFrame.unionByName, found).distinct(), "touched_lines")
    plans = _plans(last_summary, summary).join(direct.select("prod_id").distinct(), "prod_id", "left_semi")
    bundles = lines.join(plans.select(F.col("plan_prod_id").alias("plan")), F.col("prod_id") == F.col("plan"), "left_semi")
    return direct.select(KEY).unionByName(bundles.select(KEY)).distinct()


def _plans(*summaries: DataFrame) -> DataFrame:
    """Each product's plans in any of the summaries."""
    pairs = [s.where(F.col("plan_prod_id").isNotNull()).select("prod_id", "plan_prod_id") for s in summaries]
    return reduce(DataFrame.unionByName, pairs).distinct()


def rebuilt_lines(now: PipelineInputs, summary: DataFrame, touched: DataFrame) -> DataFrame:
    """The fact rows of the ``touched`` lines, as in a full build.

    The child lines of touched bundles are built along with them, for their
    plan's price, and then left out.
    """
    items = now.table("cust_ord_item")
    products = items.join(touched, KEY, "left_semi").select(F.col("prod_id").alias("plan")).distinct()
    children = _plans(summary).join(products, F.col("plan_prod_id") == F.col("plan"), "left_semi").select("prod_id").distinct()
    needed = touched.unionByName(items.join(children, "prod_id", "left_semi").select(KEY)).distinct()
    needed = materialize(needed, "needed_lines")
    fact = build_sales_fact(now, summary, materialize(items.join(needed, KEY, "left_semi"), "needed_items"))
    return fact.join(touched, KEY, "left_semi").select(*fact.columns)


def run_sales_changes(
    last: PipelineInputs, now: PipelineInputs, warehouse: Warehouse, last_summary: DataFrame, summary: DataFrame, run_ts=DEFAULT_RUN_TS
) -> dict:
    """Loads what changed from the export ``last`` to the export ``now``; returns the written tables.

    ``warehouse`` holds the load of ``last``; the summaries are the product
    summaries of the two nights. Afterwards the tables are as after a full load,
    but that untouched lines keep their ``etl_date`` and aren't landed again.
    """
    touched = materialize(touched_lines(last, now, last_summary, summary), "touched_lines")
    return load_sales_fact(loadable(rebuilt_lines(now, summary, touched)), warehouse, run_ts)
