"""A load of what changed leaves the tables as a full load does, and rebuilds only lines that use a change."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from dimsmith.functions import row_digest
from dimsmith.operators.changes import changed_values
from dimsmith.plans.context import PipelineInputs, inputs
from dimsmith.plans.product import ProductStages
from dimsmith.plans.sales import run_sales_job
from dimsmith.plans.sales_changes import rebuilt_lines, run_sales_changes, touched_lines
from dimsmith.sources.sinks import Warehouse, materialize

RUN, NEXT = dt.datetime(2028, 1, 1), dt.datetime(2028, 1, 2)


def summary_of(inp, run_ts):
    return materialize(ProductStages(inp, run_ts).summary(), "summary")


def bag(df):
    return Counter(tuple(r) for r in df.drop("etl_date").collect())


def test_many_changes_equal_a_full_load(spark, scratch, sf0001):
    now = inputs(spark, sf0001)
    last = PipelineInputs(now.staging.with_tables({
        "cust_ord_item": now.table("cust_ord_item").where("cust_ord_item_id % 40 <> 3"),
        "cust_ord": now.table("cust_ord").withColumn("item_cnt", F.expr("if(cust_ord_id % 50 = 0, 99, item_cnt)")),
        "prod_prc": now.table("prod_prc").where("prod_id % 30 <> 1"),
        "prod": now.table("prod").withColumn("prnt_prod_id", F.expr("if(prod_id % 25 = 2, null, prnt_prod_id)")),
        "cust": now.table("cust").where("cust_id % 60 <> 5"),
    }))
    old, new = summary_of(last, RUN), summary_of(now, RUN)
    tables = {}
    for name in ("full", "changes"):
        warehouse = Warehouse(spark, f"{scratch}/{name}", buckets=4)
        run_sales_job(last, warehouse, old, RUN)
        tables[name] = run_sales_job(now, warehouse, new, NEXT) if name == "full" else run_sales_changes(last, now, warehouse, old, new, NEXT)
    assert bag(tables["changes"]["dwf_sales"]) == bag(tables["full"]["dwf_sales"])
    assert bag(tables["changes"]["dwf_hstr_sales"]) == bag(tables["full"]["dwf_hstr_sales"])
    stamps = {r[0]: r[1] for r in tables["changes"]["dwf_sales"].groupBy("etl_date").count().collect()}
    assert set(stamps) == {RUN, NEXT} and stamps[RUN] > stamps[NEXT]


def test_one_price_rebuilds_the_lines_that_use_it(spark, sf0001):
    now = inputs(spark, sf0001)
    summary = summary_of(now, RUN)
    child = (
        summary.where("plan_prod_id is not null").join(now.table("cust_ord_item").select("prod_id"), "prod_id", "left_semi")
        .join(now.table("prod_prc").where("prc_chrg_tp_id = 1").select("prod_id"), "prod_id", "left_semi").orderBy("prod_id").first()
    )
    raised = F.when(F.col("prod_id") == child["prod_id"], F.lit(1234).cast("decimal(18,2)")).otherwise(F.col("calc_prod_ofr_prc_val"))
    last = PipelineInputs(now.staging.with_tables({"prod_prc": now.table("prod_prc").withColumn("calc_prod_ofr_prc_val", raised)}))
    touched = touched_lines(last, now, summary, summary)
    users = now.table("cust_ord_item").where(F.col("prod_id").isin(child["prod_id"], child["plan_prod_id"]))
    keys = {r[0] for r in users.select("cust_ord_item_id").collect()}
    assert {r[0] for r in touched.collect()} == keys
    assert {r[0] for r in rebuilt_lines(now, summary, touched).select("cust_ord_item_id").collect()} <= keys


def test_unchanged_export_touches_nothing(spark, sf0001):
    now = inputs(spark, sf0001)
    summary = summary_of(now, RUN)
    assert touched_lines(inputs(spark, sf0001), now, summary, summary).isEmpty()


def test_changed_code_touches_every_line(spark, sf0001):
    now = inputs(spark, sf0001)
    summary = summary_of(now, RUN)
    last = PipelineInputs(now.staging.with_tables({"gnl_code": now.table("gnl_code").withColumn("name", F.lit("other"))}))
    lines = now.table("cust_ord_item").select("cust_ord_item_id").distinct().count()
    assert touched_lines(last, now, summary, summary).count() == lines


def test_changed_values_compares_bags(spark):
    before = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "c"), (3, None, "d"), (None, "x", "x"), (5, "e", "f")], "k int, a string, b string")
    after = spark.createDataFrame([(1, "a", None), (2, "b", "c"), (3, "d", None), (4, "n", "n"), (5, "f", "e")], "k int, a string, b string")
    assert {r[0] for r in changed_values(before, after, "k").collect()} == {1, 3, 4, 5}
    assert changed_values(before, before, "k").isEmpty()


def test_digest_ignores_null_columns_and_column_order(spark):
    row = spark.range(1).selectExpr("1 a", "'x' b", "cast(null as date) c")
    for order in (0, 1):
        digests = row.select(row_digest(["a", "b"], order), row_digest(["c", "b", "a"], order), row_digest(["a"], order)).first()
        assert digests[0] == digests[1] != digests[2]
