"""The key filter that keeps wide rows out of shuffles."""

from pyspark.sql import functions as F

from dimsmith.operators.lookup import may_match
from dimsmith.plans.orders import lines_with_several_rows
from dimsmith.plans.sales import priced_lines


def test_key_filter_marks_every_match_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("v"))
    keys = rows.where("k % 10 = 0 or k is null").select("k").unionByName(spark.range(30, 31).toDF("k"))
    marked = may_match(rows, keys, ["k"], "likely")
    assert marked.columns == ["k", "v", "likely"] and marked.count() == 20_000
    assert marked.where("(k % 10 = 0 or k is null) and not likely").count() == 0
    assert marked.where("k % 10 <> 0 and likely").count() < 200
    assert may_match(rows, keys.limit(0), ["k"], "likely").where("likely").count() == 0


def test_order_lines_are_filtered_before_they_are_shuffled(spark):
    items = spark.range(100).selectExpr("id % 90 cust_ord_item_id", "'x' ofr_name")
    found = lines_with_several_rows(items)
    assert found.count() == 20
    assert "getbit" in found._jdf.queryExecution().optimizedPlan().toString()


def test_lines_without_a_price_are_left_out_before_they_are_shuffled(spark):
    items = spark.range(20_000).selectExpr("id cust_ord_item_id", "nullif(id % 5000, 0) prod_id", "'x' ofr_name")
    prices = spark.range(0, 5000, 10).selectExpr("id prod_id", "1 activation_prc1")
    left = priced_lines(items, prices)
    assert left.columns == items.columns
    assert left.where("prod_id % 10 = 0").count() == 1996 and left.where("prod_id % 10 <> 0").count() < 200
