"""The order-line stream ends equal to the batch latest-version table, whatever the batches."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimsmith.plans.orders import latest_versions
from dimsmith.streaming import OrderItemStream
from dimsmith.streaming.order_items import order_item_change_stream


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_matches_batch_in_any_order_and_split(spark, scratch, sf001):
    items = spark.read.parquet(f"{sf001}/cust_ord_item.parquet")
    expected = bag(latest_versions(items))
    # Newest versions first, so older versions arrive late.
    ranked = items.withColumn("__part", F.when(F.col("udate").isNotNull(), 0).otherwise(1))
    for part in (0, 1):
        ranked.where(F.col("__part") == part).drop("__part").write.mode("append").parquet(f"{scratch}/src")
    stream = OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state", max_files_per_trigger=1)
    stream.start().awaitTermination()
    assert bag(stream.current()) == expected


def test_restart_resumes_without_losing_or_repeating(spark, scratch, sf0001):
    items = spark.read.parquet(f"{sf0001}/cust_ord_item.parquet")
    halves = items.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.mode("append").parquet(f"{scratch}/src")
    OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state").start().awaitTermination()
    halves[1].write.mode("append").parquet(f"{scratch}/src")
    stream = OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state")
    stream.start().awaitTermination()
    assert bag(stream.current()) == bag(latest_versions(items))


def test_a_late_version_rewrites_only_its_bucket(spark, scratch, sf0001):
    items = spark.read.parquet(f"{sf0001}/cust_ord_item.parquet")
    items.write.mode("append").parquet(f"{scratch}/src")
    stream = OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state", buckets=16)
    stream.start().awaitTermination()
    before = stream.table.bucket_paths()
    assert len(before) == 16
    line = items.orderBy("cust_ord_item_id").limit(1)
    late = line.withColumn("udate", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    late.write.mode("append").parquet(f"{scratch}/src")
    stream.start().awaitTermination()
    after = stream.table.bucket_paths()
    assert sum(before[b] != after[b] for b in before) == 1
    assert bag(stream.current()) == bag(latest_versions(items.unionByName(late)))


def test_file_and_folder_exports_stream_alike_and_resume(spark, scratch, sf0001):
    items = spark.read.parquet(f"{sf0001}/cust_ord_item.parquet")
    items.repartition(3).write.parquet(f"{scratch}/export/cust_ord_item.parquet")
    expected = bag(latest_versions(items))
    assert bag(order_item_change_stream(spark, sf0001)) == expected
    assert bag(order_item_change_stream(spark, f"{scratch}/export")) == expected
    late = items.limit(1).withColumn("cust_ord_item_id", F.lit(-1).cast("long"))
    late.write.mode("append").parquet(f"{scratch}/export/cust_ord_item.parquet")
    assert order_item_change_stream(spark, f"{scratch}/export").count() == sum(expected.values()) + 1


def test_another_number_of_buckets_is_refused(spark, scratch, sf0001):
    spark.read.parquet(f"{sf0001}/cust_ord_item.parquet").write.parquet(f"{scratch}/src")
    OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state", buckets=4).start().awaitTermination()
    with pytest.raises(ValueError, match="4 buckets"):
        OrderItemStream(spark, f"{scratch}/src", f"{scratch}/state", buckets=5).start()
