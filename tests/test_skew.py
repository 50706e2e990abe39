"""Joins with a heavy key: the same rows as a plain join, in several tasks."""

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.selection import exists_flag
from dimsmith.operators.skew import heavy_keys, shared_join


@pytest.fixture()
def lines(spark, scratch):
    """Half of all rows have one key; some have none."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 31 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("long")
    spark.range(20_000).select(F.col("id").alias("line"), key.alias("prod")).write.parquet(f"{scratch}/lines")
    return spark.read.parquet(f"{scratch}/lines")


@pytest.fixture()
def shuffled_only(spark):
    """No broadcast of small sides, and no merging of small partitions, which would hide where rows go."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


def tasks_of(df, key):
    """How many tasks hold rows with this key."""
    return len({r["task"] for r in df.withColumn("task", F.spark_partition_id()).collect() if r["prod"] == key})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_a_plain_join(lines, shuffled_only, how):
    sums = lines.where("prod < 20").groupBy(F.col("prod").alias("of")).agg(F.count("*").alias("lines"))
    sums = sums.unionByName(sums.where("of < 9"))  # several rows for some keys, the heavy one included
    plain = lines.join(sums, F.col("prod") == F.col("of"), how)
    shared = shared_join(lines, sums, "prod", "of", heavy_keys(lines, "prod", 1000), how)
    assert shared.columns == plain.columns
    assert sorted(map(str, shared.collect())) == sorted(map(str, plain.collect()))


def test_heavy_key_is_shared_among_tasks(lines, shuffled_only):
    sums = lines.groupBy(F.col("prod").alias("of")).count()
    assert tasks_of(lines.join(sums, F.col("prod") == F.col("of"), "left"), 7) == 1
    assert tasks_of(shared_join(lines, sums, "prod", "of", heavy_keys(lines, "prod", 1000)), 7) >= 4


def test_flag_of_a_heavy_key(lines, shuffled_only):
    known = lines.where("line % 5 = 0 and prod < 20").select(F.col("prod").alias("id"))
    plain = exists_flag(lines, "prod", known, "id", "known")
    shared = exists_flag(lines, "prod", known, "id", "known", heavy_keys(lines, "prod", 1000))
    assert tasks_of(plain, 7) == 1 and tasks_of(shared, 7) >= 4
    assert sorted(map(str, shared.collect())) == sorted(map(str, plain.collect()))


def test_other_joins_are_refused(lines):
    with pytest.raises(ValueError):
        shared_join(lines, lines, "prod", "line", heavy_keys(lines, "prod"), "full")
