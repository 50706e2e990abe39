"""Top rows per key, checked against a brute-force window over the same rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimsmith.operators.reshape import interval_join, next_in_order
from dimsmith.operators.selection import earliest_rows, exists_flag, latest_rows, one_row_per_key, row_with_greatest

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)),
    max_size=25,
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_latest_and_earliest_equal_rank_one(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    desc = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.desc("o")))).where("r = 1").drop("r")
    asc = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.asc("o")))).where("r = 1").drop("r")
    assert bag(latest_rows(df, ["k"], "o")) == bag(desc)
    assert bag(earliest_rows(df, ["k"], "o")) == bag(asc)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_one_row_per_key_is_first_with_nulls_first(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    w = Window.partitionBy("k").orderBy(F.asc_nulls_first("o"), F.asc("v"))
    expected = df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    got = one_row_per_key(df, ["k"], [("o", True), ("v", False)])
    assert bag(got.select(*df.columns)) == bag(expected)


def test_row_with_greatest_takes_highest_id(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (2, 1, "c")], "k int, id int, v string")
    assert bag(row_with_greatest(df, "k", "id", ["v"])) == Counter([(1, "b"), (2, "c")])


def test_exists_flag_keeps_row_count(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    other = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert bag(exists_flag(df, "k", other, "k", "f")) == Counter([(1, 1), (2, 0), (3, 0)])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 10**6), st.integers(0, 9)),
                max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_next_in_order_equals_lead_even_when_keys_span_partitions(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    expected = df.withColumn("n", F.lead("v").over(Window.partitionBy("k").orderBy("o")))
    assert bag(next_in_order(df, "k", "o", "v", "n", piece=1000)) == bag(expected)


def test_next_in_order_equals_lead_on_a_full_product_table(spark):
    from tests.conftest import data_root

    prod = spark.read.parquet(f"{data_root()}/sf0.1/prod.parquet").select("bill_acct_id", "prod_id", "prod_actv_date")
    expected = prod.withColumn("n", F.lead("prod_actv_date").over(Window.partitionBy("bill_acct_id").orderBy("prod_id")))
    got = next_in_order(prod, "bill_acct_id", "prod_id", "prod_actv_date", "n", piece=1000)
    assert bag(got.select(*expected.columns)) == bag(expected)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), max_size=15),
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 40)), st.one_of(st.none(), st.integers(0, 40))), max_size=10),
)
def test_interval_join_equals_a_plain_range_join(spark, points, spans):
    import datetime as dt

    def day(n):
        return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n * 9)

    p = spark.createDataFrame([(i, k, day(t)) for i, (k, t) in enumerate(points)], "pid int, pk int, t timestamp_ntz")
    s = spark.createDataFrame([(j, k, day(a), day(b)) for j, (k, a, b) in enumerate(spans)], "sid int, sk int, st timestamp_ntz, fin timestamp_ntz")
    plain = p.join(s, F.expr("pk = sk and st <= t and t < fin"), "left")
    assert bag(interval_join(p, s, "pk", "sk", "t", "st", "fin").select(*plain.columns)) == bag(plain)


def test_interval_join_spreads_a_huge_key_and_missing_keys(spark):
    p = spark.range(20_000).selectExpr(
        "id pid", "if(id % 2 = 0, 7L, null) pk", "timestampadd(DAY, cast(id % 3000 as int), timestamp_ntz'2018-01-01') t"
    )
    s = spark.range(100).selectExpr(
        "id sid", "7L sk", "timestampadd(DAY, cast(id * 30 as int), timestamp_ntz'2018-01-01') st",
        "timestampadd(DAY, cast(id * 30 + 30 as int), timestamp_ntz'2018-01-01') fin",
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = interval_join(p, s, "pk", "sk", "t", "st", "fin").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in sizes) == 20_000
    assert max(r["count"] for r in sizes) < 10_000
