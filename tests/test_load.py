"""Load operators on hand-built tables: upsert, multi-row keys, type-2 history and its laws."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimsmith.operators import load
from dimsmith.sources.sinks import BucketedTable

RUN = dt.datetime(2028, 1, 1)
LATER = dt.datetime(2029, 1, 1)
OLD = dt.datetime(2027, 6, 1)


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def kv(spark, rows, stamp=True):
    schema = "k bigint, v string" + (", etl_date timestamp_ntz" if stamp else "")
    return spark.createDataFrame([r + ((OLD,) if stamp else ()) for r in rows], schema)


def test_upsert_replaces_adds_and_keeps(spark):
    target = kv(spark, [(1, "a"), (2, "b")])
    batch = kv(spark, [(2, "c"), (3, "d")], stamp=False)
    out = load.upsert(target, batch, ["k"], RUN)
    assert bag(out) == Counter([(1, "a", OLD), (2, "c", RUN), (3, "d", RUN)])


def test_upsert_equals_update_then_insert(spark):
    target = kv(spark, [(1, "a"), (2, "b"), (None, "n")])
    batch = kv(spark, [(2, "c"), (3, "d"), (None, "m")], stamp=False)
    both = load.insert_new(load.update_matched(target, batch, ["k"], RUN), batch, ["k"], RUN)
    assert bag(load.upsert(target, batch, ["k"], RUN)) == bag(both)


def test_upsert_multirow_key_gives_way_entirely(spark):
    target = kv(spark, [(1, "a"), (1, "b"), (2, "x")])
    batch = kv(spark, [(1, "c")], stamp=False)
    assert bag(load.upsert(target, batch, ["k"], RUN)) == Counter([(1, "c", RUN), (2, "x", OLD)])


def test_upsert_null_key_never_matches(spark):
    target = kv(spark, [(None, "old")])
    batch = kv(spark, [(None, "new")], stamp=False)
    out = load.upsert(target, batch, ["k"], RUN)
    assert bag(out) == Counter([(None, "new", RUN), (None, "old", OLD)])
    assert bag(load.update_matched(target, batch, ["k"], RUN)) == Counter([(None, "old", OLD)])


def test_upsert_is_idempotent(spark):
    target = kv(spark, [(1, "a"), (2, "b")])
    batch = kv(spark, [(2, "c"), (3, "d"), (3, "d")], stamp=False)
    once = load.upsert(target, batch, ["k"], RUN)
    assert bag(load.upsert(once, batch, ["k"], RUN)) == bag(once)


def test_append_aligns_by_name_and_keeps_bags(spark):
    landing = spark.createDataFrame([(1, "a")], "k bigint, v string")
    batch = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x")], "v string, k bigint, ident_val1 string")
    out = load.append(landing, batch, ignore=("ident_val1",))
    assert out.columns == ["k", "v"]
    assert bag(out) == Counter([(1, "a"), (1, "a"), (2, "b")])


# ---------------------------------------------------------------- history

SNAP = "k bigint, v string, udate timestamp_ntz, cdate timestamp_ntz, etl_date timestamp_ntz"
HIST = SNAP + (", effective_from_date timestamp_ntz, effective_to_date timestamp_ntz,"
               " sys_effective_from_date timestamp_ntz, sys_effective_to_date timestamp_ntz, is_current_record int")
D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def merge(history, snapshot, run=RUN):
    return load.scd2_merge(history, snapshot, ["k"], "udate", "cdate", run)


def test_history_unchanged_when_only_the_stamp_differs(spark):
    h = spark.createDataFrame([(1, "a", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "a", D1, D1, RUN)], SNAP)
    assert bag(merge(h, s)) == bag(h)


def test_history_change_closes_and_opens_keeping_old_dates(spark):
    h = spark.createDataFrame(
        [(1, "a0", D1, D1, OLD, D1, D1, dt.datetime(2027, 1, 1), OLD, 0),
         (1, "a", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "b", D2, D1, RUN)], SNAP)
    out = merge(h, s)
    assert bag(out) == Counter([
        (1, "a0", D1, D1, OLD, D1, D1, dt.datetime(2027, 1, 1), OLD, 0),
        (1, "a", D1, D1, OLD, D1, D2, OLD, RUN, 0),
        (1, "b", D2, D1, RUN, D2, None, RUN, None, 1),
    ])


def test_history_new_key_without_update_time_opens_at_creation(spark):
    h = spark.createDataFrame([], HIST)
    s = spark.createDataFrame([(2, "x", None, D3, RUN)], SNAP)
    assert bag(merge(h, s)) == Counter([(2, "x", None, D3, RUN, D3, None, RUN, None, 1)])


def test_history_shrinking_key_closes_all_and_reopens(spark):
    h = spark.createDataFrame(
        [(1, "a", D1, D1, OLD, D1, None, OLD, None, 1), (1, "b", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "a", D2, D1, RUN)], SNAP)
    out = merge(h, s)
    assert out.where("is_current_record = 0").count() == 2
    assert bag(out.where("is_current_record = 1"), ["k", "v"]) == Counter([(1, "a")])


def test_history_keys_missing_from_snapshot_stay_current(spark):
    h = spark.createDataFrame([(9, "z", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "a", D1, D1, RUN)], SNAP)
    out = merge(h, s)
    assert bag(out.where("k = 9")) == bag(h)


def test_history_column_order_does_not_matter(spark):
    h = spark.createDataFrame([(1, "a", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "b", D2, D1, RUN), (3, "c", D2, D1, RUN)], SNAP)
    permuted = h.select(*reversed(h.columns))
    assert bag(merge(h, s), h.columns) == bag(merge(permuted, s), h.columns)


def test_history_second_load_changes_nothing_and_loses_nothing(spark):
    h = spark.createDataFrame(
        [(1, "a", D1, D1, OLD, D1, None, OLD, None, 1), (2, "q", D1, D1, OLD, D1, None, OLD, None, 1)], HIST)
    s = spark.createDataFrame([(1, "b", D2, D1, RUN), (2, "q", D1, D1, RUN), (4, "n", None, D3, RUN)], SNAP)
    once = merge(h, s)
    twice = merge(once, s.withColumn("etl_date", F.lit(LATER).cast("timestamp_ntz")), LATER)
    assert bag(twice) == bag(once)
    kept = once.where(F.col("sys_effective_from_date") == F.lit(OLD).cast("timestamp_ntz"))
    assert bag(kept, ["k", "v", "effective_from_date"]) == bag(h, ["k", "v", "effective_from_date"])
    per_key = once.where("is_current_record = 1").groupBy("k").count().where("count > 1")
    assert per_key.count() == 0


def test_as_of_reads_the_versions_current_at_a_time(spark):
    h = spark.createDataFrame(
        [(1, "a", D1, D1, OLD, D1, D2, OLD, RUN, 0), (1, "b", D2, D1, RUN, D2, None, RUN, None, 1)], HIST)
    assert bag(load.as_of(h, dt.datetime(2027, 9, 1)), ["v"]) == Counter([("a",)])
    assert bag(load.as_of(h, RUN), ["v"]) == Counter([("b",)])
    assert load.as_of(h, dt.datetime(2020, 1, 1)).count() == 0


def test_stored_history_finds_changes_by_digests(spark, scratch):
    """The scan that looks for changes reads no tracked column, and finds what a comparison of all columns finds."""
    def rows(changed):
        return spark.range(300).selectExpr(
            "id % 100 k", f"if(id in ({changed}), 'new', 'old') a", "cast(null as string) b", "timestamp_ntz'2024-01-01' udate", "timestamp_ntz'2023-01-01' cdate"
        )

    table = BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4)
    load.load_history(table, rows("-1"), "udate", "cdate", RUN)
    entries = table.entries()
    digests = load.stored_digests(table, ["a", "b"], entries)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<k:bigint,is_current_record:int,__digest0:bigint,__digest1:bigint>" in plan
    assert "__digest0" not in table.read().columns
    snapshot = rows("7, 107, 50").withColumn("c", F.when(F.col("k") == 9, "later")).withColumn("k", F.col("k").cast("int"))
    before = table.read()
    found = load.load_history(table, snapshot, "udate", "cdate", LATER)
    assert {r[0] for r in found.where("is_current_record = 0").select("k").collect()} == {7, 50, 9}
    whole = load.scd2_merge(before, snapshot, ["k"], "udate", "cdate", LATER)
    assert Counter(map(str, found.collect())) == Counter(map(str, whole.select(*found.columns).collect()))


def test_history_stored_without_digests_gets_them_bucket_by_bucket(spark, scratch):
    rows = spark.range(50).selectExpr("id k", "'a' a", "timestamp_ntz'2024-01-01' udate", "timestamp_ntz'2023-01-01' cdate")
    table = BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4)
    table.replace(load.scd2_merge(None, rows, ["k"], "udate", "cdate", RUN))
    one = rows.withColumn("a", F.when(F.col("k") == 3, "b").otherwise(F.col("a")))
    assert load.load_history(table, one, "udate", "cdate", LATER).count() == 51
    assert len(table.buckets_with(load.DIGESTS[0], table.entries())) == 1
    assert load.load_history(table, one, "udate", "cdate", LATER).count() == 51
    two = one.withColumn("a", F.when(F.col("k") > 40, "c").otherwise(F.col("a")))
    assert load.load_history(table, two, "udate", "cdate", LATER).count() == 60


def test_stored_rows_are_loaded_by_the_tasks_that_read_them(spark, scratch):
    """A file for each bucket from the one task, not one for each of the shuffle's tasks."""
    rows = spark.range(1000).selectExpr("id k", "'a' a", "timestamp_ntz'2024-01-01' udate", "timestamp_ntz'2023-01-01' cdate")
    rows.coalesce(1).write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    current = load.load_current(BucketedTable(spark, f"{scratch}/current", ["k"], buckets=4), stored, RUN)
    history = load.load_history(BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4), stored, "udate", "cdate", RUN)
    for table in (current, history):
        assert table.count() == 1000 and table.distinct().count() == 1000
    assert len(current.inputFiles()) == 4


@pytest.mark.parametrize("in_batch", ["k % 7 <> 0", "k % 7 = 0"])
def test_upsert_compares_few_whole_rows(spark, scratch, in_batch):
    """Whether the batch has most keys of the stored table or few; keys repeat, and NULL keys never match."""
    target = spark.range(30_000).selectExpr("nullif(id % 20000, 0) k", "'old' a", "timestamp_ntz'2024-01-01' etl_date")
    batch = target.where(in_batch).drop("etl_date").withColumns({"a": F.lit("new"), "b": F.lit(1)}).unionByName(
        spark.sql("select cast(null as bigint) k, 'new' a, 1 b"))
    kept, unsure = load.split_by_match(target, batch, ["k"])
    assert unsure.where("k is not null").count() < 300
    table = BucketedTable(spark, f"{scratch}/current", ["k"], buckets=2)
    table.replace(target)
    assert bag(load.load_current(table, batch, RUN)) == bag(load.upsert(target, batch, ["k"], RUN))
