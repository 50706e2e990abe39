"""Laws of the load operators on random keyed tables (repeated keys, NULL keys and values)."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from dimsmith.operators import load

RUN = dt.datetime(2028, 1, 1)
LATER = dt.datetime(2029, 1, 1)
OLD = dt.datetime(2027, 6, 1)
DAYS = [None] + [dt.datetime(2024, 1, d) for d in (1, 2, 3)]

KEYS = st.one_of(st.none(), st.integers(0, 4))
VALUES = st.sampled_from([None, "a", "b", " a", "A"])
ROWS = st.lists(st.tuples(KEYS, VALUES, st.sampled_from(DAYS)), max_size=12)

SNAP = "k bigint, v string, udate timestamp_ntz, cdate timestamp_ntz, etl_date timestamp_ntz"
HIST = SNAP + (", effective_from_date timestamp_ntz, effective_to_date timestamp_ntz,"
               " sys_effective_from_date timestamp_ntz, sys_effective_to_date timestamp_ntz, is_current_record int")


def bag(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def kv(spark, rows):
    return spark.createDataFrame([(k, v) for k, v, _ in rows], "k bigint, v string")


@settings(max_examples=5, deadline=None)
@given(ROWS, ROWS)
def test_upsert_laws(spark, target_rows, batch_rows):
    target = kv(spark, target_rows).withColumn("etl_date", load.timestamp_ntz(OLD))
    batch = kv(spark, batch_rows)
    once = load.upsert(target, batch, ["k"], RUN)
    # Reloading is idempotent for keyed rows; NULL-key rows never match, so each load adds them again.
    null_rows = Counter((k, v, RUN) for k, v, _ in batch_rows if k is None)
    assert bag(load.upsert(once, batch, ["k"], RUN)) == bag(once) + null_rows
    both = load.insert_new(load.update_matched(target, batch, ["k"], RUN), batch, ["k"], RUN)
    assert bag(once) == bag(both)
    batch_keys = {k for k, _, _ in batch_rows if k is not None}
    kept = Counter((k, v, OLD) for k, v, _ in target_rows if k is None or k not in batch_keys)
    added = Counter((k, v, RUN) for k, v, _ in batch_rows)
    assert bag(once) == kept + added
    shuffled = load.upsert(target.orderBy("v"), batch.orderBy("k"), ["k"], RUN)
    assert bag(shuffled) == bag(once)


def _history(spark, rows):
    data = [(k, v, u, dt.datetime(2024, 1, 1), OLD, u, None, OLD, None, 1) for k, v, u in rows if k is not None]
    return spark.createDataFrame(data, HIST)


@settings(max_examples=5, deadline=None)
@given(ROWS, ROWS)
def test_history_laws(spark, history_rows, snapshot_rows):
    history = _history(spark, history_rows)
    snapshot = spark.createDataFrame(
        [(k, v, u, dt.datetime(2024, 1, 1), RUN) for k, v, u in snapshot_rows if k is not None], SNAP
    )
    once = load.scd2_merge(history, snapshot, ["k"], "udate", "cdate", RUN)
    # Nothing is lost: every old version is still there, open or closed.
    old = once.where(load_from(OLD))
    assert bag(old, ["k", "v", "udate"]) == bag(history, ["k", "v", "udate"])
    # Each key's current rows come from one load only.
    current = once.where("is_current_record = 1").groupBy("k").agg(F.countDistinct("sys_effective_from_date"))
    assert all(r[1] == 1 for r in current.collect())
    # Current rows of snapshot keys equal the snapshot, as bags of tracked values.
    snap_keys = {k for k, _, _ in snapshot_rows if k is not None}
    now = once.where("is_current_record = 1").where(load_key_in(snap_keys))
    assert bag(now, ["k", "v", "udate"]) == bag(snapshot, ["k", "v", "udate"])
    # Loading the same snapshot again, later, changes nothing; column order does not matter.
    again = load.scd2_merge(once, snapshot, ["k"], "udate", "cdate", LATER)
    assert bag(again) == bag(once)
    permuted = load.scd2_merge(history.select(*reversed(history.columns)), snapshot, ["k"], "udate", "cdate", RUN)
    assert bag(permuted, once.columns) == bag(once)


def load_from(stamp):
    return F.col("sys_effective_from_date") == load.timestamp_ntz(stamp)


def load_key_in(keys):
    return F.col("k").isin(sorted(keys)) if keys else F.lit(False)
