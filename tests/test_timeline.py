"""Timelines with late versions: no overlaps, nothing lost, and the past as it was known."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from dimsmith.operators.timeline import as_known, load_timeline, periods
from dimsmith.sources.sinks import BucketedTable
from tests.frames import ts

RUNS = [dt.datetime(2028, 1, day) for day in (1, 2, 3)]
SCHEMA = "k long, v string, at timestamp_ntz"


def test_any_two_dates_give_what_was_known(spark, scratch):
    """Versions arrive in random order; some come again, some have equal starts, one key is NULL."""
    pick = random.Random(5)
    versions = [(pick.choice([None, *range(12)]), f"v{i % 40}", ts(pick.randint(1, 9))) for i in range(120)]
    nights = [versions[:60], versions[40:100], versions[80:]]
    table = BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4)
    for run, night in zip(RUNS, nights):
        history = load_timeline(table, spark.createDataFrame(night, SCHEMA), F.col("at"), run)
    for n, run in enumerate(RUNS):
        received = {v for night in nights[: n + 1] for v in night}
        for day in (1, 4, 9):
            valid = defaultdict(set)
            for k, v, at in received:
                if at <= ts(day, 5):
                    valid[k].add((k, v, at))
            expected = {v for vs in valid.values() for v in vs if v[2] == max(x[2] for x in vs)}
            found = [tuple(r) for r in as_known(history, ts(day, 5), run).collect()]
            assert len(found) == len(set(found)) and set(found) == expected


def test_receiving_rows_again_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "a", ts(1)), (1, "b", ts(3)), (2, "c", ts(1))], SCHEMA)
    table = BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4)
    first = sorted(map(str, load_timeline(table, rows, F.col("at"), RUNS[0]).collect()))
    assert sorted(map(str, load_timeline(table, rows.where("v = 'a'"), F.col("at"), RUNS[1]).collect())) == first


def test_late_version_splits_a_period(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/history", ["k"], buckets=4)
    load_timeline(table, spark.createDataFrame([(1, "a", ts(1)), (1, "c", ts(5))], SCHEMA), F.col("at"), RUNS[0])
    history = load_timeline(table, spark.createDataFrame([(1, "b", ts(3))], SCHEMA), F.col("at"), RUNS[1])
    found = {tuple(r)[1:2] + tuple(r)[3:] for r in history.collect()}
    assert found == {
        ("a", ts(1), ts(5), RUNS[0], RUNS[1], 0), ("a", ts(1), ts(3), RUNS[1], None, 0),
        ("b", ts(3), ts(5), RUNS[1], None, 0), ("c", ts(5), None, RUNS[0], None, 1),
    }


def test_no_versions(spark):
    assert periods(spark.createDataFrame([], SCHEMA), ["k"], F.col("at")).count() == 0
