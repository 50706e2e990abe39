"""Change events: replaying them gives the current state, also when the stream stopped halfway."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimsmith.functions import timestamp_ntz
from dimsmith.sources.sinks import BucketedTable, LandingTable, run_tag
from dimsmith.streaming import ChangeEventStream

RUNS = [dt.datetime(2028, 1, day) for day in (1, 2, 3)]
# Each run's rows: an updated and a new key, an unchanged one, one row fewer, and repeated rows.
ROWS = [
    [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, None), (5, "e"), (5, "e")],
    [(1, "x"), (3, "c"), (4, None), (5, "e"), (6, "f")],
    [(1, "a"), (2, "b"), (6, "f"), (6, "f")],
]


def land(spark, landing, n):
    rows = spark.createDataFrame(ROWS[n], "k long, v string").withColumn("etl_date", timestamp_ntz(RUNS[n]))
    landing.append(rows, run_tag(RUNS[n]))


def replayed(events):
    """The table that a reader of the events has in the end."""
    rows = Counter()
    for e in sorted(events.collect(), key=lambda e: (e.etl_date, e.event_type)):
        if e.event_type == "delete":
            assert rows[e.k, e.v] > 0
        rows[e.k, e.v] += 1 if e.event_type == "insert" else -1
    return +rows


def current():
    state = {}
    for rows in ROWS:
        state |= {k: [r for r in rows if r[0] == k] for k, _ in rows}
    return Counter(r for rows in state.values() for r in rows)


def stream(spark, scratch):
    return ChangeEventStream(LandingTable(spark, f"{scratch}/landing"), f"{scratch}/changes", ["k"], buckets=4)


def test_events_give_the_current_state(spark, scratch):
    for n in range(3):
        land(spark, LandingTable(spark, f"{scratch}/landing"), n)
        if n != 1:  # the second run waits and is taken together with the third
            stream(spark, scratch).start().awaitTermination()
    events = stream(spark, scratch).events.read()
    assert replayed(events) == current() == Counter(tuple(r) for r in stream(spark, scratch).state.read().collect())
    second = {(e.k, e.v, e.event_type) for e in events.where(F.col("etl_date") == timestamp_ntz(RUNS[1])).collect()}
    assert second == {(1, "a", "delete"), (1, "x", "insert"), (3, "d", "delete"), (5, "e", "delete"), (6, "f", "insert")}


@pytest.mark.parametrize("after_state", [False, True])
def test_restart_loses_and_repeats_nothing(spark, scratch, monkeypatch, after_state):
    """The stream breaks off before or after it writes the second run's state."""
    for n in range(2):
        land(spark, LandingTable(spark, f"{scratch}/landing"), n)
    replace = BucketedTable.replace

    def broken(self, rows, **more):
        if more["label"] != run_tag(RUNS[1]) or after_state:
            replace(self, rows, **more)
        if more["label"] == run_tag(RUNS[1]):
            raise OSError("stopped")

    monkeypatch.setattr(BucketedTable, "replace", broken)
    with pytest.raises(Exception, match="stopped"):
        stream(spark, scratch).start().awaitTermination()
    monkeypatch.setattr(BucketedTable, "replace", replace)
    land(spark, LandingTable(spark, f"{scratch}/landing"), 2)
    stream(spark, scratch).start().awaitTermination()
    assert replayed(stream(spark, scratch).events.read()) == current()
