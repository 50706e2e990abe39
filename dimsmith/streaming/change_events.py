"""Row changes of a keyed table, as events from which other systems keep their own copy.

A landing table gets a batch of rows from each run, and a run replaces all
current rows of each key it holds. New runs are read with Structured Streaming.
Each is compared with the current state of its keys: rows that leave it become
delete events, with their old values, and rows that enter it insert events. Rows
that are there before and after give none.

The events of a run are written before the state. The state's log entry names
the run, so a run is applied entirely or not at all; after a stop, the stream
takes an unfinished run again and writes the same events in the same place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.functions import timestamp_ntz
from dimsmith.operators.load import ETL_DATE
from dimsmith.sources.sinks import BucketedTable, LandingTable


def change_events(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Insert and delete events that turn ``before`` into ``after``, as bags of rows; NULL equals NULL."""
    rows = after.withColumn("__more", F.lit(1))
    if before is not None:
        rows = rows.unionByName(before.withColumn("__more", F.lit(-1)))
    changed = rows.groupBy(*after.columns).agg(F.sum("__more").alias("__more")).where("__more <> 0")
    return changed.select(
        *after.columns, F.when(F.col("__more") > 0, "insert").otherwise("delete").alias("event_type"),
        F.explode(F.array_repeat(F.lit(1), F.abs("__more").cast("int"))).alias("__copy"),
    ).drop("__copy")


class ChangeEventStream:
    """Streams the runs of a landing table into events and the current state, both kept under ``root``.

    Start it when runs are written, not while one is being written. Runs are
    taken in order of their tags; their rows carry the run time as ``etl_date``.
    """

    def __init__(self, landing: LandingTable, root: str, keys: list[str], buckets: int = 64):
        self.landing = landing
        self.root = root.rstrip("/")
        self.events = LandingTable(landing.spark, f"{self.root}/events")
        self.state = BucketedTable(landing.spark, f"{self.root}/state", keys, buckets)

    def apply(self, run: DataFrame, tag: str) -> None:
        """Writes the events of one run and then the new state, unless the state has this run already."""
        entries = self.state.entries()
        if tag <= (self.state.last_label(entries) or ""):
            return
        keys, rows = self.state.keys, run.drop(ETL_DATE)
        live = self.state.read_live(self.state.buckets_of(rows), entries) if entries else None
        before = None if live is None else live.join(rows.select(*keys).distinct(), keys, "left_semi").select(*rows.columns)
        run_ts = dt.datetime.strptime(tag, "%Y%m%dT%H%M%S%f")
        self.events.append(change_events(before, rows).withColumn(ETL_DATE, timestamp_ntz(run_ts)), tag)
        kept = rows if live is None else rows.unionByName(live.join(rows.select(*keys), keys, "left_anti"))
        self.state.replace(kept, entries=entries, label=tag)

    def _take(self, batch: DataFrame, epoch_id: int) -> None:
        for tag in sorted(r[0] for r in batch.select(self.landing.PARTITION).distinct().collect()):
            self.apply(batch.where(F.col(self.landing.PARTITION) == tag).drop(self.landing.PARTITION), tag)

    def start(self, available_now: bool = True) -> StreamingQuery:
        spark: SparkSession = self.landing.spark
        runs = spark.readStream.schema(self.landing.read(with_run=True).schema).parquet(self.landing.root)
        writer = runs.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
