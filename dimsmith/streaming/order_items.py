"""Current order-line table kept up to date from a stream of arriving order lines.

New export files landing in a folder are read with Structured Streaming.
Each micro-batch is merged into the current table with the same rule as the
batch job (greatest ``coalesce(udate, cdate)`` per line, distinct rows, ties
kept). That rule is associative, commutative and idempotent, so the final
table does not depend on arrival order or batch boundaries, a late older
version never replaces a newer one, and replaying a batch after a restart
changes nothing. Progress is kept in the stream's checkpoint folder.

The current table is split into hash buckets of the line id. A micro-batch
reads and rewrites only the buckets its lines fall in, so its cost follows the
batch, not the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimsmith.plans.orders import KEY, latest_versions
from dimsmith.sources import schemas
from dimsmith.sources.sinks import BucketedTable, shared_folder

SCHEMA = schemas.CORE["cust_ord_item"]


class OrderItemStream:
    """Streams order-line files from ``source_dir`` into a bucketed current table under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str,
        file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None,
        buckets: int = 64,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger
        self.table = BucketedTable(spark, f"{self.root}/lines", [KEY], buckets)
        self.checkpoint = f"{self.root}/_checkpoint"

    def _merge(self, batch: DataFrame, epoch_id: int) -> None:
        touched = self.table.buckets_of(batch)
        if touched:
            old = self.table.read_live(touched)
            self.table.replace(latest_versions(batch if old is None else batch.unionByName(old)))

    def start(self, available_now: bool = True) -> StreamingQuery:
        self.table.check_layout()
        reader = self.spark.readStream.schema(SCHEMA).option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        writer = (
            reader.parquet(self.source_dir)
            .writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current(self) -> DataFrame:
        """The current order-line table (empty before the first batch)."""
        current = self.table.read()
        return self.spark.createDataFrame([], SCHEMA) if current is None else current


def order_item_change_stream(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Streams the staged order-line export, a file or a folder of files, into a current table and returns that table.

    The table belongs to the export's path: a later call goes on where the last one ended.
    """
    root = f"{shared_folder(spark)}/order_item_stream-{hashlib.sha256(staging_dir.encode()).hexdigest()[:16]}"
    export = f"{staging_dir}/cust_ord_item.parquet"
    if all(f.rstrip("/").endswith("/cust_ord_item.parquet") for f in spark.read.schema(SCHEMA).parquet(export).inputFiles()):
        stream = OrderItemStream(spark, staging_dir, root, file_glob="cust_ord_item.parquet")
    else:
        stream = OrderItemStream(spark, export, root)
    stream.start().awaitTermination()
    return stream.current()
