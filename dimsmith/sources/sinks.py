"""Warehouse tables on a file system: bucketed current-state and history tables, and landing tables.

A load reads its own target, and Spark cannot overwrite a parquet folder that
the running plan reads: the job fails and the old data is gone. So a
``BucketedTable`` never overwrites. Each load writes the buckets it changes to
a new folder and then names them in the table's log; readers take the newest
folder of each bucket. A stopped load leaves at most an unreferenced folder,
and a rerun writes a fresh one.

A ``LandingTable`` is append-only: each run writes its own ``load_run=<tag>``
folder and nothing else, so a rerun with the same run tag replaces only its
own earlier attempt and earlier runs are never touched.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Tables are written once and read a few times, so small files count for more than quick writing.
COMPRESSION = "zstd"


def run_tag(run_ts: dt.datetime) -> str:
    """Folder-safe label of a run time."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cuts ``df``'s lineage by writing it as a parquet table in the shared checkpoint folder.

    Used where one result feeds several branches of a plan, so that Spark
    computes it once; the written table also survives the loss of the
    executors that computed it. (``DataFrame.checkpoint`` would compute the
    plan twice, once for the action and once to write it.)
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class BucketedTable:
    """A table split into hash buckets of its keys; a load rewrites only the buckets its rows fall in.

    Rows that no later load can change, such as closed versions, go to an
    archive: it is only ever added to. One log entry per load names what it
    wrote, so readers see all of a load or nothing. Columns that come with a
    later load are NULL in rows written before it. Columns whose names begin
    with ``HIDDEN`` are stored, but only read on request. A table has one
    writer at a time.
    """

    ARCHIVE = -1
    HIDDEN = "__"
    LOG_SCHEMA = "load bigint, bucket int, path string, columns string, label string"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.buckets = buckets
        self.log = f"{self.root}/_loads"

    def entries(self) -> list:
        """The newest log entry of each bucket and every archive entry (at most one a load).

        The other methods read them anew; a load that needs them several times can hand them over.
        """
        try:
            log = self.spark.read.schema(self.LOG_SCHEMA).parquet(self.log)
        except AnalysisException:
            return []
        part = F.when(F.col("bucket") == self.ARCHIVE, F.col("load"))
        newest = log.groupBy("bucket", part).agg(F.max_by(F.struct(*log.columns), "load").alias("entry"))
        return newest.select("entry.*").collect()

    def bucket_paths(self) -> dict[int, str]:
        """The newest folder of every bucket."""
        return {e["bucket"]: e["path"] for e in self.entries() if e["path"] and e["bucket"] != self.ARCHIVE}

    def buckets_with(self, column: str, entries: list) -> list[int]:
        """The buckets whose files have ``column``."""
        return [e["bucket"] for e in entries if e["bucket"] != self.ARCHIVE and f'"name":"{column}"' in e["columns"].replace(" ", "")]

    @staticmethod
    def last_label(entries: list) -> str | None:
        return max(entries, key=lambda e: e["load"])["label"] if entries else None

    def _read(self, wanted, entries: list | None, hidden: bool) -> DataFrame | None:
        entries = self.entries() if entries is None else entries
        if not entries:
            return None
        columns = T.StructType.fromJson(json.loads(max(entries, key=lambda e: e["load"])["columns"]))
        paths = [e["path"] for e in entries if e["path"] and wanted(e["bucket"])]
        rows = self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)
        return rows if hidden else rows.drop(*[c for c in rows.columns if c.startswith(self.HIDDEN)])

    def read(self, entries: list | None = None) -> DataFrame | None:
        """All rows, or None before the first load."""
        return self._read(lambda bucket: True, entries, False)

    def read_live(self, buckets: list[int] | None = None, entries: list | None = None, hidden: bool = False) -> DataFrame | None:
        """The rows outside the archive, of all buckets or the given ones; None before the first load."""
        return self._read(lambda bucket: bucket != self.ARCHIVE and (buckets is None or bucket in buckets), entries, hidden)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def check_layout(self) -> None:
        """Stores the number of buckets with the table; another number later would look for keys in the wrong folders."""
        layout = f"{self.root}/_layout"
        if not _exists(self.spark, layout):
            self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(layout)
            return
        stored = self.spark.read.schema("buckets int").parquet(layout).first()["buckets"]
        if stored != self.buckets:
            raise ValueError(f"the table has {stored} buckets, not {self.buckets}")

    def replace(
        self, rows: DataFrame, archived: Column | None = None, entries: list | None = None, label: str | None = None, spread: bool = True
    ) -> None:
        """Writes ``rows`` in place of all live rows of their buckets; those where ``archived`` holds join the archive.

        ``label`` is kept with the load; ``last_label`` gives that of the newest one.

        The rows are spread by key over a multiple of the bucket count, which
        puts each bucket in files of its own tasks. Without ``spread`` they are
        written by the tasks that have them, each with a file for every bucket.
        That saves shuffling whole rows, and suits rows read from stored tables,
        which come in few and large tasks.
        """
        self.check_layout()
        load = max((e["load"] for e in (self.entries() if entries is None else entries)), default=0) + 1
        path = f"{self.root}/loads/{load:010d}-{uuid.uuid4().hex[:12]}"
        bucket = self._bucket() if archived is None else F.when(archived, self.ARCHIVE).otherwise(self._bucket())
        laid = rows.withColumn("__bucket", bucket)
        if spread:
            tasks = self.buckets * -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
            laid = laid.repartition(tasks, *self.keys)
        laid.write.option("compression", COMPRESSION).partitionBy("__bucket").parquet(path)
        columns = rows.schema.json()
        files = self.spark.read.schema("__bucket int").parquet(path).inputFiles()
        stored = sorted({int(f.rsplit("/__bucket=", 1)[1].split("/")[0]) for f in files if "/__bucket=" in f})
        new = [(load, b, f"{path}/__bucket={b}", columns, label) for b in stored] or [(load, self.ARCHIVE, None, columns, label)]
        self.spark.createDataFrame(new, self.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)


class LandingTable:
    """An append-only table made of one folder per load run."""

    PARTITION = "load_run"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, df: DataFrame, tag: str) -> None:
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.root}/{self.PARTITION}={tag}")

    def read_run(self, tag: str) -> DataFrame:
        """The rows one run appended, read back from what it wrote."""
        return self.spark.read.parquet(f"{self.root}/{self.PARTITION}={tag}")

    def read(self, with_run: bool = False) -> DataFrame | None:
        """Every run's rows with the columns of all runs, or None before the first append."""
        if not _exists(self.spark, self.root):
            return None
        df = self.spark.read.option("mergeSchema", "true").parquet(self.root)
        return df if with_run else df.drop(self.PARTITION)


class Warehouse:
    """Names warehouse tables under one root folder; ``buckets`` is the number of buckets of each keyed table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """An empty warehouse in the shared checkpoint folder."""
        return cls(spark, f"{shared_folder(spark)}/warehouse-{uuid.uuid4().hex[:12]}", buckets=8)

    def table(self, name: str, *keys: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/{name}", list(keys), self.buckets)

    def landing(self, name: str) -> LandingTable:
        return LandingTable(self.spark, f"{self.root}/{name}")
