"""Binding of staging table names to parquet folders or JDBC tables.

A ``Staging`` object is the only source of the pipelines. Each read declares
the table's schema (``schemas.ALL``) rather than inferring it, and fails when a
stored column is missing or carries another type, so that a changed export
stops the job instead of being silently cast or filled with NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.sources import schemas


def _is_missing_table(err: Exception) -> bool:
    """True for a missing parquet path, or a JDBC table the database does not know."""
    text = str(err)
    if isinstance(err, AnalysisException):
        return "PATH_NOT_FOUND" in text or "TABLE_OR_VIEW_NOT_FOUND" in text
    lowered = text.lower()
    return ("relation" in lowered and "does not exist" in lowered) or "no such table" in lowered or (
        "table or view does not exist" in lowered
    )


class StagingSchemaError(ValueError):
    """A staged table does not carry the declared columns and types."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raises when a declared column is missing from ``stored`` or has another type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise StagingSchemaError(f"staging table {name}: " + "; ".join(problems))


@dataclass(frozen=True)
class JdbcPartitioning:
    """Splits a JDBC scan into ``num_partitions`` range queries on ``column``."""

    column: str
    lower: int
    upper: int
    num_partitions: int


@dataclass
class Staging:
    """Reads staging tables by name from a parquet folder or a JDBC database.

    ``root`` holds one ``<name>.parquet`` file or folder per table. With
    ``jdbc_url`` set, tables are read over JDBC as ``<jdbc_schema>.<prefix><name>``
    instead, split into parallel range scans where ``partitioning`` names a
    column for the table. ``schemas.WAREHOUSE_TABLES`` are read from
    ``warehouse_schema``, and ``gnl_code`` is put together from the tables of
    its code sets.
    """

    spark: SparkSession
    root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    jdbc_schema: str = "dwh_stg"
    jdbc_prefix: str = "stg_dce_"
    warehouse_schema: str = "dwh"
    partitioning: dict = field(default_factory=dict)
    _frames: dict = field(default_factory=dict, repr=False)
    _absent: set = field(default_factory=set, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The staged table with exactly its declared columns, in declared order.

        Each table is bound and checked once per ``Staging``; every stage then
        shares the same relation, which lets Spark reuse identical exchanges.
        """
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        declared = schemas.ALL[name]
        if self.jdbc_url:
            df = self._code_sets() if name == "gnl_code" else self._jdbc(name)
            check_schema(name, df.schema, declared)
            return df.select(*declared.fieldNames())
        path = self.path(name)
        check_schema(name, self.spark.read.parquet(path).schema, declared)
        return self.spark.read.schema(declared).parquet(path)

    def optional(self, name: str) -> DataFrame:
        """Like ``table``, but an empty table of the declared schema when not staged."""
        if name not in self._frames and name not in self._absent:
            try:
                self.table(name)
            except Exception as err:
                if not _is_missing_table(err):
                    raise
                self._absent.add(name)
                # The limit shows the optimizer that there are no rows, so that joins to them shuffle nothing.
                self._frames[name] = self.spark.createDataFrame([], schemas.ALL[name]).limit(0)
        return self._frames[name]

    def is_absent(self, name: str) -> bool:
        """True when ``optional(name)`` found no staged table."""
        self.optional(name)
        return name in self._absent

    def with_tables(self, tables: dict[str, DataFrame]) -> Staging:
        """This export with some of its tables, or tables that it lacks, given as DataFrames."""
        for name, df in tables.items():
            check_schema(name, df.schema, schemas.ALL[name])
        given = {name: df.select(*schemas.ALL[name].fieldNames()) for name, df in tables.items()}
        return replace(self, _frames=self._frames | given, _absent=self._absent - set(given))

    def _code_sets(self) -> DataFrame:
        """The database's code tables as one; a name or short code that a table lacks is NULL."""
        parts = []
        for code_set, table, id_col in schemas.CODE_TABLES:
            df = self._jdbc(table)
            texts = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in ("name", "shrt_code")]
            parts.append(df.select(F.col(id_col).cast("bigint").alias("code_id"), F.lit(code_set).alias("ent_code_name"), *texts))
        return reduce(DataFrame.unionByName, parts)

    def jdbc_options(self, name: str) -> dict[str, str]:
        """Spark's JDBC options for one table."""
        table = f"{self.warehouse_schema}.{name}" if name in schemas.WAREHOUSE_TABLES else f"{self.jdbc_schema}.{self.jdbc_prefix}{name}"
        options = {"url": self.jdbc_url, "dbtable": table, "preferTimestampNTZ": "true", **self.jdbc_properties}
        part = self.partitioning.get(name)
        if part is not None:
            options |= {
                "partitionColumn": part.column, "lowerBound": str(part.lower), "upperBound": str(part.upper),
                "numPartitions": str(part.num_partitions),
            }
        return options

    def _jdbc(self, name: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.jdbc_options(name)).load()
