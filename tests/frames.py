"""Small staging tables built by the tests, with every declared column (unset ones NULL)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from dimsmith.plans.context import PipelineInputs
from dimsmith.sources import schemas
from dimsmith.sources.staging import Staging


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schemas.ALL[table]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def staged(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> PipelineInputs:
    """Writes the tables as a staging export and returns inputs reading it back."""
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return PipelineInputs(Staging(spark, root=folder))


def codes(*rows) -> list[dict]:
    """gnl_code rows from ``(set, code_id, name, shrt_code)`` tuples."""
    return [{"ent_code_name": s, "code_id": i, "name": n, "shrt_code": c} for s, i, n, c in rows]
