"""Column expressions shared by the pipelines. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_values(col: Column, mapping, otherwise=None) -> Column:
    """Maps code values to results, else ``otherwise`` (NULL by default)."""
    expr = None
    for code, value in mapping:
        expr = F.when(col == code, F.lit(value)) if expr is None else expr.when(col == code, F.lit(value))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def null_if_text(col: Column, sentinel: str) -> Column:
    """NULL where the text equals ``sentinel`` exactly; other text, empty included, stays."""
    return F.nullif(col, F.lit(sentinel))


def timestamp_ntz(value: dt.datetime | str) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def typed_null(type_name: str) -> Column:
    """A NULL of the given Spark SQL type."""
    return F.lit(None).cast(type_name)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def row_digest(columns: list[str], order: int = 0) -> Column:
    """A 64-bit digest of a row's values by column name; the order of columns doesn't matter, nor do those that are NULL.

    So a row keeps its digest when the table gets another column. ``order`` 1
    gives a second digest that is independent of the first.
    """
    def one(name: str) -> Column:
        value, label = F.col(name), F.lit(name)
        return F.when(value.isNotNull(), F.xxhash64(value, label) if order else F.xxhash64(label, value)).otherwise(F.lit(0))

    return reduce(lambda a, b: a.bitwiseXOR(b), [one(c) for c in columns])


def parse_run_ts(value: dt.datetime | str) -> dt.datetime:
    """Accepts a datetime or ``YYYY-MM-DD HH:MM:SS`` text."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
