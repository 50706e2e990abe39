"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: str, by: list[str], chunk: str, order: list[Column | str], name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``by`` group that come before a row.

    Rows are ordered by ``chunk``, then by ``order``. Each chunk is summed on
    its own and shifted by the sum of the chunks before it, so one huge group
    is spread over its chunks and no task needs all of it. ``by``, ``chunk``
    and ``value`` must not be null.
    """
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    shift = (
        df.groupBy(*by, chunk).agg(F.sum(value).alias("_sum"))
        .select(*by, chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    )
    return (
        df.join(shift, [*by, chunk])
        .withColumn(name, F.col("_shift") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_shift")
    )
