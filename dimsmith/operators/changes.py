"""What differs between two exports of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.columns import row_digest


def changed_values(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` in rows that one table has more often than the other.

    Rows are compared by two 64-bit digests, so only these and ``column`` are
    shuffled. The tables have the same columns; NULL equals NULL.
    """
    def digests(df: DataFrame, weight: int) -> DataFrame:
        return df.where(F.col(column).isNotNull()).select(
            column, row_digest(df.columns).alias("d0"), row_digest(df.columns, 1).alias("d1"), F.lit(weight).alias("weight")
        )

    both = digests(before, -1).unionByName(digests(after, 1))
    return both.groupBy(column, "d0", "d1").agg(F.sum("weight").alias("more")).where("more <> 0").select(column).distinct()
