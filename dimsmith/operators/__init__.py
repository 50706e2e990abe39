"""Reusable warehouse operators over DataFrames."""

from dimsmith.operators import load
from dimsmith.operators.lookup import CodeBook, SmallTable, bounded_broadcast, is_bounded
from dimsmith.operators.reshape import interval_join, next_in_order, pivot_max
from dimsmith.operators.selection import (
    earliest_rows,
    exists_flag,
    latest_rows,
    one_row_per_key,
    row_with_greatest,
)
from dimsmith.operators.skew import heavy_keys, shared_join

__all__ = [
    "CodeBook",
    "SmallTable",
    "bounded_broadcast",
    "earliest_rows",
    "exists_flag",
    "heavy_keys",
    "interval_join",
    "is_bounded",
    "latest_rows",
    "load",
    "next_in_order",
    "one_row_per_key",
    "pivot_max",
    "row_with_greatest",
    "shared_join",
]
