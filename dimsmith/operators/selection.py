"""Row selection per key: latest or earliest rows, exactly one row, existence flags.

These replace ``rank()`` / ``row_number()`` windows. A window sends every row
of a key to one task and sorts it there; a hot key (a reseller with a tenth of
all order lines) then lands on one executor. Here each selection is a grouped
aggregate, which Spark combines map-side before the shuffle, joined back on
the key where whole rows are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.skew import shared_join


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_aliases(keys) -> list[str]:
    return [f"__key{i}" for i in range(len(keys))]


def latest_rows(df: DataFrame, keys: list[str], order) -> DataFrame:
    """Rows whose ``order`` is the greatest within their key; ties all survive.

    Same result as ``rank() over (partition by keys order by order desc) = 1``:
    NULL orders rank below every value, so a key whose orders are all NULL
    keeps all its rows. NULL keys form one group, as in a window partition.
    """
    return _extreme_rows(df, keys, order, latest=True)


def earliest_rows(df: DataFrame, keys: list[str], order) -> DataFrame:
    """Rows whose ``order`` is the smallest within their key; ties all survive.

    Same result as ``rank() over (partition by keys order by order asc) = 1``,
    where Spark sorts NULLs first: a key with a NULL order keeps its NULL rows.
    """
    return _extreme_rows(df, keys, order, latest=False)


def _extreme_rows(df: DataFrame, keys, order, latest: bool) -> DataFrame:
    cols = df.columns
    aliases = _key_aliases(keys)
    d = df.withColumn("__ord", _col(order))
    agg = [F.max("__ord").alias("__best")] if latest else [
        F.min("__ord").alias("__best"),
        F.max(F.col("__ord").isNull()).alias("__has_null"),
    ]
    best = d.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(*agg)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    joined = d.join(best, cond, "inner")
    if latest:
        keep = F.col("__ord").eqNullSafe(F.col("__best"))
    else:
        keep = F.when(F.col("__has_null"), F.col("__ord").isNull()).otherwise(
            F.col("__ord") == F.col("__best")
        )
    return joined.where(keep).select(*cols)


def one_row_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, bool]]) -> DataFrame:
    """Exactly one row per key: the first in ascending ``order``.

    ``order`` lists ``(column, nulls_first)`` pairs; include a unique column
    last so that ties break deterministically. Computed as one grouped
    ``min`` over a struct of the sort columns and the row, which Spark
    pre-aggregates per partition.
    """
    sort_fields = []
    for i, (c, nulls_first) in enumerate(order):
        rank_null = F.col(c).isNotNull() if nulls_first else F.col(c).isNull()
        sort_fields += [rank_null.cast("int").alias(f"__n{i}"), F.col(c).alias(f"__v{i}")]
    best = F.min(F.struct(*sort_fields, F.struct(*df.columns).alias("__row")))
    return df.groupBy(*keys).agg(best.alias("__best")).select("__best.__row.*")


def row_with_greatest(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Per ``key``, ``columns`` of the row with the greatest ``order``.

    For an ``order`` that is unique within each key (an id), this is the
    rank-1 row. One grouped ``max`` over a struct led by ``order``.
    """
    best = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in columns]))
    return df.groupBy(key).agg(best.alias("__best")).select(
        key, *[F.col(f"__best.{c}").alias(c) for c in columns]
    )


def exists_flag(
    df: DataFrame, key: str, other: DataFrame, other_key: str, name: str, heavy: DataFrame | None = None
) -> DataFrame:
    """Adds ``name`` = 1 when ``other`` has a row with ``other_key`` equal to ``key``, else 0.

    ``other`` is reduced to its distinct non-NULL keys first, so ``df`` keeps
    its row count however many matches there are. Where some keys may have very
    many rows in ``df``, give them as ``heavy`` (from ``heavy_keys``), so that
    several tasks share each.
    """
    marks = (
        other.where(F.col(other_key).isNotNull())
        .select(F.col(other_key).alias("__mark_key"))
        .distinct()
        .withColumn("__mark", F.lit(1))
    )
    joined = (
        df.join(marks, F.col(key) == F.col("__mark_key"), "left") if heavy is None
        else shared_join(df, marks, key, "__mark_key", heavy)
    )
    return (
        joined.withColumn(name, F.coalesce(F.col("__mark"), F.lit(0)))
        .drop("__mark_key", "__mark")
    )
