"""Attribute pivots, next-row lookups and interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_max(
    df: DataFrame,
    key: str,
    tag_col: str,
    value_col: str,
    tags: list[tuple[str, object]],
) -> DataFrame:
    """One row per ``key`` with a column per tag: the greatest ``value_col`` of that tag.

    ``tags`` lists ``(output column, tag value)``. Rows with other tags are
    ignored; a key without rows of a tag gets NULL there. The tag values are
    given, so Spark needs no extra job to discover them, and the maximum is
    combined map-side.
    """
    values = [t for _, t in tags]
    out = (
        df.where(F.col(tag_col).isin(values))
        .groupBy(key)
        .pivot(tag_col, values)
        .agg(F.max(value_col))
    )
    return out.select(key, *[F.col(str(t)).alias(name) for name, t in tags])


def next_in_order(df: DataFrame, key: str, order: str, value: str, out: str, piece: int = 1_000_000) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same ``key`` in ascending ``order``.

    Same result as ``lead(value) over (partition by key order by order)`` for
    an integer ``order`` that is unique within each key, but no task holds a
    whole key. Each key is cut into pieces of ``piece`` consecutive order
    values. ``lead`` runs within a piece, and the last row of a piece takes
    the first row of the key's next piece. Rows with a NULL ``order`` come first.
    """
    df = df.withColumn("__piece", F.coalesce(F.expr(f"`{order}` div {piece}L"), F.lit(-(2**63))))
    w = Window.partitionBy(key, "__piece").orderBy(order)
    local = df.withColumns({out: F.lead(value).over(w), "__last": F.lead(F.lit(1)).over(w).isNull()})
    firsts = df.groupBy(F.col(key).alias("__fkey"), F.col("__piece").alias("__fpiece")).agg(
        F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("__first")
    )
    per_key = Window.partitionBy("__fkey").orderBy("__fpiece")
    following = firsts.select("__fkey", "__fpiece", F.lead(F.col("__first.v")).over(per_key).alias("__next_first"))
    cond = F.col(key).eqNullSafe(F.col("__fkey")) & (F.col("__piece") == F.col("__fpiece"))
    joined = local.join(following.where(F.col("__next_first").isNotNull()), cond, "left")
    return joined.withColumn(
        out, F.when(F.col("__last"), F.col("__next_first")).otherwise(F.col(out))
    ).drop("__piece", "__last", "__fkey", "__fpiece", "__next_first")


def quarter_index(col) -> Column:
    """Quarters since 1970 of a timestamp."""
    return (F.year(col) - 1970) * 4 + F.quarter(col) - 1


def interval_join(
    points: DataFrame,
    spans: DataFrame,
    point_key: str,
    span_key: str,
    t: str,
    start: str,
    finish: str,
    how: str = "left",
    point_filter=None,
) -> DataFrame:
    """Joins each point to the spans of its key with ``start <= t < finish``.

    Each span is repeated for the quarters it touches, and the join matches on
    key and quarter. So a point meets only spans around its own time, and the
    points of a huge key, or without one, are spread by their times. A point
    on a span's finish belongs to the next span; overlapping spans give
    several rows; with ``how="left"`` a point without a span keeps one row
    with NULL span columns. ``point_filter`` (a condition on the points)
    limits which points may match at all. Column names of the two sides must
    differ.
    """
    cond = (F.col(point_key) == F.col(span_key)) & (F.col(start) <= F.col(t)) & (F.col(t) < F.col(finish))
    if point_filter is not None:
        cond = point_filter & cond
    quarters = F.sequence(quarter_index(start), quarter_index(finish))
    spans = spans.where(F.col(start) < F.col(finish)).withColumn("__span_quarter", F.explode(quarters))
    points = points.withColumn("__point_quarter", quarter_index(t))
    joined = points.join(spans, cond & (F.col("__point_quarter") == F.col("__span_quarter")), how)
    return joined.drop("__point_quarter", "__span_quarter")
