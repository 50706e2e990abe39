"""Joins whose heavy keys are shared among tasks.

Adaptive execution splits a skewed join partition only where both sides come
straight from a shuffle. An aggregate or a distinct keeps its partitioning, so
a table joined to one on the same key leaves all rows of a heavy key to a single
task. Here heavy keys are found by a count, and each is cut into slots: the
rows of one side are dealt out over them, and the other side's rows are there in
each slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task may get.
HEAVY_ROWS = 1_000_000


def heavy_keys(rows: DataFrame, key: str, limit: int = HEAVY_ROWS) -> DataFrame:
    """The values of ``key`` with over ``limit`` rows, and the ``slots`` to share each among.

    There are fewer of them than one for each ``limit`` rows, so they can be
    broadcast. ``rows`` is read for the count only; give a stored table here,
    not a long plan.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("heavy_key")).count().where(F.col("count") > limit)
    return counts.select("heavy_key", F.ceil(F.col("count") / limit).alias("slots"))


def shared_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, heavy: DataFrame, how: str = "left"
) -> DataFrame:
    """``left.join(right, left_key == right_key, how)``, where no task gets all rows of a heavy key.

    ``heavy`` comes from ``heavy_keys`` on the keys of ``left``. Each left row
    lies in one slot of its key and meets all right rows of the key there, so the
    result has the same rows as the plain join. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``; the two keys have different names.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat or lose rows of the right side")
    own = F.broadcast(heavy.withColumnsRenamed({"heavy_key": "__left_heavy", "slots": "__left_slots"}))
    slot = F.coalesce(F.monotonically_increasing_id() % F.col("__left_slots"), F.lit(0))
    dealt = left.join(own, F.col(left_key) == F.col("__left_heavy"), "left").withColumn("__slot", slot)
    other = F.broadcast(heavy.withColumnsRenamed({"heavy_key": "__right_heavy", "slots": "__right_slots"}))
    slots = F.sequence(F.lit(0).cast("long"), F.coalesce("__right_slots", F.lit(1)) - 1)
    copied = right.join(other, F.col(right_key) == F.col("__right_heavy"), "left").withColumn("__copy", F.explode(slots))
    joined = dealt.join(copied, (F.col(left_key) == F.col(right_key)) & (F.col("__slot") == F.col("__copy")), how)
    return joined.drop("__left_heavy", "__left_slots", "__slot", "__right_heavy", "__right_slots", "__copy")
