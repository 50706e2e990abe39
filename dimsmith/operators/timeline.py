"""Histories on business and system time in which versions may arrive late.

A key's timeline is made of all its versions received so far. Each is valid
from its start to the next later start of its key, so periods never overlap,
however late a version comes. When a new version changes what was known about a
period, the old row is closed in system time and stays, and a new one opens. So
the table answers both what was true at a time and what was known at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import flag, timestamp_ntz, typed_null
from dimsmith.operators.load import HISTORY_COLUMNS
from dimsmith.sources.sinks import BucketedTable

PERIOD = ["effective_from_date", "effective_to_date"]


def periods(versions: DataFrame, keys: list[str], start) -> DataFrame:
    """``versions``, exact copies once, each valid from ``start`` (a column expression) to its key's next later start.

    The last version's end is NULL. Versions with the same start share their
    period. NULL keys are one key; a NULL start comes first.
    """
    dated = versions.distinct().withColumn(PERIOD[0], start)
    following = F.lead(PERIOD[0]).over(Window.partitionBy(*keys).orderBy(PERIOD[0]))
    starts = dated.select(*keys, PERIOD[0]).distinct().withColumn(PERIOD[1], following)
    starts = starts.toDF(*[f"__{c}" for c in (*keys, PERIOD[0])], PERIOD[1])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*keys, PERIOD[0])]
    return dated.join(starts, same).select(*versions.columns, *PERIOD)


def merge_timeline(known: DataFrame | None, batch: DataFrame, keys: list[str], start, run_ts) -> DataFrame:
    """The timelines of ``known`` with the versions of ``batch`` added at ``run_ts``.

    ``known`` has the rows that are open in system time, or is None at first.
    Rows whose period changed are closed in system time and replaced. A version
    that is known already changes nothing.
    """
    columns = batch.columns
    new = batch if known is None else known.select(*columns).unionByName(batch)
    both = periods(new, keys, start).withColumns({"__since": typed_null("timestamp_ntz"), "__new": F.lit(True)})
    if known is not None:
        old = known.select(*columns, *PERIOD, F.col("sys_effective_from_date").alias("__since"), F.lit(False).alias("__new"))
        both = both.unionByName(old)
    rows = both.groupBy(*columns, *PERIOD).agg(F.max("__since").alias("__since"), F.max("__new").alias("__new"))
    closed = F.when(~F.col("__new"), timestamp_ntz(run_ts))
    return rows.select(
        *columns, *PERIOD, F.coalesce("__since", timestamp_ntz(run_ts)).alias("sys_effective_from_date"), closed.alias("sys_effective_to_date"),
        flag(F.col("__new") & F.col("effective_to_date").isNull()).alias("is_current_record"),
    )


def load_timeline(table: BucketedTable, batch: DataFrame, start, run_ts) -> DataFrame:
    """Adds the versions in ``batch`` to a stored history and returns it.

    Only the buckets that the batch falls in are rewritten, and of those only
    rows that are open in system time; closed ones go to the archive.
    """
    entries = table.entries()
    known = table.read_live(table.buckets_of(batch), entries) if entries else None
    merged = merge_timeline(known, batch, table.keys, start, run_ts)
    table.replace(merged, F.col("sys_effective_to_date").isNotNull(), entries)
    return table.read()


def as_known(history: DataFrame, business_at, system_at) -> DataFrame:
    """The versions valid at ``business_at``, by what was known at ``system_at``; each key has one, or several with the same start."""
    def holds(start: str, end: str, at):
        return (F.col(start) <= at) & (F.col(end).isNull() | (F.col(end) > at))

    valid = holds(*PERIOD, timestamp_ntz(business_at)) & holds("sys_effective_from_date", "sys_effective_to_date", timestamp_ntz(system_at))
    return history.where(valid).drop(*HISTORY_COLUMNS)
