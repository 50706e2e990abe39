"""Warehouse load operators: landing append, keyed type-1 upsert, type-2 history.

The operators are pure ``DataFrame -> DataFrame`` functions. ``load_current``
and ``load_history`` apply them to stored tables and write what changed. None
overwrites what it reads, and every one is idempotent: applying the same
batch again gives the same rows.

Keys are not assumed unique. A key's target rows are replaced by *all* its
batch rows, and history versions a key's whole bag of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import row_digest, timestamp_ntz, typed_null
from dimsmith.operators.lookup import may_match
from dimsmith.sources.sinks import BucketedTable, materialize

ETL_DATE = "etl_date"
HISTORY_COLUMNS = (
    "effective_from_date",
    "effective_to_date",
    "sys_effective_from_date",
    "sys_effective_to_date",
    "is_current_record",
)


# ---------------------------------------------------------------- landing


def append(landing: DataFrame | None, batch: DataFrame, ignore: tuple = ()) -> DataFrame:
    """The landing rows followed by the batch rows, aligned by column name.

    Columns named in ``ignore`` are dropped from the batch; any other
    difference in column sets fails, as it should for a fixed landing schema.
    Bags are kept: nothing landed is removed or deduplicated.
    """
    batch = batch.drop(*ignore)
    if landing is None:
        return batch
    undeclared = [c for c in batch.columns if c not in landing.columns]
    if undeclared:
        raise ValueError(f"the landing table has no column {', '.join(undeclared)}")
    return landing.unionByName(batch)


# ---------------------------------------------------------------- type 1


def _stamp(df: DataFrame, run_ts, column: str = ETL_DATE) -> DataFrame:
    return df.withColumn(column, timestamp_ntz(run_ts))


def require_columns(target: DataFrame | None, batch: DataFrame, ignore: tuple = (ETL_DATE,)) -> None:
    """Fails if ``batch`` lacks a column of ``target``: loading it would wipe known values."""
    missing = [] if target is None else [c for c in target.columns if c not in (*batch.columns, *ignore)]
    if missing:
        raise ValueError(f"the batch lacks columns that the target has: {', '.join(missing)}")


def _aligned(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with the same columns; those new with the batch are NULL in older rows."""
    require_columns(target, batch, ())
    new = [F.lit(None).cast(f.dataType).alias(f.name) for f in batch.schema if f.name not in target.columns]
    target = target.select("*", *new)
    return target, batch.select(*target.columns)


def update_matched(target: DataFrame, batch: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Target rows of keys absent from the batch, plus batch rows of keys in the target.

    Batch rows are stamped with ``run_ts``; untouched target rows keep their
    stamp. Batch keys new to the target are not added. NULL keys never match.
    """
    target, stamped = _aligned(target, _stamp(batch, run_ts))
    kept = target.join(batch.select(*keys), keys, "left_anti")
    matched = stamped.join(target.select(*keys), keys, "left_semi")
    return kept.unionByName(matched)


def insert_new(target: DataFrame, batch: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Every target row, plus the stamped batch rows whose key is not in the target."""
    target, stamped = _aligned(target, _stamp(batch, run_ts))
    new = stamped.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Type-1 load: all stamped batch rows, plus target rows whose key is not in the batch.

    Equals ``update_matched`` followed by ``insert_new`` but takes a single
    anti join. No key is deleted; a NULL key never matches, so its target rows
    stay and its batch rows are added.
    """
    stamped = _stamp(batch, run_ts)
    if target is None:
        return stamped
    target, stamped = _aligned(target, stamped)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return stamped.unionByName(kept)


# ---------------------------------------------------------------- type 2


def _null_safe_keys(keys: list[str], prefix: str):
    aliases = [f"{prefix}{i}" for i in range(len(keys))]
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    return aliases, cond


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current_record") == 1)


def changed_keys(
    snapshot: DataFrame, history: DataFrame, keys: list[str], tracked: list[str]
) -> DataFrame:
    """Distinct keys whose bag of tracked values differs between snapshot and current history.

    One aggregation over the tracked columns, within one shuffle by key:
    snapshot rows count +1 and current rows -1; any value combination whose
    counts do not cancel marks its key. NULLs group together, so NULL equals NULL, and text compares
    exactly. Keys only in the history are included; callers restrict to the
    snapshot's keys.
    """
    s = snapshot.select(*tracked).withColumn("__w", F.lit(1))
    h = current_versions(history).select(*tracked).withColumn("__w", F.lit(-1))
    return (
        s.unionByName(h)
        .repartition(*keys)
        .groupBy(*tracked)
        .agg(F.sum("__w").alias("__d"))
        .where(F.col("__d") != 0)
        .select(*keys)
        .distinct()
    )


def _tracked(snapshot: DataFrame, tracked, ignore) -> list[str]:
    if tracked is None:
        return [c for c in snapshot.columns if c not in set(ignore) | set(HISTORY_COLUMNS)]
    return list(tracked)


def detect_changes(
    snapshot: DataFrame,
    history: DataFrame,
    keys: list[str],
    tracked: list[str] | None = None,
    ignore: tuple = (ETL_DATE,),
) -> DataFrame:
    """Snapshot rows of keys that are new or whose tracked bag differs from current history.

    A key changes when its snapshot rows and its current history rows differ
    as bags of tracked values, in either direction; all its snapshot rows are
    then reported. Keys absent from the snapshot are never reported. Columns
    are matched by name, so column order does not matter. By default every
    snapshot column but ``ignore`` (the load stamp) is tracked.
    """
    tracked = _tracked(snapshot, tracked, ignore)
    changed = changed_keys(snapshot, history, keys, tracked)
    aliases, cond = _null_safe_keys(keys, "__chg")
    changed = changed.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
    return snapshot.join(changed, cond, "left_semi")


def _close_ends(changes: DataFrame, keys: list[str], updated: str, prefix: str) -> tuple:
    aliases, cond = _null_safe_keys(keys, prefix)
    ends = changes.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(
        F.max(updated).alias("__close_to")
    )
    return ends, cond


def close_versions(
    history: DataFrame, changes: DataFrame, keys: list[str], updated: str, run_ts
) -> DataFrame:
    """The current history rows of changed keys, closed in business and system time.

    Each gets ``is_current_record`` 0, ``effective_to_date`` = the latest
    ``updated`` among the key's snapshot rows (NULL if all are NULL) and
    ``sys_effective_to_date`` = ``run_ts``. Start dates stay as they were.
    """
    ends, cond = _close_ends(changes, keys, updated, "__end")
    closed = current_versions(history).join(ends, cond, "inner")
    return closed.select(
        *[
            F.lit(0).alias(c) if c == "is_current_record"
            else F.col("__close_to").alias(c) if c == "effective_to_date"
            else timestamp_ntz(run_ts).alias(c) if c == "sys_effective_to_date"
            else F.col(c)
            for c in history.columns
        ]
    )


def open_versions(
    changes: DataFrame, updated: str, created: str, run_ts, columns: list[str] | None = None
) -> DataFrame:
    """New current versions of the changed snapshot rows.

    ``effective_from_date`` is ``coalesce(updated, created)``, the system
    start is ``run_ts`` and both end dates are NULL. ``columns`` orders the
    output like the history table.
    """
    opened = changes.withColumns(
        {
            "effective_from_date": F.coalesce(F.col(updated), F.col(created)),
            "effective_to_date": typed_null("timestamp_ntz"),
            "sys_effective_from_date": timestamp_ntz(run_ts),
            "sys_effective_to_date": typed_null("timestamp_ntz"),
            "is_current_record": F.lit(1),
        }
    )
    return opened.select(*columns) if columns else opened


def empty_history(snapshot: DataFrame) -> DataFrame:
    """An empty history table for ``snapshot``'s columns."""
    return snapshot.limit(0).withColumns(
        {
            "effective_from_date": typed_null("timestamp_ntz"),
            "effective_to_date": typed_null("timestamp_ntz"),
            "sys_effective_from_date": typed_null("timestamp_ntz"),
            "sys_effective_to_date": typed_null("timestamp_ntz"),
            "is_current_record": F.lit(1),
        }
    )


def _widened(history: DataFrame | None, snapshot: DataFrame, ignore: tuple) -> DataFrame:
    """``history`` (None: empty) with the columns that are new with ``snapshot``, NULL in its rows."""
    if history is None:
        history = empty_history(snapshot)
    require_columns(history, snapshot, HISTORY_COLUMNS)
    new = [f for f in snapshot.schema if f.name not in (*history.columns, *ignore)]
    return history.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in new])


def scd2_merge(
    history: DataFrame | None,
    snapshot: DataFrame,
    keys: list[str],
    updated: str,
    created: str,
    run_ts,
    tracked: list[str] | None = None,
    ignore: tuple = (ETL_DATE,),
) -> DataFrame:
    """Type-2 load on two time axes, returning the whole new history.

    Detects changed keys, closes their current versions and opens the
    snapshot rows as new current versions. Every other history row passes
    through unchanged; keys missing from the snapshot stay current. A second
    load of the same snapshot, at any later ``run_ts``, changes nothing.
    Columns in ``ignore`` that the history doesn't keep are dropped. Other
    columns new with the snapshot are added, NULL in older versions; history
    columns the snapshot lacks fail.
    """
    history = _widened(history, snapshot, ignore)
    return merge_changes(history, detect_changes(snapshot, history, keys, tracked, ignore), keys, updated, created, run_ts)


def merge_changes(history: DataFrame, changes: DataFrame, keys: list[str], updated: str, created: str, run_ts) -> DataFrame:
    """``history`` with the current versions of the keys in ``changes`` closed, and the rows of ``changes`` as new ones."""
    ends, cond = _close_ends(changes, keys, updated, "__end")
    marked = history.join(ends.withColumn("__changed", F.lit(True)), cond, "left")
    closing = F.coalesce(F.col("__changed"), F.lit(False)) & (F.col("is_current_record") == 1)
    passed = marked.select(
        *[
            F.when(closing, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "is_current_record"
            else F.when(closing, F.col("__close_to")).otherwise(F.col(c)).alias(c)
            if c == "effective_to_date"
            else F.when(closing, timestamp_ntz(run_ts)).otherwise(F.col(c)).alias(c)
            if c == "sys_effective_to_date"
            else F.col(c)
            for c in history.columns
        ]
    )
    opened = open_versions(changes, updated, created, run_ts, history.columns)
    return passed.unionByName(opened)


def as_of(history: DataFrame, at) -> DataFrame:
    """The versions that were current in system time at ``at``."""
    t = timestamp_ntz(at)
    return history.where(
        (F.col("sys_effective_from_date") <= t)
        & (F.col("sys_effective_to_date").isNull() | (F.col("sys_effective_to_date") > t))
    )


# ---------------------------------------------------------------- stored tables


DIGESTS = ("__digest0", "__digest1")


def _digested(df: DataFrame, tracked: list[str]) -> DataFrame:
    """``df`` with two digests of its tracked columns; a column that it lacks counts as NULL."""
    own = [c for c in tracked if c in df.columns]
    return df.withColumns({name: row_digest(own, i) for i, name in enumerate(DIGESTS)})


def changed_by_digest(snapshot: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys whose rows in ``snapshot`` and ``current``, both with digests, differ as bags.

    The digests of a key's rows are summed, so their order doesn't matter, and
    one row for each key and task is shuffled. Like ``changed_keys``, keys of
    ``current`` alone are included.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*keys, *[(F.col(d).cast("decimal(20,0)") * sign).alias(d) for d in DIGESTS], F.lit(sign).alias("__rows"))

    sums = signed(snapshot, 1).unionByName(signed(current, -1)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (*DIGESTS, "__rows")])
    return sums.where(" or ".join(f"{c} <> 0" for c in (*DIGESTS, "__rows"))).select(*keys)


def stored_digests(table: BucketedTable, tracked: list[str], entries: list) -> DataFrame:
    """Keys and digests of the current versions in a stored history; other columns are read only in buckets without digests."""
    known = table.buckets_with(DIGESTS[0], entries)
    others = [e["bucket"] for e in entries if e["bucket"] not in (*known, table.ARCHIVE)]
    parts = []
    if known:
        parts.append(current_versions(table.read_live(known, entries, hidden=True)).select(*table.keys, *DIGESTS))
    if others or not known:
        parts.append(_digested(current_versions(table.read_live(others, entries)), tracked).select(*table.keys, *DIGESTS))
    return reduce(DataFrame.unionByName, parts)


def _as_stored(table: BucketedTable, rows: DataFrame, entries: list) -> DataFrame:
    """``rows`` with the types that the table's columns have, on which buckets and digests depend."""
    kinds = dict(table.read_live([], entries).dtypes) if entries else {}
    return rows.select(*[F.col(c).cast(kinds.get(c, kind)).alias(c) for c, kind in rows.dtypes])


def split_by_match(target: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``target`` whose key is surely not in ``batch``, and those whose key is still to be compared.

    Rows whose key surely is in ``batch`` are in neither. Filters of bounded
    size tell them apart, and only keys are shuffled, so few whole rows are left
    to compare, whether the batch has few of the target's keys or most.
    """
    marked = may_match(target, batch, keys, "__likely")
    likely = marked.where("__likely").drop("__likely")
    missing = likely.select(*keys).join(batch.select(*keys), keys, "left_anti")
    unsure = may_match(likely, missing, keys, "__unsure").where("__unsure").drop("__unsure")
    return marked.where(~F.col("__likely")).drop("__likely"), unsure


def load_current(table: BucketedTable, batch: DataFrame, run_ts) -> DataFrame:
    """Upserts ``batch`` into a stored table, rewriting only the buckets its keys fall in; returns the table.

    ``batch`` is read several times, so it should be a stored table too. Few
    whole rows are shuffled.
    """
    entries = table.entries()
    batch = _as_stored(table, batch, entries)
    if entries:
        kept, unsure = split_by_match(table.read_live(table.buckets_of(batch), entries), batch, table.keys)
        rows = upsert(unsure, batch, table.keys, run_ts).unionByName(kept, allowMissingColumns=True)
    else:
        rows = upsert(None, batch, table.keys, run_ts)
    table.replace(rows, entries=entries, spread=False)
    return table.read()


def load_history(
    table: BucketedTable, snapshot: DataFrame, updated: str, created: str, run_ts, ignore: tuple = (ETL_DATE,)
) -> DataFrame:
    """Merges ``snapshot`` into a stored type-2 history and returns the whole history.

    Changes are found by digests that are stored with each version, so the
    history's tracked columns aren't read for that. Few rows of other keys are
    shuffled to find and close versions. Only buckets with changed
    keys are rewritten, and of those only the current versions; versions closed
    now are added to the archive, where nothing is ever rewritten. Keys missing
    from the snapshot stay current.
    """
    entries = table.entries()
    snapshot = _as_stored(table, snapshot, entries)
    history = _widened(table.read_live([], entries) if entries else None, snapshot, ignore)
    tracked = [c for c in history.columns if c not in (*ignore, *HISTORY_COLUMNS)]
    changes = snapshot
    if entries:
        changed = changed_by_digest(_digested(snapshot, tracked), stored_digests(table, tracked, entries), table.keys)
        changed = materialize(changed, "changed_keys")
        aliases, cond = _null_safe_keys(table.keys, "__chg")
        likely = may_match(snapshot, changed, table.keys, "__likely").where("__likely").drop("__likely")
        changed = changed.select(*[F.col(k).alias(a) for k, a in zip(table.keys, aliases)])
        changes = materialize(likely.join(changed, cond, "left_semi"), "history_changes")
        touched = table.buckets_of(changes)
        if not touched:
            return table.read(entries)
        history = may_match(_widened(table.read_live(touched, entries), snapshot, ignore), changes, table.keys, "__likely")
        same = history.where(~F.col("__likely")).drop("__likely")
        history = history.where("__likely").drop("__likely")
    merged = merge_changes(history, changes, table.keys, updated, created, run_ts)
    if entries:
        merged = merged.unionByName(same)
    table.replace(_digested(merged, tracked), F.col("is_current_record") == 0, entries, spread=False)
    return table.read()
