"""Code-table lookups with size-checked broadcasts, and a filter of bounded size for joins to many keys.

Code and offer tables are fixed in size, so joining them by broadcast avoids
shuffling the large side. The size is checked, not assumed: a table is
broadcast only after a count shows it under ``max_rows``; beyond that the
join is left to Spark, which shuffles (or broadcasts by its own size rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000

# Bits of a key filter; 64 of them make one broadcast row.
FILTER_BITS = 2**26


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def may_match(rows: DataFrame, keys: DataFrame, names: list[str], mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``, false only where no row of ``keys`` has the same ``names``.

    Wide rows without the mark need not be shuffled for a join to ``keys``.
    Each key sets one of ``FILTER_BITS`` bits by its hash, so what is broadcast
    is bounded for any number of keys, and some rows are marked by chance. NULL
    keys equal each other. The key columns have the same types on both sides.
    """
    bit = F.pmod(F.xxhash64(*names), F.lit(FILTER_BITS))
    own = keys.select(bit.alias("__bit")).withColumn("__set", F.expr("shiftleft(1L, cast(__bit % 64 as int))"))
    words = own.groupBy(F.floor(F.col("__bit") / 64).alias("__word")).agg(F.bit_or("__set").alias("__bits"))
    marked = rows.withColumn("__bit", bit).withColumn("__word", F.floor(F.col("__bit") / 64)).join(F.broadcast(words), "__word", "left")
    is_set = F.getbit("__bits", (F.col("__bit") % 64).cast("int")) == 1
    return marked.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(mark))


class SmallTable:
    """A table expected to be small; its size is checked once, on first use."""

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None):
        self.df = df
        self.max_rows = max_rows
        self._small = known_small

    @property
    def small(self) -> bool:
        if self._small is None:
            self._small = is_bounded(self.df, self.max_rows)
        return self._small

    def hinted(self, df: DataFrame) -> DataFrame:
        """``df``, derived from this table, hinted for broadcast when the table is small."""
        return F.broadcast(df) if self.small else df

    def distinct_hinted(self, df: DataFrame, subset: list[str] | None = None) -> DataFrame:
        """``df`` without repeated rows (or repeated ``subset`` values), hinted like ``hinted``.

        A proven-small table is deduplicated inside one partition, which needs
        no shuffle; a large one is deduplicated the usual, shuffled way.
        """
        if self.small:
            return F.broadcast(df.coalesce(1).dropDuplicates(subset))
        return df.dropDuplicates(subset)


def hint_small(source, derived: DataFrame | None = None) -> DataFrame:
    """``derived`` (default: the source) hinted for broadcast when ``source`` is proven small.

    ``source`` is a ``SmallTable``, whose check is done once, or a DataFrame,
    which is counted here.
    """
    if isinstance(source, SmallTable):
        return source.hinted(source.df if derived is None else derived)
    return bounded_broadcast(source if derived is None else derived)


class CodeBook(SmallTable):
    """The shared code table (``gnl_code``): code sets keyed by ``ent_code_name``."""

    def codes(self, code_set: str) -> DataFrame:
        """Distinct ``(code_id, name, shrt_code)`` rows of one code set."""
        d = self.df.where(F.col("ent_code_name") == code_set).select("code_id", "name", "shrt_code")
        return self.distinct_hinted(d)

    def decode(
        self,
        df: DataFrame,
        id_col: str,
        code_set: str,
        outputs: dict[str, str],
        how: str = "left",
    ) -> DataFrame:
        """Adds code-table columns for ``df[id_col]``; ``outputs`` maps code column to new name.

        With ``how="inner"`` rows whose code is NULL or absent from the set drop.
        The join is on the shared column name, so the result needs no extra
        projection (``id_col`` moves to the front).
        """
        lookup = self.codes(code_set).select(
            F.col("code_id").alias(id_col), *[F.col(src).alias(dst) for src, dst in outputs.items()]
        )
        return df.join(lookup, id_col, how)
