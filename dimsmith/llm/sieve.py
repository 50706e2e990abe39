"""Passing most rows of a wide table by a lookup that only a few of them need.

To find the few rows of a table of texts that are in a list of keys, a join would
shuffle all texts. Here the keys' hashes set bits in a bitmap of fixed size, which
is broadcast. A row whose bit isn't set can't be in the list and needs no
shuffle; of the others, few by chance, the join decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2**20  # of 64 bits; the bitmap has a row for each that isn't zero


def _place(key: Column) -> tuple[Column, Column]:
    """The bitmap's word and the bit in it for a hashed key."""
    return F.pmod(key, F.lit(WORDS)), F.pmod(F.shiftright(key, 20), F.lit(64)).cast("int")


def bitmap(rows: DataFrame, key: Column) -> DataFrame:
    """The bits of all values of ``key``, a 64-bit hash that is never null: at most ``WORDS`` rows."""
    word, bit = _place(key)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return rows.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits"))


def sifted(df: DataFrame, key: Column, bits: DataFrame, listed: bool) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in the list (``listed``), or those that can't be."""
    word, bit = _place(key)
    names = [free_name(df, n) for n in ("word", "bits")]
    found = df.join(F.broadcast(bits.toDF(*names)), word == F.col(names[0]), "left")
    isset = F.coalesce(F.call_function("shiftright", F.col(names[1]), bit).bitwiseAND(F.lit(1).cast("long")) == 1, F.lit(False))
    return found.where(isset if listed else ~isset).drop(*names)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
