"""Packing documents into training sequences by non-negative least squares.

Documents are cut into whole windows, which need no packing, and one rest. The
rests' lengths, in steps of a few tokens, make a histogram of bounded size. All
combinations of up to three lengths that fill a window are its columns, and
non-negative least squares finds how often to use each so that together they
use up the histogram. Rounded down, these counts tell each rest its sequence by
its rank among the rests of its length. What the counts leave over is laid end
to end and cut at the window.

Only the histogram and the counts pass through the driver.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import written
from dimsmith.llm.tokens import tokenized
from dimsmith.llm.totals import running_total

STEP = 8


def combinations(units: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with one to three lengths, each in descending order."""
    pairs = [(units - a, a) for a in range(1, units // 2 + 1)]
    triples = [(units - a - b, b, a) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    return [(units,), *pairs, *triples]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by an active set that takes in the steepest column each round."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if slope.max(initial=-np.inf) <= 1e-6 * max(1.0, np.abs(b).max(initial=0)):
            break
        used[slope.argmax()] = True
        while True:
            free = np.flatnonzero(used)
            best = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if best.min(initial=1) > 0:
                x[:] = 0
                x[free] = best
                break
            low = best <= 0
            step = np.min(x[free][low] / np.maximum(x[free][low] - best[low], 1e-300))
            x[free] += step * (best - x[free])
            used[free[low & (x[free] <= 1e-9 * max(1.0, x.max()))]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def repeat_counts(histogram: dict[int, int], units: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and how often to use them, never more often than the histogram allows."""
    ways = combinations(units)
    table = np.zeros((units, len(ways)))
    for k, way in enumerate(ways):
        for length in way:
            table[length - 1, k] += 1
    left = np.array([histogram.get(u, 0) for u in range(1, units + 1)], float)
    wanted = nonnegative_least_squares(table, left)
    counts = []
    for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
        need = table[:, k]
        count = int(min(np.floor(wanted[k] + 1e-6), np.min(left[need > 0] // need[need > 0])))
        if count:
            left -= count * need
            counts.append((ways[k], count))
    return counts


def pack(rows: DataFrame, window: int = 2048) -> DataFrame:
    """Places of documents in sequences of at most ``window`` tokens, for ``rows`` with ``row`` and ``tokens``.

    ``row`` is a distinct number whose upper bits (above 33) name the part of
    the table that a row is in. Returns ``row``, ``start``, ``length``,
    ``sequence_id`` and ``offset``; each token lies in one piece, and the pieces
    of a sequence follow each other without gaps. Every row has a token at least.
    """
    units = -(-window // STEP)
    rows = rows.select("row", "tokens", F.shiftright("row", 33).alias("chunk"))
    whole = F.floor(F.col("tokens") / window)
    full = running_total(rows.withColumn("whole", whole).where("whole > 0"), "whole", [], "chunk", ["row"], "before").select(
        "row", F.posexplode(F.sequence(F.lit(1), F.col("whole"))).alias("part", "_"), "before"
    ).select(
        "row", (F.col("part") * window).cast("long").alias("start"), F.lit(window).cast("long").alias("length"),
        ((F.col("before") + F.col("part")) * 3).alias("sequence_id"), F.lit(0).alias("place"),
    )

    rests = rows.withColumn("start", whole * window).withColumn("length", F.col("tokens") - F.col("start")).where("length > 0")
    rests = rests.withColumn("unit", F.ceil(F.col("length") / STEP)).withColumn("one", F.lit(1))
    histogram = {r["unit"]: r["count"] for r in rests.groupBy("unit").count().collect()}
    ranges, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for way, count in repeat_counts(histogram, units):
        for place, unit in enumerate(way):
            ranges.append((unit, used[unit], used[unit] + count, sequence, place))
            used[unit] += count
        sequence += count
    ranges = rows.sparkSession.createDataFrame(ranges, "unit long, low long, high long, first long, place int")
    ranked = written(running_total(rests, "one", ["unit"], "chunk", ["row"], "rank"), "ranked-rests")
    placed = ranked.join(F.broadcast(ranges), "unit").where("rank >= low and rank < high").select(
        "row", "start", "length", ((F.col("first") + F.col("rank") - F.col("low")) * 3 + 1).alias("sequence_id"), "place"
    )

    taken = F.broadcast(rows.sparkSession.createDataFrame([(u, n) for u, n in used.items()], "unit long, taken long"))
    over = running_total(ranked.join(taken, "unit").where("rank >= taken"), "length", [], "chunk", ["row"], "at")
    begin, end = F.greatest("at", F.col("window") * window), F.least(F.col("at") + F.col("length"), (F.col("window") + 1) * window)
    cut = over.withColumn(
        "window", F.explode(F.sequence(F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window)))
    ).select(
        "row", (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"),
        (F.col("window") * 3 + 2).alias("sequence_id"), (begin % window).cast("int").alias("place"),
    )
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pieces = full.withColumn("offset", F.lit(0).cast("long")).unionByName(
        placed.unionByName(cut).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )
    return pieces.drop("place")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as pieces of token sequences.

    Columns: ``doc_id``, ``start`` (its document's tokens before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends with
    ``end_id``; a null or empty text is that id alone. Repeated rows are packed
    as documents of their own.
    """
    rows = written(tokenized(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    ids = F.substring(F.col("ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pack(rows, window).join(rows, "row").select(
        "doc_id", "start", "length", ids.alias("ids"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
