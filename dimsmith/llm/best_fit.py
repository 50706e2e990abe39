"""Packing documents into sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, as each document attends to itself alone). Pieces are taken
from the longest to the shortest. Each goes to the sequence that it leaves with
the smallest weighted norm of what remains of the three, among those that have
room for it in all of them; where none has, a new sequence opens.

Pieces of one length are alike, and so are sequences with the same contents. So
the choice is made once for all of them, from the number of pieces of each
length, which is bounded by the window. A chosen sequence stays the best choice
for the next piece of the same length, since its norm has only become smaller;
it takes as many as it has room for. The choices then tell each piece its place
by its rank among the pieces of its length. Only the counts by length and the
choices pass through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimsmith.llm.storage import written
from dimsmith.llm.tokens import byte_vocabulary

WEIGHTS = (1.0, 0.001, 0.001)
TEXTS_AT_ONCE = 500
LONG_TEXT = 100_000
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer whose vocabulary is in the order of its merges.

    Special tokens that a text spells out get their own ids. Texts of over
    ``LONG_TEXT`` characters, which may hold one endless word, go to the slower
    library, whose time doesn't grow with the square of a word's length.
    """

    def __init__(self, path: str):
        self.slow = Tokenizer.from_file(path)
        ranks, special = byte_vocabulary(path)
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@cache
def encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process."""
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Token ids of every row's text, with ``end_id`` last, in pieces of ``longest`` tokens; the first may be shorter.

    Columns: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids``
    (binary, little-endian unsigned 32-bit), ``part`` (of the input) and ``nth``
    (how many pieces of this length come before it in its part).
    """

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(longest + 1, np.int64)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = frame.slice(at, TEXTS_AT_ONCE)
                of, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(rows["text"].to_pylist()):
                    tokens = np.append(encoder(tokenizer).encode(text or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(tokens) % longest or longest, len(tokens) + 1, longest)]
                    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
                        of.append(i), piece.append(k), start.append(low), length.append(high - low)
                        ids.append(tokens[low:high].tobytes())
                length = np.array(length)
                nth = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=longest + 1)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(of), pa.int32()),
                     pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(batches, columns)


def fill(counts: dict[int, int], limits: tuple[int, int, int], weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The choices for ``counts`` pieces of each length, under ``limits`` on tokens, documents and attention cost.

    Each row is a run of pieces of one length: ``length``, ``low`` (the rank
    of its first piece), ``first`` (its first sequence), ``each`` (pieces in
    each sequence) and ``offset`` (tokens already there). Rows are in order of
    ``length`` and ``low``.
    """
    limits = np.array(limits)
    scale = np.array(weights) / limits.astype(float) ** 2
    room = np.empty((0, 3), np.int64)  # what remains in each group of equal sequences
    size, first = [], []  # the group's number of sequences, and its first one
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, low, left = np.array([length, 1, length * length]), 0, counts[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits")
        while left:
            after = room - need
            fits = np.flatnonzero((after >= 0).all(axis=1))
            if len(fits):
                group = fits[np.argmin((after[fits].astype(float) ** 2 * scale).sum(axis=1))]
            else:
                group, new = len(size), -(-left // int((limits // need).min()))
                room = np.vstack([room, limits])
                size.append(new), first.append(opened)
                opened += new
            each = int((room[group] // need).min())
            chosen = min(size[group], left // each)
            if not chosen:
                each, chosen = left, 1
            runs.append((length, low, first[group], each, limits[0] - room[group, 0]))
            if chosen < size[group]:  # the others stay as they are
                room = np.vstack([room, room[group]])
                size.append(size[group] - chosen), first.append(first[group] + chosen)
                size[group] = chosen
            room[group] -= each * need
            low, left = low + each * chosen, left - each * chosen
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def place(pieces: DataFrame, runs: np.ndarray) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` and a ``rank`` among those of this length."""
    keys = (runs[:, 0] << 43) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def places(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(keys, (length << 43) + rank, "right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * length})

    return pieces.withColumn("_place", places("length", "rank")).select("*", "_place.*").drop("_place", "rank")


def best_fit_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, max_documents: int | None = None,
    max_attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS,
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as pieces of sequences of at most ``window`` tokens.

    A sequence holds at most ``max_documents`` pieces with squared lengths of
    at most ``max_attention`` in sum; by default the window alone limits it.
    ``weights`` are those of tokens, documents and attention cost in the norm.
    Only documents longer than a sequence can take are cut.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0. A null
    or empty text is ``end_id`` alone. Repeated rows are packed as documents of
    their own; other columns are left out. No document gives no piece.
    """
    limits = (window, max_documents or window, max_attention or window * window)
    pieces = written(token_pieces(docs, tokenizer, end_id, min(window, isqrt(limits[2]))), "token-pieces")
    lengths = written(pieces.groupBy("part", "length").count(), "piece-lengths")
    counts = {r["length"]: r["pieces"] for r in lengths.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lengths.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = place(ranked, fill(counts, limits, weights))
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 tokens, with a checksum of its ids."""
    pieces = best_fit_sequences(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer(), end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
