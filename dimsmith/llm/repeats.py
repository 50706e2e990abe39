"""Removes long passages that occur more than once in a corpus.

The texts are parsed into phrases at places that a rolling hash of their bytes
triggers, so that a repeated passage is cut alike wherever it stands. The
dictionary of phrases, each with the text that follows it, then settles most of
the corpus at once:

* A phrase whose following text is found once only begins no repeated passage.
* If a phrase is found again together with all that its passages cover, each of
  its positions begins one.
* Only phrases at the edge of a repeat are left. Their passages are compared one
  by one.

Equal strings have equal hashes and so meet by grouping. Groups are counted, not
gathered, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.storage import written

LENGTH = 400
REACH = 128
SEGMENT = 2**20


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def phrases(data: bytes, length: int = LENGTH, reach: int = REACH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first start, last start, trigger) of the phrases of ``data``, a segment at a time.

    Each passage of ``length`` bytes belongs to the place with the smallest
    hash among its first ``reach`` ones, the first of equals. That depends on
    the passage alone. Starts with the same place are a phrase.
    """
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = data[begin : begin + SEGMENT + length - 1]
        count = len(part) - length + 1
        places = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, np.uint8), 8)[: count + reach - 1]
        rolled = np.ascontiguousarray(places).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
        ranked = (rolled >> np.uint64(32) << np.uint64(32)) | np.arange(len(rolled), dtype=np.uint64)
        blocks = np.append(ranked, np.full(-len(ranked) % reach, 2**64 - 1, np.uint64)).reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1 :][:count]
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        place = (np.minimum(ahead, behind) & np.uint64(2**32 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        yield first + begin, np.append(first[1:], count) - 1 + begin, place[first] + begin


def _gathered(parts: Iterator[tuple], names: list[str], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Joins small groups of column arrays into frames of at least ``rows`` rows, and the rest."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))


def _identity() -> Column:
    """Names a row by its id and text; rows that share both are alike in all that is found here."""
    return F.xxhash64("doc_id", "text")


def _parsed(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """The phrases of all ``texts`` (``row``, ``text``): hashes of what follows each trigger and of all that the phrase's passages cover."""

    def found(frame: pd.DataFrame) -> Iterator[tuple]:
        for row, text in zip(frame["row"], frame["text"]):
            data = (text or "").encode("utf-8", "surrogatepass")
            for first, last, place in phrases(data, length, reach):
                after = [_hash(data[p : p + length - reach + 1]) for p in place.tolist()]
                whole = [_hash(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                yield np.full(len(first), row), np.array(after), np.array(whole), first, last

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from _gathered(found(frame), ["row", "after", "whole", "first", "last"])

    return texts.mapInPandas(batches, "row long, after long, whole long, first int, last int")


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """The hash of every passage that starts within ``edges`` of a text."""

    def found(frame: pd.DataFrame) -> Iterator[tuple]:
        for row, text, edges in zip(frame["row"], frame["text"], frame["edges"]):
            data = text.encode("utf-8", "surrogatepass")
            starts = [p for e in edges for p in range(e["first"], e["last"] + 1)]
            yield np.full(len(starts), row), np.array([_hash(data[p : p + length]) for p in starts]), np.array(starts)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from _gathered(found(frame), ["row", "passage", "first"])

    return texts.select("row", "text", "edges").mapInPandas(batches, "row long, passage long, first int")


def repeated_starts(docs: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """Where passages of ``length`` bytes start that also start elsewhere in ``docs``: ``row``, ``first`` and ``last`` start."""
    texts = docs.select(_identity().alias("row"), "text")
    parsed = written(_parsed(texts.where(F.octet_length("text") >= length), length, reach), "phrases")
    again = parsed.groupBy("after").count().where("count > 1").select("after")
    known = written(parsed.join(again, "after", "left_semi"), "repeated-phrases")
    entry = F.min(F.struct("row", "first", "last")).alias("at")
    dictionary = written(known.groupBy("after", "whole").agg(F.count("*").alias("uses"), entry), "dictionary")
    once = dictionary.where("uses = 1")
    edges = once.unionByName(dictionary.where("uses > 1").join(once.select("after").distinct(), "after", "left_semi"))
    edges = edges.groupBy("at.row").agg(F.collect_list(F.struct("at.first", "at.last")).alias("edges"))
    passages = written(_passages(texts.dropDuplicates(["row"]).join(edges, "row"), length), "edge-passages")
    found = passages.groupBy("passage").count().where("count > 1").select("passage")
    return known.join(dictionary.where("uses > 1").select("whole"), "whole", "left_semi").select("row", "first", "last").unionByName(
        passages.join(found, "passage", "left_semi").select("row", "first", F.col("first").alias("last"))
    )


def removed_spans(starts: list, length: int) -> list[tuple[int, int]]:
    """Byte ranges that the passages at ``starts`` cover, joined where they touch."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges) and ``kept`` (the bytes left) of every row of ``docs``.

    A byte goes if any string of ``length`` bytes that covers it also starts
    anywhere else, in the same text too. Texts are compared as UTF-8 and as they
    came; a null text is empty. Of repeated rows, each is the other's repeat.
    """
    starts = repeated_starts(docs, length, reach).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    texts = docs.select("doc_id", "text", _identity().alias("row")).join(starts, "row", "left")

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, found in zip(frame["doc_id"], frame["text"], frame["starts"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                spans = removed_spans([] if found is None else list(found), length)
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": frame["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "starts").mapInPandas(
        batches, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in repeated passages of 400 bytes, and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
