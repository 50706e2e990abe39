"""Hard negatives for contrastive training, found by angular triangle filtering.

For an anchor and one of its best rows of the same label (a positive), a hard
negative is a row of another label that scores nearly as well. Scores are inner
products of vectors in whole numbers.

The angles of all vectors to a few reference directions are stored with them.
If an anchor is at angle a to a direction and a row at angle b, the two are at
least |a - b| and at most a + b apart. That gives an interval of their cosine
and, multiplied by their norms, of their score. Rows lie in small blocks of
similar angles; a block is scored for an anchor only if its interval overlaps
the scores that are still wanted.

The anchors are taken in batches of bounded size. Each batch is sent to all
tasks, which read the stored blocks where they are; the rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import new_folder, written

DIRECTIONS = 16
SAMPLE = 4096
SORTED_AT_ONCE = 65_536
BLOCK = 256
ANCHORS_AT_ONCE = 10_000
EXACT = 2.0**52
BLOCK_COLUMNS = "size int, ids binary, rows binary, labels binary, asks binary, vectors binary, angles binary, norms binary"
KINDS = {"ids": np.int64, "rows": np.int64, "labels": np.int64, "asks": np.bool_, "vectors": np.int64, "angles": float, "norms": float}


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)


def whole_numbers(vectors: list, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, with zeros after the end of shorter vectors."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(out * scale).astype(np.int64)


def directions(vectors: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors that lie far apart: each next one is the vector with the greatest angle to those chosen."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, near = [], np.full(len(units), -np.inf)
    for _ in range(min(count, len(units))):
        chosen.append(units[near.argmin()])
        near = np.maximum(near, units @ chosen[-1])
    return np.array(chosen).reshape(-1, vectors.shape[1])


def angle_blocks(rows: DataFrame, to: np.ndarray, width: int, scale: int) -> DataFrame:
    """``rows`` in blocks of similar angles to the directions ``to``, each a row of packed columns."""

    def blocks(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, waiting = TaskContext.get().partitionId(), 0, []

        def packed() -> pa.RecordBatch:
            found = {k: np.concatenate([w[k] for w in waiting]) for k in waiting[0]}
            found["norms"] = np.linalg.norm(found["vectors"].astype(float), axis=1)
            cosines = found["vectors"] @ to.T / np.maximum(found["norms"], 1e-300)[:, None]
            found["angles"] = np.arccos(np.clip(cosines, -1, 1))
            nearest = found["angles"].argmin(axis=1)
            order = np.lexsort([found["angles"].min(axis=1), nearest])
            cuts = [order[i : i + BLOCK] for i in range(0, len(order), BLOCK)]
            return pa.RecordBatch.from_pylist([{"size": len(c)} | {k: found[k][c].tobytes() for k in KINDS} for c in cuts], schema)

        schema = pa.schema([("size", pa.int32()), *((k, pa.binary()) for k in KINDS)])
        for frame in frames:
            waiting.append({
                "ids": frame["vec_id"].to_numpy(zero_copy_only=False).astype(np.int64),
                "rows": (part << 40) + seen + np.arange(len(frame)),
                "labels": frame["label"].to_numpy(zero_copy_only=False).astype(np.int64),
                "asks": frame["asks"].to_numpy(zero_copy_only=False).astype(bool),
                "vectors": whole_numbers(frame["embedding"].to_numpy(zero_copy_only=False), width, scale),
            })
            seen += len(frame)
            if sum(len(w["ids"]) for w in waiting) >= SORTED_AT_ONCE:
                yield packed()
                waiting = []
        if seen and waiting:
            yield packed()

    return rows.mapInArrow(blocks, BLOCK_COLUMNS)


def unpacked(block: dict) -> dict[str, np.ndarray]:
    found = {k: np.frombuffer(block[k], kind) for k, kind in KINDS.items()}
    return found | {k: found[k].reshape(block["size"], -1) for k in ("vectors", "angles")}


def score_bounds(anchors: dict, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with any row of the block."""
    low, high = block["angles"].min(axis=0) - 1e-6, block["angles"].max(axis=0) + 1e-6
    own = anchors["angles"]
    nearest = np.maximum(np.maximum(own - high, low - own), 0).max(axis=1, initial=0)
    farthest = np.minimum(np.minimum(own + high, 2 * np.pi - own - low), np.pi).min(axis=1, initial=np.pi)
    norms = np.array([block["norms"].min(), block["norms"].max()]) * anchors["norms"][:, None]
    margin = norms[:, 1] * 1e-9 + 1
    return (norms * np.cos(farthest)[:, None]).min(axis=1) - margin, (norms * np.cos(nearest)[:, None]).max(axis=1) + margin


def scores(anchors: np.ndarray, rows: np.ndarray, greatest: float) -> np.ndarray:
    """Inner products in whole numbers; floating point is as exact below 2^52, and much faster."""
    return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64) if greatest < EXACT else anchors @ rows.T


class Best:
    """The ``count`` best rows of every window; a window's ``least`` is the score from which a row can still be among them."""

    def __init__(self, count: int, least: np.ndarray):
        self.count, self.least = count, least.copy()
        self.found, self.size = [np.empty((0, 4), np.int64)], 0

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        self.found.append(np.stack([window, score, ids, rows], 1))
        self.size += len(window)
        if self.size > 10 * self.count * len(self.least):
            self.trim()

    def trim(self) -> np.ndarray:
        found = np.concatenate(self.found)
        found = found[np.lexsort([found[:, 3], found[:, 2], -found[:, 1], found[:, 0]])]
        nth = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        last = found[nth == self.count - 1]
        self.least[last[:, 0]] = last[:, 1]
        self.found, self.size = [found[nth < self.count]], 0
        return self.found[0]


def search(blocks: DataFrame, anchors: dict, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` rows for each window of scores of each anchor, by score, then id.

    ``low`` and ``high`` have a row for each anchor and a column for each of its
    windows. Only rows of the anchor's label count, or only those of others; an
    anchor is never its own partner. Columns: ``anchor`` and ``window`` (their
    places in ``low``), ``score``, ``id`` and ``row``.
    """
    sent, windows = blocks.sparkSession.sparkContext.broadcast((anchors, low, high)), low.shape[1]

    def found(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = sent.value
        best = Best(count, low.ravel())
        for frame in frames:
            for block in map(unpacked, frame.to_pylist()):
                least, most = score_bounds(anchors, block)
                wanted = best.least.reshape(low.shape)
                asking = np.flatnonzero(((wanted <= most[:, None]) & (high >= least[:, None]) & (wanted <= high)).any(axis=1))
                if not len(asking):
                    continue
                got = scores(anchors["vectors"][asking], block["vectors"], anchors["norms"].max() * block["norms"].max())
                fits = (anchors["labels"][asking, None] == block["labels"]) == same_label
                fits &= anchors["rows"][asking, None] != block["rows"]
                for w in range(windows):
                    a, b = np.nonzero(fits & (got >= wanted[asking, w, None]) & (got <= high[asking, w, None]))
                    best.add(asking[a] * windows + w, got[a, b], block["ids"][b], block["rows"][b])
        out = best.trim().T
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (out[0] // windows, out[0] % windows, *out[1:])], ["anchor", "window", "score", "id", "row"])

    candidates = blocks.mapInArrow(found, "anchor long, window long, score long, id long, row long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def anchor_batches(blocks: DataFrame) -> Iterator[dict[str, np.ndarray]]:
    """The anchors among the rows of ``blocks``, about ``ANCHORS_AT_ONCE`` at a time."""

    def only_anchors(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = []
            for block in map(unpacked, frame.to_pylist()):
                if block["asks"].any():
                    rows.append({"size": int(block["asks"].sum())} | {k: x[block["asks"]].tobytes() for k, x in block.items()})
            yield pa.RecordBatch.from_pylist(rows, frame.schema)

    waiting, size = [], 0
    for block in blocks.mapInArrow(only_anchors, BLOCK_COLUMNS).toLocalIterator():
        waiting.append(unpacked(block.asDict()))
        size += block["size"]
        if size >= ANCHORS_AT_ONCE:
            yield {k: np.concatenate([w[k] for w in waiting]) for k in KINDS}
            waiting, size = [], 0
    if waiting:
        yield {k: np.concatenate([w[k] for w in waiting]) for k in KINDS}


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives among ``vectors`` (``vec_id``, ``embedding``, ``label``) for the rows where ``anchor`` holds.

    Components become ``floor(scale * x)``; scores must fit 64 bits. An
    anchor's positives are its ``positives`` best other rows of its label. For
    each, the result has the best ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of the positive's score. Higher scores come
    first, ties by smaller ``vec_id``.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Rows with a null label or vector, or
    a null or non-finite component, take no part. Shorter vectors count as if
    zeros followed. Rows that repeat an id are rows of their own. Other columns
    are left out. Without anchors, positives or negatives the result is empty.
    """
    spark = vectors.sparkSession
    asks = F.coalesce(anchor, F.lit(False)).alias("asks")
    rows = usable(vectors.select(F.coalesce("vec_id", F.lit(-(2**63))).alias("vec_id"), "embedding", "label", asks))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = whole_numbers([r[0] for r in rows.select("embedding").limit(SAMPLE).collect()], width, scale)
    blocks = written(angle_blocks(rows, directions(sample), width, scale), "angle-blocks")

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = new_folder(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(folder)
    for batch in anchor_batches(blocks):
        shape, ends = (len(batch["ids"]), positives), np.iinfo(np.int64)
        every = np.full((len(batch["ids"]), 1), ends.min), np.full((len(batch["ids"]), 1), ends.max)
        best = search(blocks, batch, *every, True, positives).toPandas()
        at = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        least, most = np.full(shape, 1), np.full(shape, 0)  # no score is wanted where there is no positive
        least[at] = [-(-s * low // 100) for s in best["score"].tolist()]
        most[at] = [s * high // 100 for s in best["score"].tolist()]
        known = spark.createDataFrame(pd.DataFrame({
            "anchor": best["anchor"], "window": best["rank"].astype("int64") - 1, "anchor_id": batch["ids"][at[0]],
            "positive_id": best["id"], "positive_score": best["score"],
        }), "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        found = search(blocks, batch, least, most, False, negatives).join(F.broadcast(known), ["anchor", "window"])
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
