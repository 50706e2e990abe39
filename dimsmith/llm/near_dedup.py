"""Near-duplicate texts by SimHash, linked through vantage-point trees.

A text's fingerprint sums up the hashes of its word shingles in 64 bits; texts
that share most shingles differ in few bits. Every pair of fingerprints within
``max_bits`` is found:

* If two fingerprints differ in at most 4 bits, then one of their four 16-bit
  quarters differs in at most one. So each quarter is searched on its own, with
  a radius of one bit, which prunes far more than four bits of 64 would.
* A vantage-point tree divides a quarter's values by their Hamming distance to
  vantage points. Its leaves are shards. A fingerprint lives in one shard and
  also visits each shard that its radius reaches by the triangle inequality.
* Where too many fingerprints share a quarter's value for one shard, they are
  divided again by each of the other quarters, as two of them within 4 bits are
  also close in one of those.
* A shard goes on dividing its fingerprints and visitors in the same way until
  few are left, and compares these in full.

A shard returns links that connect what is connected, not all pairs of a group,
so thousands of near copies cost thousands of links. Equal fingerprints are
collapsed before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.components import connected, spanning_links
from dimsmith.llm.sieve import bitmap, free_name, sifted
from dimsmith.llm.storage import written

SHARD_SIZE = 4096
LEAF_SIZE = 64
SAMPLE = 20_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if it is set in over half of the shingles' hashes.

    Words are what ASCII white space separates, A-Z in lower case. A shingle is
    ``shingle`` words joined by spaces, repeats included, or all words if there
    are fewer. A text without words, or a null one, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[len(words) - n :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        votes += np.unpackbits(hashes[i : i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _text_hash() -> Column:
    """Tells rows with the same ``doc_id`` and other texts apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, shingle) for t in frame.pop("text")], np.uint64)
            yield frame.assign(print=prints.view(np.int64))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _text_hash().alias("text_hash"), "text").mapInPandas(batches, f"doc_id {kind}, text_hash long, print long")


def distance(a: np.ndarray, b: np.ndarray | np.uint64, mask: np.uint64) -> np.ndarray:
    """Differing bits within ``mask``."""
    return np.bitwise_count((a ^ b) & mask).astype(np.int64)


def parted(width: int, count: int) -> list[np.uint64]:
    """Masks of ``count`` stretches of a fingerprint, of ``width`` bits each; the last has what is left."""
    masks = [np.uint64(((1 << width) - 1) << (width * k)) for k in range(count - 1)]
    return [*masks, np.uint64(2**64 - (1 << width * (count - 1)))]


class VantageTree:
    """Divides points by distance to vantage points, down to leaves of about ``leaf`` points.

    Points within ``max_bits`` of each other differ in at most ``max_bits // n``
    bits in one of ``n`` ``masks``, so each mask has a tree of its own. Points
    alike in a mask that are too many for a leaf go on to trees of the others.
    A node is (vantage point, radius, near child, far child, mask, reach), a
    list of trees that all get the points, or the number of a leaf. ``leaves``
    has the mask and reach of each.
    """

    def __init__(self, points: np.ndarray, masks: list[np.uint64], leaf: float, max_bits: int):
        self.max_bits, self.leaf, self.leaves = max_bits, leaf, []
        self.root = self._trees(points, masks)

    def _trees(self, points: np.ndarray, masks: list[np.uint64]) -> list:
        reach = self.max_bits // len(masks)
        return [self._grow(points[np.argsort(points & m, kind="stable")], m, reach, [o for o in masks if o != m]) for m in masks]

    def _grow(self, points: np.ndarray, mask: np.uint64, reach: int, others: list[np.uint64]):
        split = division(points, mask) if len(points) > self.leaf else None
        if split is None:
            if len(points) > self.leaf and others:
                return self._trees(points, others)
            self.leaves.append((mask, reach))
            return len(self.leaves) - 1
        vantage, radius, away = split
        near, far = (self._grow(points[side], mask, reach, others) for side in (away <= radius, away > radius))
        return vantage, radius, near, far, mask, reach

    def visits(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(leaf, indexes of the points that have something of it within reach, which of these live in it)."""
        stack = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while stack:
            node, at, home = stack.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at, home
            elif isinstance(node, list):
                stack.extend((tree, at, home) for tree in node)
            else:
                vantage, radius, near, far, mask, reach = node
                away = distance(points[at], vantage, mask)
                for child, inside, close in ((near, away <= radius, away - reach <= radius), (far, away > radius, away + reach > radius)):
                    stack.append((child, at[close], (home & inside)[close]))


def division(points: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point, a radius that puts points on both sides, and all distances; None if all are alike."""
    for vantage in (points[0], points[len(points) // 2]):
        away = distance(points, vantage, mask)
        low, high = int(away.min()), int(away.max())
        if low < high:
            return vantage, min(int(np.median(away)), high - 1), away
    return None


def shard_links(home: np.ndarray, visitors: np.ndarray, mask: np.uint64, reach: int, max_bits: int) -> np.ndarray:
    """Links (two columns) that connect the home points and visitors within ``max_bits`` of one another."""
    everything, found = np.uint64(2**64 - 1), []
    stack = [(home, visitors, mask, reach)]
    while stack:
        inside, near, mask, reach = stack.pop()
        if not len(inside) or not len(near):
            continue
        split = division(inside, mask) if len(inside) > LEAF_SIZE else None
        if split is None and len(inside) > LEAF_SIZE and mask != everything:
            stack.append((inside, near, everything, max_bits))
        elif split is None:
            found.append(_compare(inside, near, max_bits))
        else:
            vantage, radius, away = split
            others = distance(near, vantage, mask)
            stack.append((inside[away <= radius], near[others - reach <= radius], mask, reach))
            stack.append((inside[away > radius], near[others + reach > radius], mask, reach))
    links = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
    return spanning_links(links)


def _compare(home: np.ndarray, visitors: np.ndarray, max_bits: int) -> np.ndarray:
    """Compares all in full, in blocks; each visitor is linked to its first match, and these matches to each other."""
    found = []
    for i in range(0, len(home), LEAF_SIZE):
        block = home[i : i + LEAF_SIZE]
        for j in range(0, len(visitors), 65_536):
            near = visitors[j : j + 65_536]
            match = np.bitwise_count(block[:, None] ^ near[None, :]) <= max_bits
            at = np.flatnonzero(match.any(0))
            first = match[:, at].argmax(0)
            found.append(np.stack([near[at], block[first]], 1))
            row, column = np.nonzero(match[:, at])
            pairs = np.unique(row * LEAF_SIZE + first[column])
            found.append(np.stack([block[pairs // LEAF_SIZE], block[pairs % LEAF_SIZE]], 1))
    links = np.concatenate(found)
    return links[links[:, 0] != links[:, 1]]


def print_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``print`` that connect all within ``max_bits`` bits.

    The trees' vantage points come from a sample of about ``SAMPLE`` prints;
    the sample decides how even the shards are, not what is found.
    """
    count = prints.count()
    sample = prints.sample(min(1.0, SAMPLE / max(count, 1)), seed=1).limit(2 * SAMPLE).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    parts = 4 if max_bits >= 4 else max_bits + 1
    leaf = max(8.0, len(sample) * SHARD_SIZE / max(count, 1))
    tree = VantageTree(sample, parted(64 // parts, parts), leaf, max_bits)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["print"].to_numpy(np.int64).view(np.uint64)
            for shard, at, home in tree.visits(points):
                yield pd.DataFrame({"shard": shard, "print": points[at].view(np.int64), "home": home})

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        points, home = frame["print"].to_numpy(np.int64).view(np.uint64), frame["home"].to_numpy(bool)
        links = shard_links(points[home], points, *tree.leaves[int(key[0])], max_bits)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    routed = prints.mapInPandas(route, "shard long, print long, home boolean")
    return routed.groupBy("shard").applyInPandas(search, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``fingerprints`` with ``first``: ``doc_id`` and ``text_hash`` of the row that comes first in its group."""
    prints = written(fingerprints(docs, shingle), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = written(prints.groupBy("print").agg(F.min(row).alias("first")), "distinct-fingerprints")
    roots = connected(print_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root").join(smallest, "root").select("print", "first"), "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row: the smallest ``doc_id`` that links reach.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits.
    Repeated rows share a component; a null ``doc_id`` counts as larger than others.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "print", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest ``doc_id``. All columns are kept.

    Rows with the same ``doc_id`` and unlike texts are judged each on its own.
    Of rows that repeat both, one stays.
    """
    groups = written(_grouped(docs, shingle, max_bits), "near-copies")
    stays = F.expr("doc_id <=> first.doc_id and text_hash = first.text_hash")
    own, text = free_name(docs, "id"), free_name(docs, "text_hash")
    key = [F.col("doc_id").alias(own), F.col("text_hash").alias(text)]
    gone = written(groups.where(~stays).select(*key).distinct(), "dropped-near-copies")
    again = groups.where(stays).groupBy(*key).count().where("count > 1").drop("count")
    bits = bitmap(gone.unionByName(again), F.xxhash64(own))
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (_text_hash() == F.col(text))
    left = sifted(docs, F.xxhash64("doc_id"), bits, True).join(gone, same, "left_anti")
    if not again.isEmpty():
        once = left.join(again, same, "left_semi").withColumn(text, _text_hash()).dropDuplicates(["doc_id", text]).drop(text)
        left = left.join(again, same, "left_anti").unionByName(once)
    return sifted(docs, F.xxhash64("doc_id"), bits, False).unionByName(left)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document among its near copies."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
