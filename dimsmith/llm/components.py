"""Connected components of links, in a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.storage import written


def spanning_links(links: np.ndarray) -> np.ndarray:
    """A link from each node of ``links`` to the smallest node of its component; nothing for that node itself."""
    nodes, at = np.unique(links, return_inverse=True)
    at = at.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(at):
        low = np.minimum(root[at[:, 0]], root[at[:, 1]])
        before = root.copy()
        for side in (0, 1):
            np.minimum.at(root, root[at[:, side]], low)
            np.minimum.at(root, at[:, side], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[root[moved]]], 1)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (``a``, ``b``): the smallest node that links reach.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller ones, until only stars are left; chains shrink by a constant
    factor at least. Rounds are written to the shared folder.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        )
        links = written(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
