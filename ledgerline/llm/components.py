"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions by links a-b.

    Tasks use it to pass on one link per linked row in place of all pairs.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every id in ``links(a, b)``.

    The component is the smallest id reachable. Each pass hangs an id's larger
    neighbours, then its smaller ones, under its smallest neighbour, until only
    stars are left. A hub's links are combined before they are shuffled, and
    its rows are an ordinary join, which adaptive execution splits. Links with
    a null end and links of an id to itself add nothing.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(
            larger.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                    .alias("link"))
            .select("link.*").where("a <> b").distinct(), "links")
