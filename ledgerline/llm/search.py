"""Exact top-k search by inner product with block-at-a-time pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.sources.tables import source_scan

TOP = 10
BLOCK = 128          # vectors in a block, which is pruned or scored as a whole
SHARD = 8192         # vectors whose blocks one task searches
SECTION = 262_144    # vectors whose blocks' limits one task compares with queries
QUERIES = 4096       # queries that one task answers
ORDER_SIGNS = 12     # leading components whose signs order the vectors

_NONE = np.iinfo(np.int64).min


def finite(vector: str) -> Column:
    """True unless the vector is null or holds a null or non-finite component."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def merge_top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, ~scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def highest_scores(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block, a score that no vector of the block exceeds.

    ``high`` and ``low`` hold the largest and smallest components of each block;
    the bound sums the largest product that each component could give. It is
    infinite where doubles might not hold every sum exactly.
    """
    reach = np.prod([np.abs(x.astype(float)).max(initial=0)
                     for x in (queries, np.concatenate([high, low]))])
    if reach * max(1, queries.shape[1]) >= 2.0 ** 53:
        return np.full((len(queries), len(high)), np.inf)
    queries = queries.astype(float)
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
                  blocks: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and ids of each query over blocks of ``(ids, vectors)``.

    Each query takes its blocks by falling bound and stops when a bound is below
    its k-th score so far; ``floors`` are k-th scores known beforehand. Missing
    places hold the least integer.
    """
    bounds = highest_scores(queries, np.array([rows.max(axis=0) for _, rows in blocks]),
                            np.array([rows.min(axis=0) for _, rows in blocks]))
    if np.isfinite(bounds).all():
        queries = queries.astype(float)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), _NONE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    live = np.arange(len(queries))
    for step in range(len(blocks)):
        block = order[live, step]
        kth = np.maximum(best[live, -1].astype(float), floors[live].astype(float))
        going = bounds[live, block] >= kth
        live, block = live[going], block[going]
        for b in np.unique(block):
            here = live[block == b]
            ids, rows = blocks[b]
            scores = (queries[here] @ rows.T.astype(queries.dtype)).astype(np.int64)
            scores[ids[None, :] == query_ids[here, None]] = _NONE
            best[here], best_ids[here] = merge_top(
                np.hstack([best[here], scores]),
                np.hstack([best_ids[here], np.broadcast_to(ids, scores.shape)]), k)
    return best, best_ids


def _pack(rows: np.ndarray) -> bytes:
    """Integers in the fewest bytes each that hold them all."""
    widest = min(int(rows.min(initial=0)), -int(rows.max(initial=0)) - 1)
    return rows.astype(np.min_scalar_type(widest)).tobytes()


def _unpack(packed: bytes, count: int, size: int) -> np.ndarray:
    width = len(packed) // max(1, count * size) or 1
    return np.frombuffer(packed, dtype=f"i{width}").astype(np.int64).reshape(count, size)


def _longs(parts: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=np.int64)


def _queries(group: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = [_unpack(q, n, size) for q, n in zip(group["queries"], group["asked"])]
    return np.concatenate(vectors), _longs(group["query_ids"]), _longs(group["floors"])


_BLOCKS = ("block long, n int, asked int, n_before long, asked_before long, ids binary,"
           "rows binary, limits binary, query_ids binary, queries binary, floors binary")


def _build_blocks(size: int, every: int, k: int, block: int):
    """Pack consecutive vectors into blocks, with the queries among them."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_before = asked_before = 0
        for batch in batches:
            out = []
            for start in range(0, len(batch), block):
                part = batch.iloc[start:start + block]
                ids = part["vec_id"].to_numpy(dtype=np.int64)
                rows = np.zeros((len(part), size), dtype=np.int64)
                for i, vector in enumerate(part["vector"]):
                    rows[i, :len(vector)] = vector
                asked = ids % every == 0
                floors = np.full(asked.sum(), _NONE)
                if len(ids) > k:  # a query's k-th score in its own block is a start
                    floors = search_blocks(rows[asked], ids[asked], floors, [(ids, rows)],
                                           k)[0][:, -1]
                limits = np.array([rows.max(axis=0), rows.min(axis=0)])
                out.append((ids[0], len(ids), len(floors), n_before, asked_before,
                            ids.tobytes(), _pack(rows), _pack(limits),
                            ids[asked].tobytes(), _pack(rows[asked]), floors.tobytes()))
                n_before += len(ids)
                asked_before += len(floors)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in _BLOCKS.split(",")])
    return build


def vector_blocks(vectors: DataFrame, size: int, every: int, k: int) -> DataFrame:
    """Blocks of similar vectors, each with its shard and its queries' group.

    Vectors are ordered by the signs of their first components. Shards and groups
    are runs of that order, so both hold similar vectors and neither outgrows a
    task. The table of starts has one row per partition.
    """
    signs = F.aggregate(F.slice("vector", 1, ORDER_SIGNS), F.lit(0),
                        lambda code, x: code * 2 + (x > 0).cast("int"))
    blocks = stored(
        vectors.withColumn("signs", signs).repartitionByRange("signs", "vec_id")
        .sortWithinPartitions("signs", "vec_id").select("vec_id", "vector")
        .mapInPandas(_build_blocks(size, every, k, BLOCK), _BLOCKS)
        .withColumn("part", F.spark_partition_id()), "blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("part").agg(F.sum("n").alias("n"), F.sum("asked").alias("a")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_start"),
        F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("asked_start"))

    def run_of(start: str, before: str, length: int) -> Column:
        return F.floor((F.col(start) + F.col(before)) / length).cast("int")

    return blocks.join(F.broadcast(starts), "part").select(
        "*", run_of("n_start", "n_before", SHARD).alias("shard"),
        run_of("n_start", "n_before", SECTION).alias("section"),
        run_of("asked_start", "asked_before", QUERIES).alias("group"))


def blocks_to_search(blocks: DataFrame, size: int) -> DataFrame:
    """``group, shard, block``: the blocks that could improve a group's results.

    Only the blocks' limits travel to the queries, and a block is left out when no
    query of the group could reach its floor there.
    """
    sections, groups = blocks.agg(F.max("section"), F.max("group")).first()

    def numbers(last: int | None) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(last or 0)))

    limits = blocks.select("section", numbers(groups).alias("group"), "shard", "block", "limits")
    asking = blocks.where("asked > 0").select(
        numbers(sections).alias("section"), "group", "asked", "query_ids", "queries", "floors")

    def choose(group: pd.DataFrame, section: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(section):
            return pd.DataFrame({"group": [], "shard": [], "block": []}, dtype=np.int64)
        queries, _, floors = _queries(group, size)
        high, low = np.array([_unpack(x, 2, size) for x in section["limits"]]).swapaxes(0, 1)
        reached = (highest_scores(queries, high, low) >= floors[:, None]).any(axis=0)
        return section.loc[reached, ["group", "shard", "block"]]

    return asking.groupBy("section", "group").cogroup(
        limits.groupBy("section", "group")).applyInPandas(
            choose, "group int, shard int, block long")


def top_scores(vectors: DataFrame, every: int, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best matches of chosen vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. Queries
    are the rows whose id is divisible by ``every``; candidates are all rows
    with another id. Scores are integer inner products, ties go to the smaller
    id, and a query with fewer than ``k`` candidates gets them all. Of rows
    that repeat an id the smallest vector counts; short vectors are padded
    with zeros.

    Groups of similar queries first choose blocks by their limits; only chosen
    blocks are sent to a group. A task searches one shard for one group, so no
    side has to fit a machine.
    """
    single = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = vector_blocks(single, size, every, k)
    chosen = stored(blocks_to_search(blocks, size), "chosen_blocks")
    searched = blocks.select("block", "n", "ids", "rows").join(chosen, "block")
    visited = chosen.select("group", F.col("shard").alias("shard")).distinct()
    asking = blocks.where("asked > 0").select(
        "group", "asked", "query_ids", "queries", "floors").join(visited, "group")

    def search(group: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        queries, ids, floors = _queries(group, size)
        scores, found = search_blocks(
            queries, ids, floors,
            [(np.frombuffer(i, dtype=np.int64), _unpack(rows, n, size))
             for i, rows, n in zip(shard["ids"], shard["rows"], shard["n"])], k)
        keep = (scores >= floors[:, None]) & (scores > _NONE)
        return pd.DataFrame({"query_id": np.repeat(ids, keep.sum(axis=1)),
                             "vec_id": found[keep], "score": scores[keep]})

    matches = asking.groupBy("shard", "group").cogroup(
        searched.groupBy("shard", "group")).applyInPandas(
            search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = source_scan(spark, folder, "embeddings").where(finite("embedding"))
    return top_scores(table.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")), every=100)
