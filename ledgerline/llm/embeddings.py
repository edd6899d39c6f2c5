"""Near-duplicate embeddings by learned binary codes and multi-index tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_roots
from ledgerline.llm.search import finite
from ledgerline.llm.tables import share_of, stored
from ledgerline.sources.tables import source_scan

COSINE = 0.9
RECALL = 0.95     # share of pairs just at the least cosine that the tables must retrieve
SAMPLE = 10_000   # about so many vectors teach the rotations
BUCKET = 128      # vectors that share a table's key, on average
PART = 512        # vectors of one bucket that a task compares with as many others
ROTATIONS = 1000  # before learning gives up with an error


def learn_rotation(vectors: np.ndarray, rounds: int, rng: np.random.Generator) -> np.ndarray:
    """Iterative quantisation of centred vectors: principal axes, then the
    rotation that brings them closest to the corners of a cube."""
    axes = np.linalg.eigh(vectors.T @ vectors)[1]
    turned = vectors @ axes
    rotation = np.linalg.qr(rng.standard_normal(axes.shape))[0]
    for _ in range(rounds):
        corners = np.where(turned @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(turned.T @ corners)
        rotation = left @ right
    return axes @ rotation


@dataclass(frozen=True)
class HammingTables:
    """Code bits of a vector and how they are cut into the tables' keys."""

    mean: np.ndarray
    planes: np.ndarray  # a column per bit
    bits: int           # per key

    def keys(self, units: np.ndarray) -> np.ndarray:
        code = ((units - self.mean) @ self.planes > 0).reshape(len(units), -1, self.bits)
        return code @ (1 << np.arange(self.bits, dtype=np.int64))


def learn_tables(sample: np.ndarray, total: int, cosine: float, recall: float) -> HammingTables:
    """Tables whose buckets keep their size as the input grows.

    Keys get a bit more each time the input doubles. Rotations are learned from
    one half of the sample. Pairs that have exactly the least cosine are made
    from the other half, and rotations are added until enough of these pairs
    share a key in some table.
    """
    rng = np.random.default_rng(11)
    taught, held_out = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    mean = taught.mean(axis=0)
    bits = max(1, round(np.log2(max(total, 2) / BUCKET)))
    away = rng.standard_normal(held_out.shape)
    away -= (away * held_out).sum(axis=1, keepdims=True) * held_out
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = cosine * held_out + np.sqrt(1 - cosine ** 2) * away
    planes = np.zeros((sample.shape[1], 0))
    found = np.zeros(len(held_out), dtype=bool)
    done = 0  # planes whose tables are counted in what was found
    for _ in range(ROTATIONS):
        planes = np.hstack([planes, learn_rotation(taught - mean, 30, rng)])
        while planes.shape[1] - done >= bits:
            table = HammingTables(mean, planes[:, done:done + bits], bits)
            found |= (table.keys(held_out) == table.keys(partners))[:, 0]
            done += bits
            if found.mean() >= recall:
                return HammingTables(mean, planes[:, :done], bits)
    raise ValueError(f"{done // bits} tables find {found.mean():.3f} of the pairs at cosine "
                     f"{cosine}, not {recall}; ask for less recall or a higher cosine")


def _units(vectors: pd.Series, size: int) -> np.ndarray:
    rows = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(cosine: float, size: int):
    """Links within one bucket, or between two parts of a large one.

    Each pair counts in the first table that brings it together. Returned are
    the weight of each vector's links and one link that leads to its group.
    """

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, first, second = key[0], key[2], key[3]
        units, part = _units(rows["vector"], size), rows["part"].to_numpy()
        codes = np.vstack(rows["keys"].to_numpy())
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        a, b = np.nonzero(units[left] @ units[right].T >= cosine)
        a, b = left[a], right[b]
        new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        if first == second:
            new &= a < b
        a, b = a[new], b[new]
        copies = rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, ids = local_roots(len(rows), a, b), rows["id"].to_numpy()
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64),
                             "root": ids[root[some]]})
    return compare


def near_embeddings(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL,
                    sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors link when their cosine, in double precision, is at least
    ``cosine``; every reported link is checked, and the tables are sized so
    that at least ``recall`` of the pairs at that limit are found, and more of
    the closer ones. ``component_id`` is the smallest id reachable, and a row
    is ``kept`` if that is its own. Null, zero and non-finite vectors link with
    nothing. Equal vectors are compared once for all of them, and repeated rows
    count like other copies. Short vectors are padded with zeros.

    The rotations are learned from about ``sample`` vectors; all vectors are
    indexed. A bucket with many vectors is cut into parts that are compared in
    separate tasks.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    classes = stored(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    total, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    own = F.col("vec_id").alias("component_id")
    if total < 1:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), own,
                              F.lit(True).alias("kept"))
    drawn = classes.where(share_of("id", min(1.0, sample / total))).select("embedding").toPandas()
    if not len(drawn):
        drawn = classes.select("embedding").limit(1).toPandas()
    tables = learn_tables(_units(drawn["embedding"], size), total, cosine, recall)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["keys"] = list(tables.keys(_units(batch["vector"], size)))
            yield batch

    kind = classes.schema["embedding"].dataType.simpleString()
    indexed = stored(classes.select("id", "copies", F.col("embedding").alias("vector")).mapInPandas(
        index, f"id long, copies long, vector {kind}, keys array<long>"), "codes")
    entries = indexed.select("*", F.posexplode("keys").alias("table", "key"))
    large = entries.groupBy("table", "key").count().where(F.col("count") > PART).select(
        "table", "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    placed = entries.join(large, ["table", "key"], "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = stored(placed.withColumn("first", F.least("part", "other")).withColumn(
        "second", F.greatest("part", "other")).drop("other", "parts").groupBy(
        "table", "key", "first", "second").applyInPandas(
        _compare(cosine, size), "id long, links long, root long"), "links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(linked, "id", "left").join(parts, "id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return vectors.select("vec_id", "embedding").join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_embeddings(source_scan(spark, folder, "embeddings"))
