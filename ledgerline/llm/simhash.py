"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_roots
from ledgerline.llm.tables import documents, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
SPLIT_BITS = 6         # bits by which an overfull trie node is descended at once
NODE_LIMIT = 1000      # fingerprints that one task joins under one pair of nodes

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; one without words has the fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    hashes = np.fromiter(map(_hash, shingles), dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row; the 64 bits are read as a signed long."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(text, words_per_shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "bits": np.array(bits, dtype=np.uint64).view(np.int64)})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scan, "doc_id long, bits long")


def trie_pairs(codes: np.ndarray, left: tuple[np.ndarray, np.ndarray],
               right: tuple[np.ndarray, np.ndarray], spent: np.ndarray,
               budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of code pairs that differ in at most ``budget`` bits.

    ``left`` and ``right`` are trie nodes given as ranges of ``codes``, which
    are sorted and distinct within a node; a node may be paired with itself.
    ``spent`` counts the bits in which two nodes' codes differ so far. All node
    pairs descend together, one bit at a time; those over the budget, and nodes
    left alone with themselves, are dropped.
    """
    (a0, a1), (b0, b1) = left, right
    for shift in range(BITS - 1, -1, -1):
        ones = np.r_[0, np.cumsum((codes >> np.uint64(shift) & np.uint64(1)).astype(np.int64))]
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        crossed = a0 != b0  # a node with itself has one mixed pair of children, not two
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in (
            (a0, a_mid, a0, a_mid[crossed]), (a_mid, a1, a_mid, a1[crossed]),
            (b0, b_mid, b_mid, b0[crossed]), (b_mid, b1, b1, b_mid[crossed]),
            (spent, spent, spent + 1, spent[crossed] + 1)))
        keep = (spent <= budget) & (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = (x[keep] for x in (a0, a1, b0, b1, spent))
    return a0, b0


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no node is cut in two."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = batch["node"].searchsorted(batch["node"].iloc[-1]) if len(batch) else 0
        if last:
            yield batch.iloc[:last].reset_index(drop=True)
        rest = batch.iloc[last:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _join_nodes(budget: int):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_nodes(batches):
            codes = batch["code"].to_numpy().view(np.uint64)
            order = np.lexsort((codes, batch["side"], batch["node"]))
            batch, codes = batch.iloc[order], codes[order]
            node, side = batch["node"].to_numpy(), batch["side"].to_numpy()
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            ends = np.r_[starts[1:], len(node)]
            seconds = np.r_[0, np.cumsum(side)]
            middle = ends - (seconds[ends] - seconds[starts])
            own = ~batch["mixed"].to_numpy()[starts]  # a node joined with itself
            a, b = trie_pairs(codes, (starts, np.where(own, ends, middle)),
                              (np.where(own, starts, middle), ends),
                              batch["spent"].to_numpy()[starts].astype(np.int64), budget)
            ids = batch["id"].to_numpy()
            root = local_roots(len(ids), a, b)
            linked = root != np.arange(len(ids))
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})
    return join


def _descend(nodes: DataFrame, budget: int) -> DataFrame:
    """Replace each pair of nodes by the pairs of their children within budget.

    A child is named by the next bits of its codes. Codes of one side meet the
    other side's codes that differ from them by a mask of few bits; a pair is
    named by its left child and that mask.
    """
    masks = [m for m in range(1 << SPLIT_BITS) if m.bit_count() <= budget]
    head = F.shiftrightunsigned("code", BITS - SPLIT_BITS)
    other = head.bitwiseXOR(F.col("mask"))
    left = F.when(F.col("mixed"), F.when(F.col("side") == 0, head).otherwise(other)).otherwise(
        F.least(head, other))
    return (nodes
            .withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
            .withColumn("spent", (F.col("spent") + F.bit_count("mask")).cast("int"))
            .where(F.col("spent") <= budget)
            .select(F.concat_ws(".", "node", left.cast("string"), F.col("mask").cast("string"))
                    .alias("node"),
                    F.when(F.col("mixed"), F.col("side")).otherwise(
                        (head > other).cast("int")).alias("side"),
                    (F.col("mixed") | (F.col("mask") != 0)).alias("mixed"),
                    "spent", F.shiftleft("code", SPLIT_BITS).alias("code"), "id"))


def _bits(low: int, high: int) -> Column:
    """The bits from ``low`` up to ``high``, counted from the highest, as a number."""
    if low == high:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.shiftleft("bits", low), BITS - (high - low))


def link_fingerprints(prints: DataFrame, budget: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all ids whose fingerprints are close.

    ``prints`` has distinct ``bits`` with an ``id`` each. Fingerprints within
    ``budget`` bits agree in one of ``budget + 1`` segments, so each enters one
    trie per segment with that segment on top, and the nodes below an equal
    segment are joined with themselves. Where many fingerprints share a
    segment, the node is descended by whole steps in Spark until every pair of
    nodes is small enough for one task; none are left out.
    """
    edges = [BITS * k // (budget + 1) for k in range(budget + 2)]
    tops = [F.struct(F.concat_ws(":", F.lit(str(k)), _bits(low, high).cast("string")).alias("node"),
                     F.shiftleft(_bits(high, BITS), high).bitwiseOR(
                         F.shiftleft(_bits(0, low), high - low)).alias("code"))
            for k, (low, high) in enumerate(zip(edges, edges[1:]))]
    nodes = stored(
        prints.select("id", F.explode(F.array(*tops)).alias("top")).select(
            "top.node", F.lit(0).alias("side"), F.lit(False).alias("mixed"),
            F.lit(0).alias("spent"), "top.code", "id"), "trie")
    links = None
    for _ in range(BITS // SPLIT_BITS):
        large = nodes.groupBy("node").count().where(F.col("count") > NODE_LIMIT).select("node")
        small = nodes.join(large, "node", "left_anti")
        found = (small.repartition("node").sortWithinPartitions("node")
                 .mapInPandas(_join_nodes(budget), "a long, b long"))
        found = stored(found, "near")
        links = found if links is None else links.union(found)
        rest = nodes.join(large, "node", "left_semi")
        if rest.isEmpty():
            break
        nodes = stored(_descend(rest, budget), "trie")
    return links


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, bits, component_id`` for every document.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; the component is the smallest id reachable by links. Copies share a
    fingerprint and are joined once for all of them. Documents without words
    have the fingerprint zero and link like any other. Repeated rows stay, and
    a row without an id has a component only through its fingerprint.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "classes")
    parts = connected_components(
        link_fingerprints(classes.where("id IS NOT NULL"), max_distance))
    named = classes.join(parts, "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text are one document. Rows without an id
    cannot be told apart by it and stay, once for each text.
    """
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
