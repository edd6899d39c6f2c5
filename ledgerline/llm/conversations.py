"""A trie of conversation prefixes, as caches of shared prompts need it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.operators.scans import mixed, running, total
from ledgerline.sources.tables import source_scan

FAMILY = 5         # conversations that may start with the turns of the first of them
MOST_SHARED = 8    # turns at most that they take over from it
ID_BITS = 16       # ids that differ only below these bits are listed together

KEY = ["depth", "a", "b"]  # a node: how many turns, and 128 bits that stand for them


def _shared_turns(conv_id: Column) -> Column:
    """How many turns a conversation takes over from the first of its family."""
    return F.crc32(conv_id.cast("string").cast("binary")) % (MOST_SHARED + 1)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, code_a, code_b, bytes`` of every turn, counted from 1.

    A turn's role and text become two hashes here and travel no further. Turns
    without a number come first; those that share one follow by role and text,
    of which the first 64 characters and then a hash decide.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.left(text, F.lit(64)).alias("start"), F.xxhash64(F.lit(1), role, text).alias("code_a"),
        F.xxhash64(F.lit(2), role, text).alias("code_b"),
        F.octet_length(text).cast("long").alias("bytes"))
    return running(turns, "conv_id", ["turn"], {"depth": total(F.lit(1).cast("long"))},
                   ties=["role", "start", "code_a"]).select(
        "conv_id", "depth", "code_a", "code_b", "bytes")


def branched(turns: DataFrame) -> DataFrame:
    """Numbered turns after each conversation took over its family's first turns.

    The first ``h`` turns are those of the family's first conversation, fewer if
    it has fewer and none if it is missing; the conversation's own turns follow
    from the one after its ``h``-th.
    """
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    shared = _shared_turns(F.col("conv_id"))
    heads = turns.where((F.col("conv_id") == family) & (F.col("depth") <= MOST_SHARED))
    members = turns.where("depth = 1").select("conv_id", family.alias("family"),
                                              shared.alias("shared"))
    taken = members.join(heads.withColumnRenamed("conv_id", "family"), "family").where(
        F.col("depth") <= F.col("shared"))
    lengths = heads.groupBy(F.col("conv_id").alias("family")).agg(F.count("*").alias("length"))
    own = turns.where(F.col("depth") > shared).withColumn("family", family).join(
        lengths, "family", "left").withColumn(
        "depth", F.col("depth") - shared + F.least(shared, F.coalesce("length", F.lit(0))))
    return taken.select(*turns.columns).union(own.select(*turns.columns))


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of the ids of each node, whose parts come sorted, one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in batch[[*KEY, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def end_lists(whole: DataFrame) -> DataFrame:
    """Per node, the digest of the ids in ``whole(conv_id, depth, a, b)`` in rising order.

    Neighbouring ids are joined into parts first, so that the task that digests
    a node's parts in order reads few rows, one at a time.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = whole.groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(ids, ",").alias("ids"))
    return (parts.repartition(*KEY).sortWithinPartitions(*KEY, "part")
            .mapInPandas(_listed, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, with what sharing it would save.

    ``turns`` has ``conv_id, depth, code_a, code_b, bytes`` with depths from 1 on;
    ``conv_ids`` also names the conversations without turns, which are members
    of the root alone. Returned per node: ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of all turns in its subtree that a cache would not
    read again) and ``ends_sha256`` (of the ids that end here). Without
    conversations there is no node.

    Equal conversations are collapsed into one weighted sequence before any node
    is counted, so copies cost one row each. A node is owned by its smallest
    member, which also owns all nodes below it on its own path. The bytes of
    the distinct nodes below a node are therefore sums along single sequences,
    and no subtree is ever gathered.
    """
    term_a, term_b = F.xxhash64("depth", "code_a"), F.xxhash64("depth", "code_b")
    prefixes = stored(
        running(turns, "conv_id", ["depth"], {"a": mixed(term_a), "b": mixed(term_b),
                                              "upto": total(F.col("bytes"))})
        .select("conv_id", *KEY, (F.col("upto") - F.col("bytes")).alias("before"), "bytes",
                F.col("a").bitwiseXOR(term_a).alias("up_a"),
                F.col("b").bitwiseXOR(term_b).alias("up_b")), "prefixes")
    zero = F.lit(0).cast("long")
    last = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = prefixes.join(last, ["conv_id", "depth"]).select(
        "conv_id", *KEY, (F.col("before") + F.col("bytes")).alias("size"))
    whole = stored(ends.union(conv_ids.select("conv_id", zero, zero, zero, zero).join(
        last, "conv_id", "left_anti")), "whole")

    sequences = whole.groupBy(*KEY).agg(F.count("*").alias("weight"),
                                        F.min("conv_id").alias("conv_id"),
                                        F.max("size").alias("size"))
    single = prefixes.join(sequences.select("conv_id"), "conv_id", "left_semi")
    inner = single.select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                          F.col("up_b").alias("b")).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").withColumn("leaf", F.lit(1))
    sequences = stored(leaves.union(sequences.join(inner, KEY, "left_semi").withColumn(
        "leaf", F.lit(0))), "sequences").select("conv_id", "weight", "size", "leaf")
    paths = single.union(sequences.select("conv_id", *[zero] * 5, *[F.lit(None)] * 2))
    paths = stored(paths.join(sequences, "conv_id"), "paths")

    nodes = stored(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"), F.max("before").alias("before"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")), "nodes")
    owned = nodes.where("depth > 0").groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    rest = F.col("size") - F.col("before")  # bytes from this node's last turn to the sequence's end
    distinct = F.col("size") - F.greatest("before", F.coalesce("owned_from", "size"))
    saved = paths.join(owned, "conv_id", "left").groupBy(*KEY).agg(
        F.sum(F.col("weight") * rest - distinct).alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
        F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"),
                           F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, KEY).join(children, KEY, "left").join(end_lists(whole), KEY, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
                    .alias("ends_sha256")))


def conversation_trie_job(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations after they took over their family's turns."""
    turns = stored(numbered_turns(source_scan(spark, folder, "conversations")), "turns")
    return prefix_trie(branched(turns), turns.where("depth = 1").select("conv_id"))
