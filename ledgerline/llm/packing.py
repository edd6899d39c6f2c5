"""Packing of documents into training batches with optimal length buckets."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.llm.tables import documents, stored
from ledgerline.llm.tokens import encode_texts, local_rank_file

CONTEXT = 4096            # tokens of the longest sequence
BUCKETS = 16
BATCH_TOKENS = 1 << 16    # tokens of a batch, padding included
SLICE_BATCHES = 16        # batches that one task numbers together


def token_count(text: str) -> Column:
    """Words and punctuation marks of a text; null reads as empty."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")),
                          F.lit(r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]"))


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket limits with the least padding, by dynamic programming.

    ``lengths`` are distinct and rising. ``least[j]`` is the least padded size
    of all sequences up to the j-th length; each pass allows one bucket more.
    """
    below = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    least = np.concatenate([[0.0], lengths * below[1:]])
    choices = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cut = np.zeros(len(lengths) + 1, dtype=int)
        better = least.copy()
        for j in range(1, len(lengths) + 1):
            sizes = least[:j] + lengths[j - 1] * (below[j] - below[:j])
            cut[j] = sizes.argmin()
            better[j] = sizes[cut[j]]
        least = better
        choices.append(cut)
    limits, j = [], len(lengths)
    for cut in reversed(choices):
        limits.append(int(lengths[j - 1]))
        j = cut[j]
        if not j:
            break
    else:
        limits.append(int(lengths[j - 1]))
    return limits[::-1]


def pack(docs: DataFrame, length: Column, context: int = CONTEXT, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: ``doc_id, first_token, n_tokens, bucket, batch``.

    A document longer than ``context`` becomes several sequences, so every
    token is in exactly one; a document without tokens is a sequence of length
    0, and so is one of unknown length. Sequences are padded to the limit of
    their ``bucket``, and a ``batch`` holds as many of one bucket as
    ``batch_tokens`` allow, or one if the bucket is longer than that.

    The histogram has at most ``context + 1`` lengths, whatever the corpus. A
    bucket is numbered in slices of a bounded number of batches, each leaving
    one batch partly filled, so a common length does not end up in one task.
    """
    sized = docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("size"))
    pieces = F.greatest(F.ceil(F.col("size") / context), F.lit(1))
    sequences = stored(
        sized.select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))
                     .alias("piece"))
        .select("doc_id", (F.col("piece") * context).alias("first_token"),
                F.least(F.lit(context), F.col("size") - F.col("piece") * context)
                .cast("int").alias("n_tokens")), "sequences")
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    limits = bucket_lengths(lengths, counts, buckets) if len(lengths) else [context]

    def by_bucket(value) -> Column:
        """The value for the bucket whose limit is the first to hold the sequence."""
        return reduce(lambda rest, i: F.when(F.col("n_tokens") <= limits[i], value(i))
                      .otherwise(rest), range(len(limits) - 2, -1, -1), F.lit(value(-1)))

    per_batch = [max(1, batch_tokens // max(limit, 1)) for limit in limits]
    ends = np.searchsorted(lengths, limits, side="right")
    rows = np.diff(np.concatenate([[0], np.cumsum(counts)[ends - 1]])) if len(lengths) else [0]
    slices = [int(-(-n // (SLICE_BATCHES * size))) or 1 for n, size in zip(rows, per_batch)]
    spread = F.xxhash64("doc_id", "first_token")
    placed = sequences.select("*", by_bucket(lambda i: limits[i]).alias("bucket"),
                              F.pmod(spread, by_bucket(lambda i: slices[i])).alias("slice"))
    number = F.row_number().over(
        Window.partitionBy("bucket", "slice").orderBy(spread, "doc_id", "first_token"))
    batch = F.floor((number - 1) / by_bucket(lambda i: per_batch[i]))
    return placed.select("doc_id", "first_token", "n_tokens", "bucket", F.concat_ws(
        "-", *[c.cast("string") for c in (F.col("bucket"), F.col("slice"), batch)]).alias("batch"))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_documents(spark, documents(spark, folder), folder)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training batches of the given documents, by the lengths of their token ids."""
    return pack(encode_texts(docs, local_rank_file()), F.col("n_tokens"))
