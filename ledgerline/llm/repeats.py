"""Removal of passages that a corpus holds more than once, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_frames, stored
from ledgerline.sources.tables import source_scan

WINDOW = 400    # bytes that must be equal
BLOCK = 100     # bytes of a window's first digit
STRETCH = 16    # neighbouring windows that the second digit decides on together
PIECE = 1 << 16  # windows whose digits are computed at once

_PLACES = np.uint64((1 << 18) - 1)  # low bits that hold a block's place within a piece
_BASE = 0x9E3779B97F4A7C15
_ROW = ["row_a", "row_b"]
_RUN = [*_ROW, "run"]  # a run is named by its first window
_DIVIDED = ("row_a long, row_b long, run int, first int, last int, at int, block long, digit long,"
            "body long")


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, dtype=np.uint64)]).cumprod(
        dtype=np.uint64)


_UP = _powers(_BASE, PIECE + WINDOW)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE + WINDOW)


def first_digits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first digit of every window of at most ``PIECE`` windows.

    It is the hash of the block within the window whose hash is smallest, the
    first of equal ones. Returned are where that block starts and the hash.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(
        (data + np.uint64(1)) * _UP[:len(data)], dtype=np.uint64)])
    blocks = (sums[BLOCK:] - sums[:-BLOCK]) * _DOWN[:len(data) - BLOCK + 1]
    blocks = (blocks ^ (blocks >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = blocks & ~_PLACES | np.arange(len(blocks), dtype=np.uint64)
    inside, span = WINDOW - BLOCK + 1, 1
    while 2 * span <= inside:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - inside + span], least[inside - span:])
    places = (least & _PLACES).astype(np.int64)
    return places, blocks[places]


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share a block, over texts in a row.

    Returned are each run's text, the places there of its first and last
    window and of the block, the block's hash, and one of all bytes that the
    run's windows cover.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, dtype=np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    none = np.zeros(0, dtype=np.int64)
    starts, places, digits = [none], [none], [none.view(np.uint64)]
    for low in range(0, len(data) - WINDOW + 1, PIECE):
        at, blocks = first_digits(data[low:low + PIECE + WINDOW - 1])
        edges = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(at))]
        own = np.union1d(np.flatnonzero(np.diff(at, prepend=-1)), edges - low)
        starts.append(own + low)
        places.append(at[own] + low)
        digits.append(blocks[own])
    first, at, block = map(np.concatenate, (starts, places, digits))
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(data)) - 1, offsets[text + 1] - WINDOW)
    whole = last >= first
    first, last, at, text, block = (x[whole] for x in (first, last, at, text, block))
    view = memoryview(joined)
    body = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                        zip(first.tolist(), (last + WINDOW).tolist())), np.uint64, len(first))
    start = offsets[text]
    return text, first - start, last - start, at - start, block.view(np.int64), body.view(np.int64)


def _scan_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in small_frames(batches):
        text, *found = runs(batch["data"].tolist())
        yield pd.DataFrame({name: batch[name].to_numpy()[text] for name in _ROW}
                           | dict(zip(["first", "last", "at", "block", "body"], found)))


def _divide(width: int):
    """Cut runs into stretches of ``width`` windows, counted from their block.

    A stretch's digit is the hash of what its windows have in common, or would
    have if none of them were cut off; its body is all that they cover.
    """
    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_frames(batches):
            out = []
            for row in batch.itertuples(index=False):
                view = memoryview(row.data)
                for k in range((row.at - row.last) // width, (row.at - row.first) // width + 1):
                    high = row.at - k * width - row.first  # the last window of a whole stretch
                    low = high - width + 1
                    a, b = max(low, 0), min(high, row.last - row.first)
                    out.append((row.row_a, row.row_b, row.run, row.first + a, row.first + b, row.at,
                                row.block, xxhash.xxh3_64_intdigest(view[high:low + WINDOW]),
                                xxhash.xxh3_64_intdigest(view[a:b + WINDOW], high - b)))
            frame = pd.DataFrame(out, columns=[*_RUN, "first", "last", "at", "block", "digit", "body"])
            yield frame.astype({"digit": "uint64", "body": "uint64"}).astype(
                {"digit": "int64", "body": "int64"})
    return divide


def _radix_pass(found: DataFrame, digits: list[str]) -> tuple[DataFrame, DataFrame]:
    """What repeats for certain, and what the next digit must decide.

    Stretches that are alone with their digits drop out. Where all that share
    them have the same body, or several do, all of their windows repeat. One
    stretch of every body goes on if there are several bodies.
    """
    groups = found.groupBy(*digits).agg(
        F.count("*").alias("n"), (F.min("body") != F.max("body")).alias("mixed"))
    # Once written, a join can split the digits that very many stretches share.
    groups = stored(groups.where("n > 1").drop("n"), "groups")
    shared = stored(found.join(groups, digits), "shared")
    mixed = shared.where("mixed")
    bodies = stored(mixed.groupBy(*digits, "body").agg(
        F.count("*").alias("n"), F.min(F.struct(*_RUN, "first", "last", "at")).alias("one")), "bodies")
    repeated = shared.where("NOT mixed").select(*shared.columns).union(mixed.join(
        bodies.where("n > 1").select(*digits, "body"), [*digits, "body"], "left_semi").select(
        *shared.columns))
    return (repeated.select(*_ROW, "first", (F.col("last") + WINDOW).alias("stop")),
            bodies.select("one.*", "block"))


def _with_bytes(stretches: DataFrame, texts: DataFrame, keys: list[str], start: Column) -> DataFrame:
    """Stretches with the bytes that their windows cover; ``data`` starts at ``start``."""
    return stretches.join(texts.select(*keys, "data"), keys).withColumn("data", F.substring(
        "data", F.col("first") - start + 1, F.col("last") - F.col("first") + WINDOW))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without its spans, which may overlap."""
    for batch in small_frames(batches):
        out = []
        for doc_id, data, first, stop in zip(batch["doc_id"], batch["data"], batch["first"],
                                             batch["stop"]):
            removed, n_spans, kept, at = 0, 0, hashlib.sha256(), 0
            if first is not None:
                order = np.argsort(first)
                first, reach = first[order], np.maximum.accumulate(stop[order])
                new = np.append(True, first[1:] > reach[:-1])
                ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
                for a, b in zip(first[new].tolist(), ends.tolist()):
                    kept.update(data[at:a])
                    at, removed, n_spans = b, removed + b - a, n_spans + 1
            kept.update(data[at:])
            out.append((doc_id, len(data), removed, n_spans, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``doc_id, text``.

    Texts are read as UTF-8 bytes, a null one as empty. Every byte goes that
    lies in a string of ``WINDOW`` bytes which also starts elsewhere in any text,
    the same one included; repeated rows are copies of each other. Nothing
    that repeats keeps a first copy. ``n_spans`` counts the removed stretches.

    All windows are put in order by radix passes that start at the most
    significant digit and never look beyond the window's length. Only windows
    that still have company go on to the next digit; a group that is equal in
    all of them is a repeated string. The digits are chosen so that few rows
    travel: the first is the window's least block of ``BLOCK`` bytes, which
    some hundred neighbouring windows share, the second what ``STRETCH``
    neighbours have in common, and the third the window itself.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text.alias("data")).withColumns({
        "row_a": F.xxhash64(F.lit(1), "doc_id", "data"),
        "row_b": F.xxhash64(F.lit(2), "doc_id", "data")})
    found = stored(rows.where(F.octet_length("data") >= WINDOW).mapInPandas(
        _scan_runs, "row_a long, row_b long, first int, last int, at int, block long, body long"),
        "runs").withColumn("run", F.col("first"))
    repeated, open_runs = _radix_pass(found, ["block"])
    open_runs = stored(_with_bytes(open_runs, rows, _ROW, F.lit(0)), "open")
    for width in (STRETCH, 1):
        divided = stored(open_runs.mapInPandas(_divide(width), _DIVIDED), "divided")
        more, rest = _radix_pass(divided, ["block", "digit"])
        repeated = repeated.union(more)
        open_runs = _with_bytes(rest, open_runs, _RUN, F.col("run"))
    spans = repeated.groupBy(*_ROW).agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    return rows.join(spans, _ROW, "left").select(
        "doc_id", "data", F.col("spans")["first"].alias("first"),
        F.col("spans")["stop"].alias("stop")).mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that repeat."""
    return without_repeats(source_scan(spark, folder, "documents"))
