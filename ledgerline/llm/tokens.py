"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents, small_frames

# The split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
LONG_TEXT = 1 << 16

# The last white space before a visible character always starts a new match of
# the split pattern, whatever stands before it. A long run of white space is one
# match but for that last character; the pattern's look-ahead would exhaust the
# matcher's stack on it. Python counts \x1c-\x1f as white space, Unicode doesn't.
_SAFE_CUT = re.compile(r"[ \n](?=\S)")
_LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{1024,}")


def local_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.lru_cache(maxsize=4)
def _encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={})


def _cut(text: str, size: int) -> Iterator[tuple[str, bool]]:
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()], False
        start = cut.start()
    yield text[start:], False


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[tuple[str, bool]]:
    """Cut a long text where its parts encode to the same ids as the whole.

    Each part comes with whether it is a single match of the split pattern.
    """
    start = 0
    for run in _LONG_RUN.finditer(text) if len(text) > size else ():
        end = run.end() - (run.end() < len(text))
        yield from _cut(text[start:run.start()], size)
        yield text[run.start():end], True
        start = end
    yield from _cut(text[start:], size)


def encode_texts(docs: DataFrame, rank_file: str,
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every ``text``: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    form in which training jobs map token files. Special tokens are ordinary
    text. A null or empty text has no ids. Repeated rows are encoded each.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_match, single = _encoding(ranks.value, pattern), _encoding(ranks.value, "(?s).+")
        for batch in small_frames(batches):
            ids = [np.concatenate([
                np.array((single if whole else by_match).encode_ordinary(part), dtype="<u4")
                for part, whole in safe_parts(text)]) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "n_tokens": [len(x) for x in ids],
                                "token_ids": [x.tobytes() for x in ids]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id long, n_tokens long, token_ids binary")


def decode_tokens(tokens: DataFrame, rank_file: str,
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``text_bytes``, the raw bytes behind ``token_ids``.

    Ids may end inside a character, so the bytes are not forced into a string.
    """
    with open(rank_file, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks.value, pattern)
        for batch in small_frames(batches):
            yield batch.assign(text_bytes=[
                encoding.decode_bytes(np.frombuffer(x, dtype="<u4").tolist())
                for x in batch["token_ids"]])

    return tokens.select("doc_id", "n_tokens", "token_ids").mapInPandas(
        decode, "doc_id long, n_tokens long, token_ids binary, text_bytes binary")


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes
    they decode to, for comparing corpora and checking the round trip."""
    rank_file = local_rank_file()
    decoded = decode_tokens(encode_texts(documents(spark, folder), rank_file), rank_file)
    return decoded.select("doc_id", "n_tokens",
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text_bytes", 256).alias("decoded_sha256"))
