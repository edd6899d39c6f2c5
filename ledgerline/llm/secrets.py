"""Secrets in texts, also below URL, Unicode, base64 and compressed encodings."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents

# Kinds in their reporting order; a match must be long enough in the named group.
KINDS: dict[str, tuple[re.Pattern[str], int, int]] = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
PIECE = 1 << 22    # bytes of an unpacked archive that are read at once
OVERLAP = 1 << 16  # bytes that such pieces share, so that nothing shorter is cut in two

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end
Piece = tuple[int, int, str, bool]  # start, end, what it decodes to, whether it surely was encoded

# A percent sign that was encoded again and again is unwrapped in one step: the
# layers between hold nothing new. The same goes for a backslash.
_PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\(?:u005[cC])*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}|U[0-9A-Fa-f]{8}"
                     r"|u\{[0-9A-Fa-f]+\})|%(?:25)*u[0-9A-Fa-f]{4})+")
_ESCAPED = re.compile(r"(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})|U([0-9A-Fa-f]{8})"
                      r"|u\{([0-9A-Fa-f]+)\})(?=[\\%]|$)")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
_LINE = re.compile(r"[^\r\n]+")
_PART = re.compile(r"(?:^|(?<=[/_-]))(?=[^/_-])")
_WIDE = re.compile(rb"(?:[^\0]\0){4,}|(?:\0[^\0]){4,}")  # Latin letters in UTF-16
HEAD = 64  # characters of a base64 passage that tell whether it holds text
CHUNK = 1 << 16  # characters of an archive in base64 that are decoded at once, a multiple of 4
_UNPACKERS: tuple[tuple[bytes, Callable], ...] = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
    (b"\x78", zlib.decompressobj),
    (b"BZh", bz2.BZ2Decompressor),
    (b"\xfd7zXZ", lzma.LZMADecompressor),
)
_BROKEN = (zlib.error, lzma.LZMAError, OSError, EOFError, ValueError)


def scan(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that are long enough."""
    return [(m.start(), kind, m.end())
            for kind, (pattern, group, least) in enumerate(KINDS.values())
            for m in pattern.finditer(text) if len(m[group]) >= least]


def _text(data: bytes) -> str:
    """UTF-8 or UTF-16 text, also between bytes that are neither."""
    return _WIDE.sub(lambda m: m[0].replace(b"\0", b""), data).decode("utf-8", "replace")


def _readable(text: str) -> bool:
    return bool(text) and "\ufffd" not in text and all(
        c.isprintable() or c in "\t\r\n" for c in text)


def _from_percent(passage: str) -> list[Piece]:
    data = unquote_to_bytes(re.sub("%(?:25)+(?=[0-9A-Fa-f]{2})", "%", passage))
    return [(0, len(passage), _text(data), True)]


def _from_escapes(passage: str) -> list[Piece]:
    codes = (int(m[1] or m[2] or m[3] or m[4], 16) for m in _ESCAPED.finditer(passage))
    text = "".join(chr(c) if c < 0x110000 else "\ufffd" for c in codes)
    return [(0, len(passage), text.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"), True)]


def _bytes(run: str) -> bytes:
    """What a run of base64 holds, without a last character that is one too many."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[:len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _opener(data: bytes, bare: bool = False) -> Callable | None:
    """What unpacks data that starts like an archive; its end may be missing.

    Deflated data without a header has no mark of its own. Where ``bare`` allows
    it, it counts if it is no text itself and unpacks to text.
    """
    make = next((make for magic, make in _UNPACKERS if data.startswith(magic)), None)
    try:
        if make is not None:
            return make if make().decompress(data, HEAD) is not None else None
        if not bare or _readable(_text(data[:HEAD]).rstrip("\ufffd")):
            return None
        text = _text(zlib.decompressobj(-15).decompress(data, HEAD)).rstrip("\ufffd")
        return (lambda: zlib.decompressobj(-15)) if len(text) > 8 and _readable(text) else None
    except _BROKEN:
        return None


def _unpack_members(make: Callable, chunks: Iterator[bytes]) -> Iterator[bytes]:
    """What an archive holds, also in members that follow the first, as far as it is whole."""
    tool = make()
    for chunk in chunks:
        while True:
            try:
                out = tool.decompress(chunk, PIECE)
            except _BROKEN:
                return
            if out:
                yield out
            if tool.eof:
                chunk = tool.unused_data
                again = _opener(chunk) if chunk else None
                if again is None:
                    return
                tool = again()
                continue
            chunk = getattr(tool, "unconsumed_tail", b"")
            if not chunk and len(out) < PIECE and getattr(tool, "needs_input", True):
                break


def _below_archives(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The data below any compressed layers, in chunks."""
    seen = set()
    while True:
        head = next(chunks, b"")
        chunks = chain([head], chunks)
        make = _opener(head, bare=not seen)
        digest = hashlib.sha256(head).digest()
        if make is None or digest in seen:  # some archives hold themselves
            return chunks
        seen.add(digest)
        chunks = _unpack_members(make, chunks)


def _pieces(chunks: Iterator[bytes]) -> Iterator[str]:
    """The chunks' text in pieces of bounded size that overlap."""
    held, fresh = b"", False
    for chunk in chunks:
        held, fresh = held + chunk, True
        if len(held) >= PIECE:
            yield _text(held)
            held, fresh = held[-OVERLAP:], False
    if fresh:
        yield _text(held)


def _from_run(run: str) -> Iterator[Piece]:
    """Text behind one run of base64, which may follow the parts of a path.

    Where no part starts like text or an archive, the run may be plain words, or
    hold text among other bytes. It is then decoded from each of the four
    characters at which a group can start.
    """
    for m in _PART.finditer(run):
        start = m.start()
        if len(run) - start < 16:
            break
        head = _bytes(run[start:start + HEAD])
        if _opener(head, bare=not start) is not None:
            texts = _pieces(_below_archives(_bytes(run[k:k + CHUNK])
                                            for k in range(start, len(run), CHUNK)))
            first, second = next(texts, ""), next(texts, None)
            sure = second is None and (not start or _readable(first))
            if first:
                yield start, len(run), first, sure
            if second is not None:
                yield from ((start, len(run), text, False) for text in chain([second], texts))
            if sure and first:
                return
        if _readable(_text(head).rstrip("\ufffd")):
            yield start, len(run), _text(_bytes(run[start:])), True
            return
    yield from ((0, len(run), _text(_bytes(run[k:])), False) for k in range(4))


def _from_base64(passage: str) -> Iterator[Piece]:
    """Text behind base64 and any compressed layers below it.

    Lines are joined as an encoder has wrapped them. The last may be a word that
    merely follows. Where the whole makes no text, each line is also tried alone.
    """
    lines = [m.span() for m in _LINE.finditer(passage)]
    for stop in dict.fromkeys((len(lines), max(2, len(lines) - 1))) if len(lines) > 1 else ():
        end = lines[stop - 1][1]
        found = _from_run("".join(passage[a:b] for a, b in lines[:stop]))
        start, _, text, sure = next(found)
        sure = sure and _readable(text)
        yield start if sure else 0, end, text, sure
        if sure:
            lines = lines[stop:]
            break
        yield from ((0, end, text, False) for _, _, text, _ in found)
    for a, b in lines:
        if b - a >= 16:
            yield from ((a + start, a + stop, text, sure)
                        for start, stop, text, sure in _from_run(passage[a:b]))


DECODERS = ((_PERCENT, _from_percent), (_ESCAPE, _from_escapes), (_BASE64, _from_base64))


def _unwrap(text: str, starts: np.ndarray, ends: np.ndarray, pattern: re.Pattern[str],
            decode: Callable[[str], Iterable[Piece]], known: set[bytes]
            ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The next layers: every passage of one encoding decoded in its place, and
    apart from the text what comes of passages that may not have been encoded.

    ``starts`` and ``ends`` hold where in the original text each character
    comes from. A decoded character comes from its whole passage. ``known`` are
    digests of the readings so far; each is followed once for each passage.
    """
    def layer(parts: list) -> tuple[str, np.ndarray, np.ndarray]:
        if len(parts) == 1:
            return parts[0]
        return "".join(p[0] for p in parts), *(np.concatenate([p[k] for p in parts]) for k in (1, 2))

    inside, apart, at = [], [], 0
    for m in pattern.finditer(text):
        for a, b, decoded, sure in decode(m[0]):
            a, b = a + m.start(), b + m.start()
            if not decoded or decoded == text[a:b]:
                continue
            start, end = starts[a], ends[b - 1]
            if not sure:
                digest = hashlib.sha256(f"{start}:{end}:{decoded}".encode(
                    "utf-8", "surrogatepass")).digest()
                if digest in known:
                    continue
                known.add(digest)
                decoded += "\0"  # keeps what lies apart from running together
            # The place is the same for all characters and takes no memory for each.
            part = decoded, np.broadcast_to(start, len(decoded)), np.broadcast_to(end, len(decoded))
            if sure:
                inside += (text[at:a], starts[at:a], ends[at:a]), part
                at = b
            elif len(decoded) > OVERLAP:
                yield part  # one piece of a large archive at a time
            else:
                apart.append(part)
    if inside:
        yield layer([*inside, (text[at:], starts[at:], ends[at:])])
    if apart:
        yield layer(apart)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in the text itself, and those with the ones in its decoded layers.

    Each layer is scanned, then unwrapped by every decoder. The worklist holds
    what is left to unwrap of the layers above, so that a large archive is read
    piece by piece. A layer that was seen before is not entered again, and the
    work ends when nothing new appears. A secret found below an encoding is
    given the span of the encoded passage in the original text.
    """
    def below(layer: tuple[str, np.ndarray, np.ndarray]) -> Iterator:
        return chain.from_iterable(_unwrap(*layer, pattern, decode, known)
                                   for pattern, decode in DECODERS)

    base = scan(text)
    found, seen, known = set(base), {_digest(text)}, set()
    work = []
    if any(p.search(text) for p, _ in DECODERS):
        places = np.arange(len(text) + 1)
        work.append(below((text, places[:-1], places[1:])))
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (digest := _digest(layer[0])) not in seen:
            seen.add(digest)
            found |= {(int(layer[1][a]), kind, int(layer[2][b - 1])) for a, kind, b in scan(layer[0])}
            work.append(below(layer))
    return sorted(base), sorted(found)


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def _written(spans: list[Span]) -> str:
    names = list(KINDS)
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id, base_spans, spans``.

    Both list ``kind:start:end`` in code points, by start and then by kind:
    first what the text shows as it stands, then also what its encoded layers
    hold. A null or empty text has none. Repeated rows are scanned each.
    Archives are unpacked whole, in pieces of ``PIECE`` bytes.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "base_spans": [_written(base) for base, _ in found],
                                "spans": [_written(spans) for _, spans in found]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        search, "doc_id long, base_spans string, spans string")


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and all spans of the secrets in every document."""
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return secret_spans(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
