"""License notices in texts, retrieved by MinHash bands and verified exactly."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 0.001       # chance at most that the bands overlook a notice at that limit
CHUNK = 1 << 15    # shingles whose hash values are held at once

_GNU = """{what} is free software{mark} you can redistribute it and/or modify it under the terms of
     the GNU {kind}General Public License as published by the Free Software Foundation{comma} either
     version {version} of the License, or (at your option) any later version."""

# Notices that projects and works carry, by licence identifier. Whichever holds
# most of a place in a text names its licence.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
     use this file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to deal in the Software without
     restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
     or without fee is hereby granted, provided that the above copyright notice and this permission
     notice appear in all copies."""),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", _GNU.format(what="This program", mark=";", kind="", comma=";", version="2")),
    ("GPL-3.0-or-later", _GNU.format(what="This program", mark=":", kind="", comma=",", version="3")),
    ("AGPL-3.0-or-later", _GNU.format(what="This program", mark=":", kind="Affero ", comma=",",
                                      version="3")),
    ("LGPL-2.1-or-later", _GNU.format(what="This library", mark=";", kind="Lesser ", comma=";",
                                      version="2.1")),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are
     permitted provided that the following conditions are met"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License,
     v. 2.0."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
)

_WORD = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of five lower-case words, in order.

    With each come the position of its text and that of its first word there.
    """
    words = [_WORD.findall(text.lower()) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64,
                         len(text))
    out = np.zeros(max(0, len(text) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        out = (out + hashes[k:k + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    whole = text[:len(out)] == text[len(text) - len(out):]
    return out[whole], text[:len(out)][whole], first[:len(out)][whole]


def signatures(hashes: np.ndarray, functions: int) -> np.ndarray:
    """A row of values per hash function, whose minima are the MinHashes."""
    odd = np.arange(1, 2 * functions, 2, dtype=np.uint64)[:, None] * _MIX | np.uint64(1)
    mixed = hashes[None, :] * odd
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


@dataclass(frozen=True)
class Template:
    """A notice with the windows and bands that retrieve it.

    Windows start every ``stride`` shingles and are long enough for one of
    them to hold any occurrence whole. The number of bands follows from the
    Jaccard similarity that such a window has at least.
    """

    name: str
    hashes: np.ndarray
    stride: int
    blocks: int
    rows: int
    bands: np.ndarray  # a row of MinHashes per band

    @staticmethod
    def of(name: str, text: str) -> Template:
        hashes = np.unique(shingles([text])[0])
        size = len(hashes)
        if not size:
            raise ValueError(f"The notice of {name} has fewer than {SHINGLE_WORDS} words")
        stride = max(1, size // 4)
        blocks = -(-(size + stride - 1) // stride)
        needed = math.ceil(CONTAINMENT * size - 1e-9)
        similarity = needed / (blocks * stride + size - needed)
        rows = 1 if size < 16 else 2
        bands = 1 if similarity == 1 else math.ceil(
            math.log(MISS) / math.log(1 - similarity ** rows))
        least = signatures(hashes, rows * bands).min(axis=1)
        return Template(name, hashes, stride, blocks, rows, least.reshape(bands, rows))

    def windows(self, values: np.ndarray) -> np.ndarray:
        """Starts of the text windows that share a band with the notice."""
        values = values[:self.bands.size]
        if self.stride > 1:
            values = np.minimum.reduceat(values, range(0, values.shape[1], self.stride), axis=1)
        count = values.shape[1]
        least = values.copy()
        for k in range(1, min(self.blocks, count)):
            np.minimum(least[:, :count - k], values[:, k:], out=least[:, :count - k])
        same = (least == self.bands.reshape(-1, 1)).reshape(*self.bands.shape, count)
        return np.flatnonzero(same.all(axis=1).any(axis=0)) * self.stride


def find_notices(texts: list[str],
                 templates: list[Template]) -> list[tuple[int, str, float, int, int]]:
    """Text position, name, containment, start and end of every notice.

    A notice counts where a window holds at least ``CONTAINMENT`` of its
    shingles. Windows that show the same occurrence give one row, the fullest,
    and so do notices that share words: the one with the highest containment,
    then the longest.
    Windows run over all texts in a row, which is much faster than text by
    text; one that reaches into the next text is checked for each text alone.
    """
    hashes, text, first = shingles(texts)
    functions = max(t.bands.size for t in templates)
    reach = max(t.blocks * t.stride for t in templates)
    starts: list[list[np.ndarray]] = [[] for _ in templates]
    for low in range(0, len(hashes), CHUNK):
        values = signatures(hashes[low:low + CHUNK + reach], functions)
        for template, own in zip(templates, starts):
            own.append(low + template.windows(values))
    found = []
    for template, own in zip(templates, starts):
        last = [None, "", 0.0, 0, -1]
        for start in np.unique(np.concatenate(own)) if own else ():
            window = slice(start, start + template.blocks * template.stride)
            for at in np.unique(text[window]):
                here = hashes[window][text[window] == at]
                share = float(np.isin(template.hashes, here).mean())
                if share < CONTAINMENT:
                    continue
                words = first[window][text[window] == at][np.isin(here, template.hashes)]
                now = [int(at), template.name, share, int(words[0]),
                       int(words[-1]) + SHINGLE_WORDS - 1]
                if now[0] == last[0] and now[3] <= last[4]:
                    last[:] = max(last, now, key=lambda x: x[2])
                else:
                    last = now
                    found.append(now)
    places = {at: _word_places(texts[at]) for at in {row[0] for row in found}}
    taken = {at: np.zeros(len(words), dtype=bool) for at, words in places.items()}
    best = []
    for at, name, share, a, b in sorted(found, key=lambda x: (-x[2], x[3] - x[4])):
        if not taken[at][a:b + 1].any():
            taken[at][a:b + 1] = True
            best.append((at, name, share, places[at][a][0], places[at][b][1]))
    return sorted(best, key=lambda x: (x[0], x[3]))


def _word_places(text: str) -> list[tuple[int, int]]:
    """Where each lower-case word stands in the text itself."""
    lower = text.lower()
    if len(lower) == len(text):
        return [m.span() for m in _WORD.finditer(lower)]
    origin = [i for i, c in enumerate(text) for _ in c.lower()]
    return [(origin[m.start()], origin[m.end() - 1] + 1) for m in _WORD.finditer(lower)]


def license_notices(docs: DataFrame,
                    notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, start, end`` for every notice found.

    Whole texts are searched. A document with several notices has a row for
    each, one without any (or a null or empty text) has none; repeated rows
    are searched each. ``start`` and ``end`` count code points.
    """
    templates = [Template.of(name, text) for name, text in notices]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].tolist()
            yield pd.DataFrame([(ids[at], *row) for at, *row in
                                find_notices(batch["text"].tolist(), templates)],
                               columns=["doc_id", "license", "containment", "start", "end"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        search, "doc_id long, license string, containment double, start long, end long")


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(documents(spark, folder))
