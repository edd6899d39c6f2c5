"""Language identification by nearest centroid of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import fold, share_of
from ledgerline.sources.tables import source_scan

UNKNOWN = "und"
SIZE = 1 << 12             # hashed n-gram dimensions
CENTROIDS = 4              # clusters per language
SAMPLE_PER_LANGUAGE = 2000  # about so many texts of each language are learned from
REJECT_QUANTILE = 0.001    # share of learned texts that lie beyond the distance limit
REJECT_MARGIN = 0.6        # the limit is this part of their cosine
FULL_LENGTH = 500          # characters from which a text must reach the whole limit

_GAPS = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    """Signs that only count as word characters, such as fractions, are no letters."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of a text's letter n-grams of one to three characters.

    Letters are lower-cased; everything between words is one space.
    """
    letters = f" {_GAPS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(SIZE, dtype=np.int64)
    key = np.zeros(len(codes), dtype=np.uint32)
    for n in range(min(3, len(codes))):
        key = (key[:len(codes) - n] * np.uint32(0x01000193)) ^ codes[n:]
        mixed = (key + np.uint32(n)) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=SIZE)
    return counts


def unit_vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, with damped term frequencies."""
    counts = np.array([ngram_counts(text) for text in texts], dtype=np.float32)
    vectors = np.log1p(counts.reshape(-1, SIZE)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of at most ``k`` clusters by cosine; starts far apart."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[nearest == j].mean(axis=0) if (nearest == j).any() else c
                              for j, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with the language and the least cosine accepted of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def predict(self, texts: list[str]) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True},
                             index=range(len(texts)))
        known = [i for i, text in enumerate(texts) if has_letter(text)]
        if known and self.languages:
            near = unit_vectors([texts[i] for i in known], self.idf) @ self.centroids.T
            best = near.argmax(axis=1)
            cosine = near.max(axis=1).clip(0, 1).astype(float)
            found.loc[known, "lang_pred"] = np.array(self.languages, dtype=object)[best]
            found.loc[known, "score"] = cosine
            evidence = np.sqrt([min(1.0, len(texts[i]) / FULL_LENGTH) for i in known])
            found.loc[known, "rejected"] = cosine < self.limits[best] * evidence
        return found


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows ``doc_id, text, lang`` that have a text and a language.

    About ``per_language`` texts of each language are drawn by their ids, so
    the work and what reaches the driver (centroids and n-gram counts) do not
    grow with the corpus. Each language is learned in tasks of its own.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE)), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))])
    sample = known.where(share_of("doc_id", share[F.col("lang")]))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, having = 0, np.zeros(SIZE, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += 1
                having += ngram_counts(text) > 0
        yield pd.DataFrame({"total": [total], "having": [having]})

    parts = sample.select("text").mapInPandas(seen, "total long, having array<long>").toPandas()
    having = np.sum([np.asarray(x) for x in parts["having"]], axis=0)
    idf = (np.log((1 + parts["total"].sum()) / (1 + having)) + 0.1).astype(np.float32)

    def learn(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        texts = [x for x in group.sort_values(["doc_id", "text"])["text"] if has_letter(x)]
        if not texts:
            return pd.DataFrame({"lang": [], "centroid": [], "limit": []})
        vectors = unit_vectors(texts, idf)
        centroids = cluster(vectors, CENTROIDS)
        limit = np.quantile((vectors @ centroids.T).max(axis=1), REJECT_QUANTILE) * REJECT_MARGIN
        return pd.DataFrame({"lang": key[0], "centroid": list(centroids), "limit": float(limit)})

    model = sample.groupBy("lang").applyInPandas(
        learn, "lang string, centroid array<float>, limit double").toPandas().sort_values(
        "lang", kind="stable")
    return LanguageModel(idf, np.array(model["centroid"].tolist(), dtype=np.float32).reshape(
        -1, SIZE), model["lang"].tolist(), model["limit"].to_numpy())


def identify(text: str, docs: DataFrame, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score, rejected`` for the column ``text`` of ``docs``.

    The language is that of the nearest centroid and the score its cosine. A
    text too far from every centroid is rejected but keeps its nearest
    language. Short texts share few n-grams with any centroid and may be
    farther. A null text or one without a letter is ``und`` and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = texts.fillna("").tolist()
        parts = [shared.value.predict(rows[i:i + 256]) for i in range(0, len(rows), 256)]
        return pd.concat(parts, ignore_index=True) if parts else shared.value.predict([])

    return predict(F.col(text))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning."""
    docs = source_scan(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       identify("text", docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, with their columns unchanged."""
    known = source_scan(spark, folder, "documents").where(fold("doc_id", 4) != 2)
    found = identify("text", docs, train(known))
    return docs.where(~found["rejected"])
