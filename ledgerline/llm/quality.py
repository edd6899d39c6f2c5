"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import fold, share_of, stored
from ledgerline.sources.tables import source_scan

SAMPLE = 20_000   # about so many labelled documents are learned from
TREES = 20
DEPTH = 4
BINS = 64

STATISTICS = (
    "log_chars", "log_words", "mean_word", "sd_word", "longest_word", "letters", "digits",
    "upper", "spaces", "punctuation", "symbols", "word_marks", "distinct_words", "top_word",
    "repeated_pairs", "repeated_lines", "line_words", "compression",
)
_SPLIT = re.compile(r"[\x00-\x40\x5b-\x60\x7b-\x7f]")
_CLASS = np.zeros(256, dtype=np.int64)  # by byte: 0 letter or beyond ASCII, then as below
_CLASS[[*range(48, 58)]], _CLASS[[*range(65, 91)]] = 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_CLASS[[c for c in range(128) if _CLASS[c] == 0 and not chr(c).isalpha()]] = 5


def statistics(text: str) -> list[float]:
    """The whole text's ``STATISTICS``; shares are 0 where there is nothing to share."""
    data = text.encode("utf-8", "replace")
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    lengths = np.fromiter(map(len, words), dtype=float, count=n)
    plain, digits, upper, spaces, marks, symbols = np.bincount(
        _CLASS[np.frombuffer(data, dtype=np.uint8)], minlength=6) / size
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    ends = sum(1 for word in words if _SPLIT.match(word[-1]))
    return [
        np.log1p(len(text)), np.log1p(n), lengths.mean(), lengths.std(), lengths.max(),
        plain + upper, digits, upper, spaces, marks, symbols, ends / n,
        len(counts) / n, max(counts.values()) / n,
        1 - len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 0.0,
        1 - len(set(lines)) / len(lines), n / len(lines),
        len(zlib.compress(data, 1)) / size,
    ]


def with_statistics(docs: DataFrame, label: str) -> DataFrame:
    """The label and an array of statistics for every row."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "statistics": [statistics(text) for text in batch["text"]]})

    return docs.select(F.col(label).cast("double").alias("label"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        measure, "label double, statistics array<double>")


@dataclass(frozen=True)
class FlatTrees:
    """All trees' nodes in common arrays; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int
    constant: float | None = None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; every step moves all rows in all trees."""
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at],
                          self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.value[at] @ self.weights)))


def flatten(model) -> FlatTrees:
    """Read a fitted boosted model's nodes into arrays."""
    nodes: list[list[float]] = []

    def add(node) -> int:
        place = len(nodes)
        nodes.append([0, np.inf, place, place, node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[place][:2] = split.featureIndex(), split.threshold()
            nodes[place][2] = add(node.leftChild())
            nodes[place][3] = add(node.rightChild())
        return place

    roots = [add(tree._call_java("rootNode")) for tree in model.trees]
    feature, threshold, left, right, value = np.array(nodes).T
    return FlatTrees(feature.astype(int), threshold, left.astype(int), right.astype(int), value,
                     np.array(roots), np.array(model.treeWeights), model.getMaxDepth())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FlatTrees:
    """Fit boosted trees to ``labels(doc_id, quality)`` of the texts in ``docs``.

    Features are put into histogram bins and splits are chosen from the bins'
    summed gradients. About ``sample`` labelled documents, drawn by their ids,
    are used whatever the corpus size, each label weighing the same in total.
    Null labels are left out. With one label only, that label is certain; with
    none, every score is 0.5.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    size = known.count()
    drawn = known.where(share_of("doc_id", min(1.0, sample / max(size, 1))))
    rows = stored(with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "quality"), "statistics")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        none = np.zeros(0)
        return FlatTrees(none, none, none, none, none, none, none, 0,
                         constant=next(iter(counts), 0.5))
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0])
    boosted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=7,
                            weightCol="weight")
    return flatten(boosted.fit(rows.coalesce(8).select(
        "label", (weight * sum(counts.values())).alias("weight"),
        array_to_vector("statistics").alias("features"))))


def quality_score(text: str, docs: DataFrame, trees: FlatTrees) -> Column:
    """Probability from 0 to 1 that the text is of good quality; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(text) for text in texts.fillna("")])
        return pd.Series(shared.value.score(rows.reshape(-1, len(STATISTICS))))

    return score(F.col(text))


def _learned(spark: SparkSession, folder: str) -> FlatTrees:
    return train(source_scan(spark, folder, "documents"),
                 source_scan(spark, folder, "labels").where(fold("doc_id", 3) != 1))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third is held out of learning."""
    docs = source_scan(spark, folder, "documents")
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                         quality_score("text", docs, _learned(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least 0.5, with their columns unchanged."""
    return docs.where(quality_score("text", docs, _learned(spark, folder)) >= 0.5)
