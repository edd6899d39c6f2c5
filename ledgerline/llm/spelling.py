"""Spelling variants of words, found by asymmetric chunks and verified exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents, stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10     # a form is so many times as frequent as its variant
SLIP = 31      # one word in so many loses a letter, by its hash

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough.

    Words are maximal runs of letters, of which only A-Z are lower-cased. One
    in ``SLIP`` loses a letter, as its hash with the document's id decides. A
    null text has no words. Counts are combined before they are shuffled.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))).alias("run"))
    lower = runs.withColumn("run", F.when(
        F.col("run").rlike("[A-Z]"), F.translate("run", _UPPER, _UPPER.lower())).otherwise(
        F.col("run")))
    code = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
    at = (F.col("code") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = lower.withColumn("code", code).select(
        F.when(F.col("code") % SLIP == 0, slipped).otherwise(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(
        (F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def _cut(word: str, length: Column, longer: int) -> Column:
    """What one edit spares of a word of ``length`` letters, as hashes of its chunks.

    The word has two disjoint chunks and the edit lies in one of them, so the
    other is a gram of its partner: in the same place if it comes before the
    edit, and one place on if it comes after it and the partner is ``longer``
    by one. The rest is cut into two chunks in the same way, one of which is
    spared as well. ``word`` may be either of the two; of the partner's
    positional grams only those in these places can match, and only they are
    taken.
    """
    half = F.floor(length / 2).cast("int")
    left, right = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    places = [(F.lit(0), left), (left, half), (half, right), (right, length)]  # of the edit
    return F.array(*[F.xxhash64(
        F.lit(k), length, F.lit(longer),
        F.substring(word, F.lit(1), start),
        F.substring(word, stop + 1 + (F.length(word) - length).cast("int"), F.length(word)))
        for k, (start, stop) in enumerate(places)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of words that differ by one letter, in both directions.

    The letter may be inserted, deleted or replaced. ``words`` has distinct
    words; the shorter one of a pair gives its chunks and the longer one its
    grams. Pairs that agree in three quarters of their letters meet and are
    compared within the join, so only true ones leave it.
    """
    length = F.length("word")
    chunks = words.select("word", F.explode(F.concat(
        _cut("word", length, 0), _cut("word", length, 1))).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.explode(F.concat(
        _cut("word", length, 0), _cut("word", length - 1, 1))).alias("key"))
    one_edit = (F.levenshtein("word", "near", 1) == 1) & (
        (F.length("word") < F.length("near")) | (F.col("word") < F.col("near")))
    pairs = chunks.join(grams, "key").where(one_edit).select("word", "near").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "near"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select(
        "pair.*")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``.

    A word's ``form`` is the most frequent word near it, if that is at least
    ``RATIO`` times as frequent; ties go to the first in code-point order. The
    ``root`` is where forms lead in the end, the word itself if it has none.
    """
    words = stored(words, "words")
    near = near_words(words).join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= RATIO * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    steps = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # every pass doubles how far the roots lead
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of spelling variants among the words of all documents."""
    return spelling_variants(word_counts(documents(spark, folder)))
