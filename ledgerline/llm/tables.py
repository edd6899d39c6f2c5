"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir
from ledgerline.sources.tables import source_scan


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and whole texts; a null text reads as an empty one."""
    return source_scan(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once into the shared working folder and read it back.

    It cuts the lineage, so a lost executor costs a reread and not the whole
    computation, and a result used several times is computed once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row belongs to, by its id alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def share_of(key: str, share: float | Column, salt: int = 0) -> Column:
    """True for about this share of the ids, the same ones on every run."""
    spread = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(1_000_003)) / 1_000_003
    return spread < share


def small_frames(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that results do not pile up in a worker."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows].reset_index(drop=True)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that a table of unknown columns does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
