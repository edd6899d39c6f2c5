"""Running values along each key's rows, with busy keys spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir


@dataclass(frozen=True)
class Fold:
    """What runs along the rows: an aggregate, and how two stretches of it join.

    ``agg`` must be associative, since it is also applied to its own results.
    """

    value: Column
    agg: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]  # of all earlier rows, of this stretch


def latest(value: Column) -> Fold:
    """The last value so far that is not NULL."""
    return Fold(value, lambda c: F.last(c, ignorenulls=True), lambda old, new: F.coalesce(new, old))


def total(value: Column) -> Fold:
    """The sum so far."""
    return Fold(value, F.sum, lambda old, new: F.coalesce(old, F.lit(0)) + new)


def mixed(value: Column) -> Fold:
    """The exclusive or so far, which tells sequences of hashes apart."""
    return Fold(value, F.bit_xor,
                lambda old, new: F.coalesce(old, F.lit(0).cast("bigint")).bitwiseXOR(new))


def running(df: DataFrame, by: str, order: Sequence[str], folds: Mapping[str, Fold],
            ties: Sequence[str] = ()) -> DataFrame:
    """``df`` with a column per fold: its value over the key's rows up to this one.

    Rows are cut into ranges of key and order, so a key with a large share of
    all rows lies in several ranges, each scanned by a task of its own. What a
    range border cuts off is carried over from the earlier ranges of the same
    key. Only the last key of a range can go on in the next one, so the carried
    values are at most two rows per range, and they are broadcast.

    The ranges are written to the working folder first, because their borders
    come from a sample and could lie elsewhere in a second computation. Rows
    that tie in the whole ``order`` share a range; their order is arbitrary.
    ``by`` must not be NULL.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "ranges")
    cut = df.repartitionByRange(by, *order).withColumn("_range", F.spark_partition_id())
    cut.write.parquet(path)
    ranges = spark.read.schema(cut.schema).parquet(path)
    inside = Window.partitionBy(by, "_range").orderBy(*order, *ties).rowsBetween(
        Window.unboundedPreceding, 0)

    def scanned(rows: DataFrame) -> DataFrame:
        return rows.withColumns({f"_{name}": f.agg(f.value).over(inside)
                                 for name, f in folds.items()})

    last_keys = ranges.groupBy("_range").agg(F.max(by).alias(by)).select(by).distinct()
    ends = (scanned(ranges.join(F.broadcast(last_keys), by, "left_semi")).groupBy(by, "_range")
            .agg(F.max_by(F.struct(*[f"_{name}" for name in folds]),
                          F.struct(*order, *ties)).alias("_end")))
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(by, "_range", *[f.agg(F.col("_end")[f"_{name}"]).over(earlier)
                                          .alias(f"_old_{name}") for name, f in folds.items()])
    return scanned(ranges).join(F.broadcast(carried), [by, "_range"], "left").select(
        *df.columns, *[f.join(F.col(f"_old_{name}"), F.col(f"_{name}")).alias(name)
                       for name, f in folds.items()])
