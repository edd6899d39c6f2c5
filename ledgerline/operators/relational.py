"""Relational building blocks: top-1 per key, numbering, as-of joins, roll-ups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scans import latest, running


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULLs lowest).

    Written as ``max_by`` in a grouped aggregate rather than a ranking window,
    so the work is combined map-side: a key holding a large share of the rows
    costs one buffer per task instead of one huge sorted partition. Exact copies
    of a row collapse for free.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*_cols(order))).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      name: str = "chave") -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` by ``order``; removes nothing."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def occurrence_number_if(df: DataFrame, cond: Column, keys: Sequence[str],
                         order: Sequence[Column], name: str = "chave") -> DataFrame:
    """Number rows that meet ``cond`` within ``keys``; every other row gets 1.

    Only the rows that need numbering go through the window's shuffle.
    """
    numbered = occurrence_number(df.filter(cond), keys, order, name)
    rest = df.filter(~cond | cond.isNull()).withColumn(name, F.lit(1).cast("int"))
    return numbered.unionByName(rest)


def value_range(df: DataFrame, col: str, rows_per_range: int) -> Column:
    """Number of the value range that a row's ``col`` is in; NULL is in the first, 0.

    The ranges follow approximate percentiles of an integral column of ``df``, so
    each holds about ``rows_per_range`` rows however the values are spread.
    """
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    cuts = [] if ranges == 1 else df.agg(F.percentile_approx(
        col, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    limits = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    return F.size(F.filter(limits, lambda c: c < F.col(col)))


def global_row_id(df: DataFrame, bucket_col: str, order: Sequence[Column],
                  name: str = "id", rows_per_bucket: int = 1_000_000,
                  bounds: DataFrame | None = None) -> DataFrame:
    """Consecutive ids 1, 2, ... over the whole frame in ``order``.

    ``bucket_col`` is the first ordering column, NULLs first. Rows are cut into
    ranges of it that hold about equally many rows, wherever its values lie; a
    small per-range count table gives each range its starting offset, and ids are
    numbered inside each range. No single task sees all rows, unlike a window
    without a partition. The per-range table holds about rows /
    ``rows_per_bucket`` rows and is broadcast.

    ``bounds`` may be a cheaper frame whose ``bucket_col`` values cover those
    of ``df`` (for example the input of ``df`` before its joins); the range
    cut is then sized from it without computing ``df`` an extra time.
    """
    source = bounds if bounds is not None else df
    tagged = df.withColumn("_bucket", value_range(source, bucket_col, rows_per_bucket))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    starts = starts.select("_bucket", F.coalesce("_start", F.lit(0)).alias("_start"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    return (tagged.join(F.broadcast(starts), "_bucket")
            .withColumn(name, (F.col("_start") + F.row_number().over(w)).cast("bigint"))
            .drop("_bucket", "_start"))


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
              value: Column, out: str, right_order: Sequence[str] = ()) -> DataFrame:
    """For each left row, ``value`` of the latest right row with the same ``by``
    whose time is on or before the left row's time; NULL when there is none.

    Ties on time go to the right row (it counts), then to the greatest
    ``right_order``. Left rows are kept one for one, and a left row with a NULL
    key or time gets NULL.

    Both sides are put in one order and scanned once, carrying the latest right
    value forward. No pairs of rows are formed, and a key with most of the rows,
    even within one day, is scanned by several tasks.
    """
    order_names = [f"_o{i}" for i in range(len(right_order))]
    rside = right.select(F.col(by).alias("_k"), F.col(right_time).alias("_t"),
                         F.lit(0).alias("_side"),
                         *[F.col(c).alias(o) for c, o in zip(right_order, order_names)],
                         F.struct(value.alias("v")).alias("_val"))
    lside = left.select(F.col(by).alias("_k"), F.col(left_time).alias("_t"),
                        F.lit(1).alias("_side"), F.struct(*left.columns).alias("_lrow"))
    usable = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    both = rside.filter(usable).unionByName(lside.filter(usable), allowMissingColumns=True)
    matched = (running(both, "_k", ["_t", "_side", *order_names],
                       {"_latest": latest(F.col("_val"))})
               .filter(F.col("_side") == 1)
               .select("_lrow.*", F.col("_latest")["v"].alias(out)))
    value_type = rside.schema["_val"].dataType["v"].dataType
    return matched.unionByName(lside.filter(~usable).select(
        "_lrow.*", F.lit(None).cast(value_type).alias(out)))


def grouping_level_sets(base: DataFrame, fixed: Sequence[str], levels: Sequence[Sequence[str]],
                        aggs: Sequence[Column], level_col: str = "c_nivel") -> DataFrame:
    """Aggregate at several hierarchy levels in one pass, without a grand total.

    ``levels`` runs from the finest (all columns) to the coarsest; the finest is
    numbered ``len(levels)`` and the coarsest 1. Columns not in a level's set
    come out NULL. The level comes from ``grouping_id()``, because codes and
    descriptions may really be NULL.
    """
    all_cols = list(dict.fromkeys(c for lv in levels for c in lv))
    sets = [list(fixed) + list(lv) for lv in levels]
    grouped = base.groupingSets(sets, *fixed, *all_cols).agg(
        *aggs, F.grouping_id().alias("_gid"))
    gid_to_level = {}
    n = len(all_cols)
    for i, lv in enumerate(levels):
        gid = sum(1 << (n - 1 - j) for j, c in enumerate(all_cols) if c not in lv)
        gid_to_level[gid] = len(levels) - i
    level = None
    for gid, lvl in gid_to_level.items():
        level = (F.when(F.col("_gid") == gid, F.lit(lvl)) if level is None
                 else level.when(F.col("_gid") == gid, F.lit(lvl)))
    return grouped.withColumn(level_col, level.cast("int")).drop("_gid")
