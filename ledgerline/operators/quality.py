"""Data-quality checks that return the violating rows or their counts, at table scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """NULL counts of several columns in one pass: (table_name, column_name, null_rows, rows)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(cols)])
    return agg.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("p"),
                      F.col("_rows").alias("rows")) \
              .select("table_name", "p.column_name",
                      F.col("p.null_rows").cast("bigint").alias("null_rows"),
                      F.col("rows").cast("bigint").alias("rows"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside the list with their row counts; NULL is not a violation."""
    return df.filter(~F.col(col).isin(*values)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def check_unique(df: DataFrame, value: Column, table_name: str, column_name: str) -> DataFrame:
    """Values held by two or more rows; NULLs are ignored."""
    return (df.select(value.cast("string").alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                    "value", "rows"))


def check_references(child: DataFrame, child_id: Column, child_ref: Column,
                     parent: DataFrame, parent_id: Column, table_name: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent id."""
    c = child.select(child_id.alias("id"), child_ref.alias("parent_id")) \
             .filter(F.col("parent_id").isNotNull())
    p = parent.select(parent_id.alias("parent_id")).dropDuplicates()
    return c.join(p, "parent_id", "left_anti").select(F.lit(table_name).alias("table_name"),
                                                      "id", "parent_id")


def check_predicates(df: DataFrame, table_name: str, id_col: Column,
                     rules: Mapping[str, Column]) -> DataFrame:
    """One row per (id, rule) broken; a rule whose value is NULL passes."""
    broken = F.array(*[F.when(F.coalesce(~cond, F.lit(False)), F.lit(name))
                       for name, cond in rules.items()])
    return (df.select(id_col.alias("id"), F.explode(broken).alias("rule"))
            .filter(F.col("rule").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "id", "rule"))
