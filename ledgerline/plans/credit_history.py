"""What became of credit operations: vintages of irregular credit and restructured origins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.scalar import safe_percentage
from ledgerline.plans.credit_risk import IRREGULAR_STATUS
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def credit_vintages(history: DataFrame) -> DataFrame:
    """Per opening month and age in months, the share of operations that were ever irregular.

    Each operation is reduced to its opening month and the age at which it first
    was delinquent or in litigation; a cohort's ages are then filled from those
    counts, which no longer grow with the number of operations.
    """
    ends = history.filter(F.col("dt_processamento") == F.last_day("dt_processamento"))
    bad = F.when(F.col("c_situacao").isin(*IRREGULAR_STATUS), F.col("dt_processamento"))
    per_op = ends.groupBy("num_operacao").agg(
        F.trunc(F.min("dt_abertura"), "month").alias("cohort"), F.min(bad).alias("first_bad"))
    bad_age = F.greatest(_month_number(F.col("first_bad")) - _month_number(F.col("cohort")),
                         F.lit(0))
    counts = (per_op.groupBy("cohort", F.when(F.col("first_bad").isNotNull(), bad_age).alias("bad_age"))
              .agg(F.count(F.lit(1)).alias("n")))
    cohorts = counts.groupBy("cohort").agg(
        F.sum("n").alias("operations"),
        F.collect_list(F.when(F.col("bad_age").isNotNull(), F.struct("bad_age", "n"))).alias("bad"))
    latest = ends.agg(F.max("dt_processamento")).first()[0]
    if latest is None:
        ages = F.array().cast("array<int>")
    else:
        oldest = latest.year * 12 + latest.month - _month_number(F.col("cohort"))
        ages = F.when(oldest >= 0, F.sequence(F.lit(0), oldest))
    irregular = F.aggregate(
        "bad", F.lit(0).cast("bigint"),
        lambda total, b: total + F.when(b["bad_age"] <= F.col("age"), b["n"]).otherwise(0))
    return (cohorts.withColumn("age", F.explode(ages))
            .select("cohort", "age", "operations", irregular.alias("irregular"))
            .withColumn("share", safe_percentage(F.col("irregular"), F.col("operations"))))


def credit_origins(history: DataFrame, scratch: str) -> DataFrame:
    """The original operation behind each restructured one, and how many steps back it lies.

    Every operation first points to its predecessor. Each round lets it jump to
    where the operation it points to already points, which doubles the steps, so
    a chain of n takes log2(n) rounds. When a round settles no operation, those
    left run into a loop and have no origin. Rounds are written under ``scratch``,
    which keeps plans short and survives lost executors.
    """
    spark = history.sparkSession
    per_op = history.groupBy("num_operacao").agg(
        F.max_by(F.struct("num_operacao_ant"), "dt_processamento")["num_operacao_ant"].alias("previous"),
        F.min("dt_abertura").alias("opened"))
    per_op.write.parquet(f"{scratch}/operations")
    per_op = spark.read.parquet(f"{scratch}/operations")
    links = per_op.filter(F.col("previous").isNotNull())
    known = links.select(F.col("num_operacao").alias("origin"), F.lit(True).alias("goes_on"))
    open_links = (links.select("num_operacao", F.col("previous").alias("origin"),
                               F.lit(1).alias("depth"))
                  .join(known, "origin", "left")
                  .select("num_operacao", "origin", "depth",
                          F.col("goes_on").isNull().alias("settled")))
    settled, left, rounds = [], None, 0
    while True:
        folder = f"{scratch}/round-{rounds}"
        open_links.write.partitionBy("settled").parquet(folder)
        now = spark.read.schema(
            "num_operacao bigint, origin bigint, depth int, settled boolean").parquet(folder)
        settled.append(now.filter("settled").drop("settled"))
        remaining = now.filter("not settled").count()
        if remaining in (0, left):
            break
        left, rounds = remaining, rounds + 1
        target = now.select(F.col("num_operacao").alias("origin"), F.col("origin").alias("next"),
                            F.col("depth").alias("more"), F.col("settled").alias("done"))
        # An operation settled in an earlier round is a target too.
        for earlier in settled[:-1]:
            target = target.unionByName(earlier.select(
                F.col("num_operacao").alias("origin"), F.col("origin").alias("next"),
                F.col("depth").alias("more"), F.lit(True).alias("done")))
        open_links = (now.filter("not settled").drop("settled").join(target, "origin")
                      .select("num_operacao", F.col("next").alias("origin"),
                              (F.col("depth") + F.col("more")).cast("int").alias("depth"),
                              F.col("done").alias("settled")))
    found = settled[0]
    for one in settled[1:]:
        found = found.unionByName(one)
    opened = per_op.select(F.col("num_operacao").alias("origin"),
                           F.col("opened").alias("origin_opened"))
    return (links.select("num_operacao", "opened").join(found, "num_operacao", "left")
            .join(opened, "origin", "left")
            .select("num_operacao", "origin", "depth", "opened", "origin_opened"))


def credit_vintages_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_vintages(Sources(spark, folder).credit_ops_histo)


def credit_origins_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_origins(Sources(spark, folder).credit_ops_histo, fresh_dir(spark, "origins"))
