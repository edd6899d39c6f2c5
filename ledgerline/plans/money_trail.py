"""Where money from given accounts can have gone, through chains of later transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import banking_quality as bq
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir

CLEARING_ACCOUNT = "1"  # receives from everywhere, so trails end there


def completed_transfers(fact: DataFrame) -> DataFrame:
    """``source, target, at`` of every completed transfer whose accounts and time are known."""
    return fact.filter(
        (F.col("status") == "COMPLETED") & F.col("related_account_id").isNotNull()
        & F.col("account_id").isNotNull() & F.col("transaction_time").isNotNull()).select(
        F.col("account_id").alias("source"), F.col("related_account_id").alias("target"),
        F.col("transaction_time").alias("at"))


def money_trail(transfers: DataFrame, starts: DataFrame, work: str,
                clearing: str = CLEARING_ACCOUNT) -> DataFrame:
    """``account_id, reached_at, hops`` of all accounts that money from ``starts`` can reach.

    Each transfer of a trail is strictly later than the one before it. After k
    passes the earliest arrival over trails of at most k transfers is known
    for every account, so the pass that first reaches an account gives its
    hops. Only accounts that were reached earlier than before are followed in
    the next pass. The clearing account passes nothing on. Passes are written
    under ``work``, an empty folder that all machines share.
    """
    spark = transfers.sparkSession
    transfers.filter(F.col("source") != clearing).write.parquet(f"{work}/transfers")
    onward = spark.read.parquet(f"{work}/transfers")
    starts.select("account_id", F.lit(None).cast("timestamp").alias("reached_at"),
                  F.lit(0).alias("hops"), F.lit(True).alias("earlier")).distinct().write.parquet(
        f"{work}/pass=0")
    step = 0
    while True:
        known = spark.read.parquet(f"{work}/pass={step}")
        leaving = known.filter("earlier").select(F.col("account_id").alias("source"), "reached_at")
        if leaving.isEmpty():
            return known.drop("earlier")
        step += 1
        arrivals = onward.join(leaving, "source").filter(
            F.col("reached_at").isNull() | (F.col("at") > F.col("reached_at"))).groupBy(
            F.col("target").alias("account_id")).agg(F.min("at").alias("arrival"))
        start = F.coalesce(F.col("hops") == 0, F.lit(False))
        earlier = F.col("arrival").isNotNull() & ~start & (
            F.col("reached_at").isNull() | (F.col("arrival") < F.col("reached_at")))
        known.drop("earlier").join(arrivals, "account_id", "full_outer").select(
            "account_id", F.when(earlier, F.col("arrival")).otherwise(F.col("reached_at"))
            .alias("reached_at"), F.coalesce("hops", F.lit(step)).alias("hops"),
            earlier.alias("earlier")).write.parquet(f"{work}/pass={step}")


def money_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that money from the accounts of deleted customers can have reached."""
    msgs = cb.messages(spark, folder)
    fact = cb.stored_fact(spark, msgs)
    gone = bq.cascade_delete(msgs, cb.stg_accounts(msgs), fact).filter("table_name = 'accounts'")
    return money_trail(completed_transfers(fact), gone.select(
        F.col("id").cast("string").alias("account_id")), fresh_dir(spark, "money_trail"))
