"""Monthly account balances from the change log, as the margin extracts need them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.variant import v_double
from ledgerline.plans import corebank as cb
from ledgerline.sources.cdc import decode, distinct_messages, message_id, topic_filter

MICROS_PER_DAY = 86_400_000_000


def balance_changes(msgs: DataFrame, until: dt.datetime) -> DataFrame:
    """Each account's balance from each of its messages on; a delete leaves none."""
    picked = distinct_messages(msgs.filter(topic_filter(["accounts"])
                                           & (F.col("msg_ts") < F.lit(until))))
    dec = decode(picked).filter((F.col("table_name") == "accounts")
                                & (F.col("has_after") | (F.col("op") == "d")))
    return dec.select(message_id(dec).alias("id"), F.unix_micros("msg_ts").alias("start"),
                      "offset", "partition",
                      F.when(F.col("has_after"), v_double("after", "balance")).alias("balance")
                      ).filter(F.col("id").isNotNull())


def _month_start(micros: Column) -> Column:
    """First UTC day of the month that holds an instant."""
    return F.trunc(F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int")), "month")


def mean_balances(changes: DataFrame, until: dt.datetime) -> DataFrame:
    """Time-weighted mean and closing balance per account and month.

    A balance holds until the account's next message. Messages are put in order
    within each account and day, and the days are then linked by a table with one
    row per account and day, so a busy account never lands whole in one task.
    Only a day's last balance can last into other months and is cut at their ends.
    """
    end = F.unix_micros(F.lit(until).cast("timestamp"))
    per_day = Window.partitionBy("id", "day").orderBy("start", "offset", "partition")
    timed = changes.withColumn("day", F.floor(F.col("start") / MICROS_PER_DAY)) \
        .withColumn("stop", F.lead("start").over(per_day))
    within = timed.filter(F.col("stop").isNotNull()).select(
        "id", _month_start(F.col("start")).alias("month"), "balance",
        (F.col("stop") - F.col("start")).alias("held"), F.lit(False).alias("closing"))

    firsts = changes.groupBy("id", F.floor(F.col("start") / MICROS_PER_DAY).alias("day")).agg(
        F.min("start").alias("first"))
    days = Window.partitionBy("id").orderBy("day")
    nexts = firsts.select("id", "day", F.coalesce(F.lead("first").over(days), end).alias("stop"))
    lasting = timed.filter(F.col("stop").isNull()).drop("stop").join(nexts, ["id", "day"])
    months = F.sequence(_month_start(F.col("start")), _month_start(F.col("stop") - 1),
                        F.expr("interval 1 month"))
    opens = F.unix_date("month").cast("bigint") * MICROS_PER_DAY
    closes = F.least(F.unix_date(F.add_months("month", 1)).cast("bigint") * MICROS_PER_DAY, end)
    across = (lasting.filter(F.col("stop") > F.col("start"))
              .select("id", "start", "stop", "balance", F.explode(months).alias("month"))
              .select("id", "month", "balance",
                      (F.least("stop", closes) - F.greatest("start", opens)).alias("held"),
                      (F.col("stop") >= closes).alias("closing")))
    held = within.unionByName(across).filter(F.col("balance").isNotNull() & (F.col("held") > 0))
    return (held.groupBy("id", "month")
            .agg((F.sum(F.col("balance") * F.col("held")) / F.sum("held")).alias("mean_balance"),
                 F.max(F.when(F.col("closing"), F.col("balance"))).alias("closing_balance"))
            .select(F.col("id").cast("string").alias("account_id"), "month", "mean_balance",
                    "closing_balance"))


def account_mean_balances_job(spark: SparkSession, folder: str,
                              until: dt.datetime = cb.DEFAULT_RUN_TS) -> DataFrame:
    return mean_balances(balance_changes(cb.messages(spark, folder), until), until)
