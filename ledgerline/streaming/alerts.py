"""Alerts from the live change stream when more money leaves an account than it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.relational import latest_per_key
from ledgerline.operators.scans import latest, running, total
from ledgerline.plans import corebank as cb
from ledgerline.sources.store import StoredTable, distinct_values

OUTFLOW_TYPES = ("WITHDRAWAL", "TRANSFER")
DONE = "COMPLETED"
DAY = dt.timedelta(hours=24)

BALANCES = T.StructType([T.StructField(n, t) for n, t in (
    ("account_id", T.StringType()), ("since", T.TimestampType()), ("offset", T.LongType()),
    ("partition", T.IntegerType()), ("balance", T.DoubleType()), ("month", T.DateType()))])
ALERTS = T.StructType([T.StructField(n, t) for n, t in (
    ("transaction_id", T.StringType()), ("account_id", T.StringType()),
    ("transaction_time", T.TimestampType()), ("outflow_24h", T.DoubleType()),
    ("balance", T.DoubleType()), ("month", T.DateType()))])


def _month(time: Column | str) -> Column:
    return F.trunc(time, "month")


def outflows(fact: DataFrame) -> DataFrame:
    """Completed withdrawals and transfers that have an account, an amount and a time."""
    return fact.filter(F.col("transaction_type").isin(*OUTFLOW_TYPES) & (F.col("status") == DONE)
                       ).select("transaction_id", "account_id", "amount", "transaction_time").dropna()


def balances(images: DataFrame) -> DataFrame:
    """Account balances from typed images, with the time from which outflows are held against them."""
    return images.filter(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("account_id"), (F.col("msg_ts") + DAY).alias("since"),
        "offset", "partition", "balance").withColumn("month", _month("since"))


def drain_alerts(spent: DataFrame, held: DataFrame, months: list[str]) -> DataFrame:
    """The outflows of some months that, with those of the 24 hours before, exceed the balance.

    ``spent`` holds the outflows of these months and of the day before each.
    ``held`` holds the balances that start in a month, and under the same month
    the last earlier one of each account. The balance is that of 24 hours before
    the outflow; without one there is no alert.

    An outflow adds its amount at its time and takes it away a day later, so one
    running sum per account and month gives the outflow of the last 24 hours. It is
    scanned in ranges, which spreads a busy account over several tasks. Amounts
    are summed as decimals, so the sum does not depend on the order.
    """
    amount = F.col("amount").cast("decimal(26,6)")
    nothing = F.lit(0).cast("decimal(26,6)")

    def event(at: Column, step: int, change: Column, month: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(step).alias("step"), change.alias("change"),
                        month.alias("month"))

    # At one instant sums change first, then balances, and then outflows are judged.
    at, after = F.col("transaction_time"), F.col("transaction_time") + DAY
    own, next_ = _month(at), _month(after)

    def wanted(month: Column) -> Column:
        return month.cast("string").isin(months)

    moves = spent.filter(wanted(own) | wanted(next_)).withColumn("e", F.explode(F.array_compact(F.array(
        event(at, 0, amount, own), event(after, 0, -amount, own), event(at, 2, nothing, own),
        F.when(own != next_, event(at, 0, amount, next_)),
        F.when(own != next_, event(after, 0, -amount, next_)))))).select(
        "account_id", "e.*", "transaction_id", F.lit(0).cast("bigint").alias("offset"),
        F.lit(0).alias("partition"), F.lit(None).cast("struct<balance:double>").alias("image"))
    images = held.select(
        "account_id", F.col("since").alias("at"), F.lit(1).alias("step"), nothing.alias("change"),
        "month", F.lit(None).cast("string").alias("transaction_id"), "offset", "partition",
        F.struct("balance").alias("image"))
    events = moves.unionByName(images).filter(wanted(F.col("month"))).withColumn(
        "ledger", F.concat_ws(" ", "month", "account_id"))
    judged = running(events, "ledger", ["at", "step", "offset", "partition"],
                     {"outflow": total(F.col("change")), "held": latest(F.col("image"))})
    return judged.filter((F.col("step") == 2) & (F.col("outflow") > F.col("held.balance"))).select(
        "transaction_id", "account_id", F.col("at").alias("transaction_time"),
        F.col("outflow").cast("double").alias("outflow_24h"), "held.balance", "month")


class DrainAlerts:
    """Keeps the published alerts equal to what all messages so far give.

    Each micro-batch is merged into a transaction fact and a table of balances,
    both cut into months. The alerts note from which versions of those months they
    were made. Months that have changed since are judged anew and replace the
    published ones at once, so a late message adds, changes or withdraws alerts,
    and a batch that is replayed after a stop goes on where it stopped. A batch
    costs the months it touches: as a rule the current one.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.fact = cb.fact_table(spark, f"{root}/transactions")
        self.balances = StoredTable(spark, f"{root}/balances", BALANCES, "month")
        # Each account's last balance up to the end of a month.
        self.closing = StoredTable(spark, f"{root}/closing_balances", BALANCES, "month")
        self.alerts = StoredTable(spark, f"{root}/alerts", ALERTS, "month")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = balances(cb.typed_accounts(batch, None)).persist()
        try:
            months = distinct_values(new, "month")
            if months:
                self.balances.publish(self.balances.read(months).unionByName(new).distinct(), months)
            nobody = self.spark.createDataFrame([], "account_id string, customer_id string")
            cb.merge_changes(self.fact, cb.typed_transactions(batch, None), nobody, nobody,
                             dt.datetime.now(dt.timezone.utc))
        finally:
            new.unpersist()
            batch.unpersist()
        self.refresh()

    def refresh(self) -> None:
        """Judge the months again whose transactions or balances are not those judged last."""
        spent, held = _versions(self.fact), _versions(self.balances)
        noted = self.alerts.notes()
        before = noted.get("transactions", {})
        moved = _changed(spent, before)
        first = min(_changed(held, noted.get("balances", {})), default=None)
        # A day's outflows reach into the next month, and a balance holds until the next one.
        months = sorted(m for m in spent.keys() | before.keys()
                        if m in moved or _before(m) in moved or first is not None and m >= first)
        if months:
            self._close(held, months[-1])
            opening = [self.closing.read([last]).withColumn("month", F.lit(m).cast("date"))
                       for m in months if (last := max((h for h in held if h < m), default=None))]
            known = self.balances.read(months)
            for one in opening:
                known = known.unionByName(one)
            fact = self.fact.read({*months, *map(_before, months)})
            self.alerts.publish(drain_alerts(outflows(fact), known, months), months,
                                {"transactions": spent, "balances": held})

    def _close(self, held: dict[str, str], end: str) -> None:
        """Bring the closing balances of all months before ``end`` up to date."""
        noted, months = self.closing.notes(), sorted(m for m in held if m < end)
        valid = 0
        while valid < len(months) and noted.get(months[valid]) == held[months[valid]]:
            valid += 1
        stale = months[valid:]
        if stale:
            order = ["since", "offset", "partition"]
            last = latest_per_key(self.balances.read(stale), ["account_id", "month"], order)
            if valid:
                last = last.unionByName(self.closing.read([months[valid - 1]]))
            ends = F.array(*[F.lit(m).cast("date") for m in stale])
            reached = last.withColumn("month", F.explode(F.filter(ends, lambda m: m >= F.col("month"))))
            self.closing.publish(latest_per_key(reached, ["account_id", "month"], order), stale,
                                 {m: held[m] for m in stale})


def _versions(table: StoredTable) -> dict[str, str]:
    """The stored version of each month; rows without a time belong to none."""
    found = {path.rpartition("=")[2]: path for path in table.live()}
    return {month: path for month, path in found.items() if month[:1].isdigit()}


def _changed(now: dict[str, str], before: dict[str, str]) -> set[str]:
    return {m for m in now.keys() | before.keys() if now.get(m) != before.get(m)}


def _before(month: str) -> str:
    """The first day of the month before."""
    return (dt.date.fromisoformat(month) - dt.timedelta(days=1)).replace(day=1).isoformat()


def drain_alert_stream(spark: SparkSession, msgs: DataFrame, root: str, checkpoint: str,
                       trigger: dict) -> StreamingQuery:
    """Publish alerts under ``root`` while the change stream runs."""
    return (msgs.writeStream.foreachBatch(DrainAlerts(spark, root))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
