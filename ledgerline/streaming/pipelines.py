"""Streaming jobs: landing the change stream, loading raw tables and refreshing the marts.

All of them are Structured Streaming queries with a checkpoint, so a restart
on the same checkpoint neither loses nor repeats input. ``trigger`` is either
``{"availableNow": True}`` (process what is there, then stop) or
``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.scalar import utc_day
from ledgerline.operators.history import HistoryTable, run_snapshot
from ledgerline.operators.relational import latest_per_key
from ledgerline.plans import corebank as cb
from ledgerline.sources.cdc import CAPTURED_TABLES, topic_filter
from ledgerline.sources.landing import LANDED_SCHEMA, decode_for_landing, start_raw_load
from ledgerline.sources.store import BUCKETS, KeyedTable, StoredTable, bucket_of
from ledgerline.streaming.offsets import first_copies

AVAILABLE_NOW = {"availableNow": True}
# Staging state of the stream: the latest image per id with its ordering columns.
_STG_CUSTOMERS = T.StructType([T.StructField(n, t) for n, t in (
    ("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("created_at", T.TimestampType()), ("offset", T.LongType()),
    ("partition", T.IntegerType()))])
_STG_ACCOUNTS = T.StructType([T.StructField(n, t) for n, t in (
    ("id", T.LongType()), ("customer_id", T.StringType()), ("account_type", T.StringType()),
    ("balance", T.DoubleType()), ("currency", T.StringType()), ("created_at", T.TimestampType()),
    ("offset", T.LongType()), ("partition", T.IntegerType()))])
EVERY_MINUTE = {"processingTime": "1 minute"}


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def cdc_dedup_stream(msgs: DataFrame, out: str, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    w = (first_copies(msgs).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(w, trigger)


def stream_land(msgs: DataFrame, root: str, checkpoint: str, tables=CAPTURED_TABLES,
                trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Land each accepted change once under ``table_name=T/date=D`` (D = write date).

    Deletes, tombstones, invalid values and uncaptured topics are dropped;
    copies are removed with streaming state; every batch is written, short
    ones included. The file sink's log makes each batch land exactly once.
    """
    # Offsets have no gaps yet. The key is not landed, so it need not pass through the state.
    fresh = first_copies(msgs.filter(topic_filter(tables)).drop("key"))
    landed = decode_for_landing(fresh, tables).drop("topic") \
        .withColumn("date", utc_day(F.current_timestamp()))
    w = (landed.writeStream.format("parquet").option("path", root)
         .option("checkpointLocation", checkpoint).partitionBy("table_name", "date")
         .outputMode("append"))
    return _start(w, trigger)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(root)


def stream_raw_load(spark: SparkSession, landing_root: str, raw_root: str, quarantine_root: str,
                    checkpoint: str, tables=CAPTURED_TABLES, trigger: dict = EVERY_MINUTE,
                    export_root: str | None = None) -> StreamingQuery:
    """Load newly landed files, and exports if their folder is given, as they arrive.

    Each file loads once, and a damaged one is quarantined without stopping the stream.
    """
    return start_raw_load(spark, tables, raw_root, quarantine_root, checkpoint, trigger,
                          landing_root, export_root)


class MartRefresh:
    """Applies each micro-batch of change messages to staging, histories, dimensions and the fact.

    Staging, histories and dimensions are cut into ``buckets`` by the hash of
    the id, and a batch reads and rewrites only the buckets of the ids in it.
    Every store notes the last batch of each stream that it took in, so a
    replayed batch skips the stores it already updated, and each step is a merge
    that gives the same result when applied twice.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str, buckets: int = BUCKETS):
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        root = root.rstrip("/")

        def keyed(name: str, schema: T.StructType, key: str) -> KeyedTable:
            return KeyedTable(spark, f"{root}/{name}", schema, key, buckets)

        self.stg_customers = keyed("stg_customers", _STG_CUSTOMERS, "id")
        self.stg_accounts = keyed("stg_accounts", _STG_ACCOUNTS, "id")
        self.customers = cb.customers_history(spark, f"{root}/customers_history", buckets)
        self.accounts = cb.accounts_history(spark, f"{root}/accounts_history", buckets)
        self.dim_customers = keyed("dim_customers", cb.DIM_CUSTOMERS, "customer_id")
        self.dim_accounts = keyed("dim_accounts", cb.DIM_ACCOUNTS, "account_id")
        self.dim_accounts_slim = keyed("dim_accounts_slim", cb.DIM_ACCOUNTS_SLIM, "account_id")
        self.fact = cb.fact_table(spark, f"{root}/fact_transactions")

    @cached_property
    def _query(self) -> str:
        """The stream's own id, which a new checkpoint gives anew along with batch 0."""
        text = self.spark.read.text(f"{self.checkpoint}/metadata").first()[0]
        return json.loads(text)["id"]

    def _done(self, table: StoredTable, batch_id: int) -> bool:
        """True if this stream has already applied the batch, or a later one, to the store."""
        return table.notes().get(self._query, -1) >= batch_id

    def _merge_latest(self, table: KeyedTable, typed: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch into staging and return the staged rows of its buckets."""
        touched = table.touched(typed)
        if not self._done(table, batch_id):
            merged = latest_per_key(table.rows(touched).unionByName(typed.drop("msg_ts")), ["id"],
                                    ["created_at", "offset", "partition"])
            table.put(merged, touched, {self._query: batch_id})
        return table.rows(touched)

    def _snapshot(self, history: HistoryTable, typed: DataFrame, staged: DataFrame,
                  checked: tuple[str, ...], run_ts: dt.datetime,
                  dimensions: dict[KeyedTable, Callable[[DataFrame], DataFrame]],
                  batch_id: int) -> None:
        """Bring a history and the dimensions made from it up to date for the batch's ids."""
        ids = typed.select(F.col("id").alias(history.key)).distinct()
        run_snapshot(history, lambda _: staged, history.key, checked, run_ts, forget=True,
                     buckets=history.touched(ids))
        for table, made_from in dimensions.items():
            if not self._done(table, batch_id):
                touched = table.touched(ids)
                rows = history.versions(touched if table.buckets == history.buckets else None)
                table.put(made_from(rows).filter(
                    bucket_of(table.key, table.buckets).isin(touched)), touched,
                    {self._query: batch_id})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        customers = cb.typed_customers(batch, None).persist()
        accounts = cb.typed_accounts(batch, None).persist()
        try:
            end = batch.agg(F.max("msg_ts")).first()[0]
            if end is not None:
                self._apply(batch, customers, accounts, self._run_time(end), batch_id)
        finally:
            customers.unpersist()
            accounts.unpersist()
            batch.unpersist()

    def _apply(self, batch: DataFrame, customers: DataFrame, accounts: DataFrame,
               run_ts: dt.datetime, batch_id: int) -> None:
        if not customers.isEmpty():
            staged = self._merge_latest(self.stg_customers, customers, batch_id)
            self._snapshot(self.customers, customers,
                           _as_staged(staged, "customer_id", cb.CUSTOMER_COLS), cb.CUSTOMER_CHECK,
                           run_ts, {self.dim_customers: cb.dim_customers}, batch_id)
        if not accounts.isEmpty():
            staged = self._merge_latest(self.stg_accounts, accounts, batch_id)
            self._snapshot(self.accounts, accounts,
                           _as_staged(staged, "account_id", cb.ACCOUNT_COLS), cb.ACCOUNT_CHECK,
                           run_ts, {self.dim_accounts: cb.dim_accounts,
                                    self.dim_accounts_slim: cb.dim_accounts_slim}, batch_id)
        if not self._done(self.fact, batch_id):
            owners = _as_staged(self.stg_accounts.rows(), "account_id", cb.ACCOUNT_COLS)
            changed = accounts.select(F.col("id").cast("string").alias("account_id"))
            cb.merge_changes(self.fact, cb.typed_transactions(batch, None), owners, changed,
                             run_ts, {self._query: batch_id})

    def _run_time(self, end: dt.datetime) -> dt.datetime:
        """The batch's end, or just after the last run where that is later."""
        if end.tzinfo is None:
            end = end.replace(tzinfo=dt.timezone.utc)
        runs = self.customers.runs() + self.accounts.runs()
        return max([end, *runs]) + dt.timedelta(microseconds=1)


def _as_staged(state: DataFrame, id_name: str, cols) -> DataFrame:
    return state.withColumn(id_name, F.col("id").cast("string")).select(*cols)


def mart_refresh_stream(spark: SparkSession, msgs: DataFrame, root: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW, buckets: int = BUCKETS) -> StreamingQuery:
    """Run the mart refresh on every micro-batch of the change stream."""
    refresh = MartRefresh(spark, root, checkpoint, buckets)
    w = (msgs.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))
    return _start(w, trigger)
