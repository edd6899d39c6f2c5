"""Core banking: typed staging, type-2 histories, dimensions and the transaction fact.

Staging reads the change messages directly: every after-image seen before the
run time counts, and the latest one per id wins. Histories and the fact are
stored tables that later runs read back and update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.scalar import utc_day
from ledgerline.functions.variant import v_double, v_instant, v_int_text, v_long, v_text
from ledgerline.operators.history import (HistoryTable, run_snapshot, scd2_dimension,
                                          scd2_integrity, state_asof)
from ledgerline.operators.relational import asof_join, latest_per_key
from ledgerline.plans.fact_index import FactIndex
from ledgerline.session import fresh_dir
from ledgerline.sources.cdc import after_images, distinct_messages
from ledgerline.sources.store import StoredTable, distinct_values, store_upsert
from ledgerline.sources.tables import source_scan

UTC = dt.timezone.utc
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Default snapshot run times, applied in order to an empty history.
DEFAULT_SNAPSHOT_RUNS = (
    dt.datetime(2024, 4, 1, tzinfo=UTC),
    dt.datetime(2024, 8, 1, tzinfo=UTC),
    dt.datetime(2025, 1, 1, tzinfo=UTC),
)
DEFAULT_ASOF = dt.datetime(2024, 9, 15, tzinfo=UTC)

_S, _TS, _D, _DBL, _B = T.StringType(), T.TimestampType(), T.DateType(), T.DoubleType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CUSTOMER_COLS = ("customer_id", "first_name", "last_name", "email", "created_at")
ACCOUNT_COLS = ("account_id", "customer_id", "account_type", "balance", "currency", "created_at")
CUSTOMER_CHECK = ("first_name", "last_name", "email")
ACCOUNT_CHECK = ("customer_id", "account_type", "balance")

CUSTOMERS_HISTORY = _schema(("customer_id", _S), ("first_name", _S), ("last_name", _S),
                            ("email", _S), ("created_at", _TS), ("valid_from", _TS),
                            ("valid_to", _TS))
ACCOUNTS_HISTORY = _schema(("account_id", _S), ("customer_id", _S), ("account_type", _S),
                           ("balance", _DBL), ("currency", _S), ("created_at", _TS),
                           ("valid_from", _TS), ("valid_to", _TS))
FACT_COLS = ("transaction_id", "account_id", "customer_id", "amount", "related_account_id",
             "status", "transaction_type", "transaction_time", "load_timestamp")
FACT_STORE = _schema(("transaction_id", _S), ("account_id", _S), ("customer_id", _S),
                     ("amount", _DBL), ("related_account_id", _S), ("status", _S),
                     ("transaction_type", _S), ("transaction_time", _TS),
                     ("load_timestamp", _TS), ("src_partition", T.IntegerType()),
                     ("src_offset", T.LongType()), ("txn_month", _D))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The change messages of a source folder."""
    return source_scan(spark, folder, "cdc_events")


# ---------------------------------------------------------------- staging

def typed_customers(msgs: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    a = after_images(msgs, "customers", run_ts)
    return a.select(v_long("after", "id").alias("id"),
                    v_text("after", "first_name").alias("first_name"),
                    v_text("after", "last_name").alias("last_name"),
                    v_text("after", "email").alias("email"),
                    v_instant("after", "created_at").alias("created_at"),
                    "offset", "partition", "msg_ts")


def typed_accounts(msgs: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    a = after_images(msgs, "accounts", run_ts)
    return a.select(v_long("after", "id").alias("id"),
                    v_int_text("after", "customer_id").alias("customer_id"),
                    v_text("after", "account_type").alias("account_type"),
                    v_double("after", "balance").alias("balance"),
                    v_text("after", "currency").alias("currency"),
                    v_instant("after", "created_at").alias("created_at"),
                    "offset", "partition", "msg_ts")


def typed_transactions(msgs: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    a = after_images(msgs, "transactions", run_ts)
    return a.select("topic", "partition", "offset",
                    v_int_text("after", "id").alias("transaction_id"),
                    v_int_text("after", "account_id").alias("account_id"),
                    v_double("after", "amount").alias("amount"),
                    v_text("after", "txn_type").alias("transaction_type"),
                    v_int_text("after", "related_account_id").alias("related_account_id"),
                    v_text("after", "status").alias("status"),
                    v_instant("after", "created_at").alias("transaction_time"))


def stored_images(spark: SparkSession, msgs: DataFrame, root: str,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The typed images of every table before run_ts, for jobs that make several tables of them.

    They are written under ``root``, so each message is parsed once however many tables follow.
    """
    out = {}
    for table, typed in {"customers": typed_customers, "accounts": typed_accounts,
                         "transactions": typed_transactions}.items():
        images = typed(msgs, run_ts)
        images.write.parquet(f"{root}/images/{table}")
        out[table] = spark.read.schema(images.schema).parquet(f"{root}/images/{table}")
    return out


def stg_customers_from(typed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Current customers from typed images: per id the greatest created_at, then offset."""
    seen = typed.filter(F.col("msg_ts") < F.lit(run_ts)).drop("msg_ts")
    latest = latest_per_key(seen, ["id"], ["created_at", "offset", "partition"])
    return latest.select(F.col("id").cast("string").alias("customer_id"),
                         "first_name", "last_name", "email", "created_at",
                         F.lit(run_ts).cast("timestamp").alias("load_timestamp"))


def stg_accounts_from(typed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Current accounts from typed images: per id the greatest created_at, then offset."""
    seen = typed.filter(F.col("msg_ts") < F.lit(run_ts)).drop("msg_ts")
    latest = latest_per_key(seen, ["id"], ["created_at", "offset", "partition"])
    return latest.select(F.col("id").cast("string").alias("account_id"),
                         "customer_id", "account_type", "balance", "currency", "created_at",
                         F.lit(run_ts).cast("timestamp").alias("load_timestamp"))


def stg_customers(msgs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current customers: per id the image with the greatest created_at, then offset."""
    return stg_customers_from(typed_customers(msgs, run_ts), run_ts)


def stg_accounts(msgs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current accounts: per id the image with the greatest created_at, then offset."""
    return stg_accounts_from(typed_accounts(msgs, run_ts), run_ts)


def stg_transactions(msgs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Typed transaction changes, one row per distinct message (not per transaction)."""
    return stg_transactions_from(typed_transactions(msgs, run_ts), run_ts)


def stg_transactions_from(typed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Transaction changes from typed images of messages before run_ts."""
    t = distinct_messages(typed)
    return t.select("transaction_id", "account_id", "amount", "transaction_type",
                    "related_account_id", "status", "transaction_time",
                    F.lit(run_ts).cast("timestamp").alias("load_timestamp"))


# ---------------------------------------------------------------- fact

# The change of a transaction that counts: the greatest created_at, then offset.
CHANGE_ORDER = ["transaction_time", "src_offset", "src_partition"]


def latest_changes(typed: DataFrame) -> DataFrame:
    """One change per transaction id, with its place in the change log."""
    named = (typed.drop("topic").withColumnRenamed("partition", "src_partition")
             .withColumnRenamed("offset", "src_offset"))
    return latest_per_key(named, ["transaction_id"], CHANGE_ORDER)


def with_owners(changes: DataFrame, accounts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact rows of a run: changes with the account's current owner, NULL if it is unknown.

    AQE splits the partition of a hot account such as a clearing account.
    """
    joined = changes.join(accounts.select("account_id", "customer_id"), "account_id", "left")
    return (joined.withColumn("load_timestamp", F.lit(run_ts).cast("timestamp"))
            .withColumn("txn_month", F.trunc("transaction_time", "month"))
            .select(*FACT_STORE.fieldNames()))


def fact_batch(msgs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
               accounts: DataFrame | None = None) -> DataFrame:
    """The fact rows of the whole change log before run_ts, one per transaction id."""
    accounts = accounts if accounts is not None else stg_accounts(msgs, run_ts)
    return with_owners(latest_changes(typed_transactions(msgs, run_ts)), accounts, run_ts)


def fact_batch_from(images: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The same fact rows from the stored images of a run at run_ts."""
    return with_owners(latest_changes(images["transactions"]),
                       stg_accounts_from(images["accounts"], run_ts), run_ts)


def fact_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored fact, partitioned by transaction month so that a merge rewrites few months."""
    return StoredTable(spark, root, FACT_STORE, "txn_month")


def merge_fact(table: StoredTable, batch: DataFrame) -> None:
    store_upsert(table, batch, ["transaction_id"])


def merge_changes(table: StoredTable, typed: DataFrame, accounts: DataFrame,
                  changed_accounts: DataFrame, run_ts: dt.datetime,
                  notes: dict | None = None) -> None:
    """Merge new transaction changes into the stored fact and follow changes of owner.

    ``typed`` holds the new changes, ``accounts`` all current owners and
    ``changed_accounts`` the accounts that have new messages. A stored row is
    made anew if its transaction changed or its account has another owner now;
    a change of balance alone touches none. An index tells in which months those
    rows lie, and only these months are read and rewritten.
    """
    index = FactIndex(table)
    index.refresh()
    fresh = latest_changes(typed).persist()
    owners = accounts.join(changed_accounts.select("account_id").distinct(), "account_id",
                           "left_semi")
    moved = index.moved(owners).persist()
    try:
        months = distinct_values(
            fresh.select(F.trunc("transaction_time", "month").alias("txn_month"))
            .union(index.months_of(fresh).select("txn_month")).union(moved.select("txn_month")),
            "txn_month")
        if months:
            again = fresh.select("transaction_id", F.lit(True).alias("_changed"))
            left = moved.select("account_id", F.lit(True).alias("_moved")).distinct()
            old = table.read(months).join(again, "transaction_id", "left").join(
                left, "account_id", "left").withColumn(
                "_redo", F.coalesce("_changed", "_moved", F.lit(False)))
            prior = old.filter("_redo").select(*fresh.columns)
            best = latest_per_key(fresh.unionByName(prior), ["transaction_id"], CHANGE_ORDER)
            table.publish(old.filter("NOT _redo").select(*FACT_STORE.fieldNames())
                          .unionByName(with_owners(best, accounts, run_ts)), months, notes)
            made = table.read(months).filter(F.col("load_timestamp") == F.lit(run_ts))
            index.follow(made, moved)
        elif notes:
            table.publish(None, notes=notes)
    finally:
        fresh.unpersist()
        moved.unpersist()


def merge_messages(table: StoredTable, new: DataFrame, accounts: DataFrame, run_ts: dt.datetime,
                   notes: dict | None = None) -> None:
    """Merge what some messages before ``run_ts`` change into the stored fact."""
    changed = typed_accounts(new, run_ts).select(F.col("id").cast("string").alias("account_id"))
    merge_changes(table, typed_transactions(new, run_ts), accounts, changed, run_ts, notes)


def merge_since(table: StoredTable, msgs: DataFrame, accounts: DataFrame, since: dt.datetime,
                run_ts: dt.datetime) -> None:
    """Bring the stored fact from one run time to the next, parsing only the messages between."""
    merge_messages(table, msgs.filter(F.col("msg_ts") >= F.lit(since)), accounts, run_ts)


def log_ends(msgs: DataFrame) -> list[list]:
    """``[topic, partition, last offset]`` of the change log, one entry per topic partition."""
    ends = msgs.groupBy("topic", "partition").agg(F.max("offset"))
    return [list(r) for r in ends.collect()]


def unseen_messages(msgs: DataFrame, since: dt.datetime, ends: list[list]) -> DataFrame:
    """Messages that a run at ``since``, when the log had these ends, left out.

    They are dated at or after that run, or arrived later with an earlier date.
    """
    seen = msgs.sparkSession.createDataFrame(
        [tuple(e) for e in ends], "topic string, partition int, _end long")
    return msgs.join(F.broadcast(seen), ["topic", "partition"], "left").filter(
        (F.col("msg_ts") >= F.lit(since)) | F.col("_end").isNull()
        | (F.col("offset") > F.col("_end"))).drop("_end")


def fact_view(stored: DataFrame) -> DataFrame:
    return stored.select(*FACT_COLS)


# ---------------------------------------------------------------- histories

def customers_history(spark: SparkSession, root: str, buckets: int = 1) -> HistoryTable:
    return HistoryTable(spark, root, CUSTOMERS_HISTORY, buckets)


def accounts_history(spark: SparkSession, root: str, buckets: int = 1) -> HistoryTable:
    return HistoryTable(spark, root, ACCOUNTS_HISTORY, buckets)


def snapshot_customers(table: HistoryTable, msgs: DataFrame | None, run_ts: dt.datetime,
                       typed: DataFrame | None = None) -> bool:
    """One customers snapshot run at ``run_ts``: compares names and email.

    ``typed`` may hold customer images typed once for several runs.
    """
    images = typed if typed is not None else typed_customers(msgs, None)
    return run_snapshot(table, lambda t: stg_customers_from(images, t).select(*CUSTOMER_COLS),
                        "customer_id", CUSTOMER_CHECK, run_ts)


def snapshot_accounts(table: HistoryTable, msgs: DataFrame | None, run_ts: dt.datetime,
                      typed: DataFrame | None = None) -> bool:
    """One accounts snapshot run at ``run_ts``: compares owner, type and balance, not currency."""
    images = typed if typed is not None else typed_accounts(msgs, None)
    return run_snapshot(table, lambda t: stg_accounts_from(images, t).select(*ACCOUNT_COLS),
                        "account_id", ACCOUNT_CHECK, run_ts)


def histories_from(spark: SparkSession, images: dict[str, DataFrame], store_root: str,
                   runs=DEFAULT_SNAPSHOT_RUNS) -> tuple[HistoryTable, HistoryTable]:
    """Customer and account histories after the given runs, from images stored for the last one."""
    cust = customers_history(spark, f"{store_root}/customers_history")
    acct = accounts_history(spark, f"{store_root}/accounts_history")
    for r in runs:
        snapshot_customers(cust, None, r, images["customers"])
        snapshot_accounts(acct, None, r, images["accounts"])
    return cust, acct


def snapshot_runs(table: HistoryTable, msgs: DataFrame, entity: str, runs) -> None:
    """Apply several run times, in any order, typing the images once for all of them.

    The typed images are kept in memory or on local disk for the runs and
    released afterwards; each run publishes its history before the next.
    """
    last = max([*runs, *table.runs()])
    typed = (typed_customers(msgs, last) if entity == "customers"
             else typed_accounts(msgs, last)).persist()
    try:
        for r in runs:
            if entity == "customers":
                snapshot_customers(table, msgs, r, typed)
            else:
                snapshot_accounts(table, msgs, r, typed)
    finally:
        typed.unpersist()


def dim_customers(history: DataFrame) -> DataFrame:
    return scd2_dimension(history, CUSTOMER_COLS)


def dim_accounts(history: DataFrame) -> DataFrame:
    return scd2_dimension(history, ACCOUNT_COLS)


def dim_accounts_slim(history: DataFrame) -> DataFrame:
    """Account versions without balance and currency; versions are not collapsed."""
    return scd2_dimension(history, ("account_id", "customer_id", "account_type", "created_at"))


DIM_CUSTOMERS = _schema(*[(f.name, f.dataType) for f in CUSTOMERS_HISTORY.fields[:5]],
                        ("effective_from", _TS), ("effective_to", _TS), ("is_current", _B))
DIM_ACCOUNTS = _schema(*[(f.name, f.dataType) for f in ACCOUNTS_HISTORY.fields[:6]],
                       ("effective_from", _TS), ("effective_to", _TS), ("is_current", _B))
DIM_ACCOUNTS_SLIM = _schema(("account_id", _S), ("customer_id", _S), ("account_type", _S),
                            ("created_at", _TS), ("effective_from", _TS), ("effective_to", _TS),
                            ("is_current", _B))


def daily_refresh(spark: SparkSession, msgs: DataFrame, store_root: str, run_ts: dt.datetime,
                  since: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The daily job: both snapshots, then the dimensions (replaced) and the fact (merged).

    With ``since``, the run time of the stored fact, only messages that its run
    did not see are merged, late ones with an earlier date included. Without it
    the whole change log is.
    """
    ends = log_ends(msgs)  # taken first: what arrives during the run is left to the next
    cust = customers_history(spark, f"{store_root}/customers_history")
    acct = accounts_history(spark, f"{store_root}/accounts_history")
    snapshot_customers(cust, msgs, run_ts)
    snapshot_accounts(acct, msgs, run_ts)
    dims = {
        "dim_customers": (DIM_CUSTOMERS, dim_customers(cust.versions())),
        "dim_accounts": (DIM_ACCOUNTS, dim_accounts(acct.versions())),
        "dim_accounts_slim": (DIM_ACCOUNTS_SLIM, dim_accounts_slim(acct.versions())),
    }
    out = {}
    for name, (schema, df) in dims.items():
        table = StoredTable(spark, f"{store_root}/{name}", schema)
        table.publish(df)
        out[name] = table.read()
    fact = fact_table(spark, f"{store_root}/fact_transactions")
    if since is None:
        merge_fact(fact, fact_batch(msgs, run_ts))
        fact.publish(None, notes={"ends": ends})
    else:
        new = unseen_messages(msgs, since, fact.notes().get("ends", []))
        merge_messages(fact, new, acct.open_rows(), run_ts, {"ends": ends})
    out["fact_transactions"] = fact_view(fact.read())
    return out


def built_histories(spark: SparkSession, msgs: DataFrame, store_root: str,
                    runs=DEFAULT_SNAPSHOT_RUNS) -> tuple[HistoryTable, HistoryTable]:
    """Customer and account histories after the given runs, applied in order."""
    cust = customers_history(spark, f"{store_root}/customers_history")
    acct = accounts_history(spark, f"{store_root}/accounts_history")
    snapshot_runs(cust, msgs, "customers", runs)
    snapshot_runs(acct, msgs, "accounts", runs)
    return cust, acct


# ---------------------------------------------------------------- jobs over a source folder

def stg_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_customers(messages(spark, folder))


def stg_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_accounts(messages(spark, folder))


def stg_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_transactions(messages(spark, folder))


def customers_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    table = customers_history(spark, fresh_dir(spark, "customers_history"))
    snapshot_runs(table, msgs, "customers", DEFAULT_SNAPSHOT_RUNS)
    return table.versions()


def accounts_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    table = accounts_history(spark, fresh_dir(spark, "accounts_history"))
    snapshot_runs(table, msgs, "accounts", DEFAULT_SNAPSHOT_RUNS)
    return table.versions()


def _published_dimension(spark, folder, name, schema, build, entity) -> DataFrame:
    """Build the history with the default runs, then replace the dimension in full."""
    msgs = messages(spark, folder)
    root = fresh_dir(spark, name)
    if entity == "customers":
        hist = customers_history(spark, f"{root}/customers_history")
    else:
        hist = accounts_history(spark, f"{root}/accounts_history")
    snapshot_runs(hist, msgs, entity, DEFAULT_SNAPSHOT_RUNS)
    table = StoredTable(spark, f"{root}/{name}", schema)
    table.publish(build(hist.versions()))
    return table.read()


def dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_dimension(spark, folder, "dim_customers", DIM_CUSTOMERS,
                                dim_customers, "customers")


def dim_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_dimension(spark, folder, "dim_accounts", DIM_ACCOUNTS,
                                dim_accounts, "accounts")


def dim_accounts_slim_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_dimension(spark, folder, "dim_accounts_slim", DIM_ACCOUNTS_SLIM,
                                dim_accounts_slim, "accounts")


def stored_fact(spark: SparkSession, msgs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
                root: str | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """The stored fact after one run into an empty store."""
    return _stored(spark, fact_batch(msgs, run_ts, accounts),
                   root or fresh_dir(spark, "fact_transactions"))


def stored_fact_from(spark: SparkSession, images: dict[str, DataFrame], root: str) -> DataFrame:
    """The stored fact after one run into an empty store, from stored images."""
    return _stored(spark, fact_batch_from(images), root)


def _stored(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    table = fact_table(spark, root)
    merge_fact(table, batch)
    return fact_view(table.read())


def fact_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return stored_fact(spark, messages(spark, folder))


def fact_transactions_rerun_job(spark: SparkSession, folder: str,
                                runs=(dt.datetime(2024, 12, 1, tzinfo=UTC), DEFAULT_RUN_TS)
                                ) -> DataFrame:
    """The stored fact after a full run and a later run that merges only what is new."""
    msgs = messages(spark, folder)
    table = fact_table(spark, fresh_dir(spark, "fact_transactions"))
    merge_fact(table, fact_batch(msgs, runs[0]))
    merge_since(table, msgs, stg_accounts(msgs, runs[1]), runs[0], runs[1])
    return fact_view(table.read())


def snapshot_rerun_job(spark: SparkSession, folder: str, order=(2, 0, 1, 1, 2, 0)) -> DataFrame:
    """Both histories after runs that came twice and out of order, which must not matter."""
    cust, acct = built_histories(spark, messages(spark, folder), fresh_dir(spark, "histories"),
                                 [DEFAULT_SNAPSHOT_RUNS[i] for i in order])
    customers = cust.versions().withColumnRenamed("customer_id", "id").withColumn(
        "table_name", F.lit("customers"))
    accounts = acct.versions().withColumnRenamed("account_id", "id").withColumn(
        "table_name", F.lit("accounts"))
    return customers.unionByName(accounts, allowMissingColumns=True).select(
        "table_name", "id", "customer_id", "first_name", "last_name", "email", "account_type",
        "balance", "currency", "created_at", "valid_from", "valid_to")


def account_state_asof_job(spark: SparkSession, folder: str,
                           at: dt.datetime = DEFAULT_ASOF) -> DataFrame:
    hist = accounts_snapshot_job(spark, folder)
    return state_asof(hist, at, ("account_id", "customer_id", "account_type", "balance",
                                 "currency"))


def scd2_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    cust, acct = built_histories(spark, msgs, fresh_dir(spark, "histories"))
    return scd2_integrity(cust.versions(), "customer_id", "customers").unionByName(
        scd2_integrity(acct.versions(), "account_id", "accounts"))


def txn_owner_asof(fact: DataFrame, images: DataFrame) -> DataFrame:
    """Owner of each transaction's account when it happened, from the typed account images.

    The change with the greatest msg_ts not after the transaction time wins,
    ties broken by the greatest offset.
    """
    changes = distinct_messages(images.select(
        F.col("id").cast("string").alias("account_id"), "msg_ts", "offset", "partition",
        "customer_id"))
    left = fact.select("transaction_id", "account_id", "transaction_time",
                       F.col("customer_id").alias("owner_now"))
    joined = asof_join(left, changes, by="account_id", left_time="transaction_time",
                       right_time="msg_ts", value=F.col("customer_id"), out="owner_then",
                       right_order=["offset", "partition"])
    return joined.select("transaction_id", "account_id", "transaction_time", "owner_then",
                         "owner_now")


def txn_owner_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    """The account messages are parsed once, for the current owners and the earlier ones."""
    msgs = messages(spark, folder)
    path = fresh_dir(spark, "account_images")
    typed_accounts(msgs, None).write.parquet(path)
    images = spark.read.parquet(path)
    fact = stored_fact(spark, msgs, accounts=stg_accounts_from(images, DEFAULT_RUN_TS))
    return txn_owner_asof(fact, images)


def stale_currency(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Open account versions whose currency differs from the current staged account.

    Currency is not a compared column of the account history, so a
    currency-only change never opens a version and the stored value goes stale.
    """
    open_rows = history.filter(F.col("valid_to").isNull()).select(
        "account_id", F.col("currency").alias("stored_currency"), "valid_from")
    current = staged.select("account_id", F.col("currency").alias("current_currency"))
    return (open_rows.join(current, "account_id")
            .filter(~F.col("stored_currency").eqNullSafe(F.col("current_currency")))
            .select("account_id", "stored_currency", "current_currency", "valid_from"))


def dq_stale_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    hist = accounts_history(spark, fresh_dir(spark, "accounts_history"))
    snapshot_runs(hist, msgs, "accounts", DEFAULT_SNAPSHOT_RUNS)
    return stale_currency(hist.versions(), stg_accounts(msgs, DEFAULT_SNAPSHOT_RUNS[-1]))


def account_daily_flows(fact: DataFrame) -> DataFrame:
    """Daily money movement per account, split by exact transaction type."""
    t = F.col("transaction_type")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0.0))

    known = t.isin("DEPOSIT", "WITHDRAWAL", "TRANSFER")
    return (fact.filter(F.col("transaction_time").isNotNull() & F.col("account_id").isNotNull())
            .groupBy("account_id", utc_day("transaction_time").alias("day"))
            .agg(total(t == "DEPOSIT").alias("deposits"),
                 total(t == "WITHDRAWAL").alias("withdrawals"),
                 total(t == "TRANSFER").alias("transfers_out"),
                 total(t.isNull() | ~known).alias("other_amount"),
                 F.count(F.lit(1)).alias("txn_count")))


def account_daily_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_daily_flows(stored_fact(spark, messages(spark, folder)))
