"""Quality checks on the core banking tables: the source's constraints as table-scale jobs.

The checks run over the current state rebuilt from the change log (the export
records), the staged tables, the dimensions and the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.variant import v_double, v_has, v_long, v_text
from ledgerline.operators.quality import (check_accepted_values, check_not_null,
                                          check_predicates, check_references, check_unique)
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir
from ledgerline.sources.cdc import decode, message_id, topic_filter
from ledgerline.sources.landing import export_snapshot
from ledgerline.sources.store import StoredTable, delete_rows

RUN_TS = cb.DEFAULT_RUN_TS
# Transaction types the fact accepts, compared exactly.
ACCEPTED_TXN_TYPES = ("DEPOSIT", "WITHDRAWAL")
# Column defaults of the operational tables, as text.
DEFAULTS = {
    "accounts": {"balance": "0", "currency": "USD"},
    "transactions": {"status": "COMPLETED"},
}
# Length limits of text columns in the operational tables.
MAX_LENGTHS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255},
    "accounts": {"account_type": 50},
    "transactions": {"txn_type": 50, "status": 20},
}
CURRENCY_LENGTH = 3
# Id column of each entity in the staged tables, histories, dimensions and the fact.
ID_COLUMNS = {"customers": "customer_id", "accounts": "account_id",
              "transactions": "transaction_id"}


def records_of(export: DataFrame, table: str) -> DataFrame:
    return export.filter(F.col("table_name") == table)


def not_null_report(stg_c: DataFrame, stg_a: DataFrame, stg_t: DataFrame, dim_c: DataFrame,
                    dim_a: DataFrame, fact: DataFrame) -> DataFrame:
    checks = [
        (stg_c, "stg_customers", ("first_name", "last_name", "email")),
        (stg_a, "stg_accounts", ("customer_id", "account_type", "balance", "currency")),
        (stg_t, "stg_transactions", ("account_id", "transaction_type", "amount", "status")),
        (dim_c, "dim_customers", ("customer_id",)),
        (dim_a, "dim_accounts", ("account_id",)),
        (fact, "fact_transactions", ("transaction_type",)),
    ]
    out = None
    for df, name, cols in checks:
        one = check_not_null(df, name, cols)
        out = one if out is None else out.unionByName(one)
    return out


def unique_keys(export: DataFrame) -> DataFrame:
    out = None
    for table in ("customers", "accounts", "transactions"):
        one = check_unique(records_of(export, table), v_long("record", "id"), table, "id")
        out = one if out is None else out.unionByName(one)
    emails = check_unique(records_of(export, "customers"), v_text("record", "email"),
                          "customers", "email")
    return out.unionByName(emails)


def orphans(export: DataFrame) -> DataFrame:
    customers, accounts = records_of(export, "customers"), records_of(export, "accounts")
    txns = records_of(export, "transactions")
    a = check_references(accounts, F.col("id"), v_long("record", "customer_id"),
                         customers, F.col("id"), "accounts")
    t = check_references(txns, F.col("id"), v_long("record", "account_id"),
                         accounts, F.col("id"), "transactions")
    return a.unionByName(t)


def _max_len(member: str, limit: int) -> Column:
    return F.char_length(v_text("record", member)) <= limit


def predicate_violations(export: DataFrame) -> DataFrame:
    rules = {
        "customers": {f"{m}_length": _max_len(m, n) for m, n in MAX_LENGTHS["customers"].items()},
        "accounts": {
            "balance_nonnegative": v_double("record", "balance") >= 0,
            "account_type_length": _max_len("account_type", MAX_LENGTHS["accounts"]["account_type"]),
            "currency_length": F.char_length(v_text("record", "currency")) == CURRENCY_LENGTH,
        },
        "transactions": {
            "amount_positive": v_double("record", "amount") > 0,
            **{f"{m}_length": _max_len(m, n) for m, n in MAX_LENGTHS["transactions"].items()},
        },
    }
    out = None
    for table, r in rules.items():
        one = check_predicates(records_of(export, table), table, F.col("id"), r)
        out = one if out is None else out.unionByName(one)
    return out


def filled_defaults(export: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One row per member that an after-image omits and that has a column default.

    A member present with a JSON null is not filled, so the null checks see it.
    """
    stamp = run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out = None
    for table in ("customers", "accounts", "transactions"):
        members = dict(DEFAULTS.get(table, {}))
        members["created_at"] = stamp
        fills = F.array(*[F.when(~v_has("record", m), F.struct(F.lit(m).alias("column_name"),
                                                                F.lit(v).alias("value")))
                          for m, v in members.items()])
        one = (records_of(export, table)
               .select(F.lit(table).alias("table_name"), "id", F.explode(fills).alias("f"))
               .filter(F.col("f").isNotNull())
               .select("table_name", "id", "f.column_name", "f.value"))
        out = one if out is None else out.unionByName(one)
    return out


def with_defaults(export: DataFrame, table: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Typed records of one table with omitted members set to the column defaults."""
    rec = records_of(export, table)
    run = F.lit(run_ts).cast("timestamp")
    created = F.when(v_has("record", "created_at"),
                     F.coalesce(F.timestamp_micros(v_long("record", "created_at")),
                                F.try_variant_get("record", "$.created_at", "timestamp")))\
        .otherwise(run)
    if table == "accounts":
        return rec.select("id", v_long("record", "customer_id").alias("customer_id"),
                          v_text("record", "account_type").alias("account_type"),
                          F.when(v_has("record", "balance"), v_double("record", "balance"))
                          .otherwise(F.lit(0.0)).alias("balance"),
                          F.when(v_has("record", "currency"), v_text("record", "currency"))
                          .otherwise(F.lit("USD")).alias("currency"),
                          created.alias("created_at"))
    if table == "transactions":
        return rec.select("id", v_long("record", "account_id").alias("account_id"),
                          v_text("record", "txn_type").alias("txn_type"),
                          v_double("record", "amount").alias("amount"),
                          v_long("record", "related_account_id").alias("related_account_id"),
                          F.when(v_has("record", "status"), v_text("record", "status"))
                          .otherwise(F.lit("COMPLETED")).alias("status"),
                          created.alias("created_at"))
    return rec.select("id", v_text("record", "first_name").alias("first_name"),
                      v_text("record", "last_name").alias("last_name"),
                      v_text("record", "email").alias("email"), created.alias("created_at"))


def deleted_customers(msgs: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Ids of customers delete messages before run_ts."""
    picked = msgs.filter(topic_filter(["customers"]) & (F.col("msg_ts") < F.lit(run_ts)))
    dec = decode(picked).filter((F.col("table_name") == "customers") & (F.col("op") == "d"))
    return dec.select(message_id(dec).alias("id")).filter(F.col("id").isNotNull()).dropDuplicates()


def cascade_delete(msgs: DataFrame, stg_accounts: DataFrame, fact: DataFrame,
                   run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Rows to remove with deleted customers: the customers, their accounts, their transactions."""
    gone = deleted_customers(msgs, run_ts)
    accounts = (stg_accounts.select(F.col("account_id").cast("bigint").alias("id"),
                                    F.col("customer_id").cast("bigint").alias("cust"))
                .join(gone.withColumnRenamed("id", "cust"), "cust", "left_semi").select("id"))
    txns = (fact.select(F.col("transaction_id").cast("bigint").alias("id"),
                        F.col("account_id").cast("bigint").alias("acct"))
            .join(accounts.withColumnRenamed("id", "acct"), "acct", "left_semi").select("id"))
    return (gone.select(F.lit("customers").alias("table_name"), "id")
            .unionByName(accounts.select(F.lit("accounts").alias("table_name"), "id"))
            .unionByName(txns.select(F.lit("transactions").alias("table_name"), "id"))
            .dropDuplicates())


def purge_deleted(tables: dict[str, StoredTable], removed: DataFrame) -> None:
    """Remove the listed rows from stored tables, in every version they hold.

    ``tables`` maps names such as ``dim_accounts`` to stored tables; the name
    tells the entity whose id counts. Each table is published atomically, and one without such rows is left alone.
    """
    removed = removed.persist()
    try:
        for name, table in tables.items():
            entity = entity_of(name)
            ids = removed.filter(F.col("table_name") == entity).select(
                F.col("id").cast("string").alias(ID_COLUMNS[entity]))
            delete_rows(table, ids, ID_COLUMNS[entity])
    finally:
        removed.unpersist()


def entity_of(table_name: str) -> str:
    """The entity a stored table is about: customers, accounts or transactions."""
    return next(e for e in ID_COLUMNS if e in table_name)


def reconcile(export: DataFrame, dim_c: DataFrame, dim_a: DataFrame, fact: DataFrame) -> DataFrame:
    """Differences between the marts and the operational tables, one row per finding.

    Rows are matched by id. An id on one side only is missing_in_mart or
    gone_at_source; an id on both sides gives one row per column that differs.
    """
    source = {
        "customers": {c: v_text("record", c) for c in ("first_name", "last_name", "email")},
        "accounts": {"customer_id": v_long("record", "customer_id"),
                     "account_type": v_text("record", "account_type"),
                     "balance": v_double("record", "balance"),
                     "currency": v_text("record", "currency")},
        "transactions": {"account_id": v_long("record", "account_id"),
                         "amount": v_double("record", "amount"),
                         "transaction_type": v_text("record", "txn_type"),
                         "related_account_id": v_long("record", "related_account_id"),
                         "status": v_text("record", "status")},
    }
    marts = {"customers": dim_c.filter("is_current"), "accounts": dim_a.filter("is_current"),
             "transactions": fact}
    out = None
    for entity, columns in source.items():
        ours = marts[entity].select(
            F.col(ID_COLUMNS[entity]).cast("bigint").alias("id"),
            F.struct(*[(F.col(c).cast("bigint") if c.endswith("_id") else F.col(c)).alias(c)
                       for c in columns]).alias("mart")).filter(F.col("id").isNotNull())
        theirs = records_of(export, entity).select(
            "id", F.struct(*[v.alias(c) for c, v in columns.items()]).alias("source"))
        differs = [F.when(~F.col(f"mart.{c}").eqNullSafe(F.col(f"source.{c}")),
                          _finding("differs", c)) for c in columns]
        found = (F.when(F.col("mart").isNull(), F.array(_finding("missing_in_mart")))
                 .when(F.col("source").isNull(), F.array(_finding("gone_at_source")))
                 .otherwise(F.array_compact(F.array(*differs))))
        one = (ours.join(theirs, "id", "full_outer").select("id", F.explode(found).alias("f"))
               .select(F.lit(entity).alias("table_name"), "id", "f.problem", "f.column_name"))
        out = one if out is None else out.unionByName(one)
    return out


def _finding(problem: str, column: str | None = None) -> Column:
    return F.struct(F.lit(problem).alias("problem"),
                    F.lit(column).cast("string").alias("column_name"))


# ---------------------------------------------------------------- jobs over a source folder

def dq_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "not_null")
    images = cb.stored_images(spark, cb.messages(spark, folder), root)
    cust, acct = cb.histories_from(spark, images, root)
    return not_null_report(cb.stg_customers_from(images["customers"], RUN_TS),
                           cb.stg_accounts_from(images["accounts"], RUN_TS),
                           cb.stg_transactions_from(images["transactions"], RUN_TS),
                           cb.dim_customers(cust.versions()), cb.dim_accounts(acct.versions()),
                           cb.stored_fact_from(spark, images, f"{root}/fact_transactions"))


def dq_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = cb.stored_fact(spark, cb.messages(spark, folder))
    return check_accepted_values(fact, "transaction_type", ACCEPTED_TXN_TYPES)


def dq_unique_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_keys(export_snapshot(cb.messages(spark, folder), RUN_TS))


def dq_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphans(export_snapshot(cb.messages(spark, folder), RUN_TS))


def dq_predicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return predicate_violations(export_snapshot(cb.messages(spark, folder), RUN_TS))


def apply_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    return filled_defaults(export_snapshot(cb.messages(spark, folder), RUN_TS))


def cascade_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = cb.messages(spark, folder)
    return cascade_delete(msgs, cb.stg_accounts(msgs), cb.stored_fact(spark, msgs))


def purge_deleted_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left per id in every stored table after removing deleted customers."""
    msgs = cb.messages(spark, folder)
    root = fresh_dir(spark, "purge")
    images = cb.stored_images(spark, msgs, root)
    cust, acct = cb.histories_from(spark, images, root)
    fact = cb.fact_table(spark, f"{root}/fact_transactions")
    cb.merge_fact(fact, cb.fact_batch_from(images))
    tables = {"customers_snapshot": cust, "accounts_snapshot": acct, "fact_transactions": fact}
    for name, rows in {"stg_customers": cb.stg_customers_from(images["customers"], RUN_TS),
                       "stg_accounts": cb.stg_accounts_from(images["accounts"], RUN_TS),
                       "stg_transactions": cb.stg_transactions_from(images["transactions"], RUN_TS),
                       "dim_customers": cb.dim_customers(cust.versions()),
                       "dim_accounts": cb.dim_accounts(acct.versions()),
                       "dim_accounts_slim": cb.dim_accounts_slim(acct.versions())}.items():
        tables[name] = StoredTable(spark, f"{root}/{name}", rows.schema)
        tables[name].publish(rows)
    purge_deleted(tables, cascade_delete(msgs, tables["stg_accounts"].read(), fact.read()))
    out = None
    for name, table in tables.items():
        one = (table.read().groupBy(F.col(ID_COLUMNS[entity_of(name)]).cast("bigint").alias("id"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), "id", "rows"))
        out = one if out is None else out.unionByName(one)
    return out


def mart_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    msgs = cb.messages(spark, folder)
    root = fresh_dir(spark, "reconciliation")
    images = cb.stored_images(spark, msgs, root)
    cust, acct = cb.histories_from(spark, images, root)
    return reconcile(export_snapshot(msgs, RUN_TS), cb.dim_customers(cust.versions()),
                     cb.dim_accounts(acct.versions()),
                     cb.stored_fact_from(spark, images, f"{root}/fact_transactions"))
