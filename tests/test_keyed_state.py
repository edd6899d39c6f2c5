"""Small batches touch little of the stored state: buckets of ids and months of the fact."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import message, tombstone, ts
from ledgerline.plans import corebank as cb
from ledgerline.plans.fact_index import FactIndex
from ledgerline.session import fresh_dir
from ledgerline.sources.cdc import MESSAGE_SCHEMA
from ledgerline.sources.landing import GrowingExport, export_snapshot
from ledgerline.streaming.pipelines import MartRefresh

START = ts(2024, 1, 1)


def account(i, owner, balance, offset, at):
    return message("accounts", offset, at, {
        "id": i, "customer_id": owner, "account_type": "SAVINGS", "balance": balance,
        "currency": "USD", "created_at": int(START.timestamp()) * 10**6})


def transaction(i, acct, offset, at, amount=10.0):
    return message("transactions", offset, at, {
        "id": i, "account_id": acct, "txn_type": "DEPOSIT", "amount": amount,
        "related_account_id": None, "status": "COMPLETED", "created_at": int(at.timestamp()) * 10**6})


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in MESSAGE_SCHEMA) for r in rows],
                                 MESSAGE_SCHEMA)


@pytest.fixture()
def refresh(spark):
    """A mart refresh as its stream would call it, over made-up accounts and transactions."""
    root = fresh_dir(spark, "keyed_case")
    os.makedirs(f"{root}/checkpoint")
    with open(f"{root}/checkpoint/metadata", "w") as file:
        file.write('{"id":"made-up-stream"}')
    run = MartRefresh(spark, f"{root}/marts", f"{root}/checkpoint", buckets=8)
    months = [START + dt.timedelta(days=31 * m) for m in range(4)]
    rows = [account(i, i % 7, 100.0 + i, i, START) for i in range(60)]
    rows += [transaction(i, i % 60, i, months[i % 4 if i % 60 else 1]) for i in range(200)]
    run(frame(spark, rows), 0)
    return run


def newest(table):
    """Folders that the table's last version wrote."""
    last = max(p.partition("/")[0] for p in table.live())
    return sorted(p.partition("=")[2].partition("=")[2] for p in table.live() if p.startswith(last))


def test_one_changed_account_rewrites_one_bucket_of_each_table(spark, refresh):
    before = {r.account_id: r for r in refresh.accounts.versions().collect()}
    refresh(frame(spark, [account(13, 13 % 7, 999.0, 1000, ts(2024, 6, 1))]), 1)
    bucket = refresh.stg_accounts.touched(spark.createDataFrame([(13,)], "id long"))[0]
    for table in (refresh.stg_accounts, refresh.dim_accounts, refresh.dim_accounts_slim):
        assert newest(table) == [str(bucket)]
    assert newest(refresh.accounts) == [f"closed-{bucket}", f"open-{bucket}"]
    assert len({p.partition("/")[0] for p in refresh.stg_customers.live()}) == 0
    versions = refresh.accounts.versions().collect()
    assert len(versions) == len(before) + 1
    assert {r.balance for r in versions if r.account_id == "13"} == {113.0, 999.0}
    dims = refresh.dim_accounts.rows().collect()
    assert len(dims) == len(versions) and sum(r.is_current for r in dims) == len(before)


def facts(rows):
    return sorted((r.transaction_id, r.account_id, r.customer_id, r.amount) for r in rows.collect())


def test_a_new_owner_rewrites_only_the_months_of_the_account(spark, refresh):
    """All transactions of account 0 lie in one month."""
    live = set(refresh.fact.live())
    refresh(frame(spark, [account(0, 77, 100.0, 1000, ts(2024, 6, 1))]), 1)
    assert len(live - set(refresh.fact.live())) == 1
    owners = {r.customer_id for r in refresh.fact.read().filter("account_id = '0'").collect()}
    assert owners == {"77"}
    rebuilt = FactIndex(refresh.fact)
    kept = [sorted(map(str, t.rows().collect())) for t in (rebuilt.transactions, rebuilt.accounts)]
    for table in (rebuilt.transactions, rebuilt.accounts):
        table.put(table.rows().limit(0), notes={"state": "outdated"})
    rebuilt.refresh()
    assert kept == [sorted(map(str, t.rows().collect()))
                    for t in (rebuilt.transactions, rebuilt.accounts)]


def test_merged_batches_equal_one_full_rebuild(spark, refresh):
    made = START + dt.timedelta(days=31)  # an update keeps the time of the transaction
    later = [transaction(5, 5, 2000, made, amount=55.0), transaction(900, 61, 2001, ts(2024, 7, 1)),
             account(5, 70, 1.0, 2002, ts(2024, 7, 2)), transaction(5, 5, 3, made, amount=1.0)]
    refresh(frame(spark, later), 1)
    refresh(frame(spark, [account(61, 71, 1.0, 2003, ts(2024, 7, 3))]), 2)  # until now unknown
    found = {r[0]: r[1:] for r in facts(refresh.fact.read())}
    assert found["5"] == ("5", "70", 55.0) and found["900"] == ("61", "71", 10.0)
    assert found["65"][1] == "70" and len(found) == 201
    stored = refresh.fact.read()
    owners = refresh.stg_accounts.rows().select(F.col("id").cast("string").alias("account_id"),
                                                F.col("customer_id").alias("owner"))
    assert stored.join(owners, "account_id", "left").filter(
        "NOT customer_id <=> owner").isEmpty()
    assert cb.fact_view(stored).dropDuplicates(["transaction_id"]).count() == stored.count()


def test_an_export_grown_from_new_messages_equals_a_full_rebuild(spark):
    """Messages are made up for the test; they arrive late, twice and after deletes."""
    rnd = random.Random(4)
    rows = []
    for offset in range(240):
        i, at = rnd.randrange(25), START + dt.timedelta(minutes=offset)
        rows.append(tombstone("accounts", offset, at, i) if rnd.random() < 0.3 else
                    account(i, 1, float(offset), offset, at))
    rnd.shuffle(rows)
    export, end = GrowingExport(spark, fresh_dir(spark, "growing"), buckets=4), ts(2025, 1, 1)

    def shown(df):
        return sorted(tuple(r) for r in df.select(
            "table_name", "id", F.to_json("record").alias("record")).collect())
    for upto in (100, 110, 240):
        export.take_in(frame(spark, rows[max(0, upto - 130):upto]))
        assert shown(export.rows(end)) == shown(export_snapshot(frame(spark, rows[:upto]), end))
    export.take_in(frame(spark, [account(3, 1, 5.0, 1000, START)]))
    assert len(newest(export.state)) == 1
