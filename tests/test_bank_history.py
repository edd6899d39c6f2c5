"""Hand-worked results for purges, reconciliation, monthly balances and credit histories.

All messages and operations are made up for the tests.
"""

import datetime as dt

import pytest

from builders import message, ts
from ledgerline.plans import balances
from ledgerline.plans import banking_quality as bq
from ledgerline.plans import corebank as cb
from ledgerline.plans.credit_history import credit_origins, credit_vintages
from ledgerline.session import fresh_dir
from ledgerline.sources.landing import export_snapshot
from test_corebank_cases import acct, cust, msgs_df, txn

T0 = ts(2024, 1, 1)
D = dt.date


def test_purge_removes_a_customer_everywhere_and_nothing_else(spark):
    m = msgs_df(spark, [
        message("customers", 1, T0, cust(1)), message("customers", 2, T0, cust(2)),
        message("accounts", 1, T0, acct(10, owner=1)), message("accounts", 2, T0, acct(20, owner=2)),
        message("accounts", 3, ts(2024, 5, 1), acct(10, owner=1, balance=3.0), op="u"),
        message("transactions", 1, T0, txn(100, account=10)),
        message("transactions", 2, T0, txn(200, account=20)),
        message("customers", 3, ts(2024, 6, 1), None, op="d", before={"id": 1})])
    cust_hist, acct_hist = cb.built_histories(spark, m, fresh_dir(spark, "purge_case"))
    fact = cb.fact_table(spark, fresh_dir(spark, "purge_fact"))
    cb.merge_fact(fact, cb.fact_batch(m))
    assert acct_hist.versions().count() == 3
    tables = {"customers_snapshot": cust_hist, "accounts_snapshot": acct_hist,
              "fact_transactions": fact}
    kept = [t.read().filter(f"{c} in ('2', '20', '200')").collect() for t, c in
            zip(tables.values(), bq.ID_COLUMNS.values())]
    removed = bq.cascade_delete(m, cb.stg_accounts(m), fact.read())
    bq.purge_deleted(tables, removed)
    assert [t.read().collect() for t in tables.values()] == kept and all(kept)
    live = [t.live() for t in tables.values()]
    bq.purge_deleted(tables, removed)
    assert [t.live() for t in tables.values()] == live


def test_reconciliation_names_each_difference(spark):
    m = msgs_df(spark, [
        message("customers", 1, T0, cust(1)),
        message("customers", 2, T0, cust(2)),
        message("customers", 3, ts(2024, 9, 1), None, op="d", before={"id": 2}),
        message("accounts", 1, T0, acct(1, owner=12.0, currency="USD")),
        message("accounts", 2, ts(2024, 9, 1), acct(1, owner=12, currency="EUR"), op="u"),
        message("transactions", 1, T0, txn(5, related=7.0))])
    c, a = cb.built_histories(spark, m, fresh_dir(spark, "reconcile_case"))
    fact = cb.fact_batch(m).filter("false")
    out = bq.reconcile(export_snapshot(m, cb.DEFAULT_RUN_TS), cb.dim_customers(c.versions()),
                       cb.dim_accounts(a.versions()), fact)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("accounts", 1, "differs", "currency"), ("customers", 2, "gone_at_source", None),
        ("transactions", 5, "missing_in_mart", None)]


def test_export_ignores_values_that_are_not_objects(spark):
    m = msgs_df(spark, [message("customers", 1, T0, cust(1)),
                        {**message("customers", 2, T0, cust(1)), "value": "[1, 2]"}])
    assert [r.id for r in export_snapshot(m, cb.DEFAULT_RUN_TS).collect()] == [1]


def test_mean_balances_are_weighted_by_time(spark):
    until = ts(2024, 4, 11)
    rows = [message("accounts", 1, ts(2024, 1, 31), acct(1, balance=10.0)),
            message("accounts", 2, ts(2024, 1, 31, 12), acct(1, balance=30.0), op="u"),
            message("accounts", 2, ts(2024, 1, 31, 12), acct(1, balance=30.0), op="u"),
            message("accounts", 3, ts(2024, 3, 11), None, op="d", before={"id": 1}),
            message("accounts", 4, ts(2024, 4, 1), acct(1, balance=5.0)),
            message("accounts", 5, ts(2024, 4, 1), acct(2, balance=None)),
            message("accounts", 6, ts(2024, 4, 6), acct(2, balance=8.0), op="u")]
    out = balances.mean_balances(balances.balance_changes(msgs_df(spark, rows), until), until)
    got = {(r.account_id, r.month): (r.mean_balance, r.closing_balance) for r in out.collect()}
    assert got == {("1", D(2024, 1, 1)): (20.0, 30.0), ("1", D(2024, 2, 1)): (30.0, 30.0),
                   ("1", D(2024, 3, 1)): (30.0, None), ("1", D(2024, 4, 1)): (5.0, 5.0),
                   ("2", D(2024, 4, 1)): (8.0, 8.0)}


def operations(spark, rows):
    return spark.createDataFrame(rows, "num_operacao bigint, num_operacao_ant bigint, "
                                       "dt_processamento date, dt_abertura date, c_situacao int")


def test_vintages_keep_recovered_operations(spark):
    jan, feb, mar = D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)
    ops = operations(spark, [
        (1, None, jan, D(2024, 1, 5), 1), (1, None, feb, D(2024, 1, 5), 11),
        (1, None, mar, D(2024, 1, 5), 1), (1, None, mar, D(2024, 1, 5), 1),
        (2, None, jan, D(2024, 1, 9), None), (3, None, D(2024, 3, 15), D(2024, 2, 1), 16),
        (4, None, mar, D(2024, 3, 1), 16), (5, None, mar, D(2024, 4, 1), 16)])
    got = sorted(tuple(r) for r in credit_vintages(ops).collect())
    assert got == [(D(2024, 1, 1), 0, 2, 0, 0.0), (D(2024, 1, 1), 1, 2, 1, 50.0),
                   (D(2024, 1, 1), 2, 2, 1, 50.0), (D(2024, 3, 1), 0, 1, 1, 100.0)]
    assert credit_vintages(ops.filter("false")).count() == 0


@pytest.mark.parametrize("length", [1, 2, 7, 16])
def test_origins_follow_chains_of_any_length_and_skip_loops(spark, length):
    day = D(2024, 1, 31)
    chain = [(n, n - 1 if n else None, day, D(2020, 1, 1 + n), 1) for n in range(length + 1)]
    loops = [(50, 50, day, day, 1), (60, 61, day, day, 1), (61, 60, day, day, 1),
             (62, 60, day, day, 1)]
    others = [(70, 999, day, day, 1), (71, 70, day, day, 1),
              (80, 70, D(2023, 12, 31), day, 1), (80, None, day, day, 1)]
    out = credit_origins(operations(spark, chain + loops + others), fresh_dir(spark, "origins"))
    got = {r.num_operacao: (r.origin, r.depth, r.origin_opened) for r in out.collect()}
    want = {n: (0, n, D(2020, 1, 1)) for n in range(1, length + 1)}
    want |= {n: (None, None, None) for n in (50, 60, 61, 62)}
    assert got == want | {70: (999, 1, None), 71: (999, 2, None)}
