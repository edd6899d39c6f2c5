"""Repeated and late runs into stored histories and the stored fact; messages are made up."""

import datetime as dt

from builders import message, ts
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir
from test_corebank_cases import acct, msgs_df, txn

R1, R2, R3 = ts(2024, 3, 1), ts(2024, 4, 1), ts(2024, 5, 1)
FEBRUARY = 1706788800000000


def stored_fact(spark, rows):
    table = cb.fact_table(spark, fresh_dir(spark, "fact_rerun"))
    m = msgs_df(spark, rows)
    cb.merge_fact(table, cb.fact_batch(m, R1))
    return table, m


def merge(table, m):
    cb.merge_since(table, m, cb.stg_accounts(m, R2), R1, R2)
    return {r.transaction_id: (r.customer_id, r.status, r.load_timestamp.month)
            for r in table.read().collect()}


FIRST = [message("accounts", 1, ts(2024, 1, 1), acct(1, owner=7)),
         message("accounts", 2, ts(2024, 1, 1), acct(2, owner=8)),
         message("transactions", 1, ts(2024, 1, 1), txn(1, account=1)),
         message("transactions", 9, ts(2024, 2, 1), txn(2, account=2, created=FEBRUARY)),
         message("transactions", 3, ts(2024, 2, 1), txn(3, account=5, created=FEBRUARY))]


def test_a_balance_update_rewrites_no_transaction(spark):
    table, m = stored_fact(spark, FIRST + [
        message("accounts", 3, ts(2024, 3, 5), acct(1, owner=7, balance=99.0), op="u")])
    before = table.live()
    assert merge(table, m) == {"1": ("7", "COMPLETED", 3), "2": ("8", "COMPLETED", 3),
                               "3": (None, "COMPLETED", 3)}
    assert table.live() == before


def test_a_later_run_merges_changes_and_new_owners_only(spark):
    table, m = stored_fact(spark, FIRST + [
        message("accounts", 3, ts(2024, 3, 5), acct(1, owner=70), op="u"),
        message("accounts", 4, ts(2024, 3, 5), acct(5, owner=50)),
        # A late message with an older offset counts as a change, but its values do not win.
        message("transactions", 8, ts(2024, 3, 5), txn(2, account=2, status="PENDING",
                                                       created=FEBRUARY)),
        message("transactions", 10, ts(2024, 3, 5), txn(4, account=2, created=FEBRUARY))])
    want = {"1": ("70", "COMPLETED", 4), "2": ("8", "COMPLETED", 4), "3": ("50", "COMPLETED", 4),
            "4": ("8", "COMPLETED", 4)}
    assert merge(table, m) == want
    assert merge(table, m) == want


def test_a_daily_run_takes_in_messages_that_arrived_late(spark):
    """They are dated before the last run but were not in the log then."""
    late = [message("transactions", 10, ts(2024, 2, 5), txn(5, account=2, created=FEBRUARY)),
            message("transactions", 11, ts(2024, 2, 5), txn(1, account=1, status="PENDING")),
            message("accounts", 3, ts(2024, 2, 6), acct(2, owner=80), op="u")]
    newer = [message("transactions", 12, ts(2024, 3, 5), txn(6, account=1, created=FEBRUARY))]
    root = fresh_dir(spark, "late_case")
    cb.daily_refresh(spark, msgs_df(spark, FIRST), root, R1)
    cb.daily_refresh(spark, msgs_df(spark, FIRST + late), root, R2, since=R1)
    out = cb.daily_refresh(spark, msgs_df(spark, FIRST + late + newer), root, R3, since=R2)
    rows = {r.transaction_id: (r.customer_id, r.status, r.load_timestamp.month)
            for r in out["fact_transactions"].collect()}
    assert rows == {"1": ("7", "PENDING", 4), "2": ("80", "COMPLETED", 4),
                    "3": (None, "COMPLETED", 3), "5": ("80", "COMPLETED", 4),
                    "6": ("7", "COMPLETED", 5)}


def test_history_runs_in_any_order_give_the_same_versions(spark):
    m = msgs_df(spark, [
        message("accounts", 1, ts(2024, 1, 1), acct(1, balance=1.0)),
        message("accounts", 2, ts(2024, 3, 9), acct(1, balance=2.0, currency="EUR"), op="u"),
        message("accounts", 3, ts(2024, 4, 9), acct(1, balance=1.0, currency="GBP"), op="u"),
        message("accounts", 4, ts(2024, 1, 1), acct(2, balance=None)),
        message("accounts", 5, ts(2024, 4, 9), acct(2, balance=None, currency="EUR"), op="u"),
        message("accounts", 6, ts(2024, 4, 9), acct(3))])
    day = lambda t: t and t.replace(tzinfo=None).date()
    for order in ([R1, R2, R3], [R3, R1, R2, R2, R3, R1], [R1, R3, R2], [R2, R3, R1]):
        hist = cb.accounts_history(spark, fresh_dir(spark, "any_order"))
        cb.snapshot_runs(hist, m, "accounts", order)
        got = sorted((r.account_id, day(r.valid_from), day(r.valid_to), r.balance, r.currency)
                     for r in hist.versions().collect())
        d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)
        assert got == [("1", d1, d2, 1.0, "USD"), ("1", d2, d3, 2.0, "EUR"),
                       ("1", d3, None, 1.0, "GBP"), ("2", d1, None, None, "USD"),
                       ("3", d3, None, 10.0, "USD")]


def test_rerun_jobs_equal_single_runs(spark, small):
    cols = [c for c in cb.FACT_COLS if c != "load_timestamp"]
    again = cb.fact_transactions_rerun_job(spark, small).select(*cols)
    once = cb.fact_transactions_job(spark, small).select(*cols)
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
    both = cb.snapshot_rerun_job(spark, small).filter("table_name = 'accounts'")
    names = ["customer_id", "account_type", "balance", "currency", "valid_from", "valid_to"]
    again = both.select("id", *names)
    once = cb.accounts_snapshot_job(spark, small).select("account_id", *names)
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
