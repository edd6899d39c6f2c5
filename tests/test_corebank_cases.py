"""Hand-built change messages for staging, histories, the fact and their checks."""

import datetime as dt

import pytest

from builders import build_folder, message, tombstone, ts
from ledgerline.operators.history import scd2_integrity
from ledgerline.plans import banking_quality as bq
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir
from ledgerline.sources import cdc
from ledgerline.sources.landing import export_snapshot

T0 = ts(2024, 1, 1)


def msgs_df(spark, rows):
    return spark.createDataFrame(
        [(r["topic"], r["partition"], r["offset"], r["msg_ts"], r["key"], r["value"]) for r in rows],
        cdc.MESSAGE_SCHEMA)


def cust(i, first="Ana", last="Silva", email=None, created=1700000000000000):
    return {"id": i, "first_name": first, "last_name": last,
            "email": email or f"c{i}@example.test", "created_at": created}


def acct(i, owner=1, kind="CHECKING", balance=10.0, currency="USD", created=1700000000000000):
    return {"id": i, "customer_id": owner, "account_type": kind, "balance": balance,
            "currency": currency, "created_at": created}


def txn(i, account=1, kind="DEPOSIT", amount=5.0, related=None, status="COMPLETED",
        created=1700000000000000):
    return {"id": i, "account_id": account, "txn_type": kind, "amount": amount,
            "related_account_id": related, "status": status, "created_at": created}


def test_wrapped_bare_and_delete(spark):
    rows = [message("customers", 1, T0, cust(1)),
            message("customers", 2, T0, cust(2), wrapped=False),
            message("customers", 3, T0, None, op="d", before={"id": 1}),
            tombstone("customers", 4, T0, 1),
            message("audit_log", 5, T0, {"id": 9, "action": "login"}),
            {**message("customers", 6, T0, cust(3)), "value": '{"before":null,"af'},
            message("customers", 7, T0, {}),
            message("customers", 1, T0, cust(1))]  # a redelivered copy
    out = cdc.cdc_unwrap(msgs_df(spark, rows)).orderBy("offset").collect()
    assert [(r.table_name, r.offset, r.id, r.op) for r in out] == [
        ("customers", 1, 1, "c"), ("customers", 2, 2, "c")]


def test_bad_messages_are_invalid_or_not_objects(spark):
    rows = [message("customers", 1, T0, cust(1)),
            {**message("customers", 2, T0, cust(2)), "value": "not json"},
            {**message("customers", 3, T0, cust(3)), "value": "[1, 2]"},
            tombstone("customers", 4, T0, 1)]
    out = cdc.cdc_bad_messages(msgs_df(spark, rows)).collect()
    assert sorted(r.offset for r in out) == [2, 3]


def test_three_forms_of_created_at_agree(spark):
    micros = 1700000000123456
    rows = [message("customers", 1, T0, cust(1, created=micros)),
            message("customers", 2, T0, cust(2, created="2023-11-14T22:13:20.123456Z"))]
    out = {r.customer_id: r.created_at for r in cb.stg_customers(msgs_df(spark, rows)).collect()}
    assert out["1"] == out["2"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)


def test_equal_created_at_goes_to_the_higher_offset(spark):
    rows = [message("accounts", 5, T0, acct(1, balance=1.0)),
            message("accounts", 9, T0, acct(1, balance=2.0), op="u"),
            message("accounts", 7, T0, acct(1, balance=3.0), op="u")]
    out = cb.stg_accounts(msgs_df(spark, rows)).collect()
    assert [(r.account_id, r.balance) for r in out] == [("1", 2.0)]


def test_transaction_loaded_twice(spark):
    run = ts(2025, 1, 1)
    rows = [message("accounts", 1, T0, acct(1, owner=4)),
            message("transactions", 1, T0, txn(1, status="PENDING")),
            message("transactions", 2, T0, txn(1, status="COMPLETED"), op="u"),
            message("transactions", 3, T0, txn(2, account=99, related=12.0, kind="TRANSFER"))]
    m = msgs_df(spark, rows)
    assert cb.stg_transactions(m, run).count() == 3
    fact = {r.transaction_id: r for r in cb.stored_fact(spark, m, run).collect()}
    assert fact["1"].status == "COMPLETED" and fact["1"].customer_id == "4"
    assert fact["1"].load_timestamp == dt.datetime(2025, 1, 1)
    assert fact["2"].customer_id is None and fact["2"].related_account_id == "12"


def test_fact_merge_replaces_matched_ids_and_keeps_the_rest(spark):
    table = cb.fact_table(spark, fresh_dir(spark, "fact_case"))
    first = [message("transactions", 1, T0, txn(1, amount=1.0)),
             message("transactions", 2, T0, txn(2, amount=2.0))]
    cb.merge_fact(table, cb.fact_batch(msgs_df(spark, first), ts(2024, 6, 1)))
    second = [message("transactions", 3, T0, txn(2, amount=20.0), op="u"),
              message("transactions", 4, T0, txn(3, amount=3.0, created=1710000000000000))]
    cb.merge_fact(table, cb.fact_batch(msgs_df(spark, second), ts(2024, 7, 1)))
    out = {r.transaction_id: (r.amount, r.load_timestamp.month)
           for r in cb.fact_view(table.read()).collect()}
    assert out == {"1": (1.0, 6), "2": (20.0, 7), "3": (3.0, 7)}


def test_snapshot_rules(spark):
    r1, r2 = ts(2024, 2, 1), ts(2024, 3, 1)
    early = [message("accounts", 1, T0, acct(1, balance=10.0)),
             message("accounts", 2, T0, acct(2, currency="USD")),
             message("accounts", 3, T0, acct(3, kind=None)),
             message("accounts", 4, T0, acct(4))]
    late_t = ts(2024, 2, 15)
    late = [message("accounts", 5, late_t, acct(1, balance=11.0), op="u"),
            message("accounts", 6, late_t, acct(2, currency="EUR"), op="u"),
            message("accounts", 7, late_t, acct(3, kind="SAVINGS"), op="u")]
    m = msgs_df(spark, early + late)
    hist = cb.accounts_history(spark, fresh_dir(spark, "acct_hist_case"))
    for r in (r1, r2, r2):  # the second r2 is a rerun and changes nothing
        cb.snapshot_accounts(hist, m, r)
    rows = hist.versions().collect()
    per = {}
    for r in rows:
        per.setdefault(r.account_id, []).append(r)
    assert len(per["1"]) == 2 and len(per["3"]) == 2
    assert len(per["2"]) == 1 and per["2"][0].currency == "USD"
    assert len(per["4"]) == 1 and per["4"][0].valid_to is None
    closed = [r for r in per["1"] if r.valid_to is not None][0]
    assert closed.valid_to == dt.datetime(2024, 3, 1) and closed.balance == 10.0
    assert scd2_integrity(hist.versions(), "account_id", "accounts").count() == 0


def test_integrity_finds_planted_problems(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("account_id", T.StringType()),
                           T.StructField("valid_from", T.TimestampType()),
                           T.StructField("valid_to", T.TimestampType())])
    d = dt.datetime
    rows = [("a", d(2024, 1, 1), None), ("a", d(2024, 2, 1), None),
            ("b", d(2024, 1, 1), d(2024, 3, 1)), ("b", d(2024, 2, 1), d(2024, 4, 1)),
            ("c", d(2024, 1, 1), d(2024, 1, 1)), ("d", d(2024, 1, 1), d(2024, 2, 1)),
            ("d", d(2024, 2, 1), None)]
    out = {(r.id, r.problem) for r in
           scd2_integrity(spark.createDataFrame(rows, schema), "account_id", "accounts").collect()}
    assert out == {("a", "multiple_open"), ("a", "overlap"), ("b", "overlap"),
                   ("c", "empty_interval")}


def test_accepted_values_and_defaults(spark):
    run = ts(2025, 1, 1)
    rows = [message("transactions", 1, T0, txn(1, kind="TRANSFER")),
            message("transactions", 2, T0, txn(2, kind=" Withdrawal")),
            message("transactions", 3, T0, txn(3, kind=None)),
            message("accounts", 1, T0, {"id": 1, "customer_id": 1, "account_type": "SAVINGS",
                                        "balance": None, "created_at": 1700000000000000}),
            message("transactions", 4, T0, {"id": 4, "account_id": 1, "txn_type": "DEPOSIT",
                                            "amount": 1.0})]
    m = msgs_df(spark, rows)
    from ledgerline.operators.quality import check_accepted_values
    bad = {r.transaction_type: r.rows for r in
           check_accepted_values(cb.stored_fact(spark, m, run), "transaction_type",
                                 bq.ACCEPTED_TXN_TYPES).collect()}
    assert bad == {"TRANSFER": 1, " Withdrawal": 1}
    filled = {(r.table_name, r.id, r.column_name, r.value)
              for r in bq.filled_defaults(export_snapshot(m, run), run).collect()}
    assert filled == {("accounts", 1, "currency", "USD"),
                      ("transactions", 4, "status", "COMPLETED"),
                      ("transactions", 4, "created_at", "2025-01-01T00:00:00Z")}


def test_export_keeps_the_highest_offset_and_drops_deleted_rows(spark):
    run = ts(2025, 1, 1)
    rows = [message("customers", 1, T0, cust(1)), message("customers", 2, T0, cust(2)),
            message("customers", 3, T0, None, op="d", before={"id": 1}),
            tombstone("customers", 4, T0, 1),
            message("customers", 5, T0, cust(2, email="late@example.test"), op="u"),
            {**message("customers", 6, T0, cust(2)), "value": "broken"},
            message("customers", 7, ts(2025, 2, 1), cust(3))]
    out = export_snapshot(msgs_df(spark, rows), run).collect()
    assert [(r.table_name, r.id) for r in out] == [("customers", 2)]
    assert '"late@example.test"' in out[0].record.toJson()


def test_cascade_delete(spark):
    rows = [message("customers", 1, T0, cust(1)), message("customers", 2, T0, cust(2)),
            message("accounts", 1, T0, acct(10, owner=1)), message("accounts", 2, T0, acct(20, owner=2)),
            message("transactions", 1, T0, txn(100, account=10)),
            message("transactions", 2, T0, txn(200, account=20)),
            message("customers", 3, T0, None, op="d", before={"id": 1})]
    m = msgs_df(spark, rows)
    out = {(r.table_name, r.id) for r in
           bq.cascade_delete(m, cb.stg_accounts(m), cb.stored_fact(spark, m)).collect()}
    assert out == {("customers", 1), ("accounts", 10), ("transactions", 100)}


def test_null_checks_count_blank_strings_as_present(spark):
    from ledgerline.operators.quality import check_not_null
    df = spark.createDataFrame([("a", ""), ("b", None), (None, " ")], "x string, y string")
    out = {(r.column_name, r.null_rows, r.rows) for r in check_not_null(df, "t", ["x", "y"]).collect()}
    assert out == {("x", 1, 3), ("y", 1, 3)}


def test_daily_flows_split_by_exact_type(spark):
    rows = [message("transactions", i, T0, txn(i, kind=k, amount=a))
            for i, (k, a) in enumerate([("DEPOSIT", 1.0), ("WITHDRAWAL", 2.0), ("TRANSFER", 4.0),
                                        ("deposit", 8.0), (None, 16.0)], start=1)]
    out = cb.account_daily_flows(cb.stored_fact(spark, msgs_df(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.deposits, r.withdrawals, r.transfers_out, r.other_amount, r.txn_count) == \
        (1.0, 2.0, 4.0, 24.0, 5)


def test_currency_only_change_is_reported_as_stale(spark):
    rows = [message("accounts", 1, T0, acct(1, currency="USD")),
            message("accounts", 2, T0, acct(2, currency="USD")),
            message("accounts", 3, ts(2024, 3, 1), acct(1, currency="EUR"), op="u")]
    m = msgs_df(spark, rows)
    hist = cb.accounts_history(spark, fresh_dir(spark, "stale_case"))
    cb.snapshot_accounts(hist, m, ts(2024, 2, 1))
    cb.snapshot_accounts(hist, m, ts(2024, 4, 1))
    out = cb.stale_currency(hist.versions(), cb.stg_accounts(m, ts(2024, 4, 1))).collect()
    assert [(r.account_id, r.stored_currency, r.current_currency) for r in out] == [("1", "USD", "EUR")]


def test_daily_refresh_runs_histories_then_dimensions_and_fact(spark):
    rows = [message("customers", 1, T0, cust(1)),
            message("accounts", 1, T0, acct(1, owner=1, balance=5.0)),
            message("transactions", 1, T0, txn(1, account=1)),
            message("accounts", 2, ts(2024, 3, 1), acct(1, owner=1, balance=7.0), op="u"),
            message("transactions", 2, ts(2024, 3, 1), txn(2, account=1, created=1709251200000000))]
    m = msgs_df(spark, rows)
    root = fresh_dir(spark, "daily_case")
    cb.daily_refresh(spark, m, root, ts(2024, 2, 1))
    out = cb.daily_refresh(spark, m, root, ts(2024, 4, 1))
    dims = {r.effective_from.month: (r.balance, r.is_current) for r in out["dim_accounts"].collect()}
    assert dims == {2: (5.0, False), 4: (7.0, True)}
    assert out["dim_accounts_slim"].count() == 2 and out["dim_customers"].count() == 1
    fact = {r.transaction_id: r.load_timestamp.month for r in out["fact_transactions"].collect()}
    assert fact == {"1": 4, "2": 4}


def test_typed_records_take_defaults_only_for_omitted_members(spark):
    run = ts(2025, 1, 1)
    rows = [message("accounts", 1, T0, {"id": 1, "customer_id": 1, "account_type": "SAVINGS",
                                        "balance": None, "created_at": 1700000000000000}),
            message("accounts", 2, T0, {"id": 2, "customer_id": 1, "account_type": "CHECKING"})]
    out = {r.id: (r.balance, r.currency, r.created_at) for r in
           bq.with_defaults(export_snapshot(msgs_df(spark, rows), run), "accounts", run).collect()}
    assert out[1][:2] == (None, "USD")
    assert out[2] == (0.0, "USD", dt.datetime(2025, 1, 1))


def test_empty_payload_is_the_envelope_and_days_are_utc(spark):
    import datetime as dt
    from ledgerline.sources import cdc
    at = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)
    values = ['{"payload":{},"after":{"id":1},"op":"c"}', '{"payload":null,"after":{"id":2},"op":"c"}']
    msgs = spark.createDataFrame(
        [("corebank.public.accounts", 0, i, at, None, v) for i, v in enumerate(values)],
        cdc.MESSAGE_SCHEMA)
    assert [r.has_after for r in cdc.decode(msgs).orderBy("offset").collect()] == [False, True]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = {r.day for r in cdc.cdc_volume_daily(msgs).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {dt.date(2024, 1, 1)}


def test_a_message_is_parsed_once_however_many_members_are_read(spark):
    """Messages are made up for the test."""
    from ledgerline.sources import cdc
    values = ['{"payload":{"after":{"id":1,"amount":2.5},"op":"c"}}', '{"after":{"n":3},"op":"c"}',
              '{"payload":{"after":{},"op":"c"}}', '{"after":[1],"op":"c"}', "not JSON", None]
    msgs = spark.createDataFrame(
        [("corebank.public.transactions", 0, i, ts(2024, 1, 1), None, v)
         for i, v in enumerate(values)], cdc.MESSAGE_SCHEMA)
    for rows in (cb.typed_transactions(msgs, None), cdc.cdc_unwrap(msgs)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
        assert {r.offset for r in rows.select("offset").collect()} == {0, 1}


def test_the_op_is_read_only_where_it_is_asked_for(spark):
    """Messages are made up for the test."""
    values = ['{"payload":{"after":{"id":1},"op":"c"},"op":"x"}', '{"after":{"id":2},"op":"u"}',
              '{"payload":{"op":"d"},"op":"x"}', '{"payload":{"after":null},"op":"x"}',
              '{"payload":null,"op":"r"}', '{"payload":{"op":null},"op":"x"}']
    msgs = spark.createDataFrame(
        [("corebank.public.transactions", 0, i, T0, None, v) for i, v in enumerate(values)],
        cdc.MESSAGE_SCHEMA)
    plan = cb.typed_transactions(msgs, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "payload.after" in plan and ".op" not in plan
    ops = {r.offset: r.op for r in cdc.decode(msgs).select("offset", "op").collect()}
    assert ops == {0: "c", 1: "u", 2: "d", 3: None, 4: "r", 5: None}
