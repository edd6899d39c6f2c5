"""Drain alerts from a stream that is stopped and resumed, against plain Python."""

import datetime as dt
import random

from builders import message, ts
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir
from ledgerline.sources import cdc
from ledgerline.streaming.alerts import DrainAlerts, drain_alert_stream
from ledgerline.streaming.pipelines import AVAILABLE_NOW

DAY = dt.timedelta(days=1)


def expected(facts, images):
    """Every outflow against all others of its account and all balances, one by one."""
    spent = [f for f in facts if f.transaction_type in ("WITHDRAWAL", "TRANSFER")
             and f.status == "COMPLETED" and None not in (f.account_id, f.amount, f.transaction_time)]
    found = {}
    for f in spent:
        t = f.transaction_time
        out = sum(round(100 * o.amount) for o in spent
                  if o.account_id == f.account_id and t - DAY < o.transaction_time <= t)
        held = [i for i in images if str(i.id) == f.account_id and i.msg_ts <= t - DAY]
        balance = max(held, key=lambda i: (i.msg_ts, i.offset)).balance if held else None
        if balance is not None and out > round(100 * balance):
            found[f.transaction_id] = (f.account_id, t, out / 100, balance)
    return found


def published(rows):
    return {r.transaction_id: (r.account_id, r.transaction_time, round(r.outflow_24h, 2), r.balance)
            for r in rows}


def from_messages(msgs):
    end = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    return expected(cb.fact_batch(msgs, end).collect(), cb.typed_accounts(msgs, end).collect())


def made_up_messages(rnd):
    """Invented accounts and payments around two month ends, with ties, updates and gaps."""
    start, out = ts(2024, 1, 29), []

    def at():
        return start + dt.timedelta(hours=12 * rnd.randrange(140))

    for n in range(60):
        balance = rnd.choice([None, -5.0, 0.0, 80.5, 300.0, 900.0])
        out.append(message("accounts", n, at(), {"id": rnd.choice([1, 1, 1, 2, 3]), "balance": balance}))
    for n in range(260):
        time = at()
        row = {"id": rnd.randrange(200), "account_id": rnd.choice([1, 1, 1, 2, 3, 4, None]),
               "txn_type": rnd.choice(["WITHDRAWAL", "TRANSFER", "DEPOSIT", "transfer"]),
               "amount": rnd.choice([10.1, 99.99, 250.0, None]),
               "status": rnd.choice(["COMPLETED", "COMPLETED", "PENDING"]),
               "created_at": rnd.choice([int(time.timestamp() * 1_000_000)] * 9 + [None])}
        out.append(message("transactions", n, time, row))
    return out + rnd.sample(out, 20)


def test_alerts_are_revised_by_late_messages_after_a_stop(spark):
    rnd = random.Random(7)
    rows = made_up_messages(rnd)
    rnd.shuffle(rows)
    root = fresh_dir(spark, "alert_case")
    sizes = []
    for start, upto in ((0, 170), (170, len(rows))):
        part = [tuple(r[f] for f in cdc.MESSAGE_SCHEMA.fieldNames()) for r in rows[start:upto]]
        spark.createDataFrame(part, cdc.MESSAGE_SCHEMA).coalesce(1).write.parquet(
            f"{root}/inbox/w{upto}")
        drain_alert_stream(spark, cdc.cdc_source(spark, files=f"{root}/inbox/*"), f"{root}/out",
                           f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
        want = from_messages(spark.read.parquet(f"{root}/inbox/*"))
        assert published(DrainAlerts(spark, f"{root}/out").alerts.read().collect()) == want
        sizes.append(len(want))
    assert min(sizes) > 5
    alerts = DrainAlerts(spark, f"{root}/out")
    before = alerts.alerts.state()
    alerts.refresh()  # nothing is new, so nothing is judged again
    assert alerts.alerts.state() == before
