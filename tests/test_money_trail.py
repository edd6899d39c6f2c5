"""Money trails against a search over all chains of a small transfer list."""

import datetime as dt
import random

from ledgerline.plans.money_trail import completed_transfers, money_trail
from ledgerline.session import fresh_dir


def _all_trails(transfers, starts):
    found = {a: (None, 0) for a in starts}
    queue = [(a, dt.datetime.min, 0) for a in starts]
    visited = set(queue)
    while queue:
        account, since, hops = queue.pop()
        if account == "1":
            continue
        for source, target, at in transfers:
            state = (target, at, hops + 1)
            if source != account or at <= since or state in visited:
                continue
            visited.add(state)
            queue.append(state)
            if target not in starts:
                best = found.get(target, (at, hops + 1))
                found[target] = (min(best[0], at), min(best[1], hops + 1))
    return found


def test_trails_equal_a_search_over_all_chains(spark):
    """Accounts and transfers are made up for the test."""
    reached = 0
    for seed in range(3):
        rnd = random.Random(seed)
        rows = [(str(rnd.randrange(1, 15)), str(rnd.randrange(1, 15)),
                 dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(12))) for _ in range(60)]
        starts = ["2", "1"] if seed else ["2"]
        table = spark.createDataFrame(rows, "source string, target string, at timestamp_ntz")
        got = money_trail(table.selectExpr("source", "target", "cast(at as timestamp) at"),
                          spark.createDataFrame([(s,) for s in starts * 2], "account_id string"),
                          fresh_dir(spark, "trail_case"))
        got = {r.account_id: (r.t, r.hops) for r in got.selectExpr(
            "account_id", "cast(reached_at as timestamp_ntz) t", "hops").collect()}
        assert got == _all_trails(rows, starts)
        reached += len(got) - len(starts)
    assert reached > 5


def test_only_completed_transfers_with_both_accounts_and_a_time_count(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("COMPLETED", "1", "2", at), ("completed", "1", "2", at), (None, "1", "2", at),
            ("COMPLETED", None, "2", at), ("COMPLETED", "1", None, at), ("COMPLETED", "1", "2", None)]
    fact = spark.createDataFrame(rows, "status string, account_id string, related_account_id string, "
                                       "transaction_time timestamp")
    assert completed_transfers(fact).count() == 1
