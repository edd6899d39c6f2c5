"""Running values and the as-of join where one key holds most rows of one day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import scans
from ledgerline.operators.relational import asof_join
from ledgerline.operators.scans import latest, mixed, running, total


@pytest.fixture()
def many_ranges(spark):
    """Small inputs would otherwise be put together into one range."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def busy_rows(n: int, seed: int) -> list[tuple]:
    """Two thirds of the rows belong to key 5, all within one minute."""
    rnd = random.Random(seed)
    return [(5 if rnd.random() < 2 / 3 else rnd.randint(0, 9), i, rnd.randint(0, 1 << 40),
             rnd.choice([None, i])) for i in range(n)]


def test_running_values_equal_a_plain_loop(spark, many_ranges):
    rows = busy_rows(3000, 1)
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, at long, code long, seen long")
    got = running(df, "k", ["at"], {"n": total(F.lit(1)), "mix": mixed(F.col("code")),
                                    "last_seen": latest(F.col("seen"))}).collect()
    state, expected = {}, {}
    for k, at, code, seen in sorted(rows, key=lambda r: r[1]):
        n, mix, last = state.get(k, (0, 0, None))
        state[k] = (n + 1, mix ^ code, last if seen is None else seen)
        expected[at] = state[k]
    assert {r["at"]: (r.n, r.mix, r.last_seen) for r in got} == expected
    assert len(got) == len(rows)


def test_a_busy_key_is_scanned_in_several_ranges(spark, many_ranges, monkeypatch):
    folders = []
    monkeypatch.setattr(scans, "fresh_dir", lambda spark, name, make=scans.fresh_dir: (
        folders.append(make(spark, name)) or folders[-1]))
    rows = busy_rows(4000, 3)
    day = dt.datetime(2024, 3, 1)
    sides = [[(k, day + dt.timedelta(milliseconds=10 * at), at) for k, at, _, _ in half]
             for half in (rows[::2], rows[1::2])]
    left, right = (spark.createDataFrame(s, "k int, t timestamp, v long") for s in sides)
    got = {r.v: r.seen for r in asof_join(left.withColumn("own", F.lit(1)), right, "k", "t", "t",
                                          F.col("v"), "seen").collect()}
    ranges = spark.read.parquet(folders[0]).where("_k = 5").groupBy("_range").count().collect()
    assert len(ranges) >= 4 and max(r["count"] for r in ranges) < len(rows) / 4
    newest = {}
    for k, at, side in sorted([(k, at, 1) for k, _, at in sides[0]]
                              + [(k, at, 0) for k, _, at in sides[1]], key=lambda r: r[1:]):
        if side:
            assert got[at] == newest.get(k)
        else:
            newest[k] = at
    assert len(got) == len(sides[0])


def test_an_empty_table_has_no_running_values(spark):
    df = spark.createDataFrame([], "k int, at long")
    assert running(df, "k", ["at"], {"n": total(F.lit(1))}).collect() == []
