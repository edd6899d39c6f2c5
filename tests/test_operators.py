"""Operators against brute-force versions on small random inputs with odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.relational import (asof_join, global_row_id, grouping_level_sets,
                                             latest_per_key, occurrence_number_if, value_range)
from ledgerline.session import fresh_dir
from ledgerline.sources.store import StoredTable, delete_insert, store_delete_insert


def _random_asof_rows(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    keys = [1, 1, 1, 1, 2, 3, None]  # key 1 is hot
    left = [(i, rnd.choice(keys), None if rnd.random() < 0.05 else
             base + dt.timedelta(days=rnd.randint(0, 90), hours=rnd.choice([0, 12])))
            for i in range(300)]
    right = [(rnd.choice(keys), base + dt.timedelta(days=rnd.randint(0, 90), hours=rnd.choice([0, 12])),
              rnd.randint(0, 5), None if rnd.random() < 0.1 else f"v{j}") for j in range(200)]
    return left, right


def test_asof_join_equals_brute_force(spark):
    for seed in (1, 2):
        left, right = _random_asof_rows(seed)
        ldf = spark.createDataFrame(left, "lid int, k int, t timestamp")
        rdf = spark.createDataFrame(right, "k int, t timestamp, o int, v string")
        got = {r.lid: r.v for r in asof_join(ldf, rdf, "k", "t", "t", F.col("v"), "v",
                                            right_order=["o"]).collect()}
        for lid, k, t in left:
            cands = [(rt, o, v) for rk, rt, o, v in right
                     if k is not None and t is not None and rk == k and rt <= t]
            best = max(cands, key=lambda c: (c[0], c[1]))[2] if cands else None
            top = [c for c in cands if cands and (c[0], c[1]) == max((x[0], x[1]) for x in cands)]
            if len(top) > 1:
                assert got[lid] in {c[2] for c in top}
            else:
                assert got[lid] == best, (lid, k, t)
        assert len(got) == len(left)


def test_global_row_id_is_consecutive_in_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 10_000), rnd.choice(["a", "b", None])) for _ in range(2000)]
    rows.append((None, "z"))
    df = spark.createDataFrame(rows, "k long, s string")
    out = global_row_id(df, "k", [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()],
                        rows_per_bucket=100).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r.id)
    keys = [(-1 if r.k is None else r.k) for r in by_id]
    assert keys == sorted(keys)


def test_latest_per_key_prefers_non_null_order_and_collapses_copies(spark):
    df = spark.createDataFrame([(1, None, 9, "x"), (1, 5, 1, "y"), (1, 5, 2, "z"), (1, 5, 2, "z"),
                                (2, None, 1, "w")], "k int, t int, o int, v string")
    out = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "o"]).collect()}
    assert out == {1: "z", 2: "w"}


def test_occurrence_number_only_for_matching_rows(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", None), (2, "a", 1), (2, "a", 1)],
                               "p int, op string, v int")
    out = occurrence_number_if(df, F.col("p") == 1, ["op", "p"], [F.col("v").desc_nulls_first()])
    got = sorted((r.p, -1 if r.v is None else r.v, r.chave) for r in out.collect())
    assert got == [(1, -1, 1), (1, 5, 2), (2, 1, 1), (2, 1, 1)]


def test_grouping_levels_without_grand_total(spark):
    df = spark.createDataFrame([("n1", "r1", 1), ("n1", "r2", 2), ("n2", None, 4)],
                               "net string, reg string, x int")
    out = grouping_level_sets(df, [], (("net", "reg"), ("net",)), [F.sum("x").alias("x")])
    got = sorted((r.c_nivel, r.net, r.reg or "", r.x) for r in out.collect())
    assert got == [(1, "n1", "", 3), (1, "n2", "", 4), (2, "n1", "r1", 1), (2, "n1", "r2", 2),
                   (2, "n2", "", 4)]


def test_delete_insert_keeps_other_keys_and_batch_duplicates(spark):
    stored = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (2, "a", "old")],
                                   "d int, k string, v string")
    batch = spark.createDataFrame([(1, "a", "new"), (1, "a", "new")], "d int, k string, v string")
    got = sorted(tuple(r) for r in delete_insert(stored, batch, ["d", "k"]).collect())
    assert got == [(1, "a", "new"), (1, "a", "new"), (1, "b", "old"), (2, "a", "old")]


def test_versioned_table_ignores_uncommitted_versions(spark):
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    table = StoredTable(spark, fresh_dir(spark, "vt"), schema)
    assert table.read().count() == 0
    table.publish(spark.createDataFrame([(1,)], schema))
    # A writer that died before committing leaves a folder without the marker.
    spark.createDataFrame([(2,)], schema).write.parquet(f"{table.root}/store_version=000009")
    assert [r.x for r in table.read().collect()] == [1]


def test_partitioned_table_rewrites_only_touched_partitions(spark):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("k", T.IntegerType()),
                           T.StructField("v", T.StringType())])
    table = StoredTable(spark, fresh_dir(spark, "pt"), schema, "d")
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    store_delete_insert(table, spark.createDataFrame([(d1, 1, "a"), (d1, 2, "a")], schema), ["d", "k"])
    store_delete_insert(table, spark.createDataFrame([(d2, 1, "b")], schema), ["d", "k"])
    store_delete_insert(table, spark.createDataFrame([(d1, 1, "c")], schema), ["d", "k"])
    got = sorted((r.d, r.k, r.v) for r in table.read().collect())
    assert got == [(d1, 1, "c"), (d1, 2, "a"), (d2, 1, "b")]
    assert sorted(table.live()) == ["store_version=000002/d=2024-02-29",
                                    "store_version=000003/d=2024-01-31"]


def test_reading_does_not_grow_with_the_number_of_versions(spark):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("k", T.IntegerType())])
    table = StoredTable(spark, fresh_dir(spark, "many"), schema, "d")
    row = spark.createDataFrame([(dt.date(2024, 1, 31), 1)], schema)
    table.publish(row)
    before = table.read()._jdf.queryExecution().optimizedPlan().toString()
    for n in range(199):
        table.publish(None, notes={"run": n})
    table.publish(row, [dt.date(2024, 1, 31)])
    assert len(table.live()) == 1 and table.notes() == {"run": 198}
    after = table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert after.count("\n") == before.count("\n") and table.read().count() == 1


def test_global_ids_stay_balanced_with_an_outlying_value(spark):
    values = [None, *range(100, 139), 10 ** 15]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "x bigint")
    out = global_row_id(df, "x", [F.col("x").asc_nulls_first()], rows_per_bucket=10)
    assert [r.x for r in out.orderBy("id").collect()] == values
    sizes = df.groupBy(value_range(df, "x", 10)).count().collect()
    assert len(sizes) == 5 and max(r["count"] for r in sizes) <= 12
