"""Redelivered messages are dropped by intervals of the offsets that were seen."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import message, ts
from ledgerline.session import fresh_dir
from ledgerline.sources import cdc
from ledgerline.streaming import pipelines as sp
from ledgerline.streaming.offsets import STRIPES, is_seen, with_places


def test_intervals_know_exactly_what_was_seen():
    rng = random.Random(7)
    edges, seen = np.array([], dtype=np.int64), set()
    for _ in range(200):
        places = np.array(rng.sample(range(300), rng.randint(0, 9)), dtype=np.int64)
        assert is_seen(edges, places).tolist() == [p in seen for p in places.tolist()]
        new = places[~is_seen(edges, places)]
        edges = with_places(edges, new)
        seen.update(new.tolist())
        gaps = sum(p + 1 not in seen for p in seen)
        assert len(edges) == 2 * gaps


def test_the_state_grows_with_gaps_and_not_with_messages(spark):
    """Messages are made up for the test; one comes late, some twice, and one never."""
    work = fresh_dir(spark, "offsets_case")
    n, late, lost = 40 * STRIPES, 7 * STRIPES, 9 * STRIPES + 1

    def deliver(name, offsets):
        rows = [message("accounts", o, ts(2024, 1, 1), {"id": o, "balance": 1.5}) for o in offsets]
        spark.createDataFrame(rows, cdc.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/in/{name}")
        sp.stream_land(cdc.cdc_source(spark, files=f"{work}/in/*"), f"{work}/landing",
                       f"{work}/ck").awaitTermination()
        state = spark.read.format("statestore").load(f"{work}/ck")
        edges = F.size("value.groupState.edges")
        return state.agg(F.count("*"), F.sum(edges)).first()

    first = [o for o in range(n) if o not in (late, lost)]
    assert tuple(deliver("a", first + first[:50])) == (STRIPES, 2 * STRIPES + 4)
    assert tuple(deliver("b", [late, late, 3, n - 1])) == (STRIPES, 2 * STRIPES + 2)
    assert tuple(deliver("c", range(n, 2 * n))) == (STRIPES, 2 * STRIPES + 2)
    landed = sorted(r.offset for r in sp.read_landed(spark, f"{work}/landing").collect())
    assert landed == [o for o in range(2 * n) if o != lost]


def test_landed_images_are_cut_into_columns_and_stay_as_sent(spark):
    """One member is read without the rest of the image; records are made up for the test."""
    images = spark.range(200).selectExpr(
        "id", "concat('{\"balance\":', id / 4, ',\"name\":\"n', id, '\",\"note\":null}') AS sent")
    path = fresh_dir(spark, "shredded_case")
    images.select("id", "sent", F.parse_json("sent").alias("after")).coalesce(1).write.parquet(path)
    columns = pq.ParquetDataset(path.removeprefix("file:")).schema.field("after").type
    assert "typed_value" in str(columns)
    stored = spark.read.schema("id long, sent string, after variant").parquet(path)
    assert stored.filter(F.to_json("after") != F.to_json(F.parse_json("sent"))).count() == 0
    balance = stored.select(F.try_variant_get("after", "$.balance", "double").alias("balance"))
    plan = balance._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<after:struct<0:double>>" in plan
    assert balance.agg(F.sum("balance")).first()[0] == sum(range(200)) / 4
