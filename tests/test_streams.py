"""Streams over a message table split into files, stopped and restarted on one checkpoint."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from builders import data_dir, message
from ledgerline.plans import corebank as cb
from ledgerline.session import fresh_dir
from ledgerline.sources import cdc
from ledgerline.sources.landing import raw_load, read_raw
from ledgerline.streaming import pipelines as sp


@pytest.fixture(scope="module")
def split_messages(spark):
    """The small message table cut into four files, in two arrival waves."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "cdc_events.parquet"))
    root = fresh_dir(spark, "split_messages")
    parts = src.withColumn("_part", F.col("offset") % 4)
    for i in range(4):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1) \
             .write.parquet(f"{root}/all/part{i}")
    return root, src


def _wave(spark, root, files, target):
    """Expose the given files to the stream by copying them into its input folder."""
    os.makedirs(target, exist_ok=True)
    for i in files:
        df = spark.read.parquet(f"{root}/all/part{i}")
        df.coalesce(1).write.mode("overwrite").parquet(f"{target}/w{i}")
    return target


def _run(query):
    query.awaitTermination()


def test_landing_resumes_without_loss_or_repeats(spark, split_messages):
    root, src = split_messages
    work = fresh_dir(spark, "land_case")
    inbox = f"{work}/inbox"
    landing, ck = f"{work}/landing", f"{work}/ck"
    _wave(spark, root, [0, 1], inbox)
    _run(sp.stream_land(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1),
                        landing, ck))
    _wave(spark, root, [2, 3], inbox)
    _run(sp.stream_land(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1),
                        landing, ck))
    _run(sp.stream_land(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1),
                        landing, ck))  # a rerun finds nothing new
    landed = sp.read_landed(spark, landing).select("table_name", "partition", "offset", "id")
    expected = cdc.cdc_unwrap(src).select("table_name", "partition", "offset", "id")
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_dedup_stream_emits_each_message_once(spark, split_messages):
    root, src = split_messages
    work = fresh_dir(spark, "dedup_case")
    inbox = f"{work}/inbox"
    _wave(spark, root, [0, 1, 2], inbox)
    # A redelivered copy of a message from an earlier file arrives later.
    src.limit(5).coalesce(1).write.parquet(f"{inbox}/copies")
    for _ in range(2):
        _run(sp.cdc_dedup_stream(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1),
                                 f"{work}/out", f"{work}/ck"))
    _wave(spark, root, [3], inbox)
    _run(sp.cdc_dedup_stream(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1),
                             f"{work}/out", f"{work}/ck"))
    out = spark.read.schema(cdc.MESSAGE_SCHEMA).parquet(f"{work}/out")
    assert out.count() == src.distinct().count()
    assert out.groupBy(*cdc.MESSAGE_KEY).count().filter("count > 1").count() == 0


def test_stream_raw_load_equals_batch_raw_load(spark, split_messages):
    root, src = split_messages
    work = fresh_dir(spark, "raw_case")
    inbox = _wave(spark, root, [0, 1, 2, 3], f"{work}/inbox")
    landing = f"{work}/landing"
    _run(sp.stream_land(cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=2),
                        landing, f"{work}/ck_land"))
    for _ in range(2):
        _run(sp.stream_raw_load(spark, landing, f"{work}/raw_stream", f"{work}/q_stream", f"{work}/ck_raw",
                                trigger=sp.AVAILABLE_NOW))
    for _ in range(2):
        raw_load(spark, cdc.CAPTURED_TABLES, f"{work}/raw_batch", f"{work}/q", stream_root=landing)
    streamed = read_raw(spark, f"{work}/raw_stream").select(
        "table_name", "partition", "offset", F.to_json("v").alias("v"))
    batch = read_raw(spark, f"{work}/raw_batch").select(
        "table_name", "partition", "offset", F.to_json("v").alias("v"))
    assert streamed.count() == batch.count() == cdc.cdc_unwrap(src).count()
    assert streamed.exceptAll(batch).count() == 0


def test_mart_refresh_stream_matches_the_batch_fact(spark, split_messages):
    root, src = split_messages
    work = fresh_dir(spark, "mart_case")
    inbox = f"{work}/inbox"
    _wave(spark, root, [0, 1], inbox)
    stream = lambda: cdc.cdc_source(spark, files=f"{inbox}/*", max_files_per_trigger=1)
    _run(sp.mart_refresh_stream(spark, stream(), f"{work}/marts", f"{work}/ck"))
    _wave(spark, root, [2, 3], inbox)
    _run(sp.mart_refresh_stream(spark, stream(), f"{work}/marts", f"{work}/ck"))
    cols = [c for c in cb.FACT_COLS if c != "load_timestamp"]
    got = cb.fact_view(cb.fact_table(spark, f"{work}/marts/fact_transactions").read()).select(*cols)
    want = cb.fact_view(cb.fact_batch(src, cb.DEFAULT_RUN_TS)).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    hist = cb.accounts_history(spark, f"{work}/marts/accounts_history").versions()
    assert hist.filter("valid_to IS NULL").groupBy("account_id").count().filter("count > 1").count() == 0


def test_raw_load_quarantines_an_unreadable_file_and_continues(spark, split_messages):
    from ledgerline.sources.landing import export_snapshot, write_export, QUARANTINE_SCHEMA
    root, src = split_messages
    work = fresh_dir(spark, "quarantine_case")
    exports = f"{work}/exports"
    folder = write_export(export_snapshot(src, cb.DEFAULT_RUN_TS), exports, cb.DEFAULT_RUN_TS)
    bad = f"{folder}/table_name=accounts/part-99999-broken.parquet"
    with open(bad, "wb") as fh:
        fh.write(b"made up bytes for the test, not a Parquet file")
    for _ in range(2):
        raw_load(spark, ["accounts"], f"{work}/raw", f"{work}/q", export_root=exports)
    loaded = read_raw(spark, f"{work}/raw").count()
    expected = export_snapshot(src, cb.DEFAULT_RUN_TS).filter("table_name = 'accounts'").count()
    assert loaded == expected
    q = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/q").filter("reason = 'unreadable_file'")
    assert [r.source_file.endswith("part-99999-broken.parquet") for r in q.collect()] == [True]


@pytest.mark.parametrize("streamed", [False, True])
def test_each_landed_file_is_accounted_for_once(spark, streamed):
    """Damaged, foreign and empty files are made up for the test."""
    from ledgerline.sources.landing import LANDED_SCHEMA, QUARANTINE_SCHEMA
    work = fresh_dir(spark, "files case")  # a path with a space
    rows = spark.range(6000).selectExpr(
        "cast(0 as int) partition", "id offset", "timestamp '2024-01-01' msg_ts", "id",
        "parse_json(concat('{\"id\":', id, ',\"x\":\"', sha2(cast(id as string), 256), '\"}')) after")

    def land(name, df):
        folder = f"{work}/landing/table_name=accounts/date=2024-01-01"
        df.coalesce(1).write.parquet(f"{work}/{name}")
        os.makedirs(folder, exist_ok=True)
        part = next(f for f in os.listdir(f"{work}/{name}") if f.endswith(".parquet"))
        shutil.copyfile(f"{work}/{name}/{part}", f"{folder}/{name}.parquet")
        return f"{folder}/{name}.parquet"
    land("good", rows.limit(10))
    land("empty", rows.limit(0))
    land("unusable", rows.limit(3).withColumn("after", F.parse_json(F.lit("{}"))))
    damaged = land("damaged", rows.repartition(1))
    with open(damaged, "r+b") as file:
        file.seek(os.path.getsize(damaged) // 3)
        file.write(b"\xff" * 20_000)
    with open(damaged.replace("damaged", "foreign"), "wb") as file:
        file.write(b"made up bytes, not a Parquet file")
    for _ in range(2):
        if streamed:
            _run(sp.stream_raw_load(spark, f"{work}/landing", f"{work}/raw", f"{work}/q",
                                    f"{work}/ck", trigger=sp.AVAILABLE_NOW))
        else:
            raw_load(spark, ["accounts"], f"{work}/raw", f"{work}/q", stream_root=f"{work}/landing")
    assert read_raw(spark, f"{work}/raw").count() == 10
    refused = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/q").collect()
    assert sorted((os.path.basename(r.source_file), r.reason) for r in refused) == [
        ("damaged.parquet", "unreadable_file"), ("foreign.parquet", "unreadable_file"),
        *[("unusable.parquet", "no_after_image")] * 3]


def test_mart_refresh_with_a_new_checkpoint_adds_its_rows(spark, split_messages):
    root, _ = split_messages
    work = fresh_dir(spark, "second_stream")
    counts = []
    for k in range(2):
        inbox = _wave(spark, root, [k], f"{work}/inbox{k}")
        _run(sp.mart_refresh_stream(spark, cdc.cdc_source(spark, files=f"{inbox}/*"),
                                    f"{work}/marts", f"{work}/ck{k}"))
        counts.append(cb.fact_table(spark, f"{work}/marts/fact_transactions").read().count())
    assert 0 < counts[0] < counts[1]


def test_a_load_that_stopped_before_its_end_is_taken_up_without_copies(spark):
    """Records are made up for the test."""
    import glob
    work = fresh_dir(spark, "stopped_case")
    rows = spark.range(5).selectExpr("cast(0 as int) partition", "id offset", "id",
                                     "parse_json(if(id = 4, '{}', '{\"id\":1}')) after")
    for day in (1, 2):
        rows.coalesce(1).write.parquet(f"{work}/landing/table_name=accounts/date=2024-01-0{day}")
        raw_load(spark, ["accounts"], f"{work}/raw", f"{work}/q", stream_root=f"{work}/landing")
        assert read_raw(spark, f"{work}/raw").count() == 4 * day
    commits = f"{work}/raw/_loads/accounts/commits".removeprefix("file:")
    os.rename(f"{commits}/1", f"{work}/not-committed".removeprefix("file:"))
    for crc in glob.glob(f"{commits}/.1.crc"):
        os.rename(crc, f"{work}/not-committed.crc".removeprefix("file:"))
    raw_load(spark, ["accounts"], f"{work}/raw", f"{work}/q", stream_root=f"{work}/landing")
    assert read_raw(spark, f"{work}/raw").count() == 8
    assert spark.read.parquet(f"{work}/q").count() == 2
