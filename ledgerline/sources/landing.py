"""Landing and raw layers: exports, landed Parquet files and the raw variant tables.

Two ways into the landing area exist. The change stream lands records under
``<stream root>/table_name=<table>/date=<write date>/`` and full exports of the
operational tables land under ``<export root>/run=<run time>/table_name=<table>/``.
Both keep the after-image as a variant, so values stay exactly as sent. The
raw tables hold one variant row per landed record and remember which files
they loaded.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.variant import is_nonempty_object, v_long
from ledgerline.operators.relational import latest_per_key
from ledgerline.sources.cdc import (CAPTURED_TABLES, decode, is_json_object, message_id,
                                    once, topic_filter)
from ledgerline.sources.store import BUCKETS, KeyedTable, _FileSystem

LANDED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("after", T.VariantType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("date", T.DateType()),
])
EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("record", T.VariantType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
])
RAW_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("v", T.VariantType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("table_name", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
])
_LAST_MESSAGES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("live", T.BooleanType()),
    T.StructField("record", T.VariantType()),
])
FILES_PER_BATCH = 1000  # of each layout, that a raw load takes in at once
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_EITHER_LAYOUT = "partition int, offset bigint, after variant, record variant"
_GLOB = re.compile(r"([\[\]{}*?\\])")  # characters that a path to read must escape


def export_snapshot(msgs: DataFrame, run_ts: dt.datetime,
                    tables=CAPTURED_TABLES) -> DataFrame:
    """Current rows of each captured table rebuilt from the change log as of run_ts.

    Per table and id (from the message key, else from the images) the message with the highest
    offset decides: an after-image keeps the row, a delete or tombstone removes
    it. Values that are not JSON objects are ignored. Top-1 per id is a grouped ``max_by``.
    """
    last = _last_messages(_row_images(msgs.filter(F.col("msg_ts") < F.lit(run_ts)), tables))
    return _live_rows(last, run_ts)


def _row_images(msgs: DataFrame, tables: Sequence[str]) -> DataFrame:
    """What each usable message says of its row: ``live`` with its ``record``, or gone."""
    dec = decode(msgs.filter(topic_filter(tables))).filter(F.col("table_name").isin(*tables))
    dec = dec.filter(F.col("value").isNull() | is_json_object(F.col("value"), F.col("doc")))
    return once(dec, id=message_id(dec)).filter(F.col("id").isNotNull()).select(
        "table_name", "id", "offset", "partition", F.col("has_after").alias("live"),
        F.col("after").alias("record"))


def _last_messages(images: DataFrame) -> DataFrame:
    return latest_per_key(images, ["table_name", "id"], ["offset", "partition"])


def _live_rows(last: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return last.filter("live").select("table_name", "id", "record",
                                      F.lit(run_ts).cast("timestamp").alias("run_ts"))


class GrowingExport:
    """The operational tables, kept current from the messages that arrive between exports.

    The last message of every id is stored with its place in the change log,
    deletes included. A late message therefore finds out whether it still
    counts, and an export costs the new messages and their ids' buckets, not
    the whole log. Taking in a message twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[str] = CAPTURED_TABLES,
                 buckets: int = BUCKETS):
        self.tables = tables
        self.state = KeyedTable(spark, root, _LAST_MESSAGES, "id", buckets)

    def take_in(self, new: DataFrame) -> None:
        """Apply all messages that have arrived since the last call."""
        images = _row_images(new, self.tables)
        touched = self.state.touched(images)
        if touched:
            self.state.put(_last_messages(self.state.rows(touched).unionByName(images)), touched)

    def rows(self, run_ts: dt.datetime) -> DataFrame:
        """The current rows of all tables, stamped with the time of the export."""
        return _live_rows(self.state.rows(), run_ts)


def run_stamp(run_ts: dt.datetime) -> str:
    return run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def write_export(records: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """One full copy per table under the shared run timestamp; empty tables write nothing."""
    folder = f"{root.rstrip('/')}/run={run_stamp(run_ts)}"
    records.write.mode("errorifexists").partitionBy("table_name").parquet(folder)
    return folder


def landing_scan(spark: SparkSession, table: str, stream_root: str | None = None,
                 export_root: str | None = None, pass_damaged: bool = False) -> DataFrame:
    """Every landed record of a table across both layouts, with its file path.

    The stream layout is read through the sink's own file log, so only files
    of committed batches count. Exports are found by recursive listing. A damaged
    file fails the scan, or is left out with ``pass_damaged``.
    Columns: table_name, layout, id, partition, offset, v, source_file.
    """
    parts = []
    fs = _FileSystem(spark)
    damaged = {"ignoreCorruptFiles": str(pass_damaged).lower()}
    if stream_root and fs.exists(stream_root):
        s = (spark.read.schema(LANDED_SCHEMA).options(**damaged).parquet(stream_root)
             .filter(F.col("table_name") == table)
             .select("table_name", F.lit("stream").alias("layout"), "id", "partition", "offset",
                     F.col("after").alias("v"), F.col("_metadata.file_path").alias("source_file")))
        parts.append(s)
    if export_root and fs.exists(export_root):
        schema = T.StructType([f for f in EXPORT_SCHEMA.fields if f.name != "table_name"])
        e = (spark.read.schema(schema).options(**damaged).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").parquet(export_root)
             .withColumn("source_file", F.col("_metadata.file_path"))
             .filter(F.col("source_file").contains(f"/table_name={table}/"))
             .select(F.lit(table).alias("table_name"), F.lit("export").alias("layout"), "id",
                     F.lit(None).cast("int").alias("partition"),
                     F.lit(None).cast("bigint").alias("offset"), F.col("record").alias("v"),
                     "source_file"))
        parts.append(e)
    if not parts:
        return spark.createDataFrame([], "table_name string, layout string, id bigint, "
                                         "partition int, offset bigint, v variant, source_file string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arriving_files(spark: SparkSession, root: str) -> DataFrame:
    """A stream of the names of Parquet files that arrive under a folder.

    Of a folder that a stream lands in, only files of committed batches count.
    The checkpoint of the query remembers what was seen; no file is opened.
    """
    return (spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", FILES_PER_BATCH).load(root)
            .select("path", F.col("_metadata.file_path").alias("source_file"),
                    F.regexp_extract("path", "/table_name=([^/]+)/", 1).alias("table_name")))


def start_raw_load(spark: SparkSession, tables: Sequence[str], raw_root: str, quarantine_root: str,
                   checkpoint: str, trigger: dict, stream_root: str | None = None,
                   export_root: str | None = None) -> StreamingQuery:
    """Load the files of some tables into their raw tables as they arrive, each once.

    A trigger works on its new files only, at most ``FILES_PER_BATCH`` of each
    layout, and looks at nothing that was loaded before. Only the batch that a
    stopped run left unfinished is compared with the stored rows, when the next
    run on the same checkpoint starts with it.
    """
    fs = _FileSystem(spark)
    unfinished = set(fs.list_files(f"{checkpoint}/offsets")) - set(
        fs.list_files(f"{checkpoint}/commits"))

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(F.col("table_name").isin(*tables)).collect()
        if files:
            load_files(spark, files, raw_root, quarantine_root, again=str(batch_id) in unfinished)

    roots = [r for r in (stream_root, export_root) if r]
    arrivals = reduce(DataFrame.unionByName, [arriving_files(spark, r) for r in roots])
    return (arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def load_files(spark: SparkSession, files: Sequence[Row], raw_root: str, quarantine_root: str,
               again: bool = False) -> None:
    """Append landed files, named by ``path, source_file, table_name``, to the raw tables.

    A file that gives fewer rows than its footer promises, or has no Parquet
    footer, is quarantined and none of it is loaded; so is each record without a
    usable after-image. ``again`` says that a run which stopped may have written
    some of these rows already; they are not written twice.
    """
    scanned = _scan_either(spark, files, pass_damaged=True)
    # Without other columns only footers are read, so this counts what should be there.
    promised = {r.source_file: r["count"] for r in scanned.groupBy("source_file").count().collect()}
    usable = is_nonempty_object(F.col("v"), "id")
    # The aggregates ask for every column, so that damage in any of them shows.
    given = {r.source_file: r for r in scanned.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.count_if(~usable).alias("refused"),
        F.max("partition"), F.max("offset")).collect()}
    whole, bad = [], []
    for f in files:
        there = promised.get(f.source_file, 0)
        if given[f.source_file].rows == there if f.source_file in given else (
                not there and _has_footer(spark, f.path)):
            whole.append(f)
        else:
            bad.append((f.source_file, f.table_name, None, "unreadable_file"))
    partly = [f for f in whole if f.source_file in given and given[f.source_file].refused]
    refused = spark.createDataFrame(bad, QUARANTINE_SCHEMA).unionByName(
        _scan_either(spark, partly).filter(~usable).select(
            "source_file", "table_name", "offset", F.lit("no_after_image").alias("reason")))
    loaded = _scan_either(spark, whole).filter(usable).select(*RAW_SCHEMA.fieldNames())
    if again:
        refused = _unwritten(refused, quarantine_root)
        loaded = _unwritten(loaded, raw_root)
    refused.write.mode("append").parquet(quarantine_root)
    loaded.write.mode("append").partitionBy("table_name").parquet(raw_root)


def _scan_either(spark: SparkSession, files: Sequence[Row], pass_damaged: bool = False) -> DataFrame:
    """The records of landed files of either layout, as rows of the raw tables."""
    if not files:
        return spark.createDataFrame([], RAW_SCHEMA)
    return (spark.read.schema(_EITHER_LAYOUT).option("ignoreCorruptFiles", str(pass_damaged).lower())
            .option("recursiveFileLookup", "true")
            .parquet(*[_GLOB.sub(r"\\\1", f.path) for f in files])
            .select("partition", "offset", F.coalesce("after", "record").alias("v"),
                    F.col("_metadata.file_path").alias("source_file"))
            .withColumn("table_name", F.regexp_extract("source_file", "/table_name=([^/]+)/", 1)))


def _unwritten(rows: DataFrame, root: str) -> DataFrame:
    """The rows of files that have none in a stored table yet."""
    spark = rows.sparkSession
    if not _FileSystem(spark).exists(root):
        return rows
    stored = spark.read.schema(rows.schema).parquet(root).select("source_file").distinct()
    return rows.join(stored, "source_file", "left_anti").select(*rows.columns)


def raw_load(spark: SparkSession, tables: Sequence[str], raw_root: str, quarantine_root: str,
             stream_root: str | None = None, export_root: str | None = None) -> None:
    """Load once what has landed for some tables since the last such load, then stop.

    The raw tables' own folder remembers which files were loaded. Loads of the
    same tables follow each other and do not run at the same time.
    """
    seen = f"{raw_root.rstrip('/')}/_loads/{'-'.join(sorted(tables))}"
    start_raw_load(spark, tables, raw_root, quarantine_root, seen, {"availableNow": True},
                   stream_root, export_root).awaitTermination()


def _has_footer(spark: SparkSession, path: str) -> bool:
    """Whether a file without rows is Parquet at all."""
    try:
        # A footer that cannot be read is passed over, which leaves no schema to infer.
        return bool(spark.read.option("ignoreCorruptFiles", "true")
                    .parquet(_GLOB.sub(r"\\\1", path)).columns)
    except AnalysisException:
        return False


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_root).select("table_name", "partition",
                                                                  "offset", "v")


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole operational table through ``partitions`` parallel range queries on ``key``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def decode_for_landing(msgs: DataFrame, tables=CAPTURED_TABLES) -> DataFrame:
    """Decoded after-images ready to land, one per message key (copies are kept here)."""
    dec = decode(msgs.filter(topic_filter(tables)))
    dec = dec.filter(F.col("table_name").isin(*tables) & F.col("has_after"))
    return dec.select("topic", "partition", "offset", "msg_ts", v_long("after", "id").alias("id"),
                      "after", "table_name")

