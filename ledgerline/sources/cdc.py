"""Change messages: source, decoding of the envelope and routing by table.

A message is ``(topic, partition, offset, msg_ts, key, value)`` where value is
the JSON change envelope, either wrapped as ``{"schema":..., "payload":{...}}``
or bare. Only the after-image is used downstream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.scalar import utc_day
from ledgerline.functions.variant import is_nonempty_object, v_long

# Tables whose changes are captured; other topics are ignored.
CAPTURED_TABLES = ("customers", "accounts", "transactions")
TOPIC_PREFIX = "corebank.public."
MESSAGE_KEY = ["topic", "partition", "offset"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def cdc_source(spark: SparkSession, *, bootstrap_servers: str | None = None,
               topics: Iterable[str] | None = None, files: str | None = None,
               starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of change messages with the fixed message schema.

    With ``bootstrap_servers`` it subscribes to the Kafka topics, from the
    earliest offset when the checkpoint holds no position. With ``files`` it
    reads Parquet files of messages as a file stream, which stands in for the
    broker where none is reachable. A batch takes in at most so many files, or
    whole files up to so many bytes.
    """
    topics = list(topics or [TOPIC_PREFIX + t for t in CAPTURED_TABLES])
    if bootstrap_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", starting_offsets)
               .load())
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("msg_ts"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"))
    if not files:
        raise ValueError("give bootstrap_servers or files")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(files)


def table_of(topic: Column | str = "topic") -> Column:
    """Table name: the topic after its last dot."""
    return F.substring_index(F.col(topic) if isinstance(topic, str) else topic, ".", -1)


def topic_filter(tables: Iterable[str]) -> Column:
    """Topics of the given tables, as a predicate that reaches the Parquet scan."""
    cond = None
    for t in tables:
        one = (F.col("topic") == t) | F.col("topic").endswith("." + t)
        cond = one if cond is None else cond | one
    return cond


def decode(msgs: DataFrame) -> DataFrame:
    """Add ``table_name``, ``doc`` (parsed value), ``op``, ``after`` and ``has_after``.

    The envelope is the payload member when present, else the value itself;
    a null payload counts as absent. The whole member is only looked at when it
    carries no after-image, and the op is only read where it is asked for.
    Invalid JSON gives a NULL ``doc``; a delete or tombstone gives no
    after-image. Only the after-image is extracted from the document, and only
    once, since pulling a sub-object out of a variant copies it.
    """
    doc = once(msgs.withColumn("table_name", table_of("topic")), doc=F.try_parse_json("value"))

    def member(name: str, type_name: str) -> Column:
        payload = F.try_variant_get("doc", "$.payload", "variant")
        wrapped = F.coalesce(~F.is_variant_null(payload) & payload.isNotNull(), F.lit(False))
        return F.coalesce(F.try_variant_get("doc", f"$.payload.{name}", type_name),
                          F.when(~wrapped, F.try_variant_get("doc", f"$.{name}", type_name)))

    return (once(doc, after=member("after", "variant"))
            .withColumn("op", member("op", "string"))
            .withColumn("has_after", is_nonempty_object(F.col("after"), "id")))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however many later steps read them.

    A filter on a plain column moves below the step that makes it and computes it
    again there, once for each place that names it. It does not move below an ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def before_cutoff(msgs: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    return msgs if run_ts is None else msgs.filter(F.col("msg_ts") < F.lit(run_ts))


def after_images(msgs: DataFrame, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Messages of one table before run_ts that carry a non-empty after-image.

    Copies of a message are not removed here: callers that keep one row per id
    pick the winner with an aggregate, which removes copies for free.
    """
    picked = before_cutoff(msgs.filter(topic_filter([table])), run_ts)
    dec = decode(picked).filter(F.col("table_name") == table)
    return dec.filter("has_after")


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per message.

    Copies share (topic, partition, offset) and are equal in every column, so
    whole-row ``distinct`` is the same as keeping one row per key, and it plans
    as a hash aggregate with map-side combining. Frames holding a variant
    column, which cannot be compared, keep one row per key instead.
    """
    if any(isinstance(f.dataType, T.VariantType) for f in msgs.schema.fields):
        return msgs.dropDuplicates(MESSAGE_KEY)
    return msgs.distinct()


def cdc_unwrap(msgs: DataFrame, tables: Iterable[str] = CAPTURED_TABLES) -> DataFrame:
    """After-images of the captured tables, one row per distinct message.

    Deletes, tombstones, invalid JSON and uncaptured topics give no row.
    Copies are removed on the raw message columns, before parsing.
    """
    tables = list(tables)
    picked = distinct_messages(msgs.filter(topic_filter(tables)))
    dec = decode(picked).filter(F.col("table_name").isin(tables) & F.col("has_after"))
    return dec.select("table_name", "partition", "offset", "msg_ts", "op",
                      v_long("after", "id").alias("id"), "after")


def is_json_object(value: Column, parsed: Column) -> Column:
    """Valid JSON whose top level is an object, given its text and its parsed form."""
    return parsed.isNotNull() & value.rlike(r"^\s*\{")


def cdc_bad_messages(msgs: DataFrame) -> DataFrame:
    """Messages whose non-null value is not valid JSON or not a JSON object."""
    bad = msgs.filter(F.col("value").isNotNull() & ~is_json_object(F.col("value"), F.try_parse_json("value")))
    return bad.select("topic", "partition", "offset", "msg_ts", "value").distinct()


def message_kind(msgs: DataFrame) -> DataFrame:
    """Add ``kind``: the envelope's op, 'tombstone' for a null value, 'invalid' otherwise."""
    dec = decode(msgs)
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(F.col("doc").isNull(), F.lit("invalid"))
            .otherwise(F.col("op")))
    return dec.withColumn("kind", kind)


def cdc_volume_daily(msgs: DataFrame) -> DataFrame:
    """Distinct messages per table, UTC day and kind of change."""
    keyed = message_kind(msgs).select(
        "table_name", utc_day("msg_ts").alias("day"), "kind", *MESSAGE_KEY)
    return (keyed.distinct()
            .groupBy("table_name", "day", "kind")
            .agg(F.count(F.lit(1)).alias("messages")))


def key_id(msgs: DataFrame) -> Column:
    """The id from the message key ``{"id":N}``."""
    return F.try_variant_get(F.try_parse_json("key"), "$.id", "bigint")


def message_id(decoded: DataFrame) -> Column:
    """The row id of a decoded message: from its key, else from its after- or before-image.

    A message without a key still names its row in the images it carries.
    """
    before = F.coalesce(F.try_variant_get("doc", "$.payload.before.id", "bigint"),
                        F.try_variant_get("doc", "$.before.id", "bigint"))
    return F.coalesce(key_id(decoded), v_long("after", "id"), before)
