"""Stored tables on plain Parquet with atomic publication.

A table lives under one root folder as numbered version folders
``store_version=000001``, ``store_version=000002``, ... A version counts once
its ``_COMMITTED`` marker exists, so readers never see a half-written run and a failed run leaves the previous
version in force. The marker lists the folders that make up the whole table
from then on, so reading costs one marker and one Parquet read however many
versions there are. It also carries notes, such as the stream batches or run
times already applied, which let a job recognise that it already ran.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_COMMITTED"
# The folder name is read as a partition column, so it must not be a column of any table.
VERSION_PREFIX = "store_version="
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BUCKETS = 16  # of a keyed table, unless its owner says otherwise


class _FileSystem:
    """Listing and small files through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        return self._names(path, folders=True)

    def list_files(self, path: str) -> list[str]:
        return self._names(path, folders=False)

    def _names(self, path: str, folders: bool) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders)

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that appears under its name only when it is whole."""
        fs, p = self._path(path)
        _, draft = self._path(path + ".draft")
        stream = fs.create(draft, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(draft, p):
            raise OSError(f"cannot publish {path}")


class StoredTable:
    """A table whose runs replace it whole or, with a partition column, in part."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col
        self.fs = _FileSystem(spark)

    def _versions(self) -> list[int]:
        names = self.fs.list_dirs(self.root)
        return sorted(int(n.removeprefix(VERSION_PREFIX)) for n in names
                      if n.startswith(VERSION_PREFIX))

    def _commit(self) -> dict:
        """The newest commit marker: the table's live folders and its notes."""
        for number in reversed(self._versions()):
            marker = f"{self.root}/{VERSION_PREFIX}{number:06d}/{COMMIT_MARKER}"
            if self.fs.exists(marker):
                return json.loads(self.fs.read_text(marker))
        return {"live": [], "notes": {}}

    def notes(self) -> dict:
        return self._commit()["notes"]

    def live(self) -> list[str]:
        """The folders that hold the table's current rows, relative to its root."""
        return self._commit()["live"]

    def state(self) -> str:
        """A digest that changes whenever the table's rows may have changed."""
        return hashlib.sha256("\n".join(sorted(self.live())).encode()).hexdigest()

    def _partition(self, value) -> str:
        return f"{self.partition_col}={NULL_PARTITION if value is None else value}"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """The current rows, or those of the given partition values; empty before any commit."""
        live = self.live()
        if partitions is not None:
            wanted = {self._partition(v) for v in partitions}
            live = [p for p in live if p.rpartition("/")[2] in wanted]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.root)
                .parquet(*[f"{self.root}/{p}" for p in live]).select(*self.schema.fieldNames()))

    def publish(self, df: DataFrame | None, partitions: Iterable | None = None,
                notes: dict | None = None) -> None:
        """Write ``df`` as the next version and make it visible atomically.

        It replaces the given partition values, or the whole table when none are
        given; no rows for a value leave that partition empty. Without ``df``
        only the notes are added.
        """
        before = self._commit()
        version = f"{VERSION_PREFIX}{max(self._versions(), default=0) + 1:06d}"
        folder = f"{self.root}/{version}"
        live = before["live"]
        if df is not None:
            rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            if self.partition_col is None:
                rows.write.mode("errorifexists").parquet(folder)
                live = [version]
            else:
                # One writer per partition, split only where a partition is large.
                (rows.hint("rebalance", F.col(self.partition_col)).write.mode("errorifexists")
                 .partitionBy(self.partition_col).parquet(folder))
                replaced = None if partitions is None else {self._partition(v) for v in partitions}
                kept = [p for p in live if replaced is not None
                        and p.rpartition("/")[2] not in replaced]
                live = kept + [f"{version}/{name}" for name in self.fs.list_dirs(folder)
                               if name.startswith(f"{self.partition_col}=")]
        self.fs.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(
            {"live": live, "notes": before["notes"] | (notes or {})}))


class KeyedTable(StoredTable):
    """A stored table cut into buckets by the hash of its key.

    A change of few keys rewrites only their buckets. The number of buckets is
    fixed by the first run that writes the table; choose it so that a bucket of
    the largest state fits one task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str,
                 buckets: int = BUCKETS):
        super().__init__(spark, root, T.StructType([*schema.fields, T.StructField(
            "bucket", T.IntegerType())]), "bucket")
        self.key = key
        self.buckets = self.notes().get("buckets", buckets)

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in a frame's column of the key's name."""
        return distinct_values(keys.select(bucket_of(self.key, self.buckets).alias("bucket")),
                               "bucket")

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.read(buckets).drop("bucket")

    def put(self, rows: DataFrame, buckets: Iterable[int] | None = None,
            notes: dict | None = None) -> None:
        """Replace the given buckets, or the whole table, by ``rows``."""
        self.publish(rows.withColumn("bucket", bucket_of(self.key, self.buckets)), buckets,
                     {"buckets": self.buckets} | (notes or {}))


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key, the same for a number and for its text."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int")


def delete_insert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete stored rows whose key occurs in the batch, then insert the whole batch.

    Duplicates inside the batch are kept, and stored rows of other keys survive.
    """
    batch_keys = batch.select(*keys).dropDuplicates()
    return stored.join(batch_keys, keys, "left_anti").unionByName(batch)


def merge_upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest; the batch is unique on keys."""
    return stored.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def distinct_values(df: DataFrame, col: str) -> list:
    """The partition values of a frame: dates or months, a short list."""
    return [r[0] for r in df.select(col).distinct().collect()]


def store_delete_insert(table: StoredTable, batch: DataFrame, keys: list[str],
                        touched: Iterable | None = None) -> None:
    """Apply a delete-and-insert batch, rewriting only the partitions it touches.

    The keys include the partition column, so only the batch's partitions
    change. Pass ``touched`` when the caller knows them (a run's reporting
    date); otherwise they are read from the batch, which is then kept in
    memory or on local disk so it is computed once.
    """
    batch = batch.persist() if touched is None else batch
    try:
        values = list(touched) if touched is not None else distinct_values(batch, table.partition_col)
        table.publish(delete_insert(table.read(values), batch, keys), values)
    finally:
        if touched is None:
            batch.unpersist()


def store_upsert(table: StoredTable, batch: DataFrame, keys: list[str]) -> None:
    """Merge a batch unique on ``keys`` into the table by key.

    A key may move between partitions, so the partitions holding stored rows of
    batch keys are rewritten as well; they are found with a semi join that reads
    only the key and partition columns. The first batch of a table has nothing
    to merge with and is written as it comes.
    """
    if not table.live():
        table.publish(batch)
        return
    pcol = table.partition_col
    batch = batch.persist()
    try:
        moved = table.read().select(*keys, pcol).join(batch.select(*keys), keys, "left_semi")
        touched = distinct_values(batch.select(pcol).unionByName(moved.select(pcol)), pcol)
        table.publish(merge_upsert(table.read(touched), batch, keys), touched)
    finally:
        batch.unpersist()


def delete_rows(table: StoredTable, ids: DataFrame, id_col: str) -> None:
    """Remove every row whose ``id_col`` is among ``ids``; nothing is written if there is none."""
    pcol = table.partition_col
    hits = table.read().join(ids, id_col, "left_semi")
    if pcol is None:
        if not hits.isEmpty():
            table.publish(table.read().join(ids, id_col, "left_anti"))
        return
    touched = distinct_values(hits, pcol)
    if touched:
        table.publish(table.read(touched).join(ids, id_col, "left_anti"), touched)
