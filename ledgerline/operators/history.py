"""Type-2 slowly changing histories on a stored Parquet table.

A history is stored in two parts: ``part=open`` holds the open version of every
key and is rewritten by each run, ``part=closed`` holds the versions that runs
closed and only grows, so a run writes work proportional to the open set and
the changes, not to all of history. A history that small batches keep current
has both parts once for each bucket of its keys, and a batch rewrites the open
versions of its own buckets only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import StoredTable, bucket_of, distinct_values

# Closed folders of a history before a run merges them into one.
MAX_CLOSED_FOLDERS = 200


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def _instant(micros: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


class HistoryTable(StoredTable):
    """Stored type-2 history that remembers the run times applied to it.

    The first column of ``schema`` is the key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 1):
        full = T.StructType(list(schema.fields) + [T.StructField("part", T.StringType())])
        super().__init__(spark, root, full, "part")
        self.key = schema.fieldNames()[0]
        self.buckets = self.notes().get("buckets", buckets)

    def _parts(self, state: str, buckets: Iterable[int] | None) -> list[str]:
        numbers = range(self.buckets) if buckets is None else buckets
        return [state] if self.buckets == 1 else [f"{state}-{b}" for b in numbers]

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in a frame's column of the key's name."""
        return distinct_values(keys.select(bucket_of(self.key, self.buckets).alias("b")), "b")

    def within(self, rows: DataFrame, buckets: Iterable[int] | None) -> DataFrame:
        """The rows whose keys lie in the given buckets."""
        return rows if buckets is None else rows.filter(
            bucket_of(self.key, self.buckets).isin(list(buckets)))

    def versions(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Every version of every key, or of the keys in the given buckets."""
        parts = self._parts("open", buckets) + self._parts("closed", buckets)
        return self.read(parts).drop("part")

    def open_rows(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The open version of every key, or of the keys in the given buckets."""
        return self.read(self._parts("open", buckets)).drop("part")

    def runs(self) -> list[dt.datetime]:
        """Run times applied so far, in order."""
        return [_instant(m) for m in sorted(self.notes().get("runs", []))]

    def publish_run(self, rows: DataFrame, runs: Sequence[dt.datetime],
                    buckets: Iterable[int] | None = None, whole: bool = False) -> None:
        """Add one run's rows: the open part of its buckets and the versions it closed.

        ``whole`` replaces everything instead. Rows come with ``part`` open or closed.
        """
        replaced = self._parts("open", buckets)
        closed = set(self._parts("closed", buckets))
        folders = sum(p.rpartition("=")[2] in closed for p in self.live())
        if folders >= MAX_CLOSED_FOLDERS and not whole:
            rows = rows.unionByName(self.read(closed).withColumn("part", F.lit("closed")))
            replaced += closed
        if self.buckets > 1:
            rows = rows.withColumn("part", F.concat_ws(
                "-", "part", bucket_of(self.key, self.buckets).cast("string")))
        self.publish(rows, None if whole else replaced,
                     {"runs": sorted(_micros(r) for r in runs), "buckets": self.buckets})


def _changed(check_cols: Sequence[str]) -> Column:
    cond = None
    for c in check_cols:
        diff = ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        cond = diff if cond is None else cond | diff
    return cond


def scd2_snapshot(open_rows: DataFrame, current: DataFrame, key: str,
                  check_cols: Sequence[str], run_ts: dt.datetime,
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One snapshot run: the new open versions and the versions it closes.

    A key without an open version gets one. When a checked column differs
    (NULL equals NULL) the open version is closed at ``run_ts`` and a new one
    opened. Unchanged keys and keys absent from ``current`` are left alone.
    Returns rows with a ``part`` column, 'open' or 'closed'.
    """
    cols = [c for c in open_rows.columns if c not in (valid_from, valid_to)]
    run = F.lit(run_ts).cast("timestamp")
    o, n = open_rows.alias("o"), current.select(*cols).alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_o, has_n = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = has_o & has_n & _changed(check_cols)
    old_row = F.struct(*[F.col(f"o.{c}").alias(c) for c in cols],
                       F.col(f"o.{valid_from}").alias(valid_from),
                       F.when(changed, run).otherwise(F.col(f"o.{valid_to}")).alias(valid_to))
    new_row = F.struct(*[F.col(f"n.{c}").alias(c) for c in cols],
                       run.alias(valid_from), F.lit(None).cast("timestamp").alias(valid_to))
    rows = F.array(F.when(has_o, old_row), F.when(has_n & (~has_o | changed), new_row))
    out = (j.select(F.explode(rows).alias("r")).filter(F.col("r").isNotNull()).select("r.*"))
    return out.withColumn("part", F.when(F.col(valid_to).isNull(), "open").otherwise("closed"))


def replayed(versions: DataFrame, staged: Callable[[dt.datetime], DataFrame], key: str,
             check_cols: Sequence[str], runs: Sequence[dt.datetime],
             valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """A history with everything from the first of ``runs`` on made anew.

    What earlier runs left behind is kept, reopened where a later run had closed
    it. Then the images that staging gave at each run are compared with the one
    before, all runs in one pass over the key.
    """
    first = F.lit(runs[0]).cast("timestamp")
    before = versions.filter(F.col(valid_from) < first)
    settled = before.filter(F.col(valid_to) < first)
    images = before.filter(F.col(valid_to).isNull() | (F.col(valid_to) >= first)).drop(valid_to)
    for run in runs:
        images = images.unionByName(staged(run).withColumn(
            valid_from, F.lit(run).cast("timestamp")).select(*images.columns))
    w = Window.partitionBy(key).orderBy(valid_from)
    checked = F.struct(*check_cols)
    changed = images.withColumn("_before", F.lag(checked).over(w)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(checked)).drop("_before")
    rows = settled.unionByName(changed.withColumn(valid_to, F.lead(valid_from).over(w)))
    return rows.withColumn("part", F.when(F.col(valid_to).isNull(), "open").otherwise("closed"))


def run_snapshot(table: HistoryTable, staged: Callable[[dt.datetime], DataFrame], key: str,
                 check_cols: Sequence[str], run_ts: dt.datetime, forget: bool = False,
                 buckets: Iterable[int] | None = None) -> bool:
    """Apply one run to a stored history; a run time applied before changes nothing.

    ``staged`` gives the current rows as of a run time. A run time earlier than
    applied ones is put in its place, so the order of runs does not matter. A
    stream, whose run times only grow, sets ``forget`` to remember just the last.
    With ``buckets``, only keys in these buckets can have changed, and no other
    is read or written.
    """
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    runs = table.runs()
    if run_ts in runs:
        return False
    later = [r for r in runs if r > run_ts]
    if later:
        rows = replayed(table.versions(), staged, key, check_cols, [run_ts, *later])
        table.publish_run(rows, [*runs, run_ts], whole=True)
        return True
    rows = scd2_snapshot(table.open_rows(buckets), table.within(staged(run_ts), buckets), key,
                         check_cols, run_ts)
    table.publish_run(rows, [run_ts] if forget else [*runs, run_ts], buckets)
    return True


def scd2_dimension(history: DataFrame, cols: Sequence[str],
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Every version with ``effective_from``/``effective_to`` and ``is_current``."""
    return history.select(*cols, F.col(valid_from).alias("effective_from"),
                          F.col(valid_to).alias("effective_to"),
                          F.col(valid_to).isNull().alias("is_current"))


def state_asof(history: DataFrame, at: dt.datetime, cols: Sequence[str],
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The version in force at ``at`` for each key."""
    t = F.lit(at).cast("timestamp")
    live = (F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to)))
    return history.filter(live).select(*cols, valid_from)


def scd2_integrity(history: DataFrame, key: str, table_name: str,
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Problems per key: several open versions, overlapping validity, empty intervals.

    Overlaps are found by sorting each key's versions by start and comparing
    each start with the latest end seen before it, so no pairs are formed.
    A key has one version per snapshot run at most, so its window stays small.
    """
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp")
    end = F.coalesce(F.col(valid_to), far)
    nonempty = F.col(valid_to).isNull() | (F.col(valid_to) > F.col(valid_from))
    v = history.select(F.col(key).alias("id"), F.col(valid_from).alias("vf"),
                       F.col(valid_to).alias("vt")).withColumnRenamed("vf", valid_from) \
               .withColumnRenamed("vt", valid_to)
    w = (Window.partitionBy("id").orderBy(valid_from, end)
         .rowsBetween(Window.unboundedPreceding, -1))
    ranged = v.filter(nonempty).withColumn("_end", end) \
              .withColumn("_prev_end", F.max("_end").over(w))
    overlap = ranged.filter(F.col("_prev_end") > F.col(valid_from)) \
                    .select("id", F.lit("overlap").alias("problem"))
    multi = (v.filter(F.col(valid_to).isNull()).groupBy("id").count()
             .filter("count > 1").select("id", F.lit("multiple_open").alias("problem")))
    empty = v.filter(~nonempty).select("id", F.lit("empty_interval").alias("problem"))
    return (overlap.unionByName(multi).unionByName(empty).dropDuplicates()
            .select(F.lit(table_name).alias("table_name"), "id", "problem"))
