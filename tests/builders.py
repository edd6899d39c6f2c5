"""Small hand-built source folders for edge-case tests.

Each table takes the schema of the real table, so the jobs read the built
rows exactly as they read production extracts. Tables not given are empty.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from ledgerline.sources.tables import SOURCE_TABLES

UTC = dt.timezone.utc


def data_dir(scale: str) -> str:
    """Folder of the source tables at one scale, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_folder(spark, folder: str, schemas_from: str, **tables) -> str:
    for name in SOURCE_TABLES:
        schema = spark.read.parquet(f"{schemas_from}/{name}.parquet").schema
        rows = tables.get(name, [])
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in full], schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def message(table: str, offset: int, at: dt.datetime, after: dict | None, op: str = "c",
            wrapped: bool = True, partition: int = 0, key: int | None = None,
            before: dict | None = None) -> dict:
    """A change message as the connector sends it (values made up for the test)."""
    env = {"before": before, "after": after, "source": {"table": table}, "op": op,
           "ts_ms": int(at.timestamp() * 1000)}
    value = json.dumps({"schema": None, "payload": env} if wrapped else env)
    ident = key if key is not None else (after or before or {}).get("id")
    return {"topic": f"corebank.public.{table}", "partition": partition, "offset": offset,
            "msg_ts": at, "key": None if ident is None else json.dumps({"id": ident}),
            "value": value}


def tombstone(table: str, offset: int, at: dt.datetime, ident: int, partition: int = 0) -> dict:
    return {"topic": f"corebank.public.{table}", "partition": partition, "offset": offset,
            "msg_ts": at, "key": json.dumps({"id": ident}), "value": None}
