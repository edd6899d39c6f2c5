"""Removal of redelivered messages from a stream, by the offsets that it has seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STRIPES = 64  # tasks at most that share the messages of one topic partition


def is_seen(edges: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places lie in the intervals whose starts and ends alternate in ``edges``."""
    return np.searchsorted(edges, places, side="right") % 2 == 1


def with_places(edges: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The intervals after distinct new places joined them.

    Each place is an interval of its own at first. An end that meets a start
    cancels it, so neighbours grow together.
    """
    values, times = np.unique(np.concatenate([edges, places, places + 1]), return_counts=True)
    return values[times % 2 == 1]


def _first_copies(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    edges = np.array(state.get[0] if state.exists else [], dtype=np.int64)
    for batch in batches:
        rows = batch.drop_duplicates("place")
        rows = rows[~is_seen(edges, rows["place"].to_numpy())]
        edges = with_places(edges, rows["place"].to_numpy())
        yield rows.drop(columns=["stripe", "place"])
    state.update((edges.tolist(),))


def first_copies(msgs: DataFrame) -> DataFrame:
    """A stream of messages without those whose topic, partition and offset came before.

    There is no watermark, because a late message is never dropped. What was
    seen is kept as intervals of offsets. They grow together as gaps
    close, so the state grows with the gaps in the log and not with its
    messages. Every ``STRIPES``-th offset of a partition belongs together: a busy
    partition is spread over many tasks, and each still sees offsets without gaps.
    """
    striped = msgs.withColumns({
        "msg_ts": F.unix_micros("msg_ts"),  # a plain number is the same in every time zone
        "stripe": F.pmod("offset", F.lit(STRIPES)).cast("int"),
        "place": F.floor(F.col("offset") / STRIPES)})
    kept = striped.drop("stripe", "place").schema
    return striped.groupBy("topic", "partition", "stripe").applyInPandasWithState(
        _first_copies, kept, "edges array<long>", "append", GroupStateTimeout.NoTimeout
    ).withColumn("msg_ts", F.timestamp_micros("msg_ts"))
