"""Watching the feed for stations that fall silent.

The state of a station is its runs: stretches of time in which no two messages in a row are
further apart than the allowed silence. A message extends a run, joins two or starts one, and
what lies between runs is silence. Messages can therefore be read in any order, and the
outcome is that of all messages at once. A timer goes off while a station is still silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratus.sources import feed, tables
from stratus.streaming.feed_jobs import start_batches

ALLOWED_HOURS = 24.0
_HOUR = 3_600_000_000


def joined_runs(runs: np.ndarray, times: np.ndarray, allowed: int) -> np.ndarray:
    """Runs (rows of first and last time, in order) after more messages came in; times in microseconds."""
    runs = np.concatenate([runs, np.stack([times, times], axis=1)])
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    last = np.maximum.accumulate(runs[:, 1])
    begins = np.append(True, runs[1:, 0] - last[:-1] > allowed)
    return np.stack([runs[begins, 0], last[np.append(begins[1:], True)]], axis=1)


def silences(admitted: DataFrame, allowed_hours: float = ALLOWED_HOURS) -> DataFrame:
    """Per station its ``silences`` so far (``last_seen``, ``back_at``), and ``silent_since`` once it is overdue.

    A row is given for every station with new messages and, with a null ``silences``, for every
    one whose last message has become older than the allowed silence.
    """
    allowed = int(allowed_hours * _HOUR)

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
        if state.hasTimedOut:
            # When a timer goes off, the key handed over can be that of another group; the state's is right.
            yield pd.DataFrame({"wsid": [state.get[1]], "last": [None], "back": [None], "silent_since": [int(runs[-1, 1])]})
            return
        for part in parts:
            runs = joined_runs(runs, part["at"].to_numpy(), allowed)
        state.update((runs.tobytes(), key[0]))
        overdue = (int(runs[-1, 1]) + allowed) // 1000 - state.getCurrentProcessingTimeMs()
        state.setTimeoutDuration(max(overdue, 1))
        last, back = runs[:-1, 1].tolist(), runs[1:, 0].tolist()
        yield pd.DataFrame({"wsid": [key[0]], "last": [last], "back": [back], "silent_since": [None]})

    arrivals = admitted.select("wsid", F.unix_micros("timestamp").alias("at"))
    found = arrivals.groupBy("wsid").applyInPandasWithState(
        watch,
        "wsid string, last array<long>, back array<long>, silent_since long",
        "runs binary, wsid string",
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    gaps = F.transform(
        F.arrays_zip("last", "back"),
        lambda gap: F.struct(
            F.timestamp_micros(gap["last"]).alias("last_seen"), F.timestamp_micros(gap["back"]).alias("back_at")
        ),
    )
    return found.select("wsid", gaps.alias("silences"), F.timestamp_micros("silent_since").alias("silent_since"))


def outage_stream(
    messages: DataFrame,
    table_path: str,
    alerts_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    allowed_hours: float = ALLOWED_HOURS,
) -> StreamingQuery:
    """Keep every station's silences in one table, and raise alerts for those still silent in another.

    An alert (``wsid``, ``last_seen``) is written once the allowed time has passed without a
    message; ``table_path`` holds one row per station with all silences that have ended.

    Timers go off between messages too, so the query never runs out of work: to stop after the
    messages at hand, use the trigger ``{"once": True}``, not ``availableNow``.
    """
    spark = messages.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        tables.upsert(spark, rows.where("silences is not null").select("wsid", "silences"), table_path, ["wsid"])
        alerts = rows.where("silent_since is not null").select("wsid", F.col("silent_since").alias("last_seen"))
        tables.upsert(spark, alerts, alerts_path, ["wsid", "last_seen"])
        rows.unpersist()

    return start_batches(silences(feed.admitted(messages), allowed_hours), batch, checkpoint, trigger, "update")
