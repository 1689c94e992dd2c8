"""Changes of replicated databases' synchronization states, as a stream.

A member is one database on one replica of a group, as its server sees it.
Its state in a sample is what the sample's row says, or ``SILENT`` when the
sample has none although the member was seen before.  Rows of one sample may
arrive in several files, so a sample is judged once a later one of its server
is there: only then is a missing row known to be missing.

State is kept by server: the last state of every member, and the rows of the
sample that isn't judged yet.  It grows with the members, not with time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions import code_text
from fleetlens.operators.platform import MEMBER, SYNC_STATE_TEXT
from fleetlens.streaming.wait_deltas import append_stream, stream_files

SILENT, UNKNOWN = "SILENT", "UNKNOWN"
CHANGE_SCHEMA = ("server_id long, group_name string, replica_server_name string, database_id int, snapshot_ts timestamp_ntz, "
                 "old_state string, new_state string")
STATE_SCHEMA = ("snapshot_ts timestamp_ntz, group_name array<string>, replica_server_name array<string>, database_id array<int>, "
                "last_state array<string>, waiting array<string>")


def judge(samples: Iterator[tuple], last: dict, waiting: dict, at) -> tuple[list[tuple], dict, object]:
    """``(changes, waiting, at)`` after ``samples`` (time and member states, oldest first); updates ``last``.

    ``waiting`` are the states of the sample ``at`` that no later one has followed yet.
    """
    changes = []
    for ts, states in samples:
        if at is not None and ts < at:
            continue  # judged before
        if at is not None and ts > at:
            for member in [*last, *(m for m in waiting if m not in last)]:
                now = waiting.get(member, SILENT)
                if last.get(member, now) != now:
                    changes.append((*member, at, last[member], now))
                last[member] = now
            waiting = {}
        waiting, at = {**states, **waiting}, ts
    return changes, waiting, at


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last, waiting, at = {}, {}, None
    if state.exists:
        at, *columns = state.get
        for *member, old, new in zip(*columns):
            if old is not None:
                last[tuple(member)] = old
            if new is not None:
                waiting[tuple(member)] = new
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["snapshot_ts", "state"])
    members = [tuple(None if pd.isna(v) else v for v in m) for m in zip(rows["group_name"], rows["replica_server_name"], rows["database_id"].tolist())]
    samples: dict = {}
    for ts, member, now in zip(rows["snapshot_ts"], members, rows["state"]):
        samples.setdefault(ts.to_pydatetime(), {}).setdefault(member, now)
    changes, waiting, at = judge(samples.items(), last, waiting, at)
    known = list(dict.fromkeys([*last, *waiting]))
    state.update((at, *([m[i] for m in known] for i in range(3)), [last.get(m) for m in known], [waiting.get(m) for m in known]))
    found = pd.DataFrame(changes, columns=[*MEMBER[1:], "snapshot_ts", "old_state", "new_state"])
    found.insert(0, "server_id", key[0])
    yield found


def replica_change_stream(states: DataFrame) -> DataFrame:
    """The streaming DataFrame of state changes, from a stream of replica states in the order of their samples."""
    text = F.when(F.col("synchronization_state").isin(*SYNC_STATE_TEXT), code_text("synchronization_state", SYNC_STATE_TEXT)).otherwise(UNKNOWN)
    return states.select(*MEMBER, "snapshot_ts", text.alias("state")).groupBy("server_id").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_replica_changes(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder (or glob) of replica state files into a Parquet sink.

    Files are taken by age.  By default all files present form one batch, in
    which rows are put in order of their samples, so a backlog may be in any order.
    """
    states = stream_files(spark, "replica_databases", source, max_files_per_trigger)
    return append_stream(replica_change_stream(states), sink, checkpoint, available_now)
