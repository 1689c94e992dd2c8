"""Streaming counter deltas, and the wait-delta job built on them.

:func:`counter_delta_stream` turns a stream of cumulative counter samples
into per-key changes for any key and counter columns; :func:`wait_delta_stream`
applies it to wait samples per server and wait type.

Samples arrive as files.  All files present form one micro-batch, in which a
key's samples are put in ``received_ts`` order, so a backlog may be in any
order.  State per ``(server_id, wait_type)`` holds the last kept sample.  A sample whose
``snapshot_ts`` is not later than the newest kept sample of its key that
arrived before it is dropped (late or repeated); every other sample is kept
and, except for a key's first, emits its change against the previous kept
sample.  When tasks or wait time fell, the server restarted: the changes are
the new values and ``was_reset`` is set.  Because counters are cumulative, a
dropped late sample merges two intervals and loses no total.

The sink is a Parquet table appended by the file sink, whose commit log and
the query checkpoint make a restart resume without loss or repeats.  State
holds one small row per server and wait type, a set bounded by the fleet
size times the catalogue of wait types, so it needs no eviction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions import rstrip_ws
from fleetlens.sources.schemas import schema_of

OUTPUT_SCHEMA = ("server_id long, wait_type string, snapshot_ts timestamp_ntz, prev_snapshot_ts timestamp_ntz, "
                 "delta_tasks long, delta_wait_ms long, delta_signal_ms long, was_reset boolean")


_NONE = np.iinfo("int64").min


def make_delta_function(keys: Sequence[str], counters: Sequence[str], reset_on: Sequence[str],
                        ts: str = "snapshot_ts", arrival: str = "received_ts"):
    """Build the per-key state function of a counter-delta stream.

    State holds the last kept sample (its time and counters).  Within a
    micro-batch a key's samples are ordered by arrival; a sample is kept when
    its time is later than the running maximum of the times before it (and
    of the stored sample), and each kept sample is paired with the kept one
    before it.  Vectorized over the batch; no per-row Python.
    """
    keys, counters, reset_on = list(keys), list(counters), list(reset_on)

    def deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values([arrival, ts], kind="stable")
        times = rows[ts].to_numpy(dtype="datetime64[us]").astype("int64")
        values = {c: pd.array(rows[c], dtype="Int64") for c in counters}
        prior = state.get if state.exists else None
        floor = int(np.datetime64(prior[0], "us").astype("int64")) if prior is not None else _NONE
        before = np.maximum(np.concatenate([[floor], np.maximum.accumulate(times)[:-1]]), floor)
        keep = times > before
        times = times[keep]
        values = {c: v[keep] for c, v in values.items()}
        if len(times) == 0:
            yield pd.DataFrame({c: [] for c in [*keys, ts, "prev_" + ts, *[f"delta_{c}" for c in counters],
                                                "was_reset"]})
            return
        if prior is not None:
            prev_t = np.concatenate([[floor], times[:-1]])
            prev = {c: pd.array([prior[i + 1], *values[c][:-1]], dtype="Int64") for i, c in enumerate(counters)}
            cur_t, cur = times, values
        else:
            # a key's first kept sample only seeds the state
            prev_t, prev = times[:-1], {c: v[:-1] for c, v in values.items()}
            cur_t, cur = times[1:], {c: v[1:] for c, v in values.items()}
        reset = np.zeros(len(cur_t), dtype=bool)
        for c in reset_on:
            fell = pd.Series(cur[c], dtype="Int64") < pd.Series(prev[c], dtype="Int64")
            reset |= fell.fillna(False).to_numpy(dtype=bool)
        out = {k: [v] * len(cur_t) for k, v in zip(keys, key)}
        out[ts] = cur_t.astype("datetime64[us]")
        out["prev_" + ts] = prev_t.astype("datetime64[us]")
        for c in counters:
            now = pd.Series(cur[c], dtype="Int64")
            out[f"delta_{c}"] = now.where(reset, now - pd.Series(prev[c], dtype="Int64")).to_numpy(dtype=object)
        out["was_reset"] = reset
        last = [None if pd.isna(values[c][-1]) else int(values[c][-1]) for c in counters]
        state.update((pd.Timestamp(int(times[-1]), unit="us").to_pydatetime(), *last))
        yield pd.DataFrame(out)

    return deltas


def counter_delta_stream(samples: DataFrame, keys: Sequence[str], counters: Sequence[str],
                         reset_on: Sequence[str] | None = None, ts: str = "snapshot_ts",
                         arrival: str = "received_ts", watermark: str | None = None) -> DataFrame:
    """Streaming changes of cumulative ``counters`` per ``keys`` since each key's previous kept sample.

    When any counter in ``reset_on`` (all counters by default) fell, the
    source restarted: the changes are the new values and ``was_reset`` is set.
    With ``watermark`` (a delay such as ``"2 hours"``), a sample behind the
    stream's watermark (the newest sample time seen, less that delay, as Spark
    advances it between micro-batches) is dropped before it reaches the
    state: the stream's bound on late data.
    Without it, lateness is judged per key against the stored sample only.
    Output: keys, ``ts``, ``prev_<ts>``, ``delta_<counter>`` per counter, ``was_reset``.
    """
    types = dict(samples.dtypes)
    out_schema = ", ".join([*[f"{k} {types[k]}" for k in keys], f"{ts} timestamp_ntz", f"prev_{ts} timestamp_ntz",
                            *[f"delta_{c} long" for c in counters], "was_reset boolean"])
    state_schema = ", ".join([f"{ts} timestamp_ntz", *[f"{c} long" for c in counters]])
    fn = make_delta_function(keys, counters, reset_on or counters, ts, arrival)
    timeout = GroupStateTimeout.NoTimeout
    if watermark:
        # Watermarks need a zoned timestamp: read the zone-less sample time as UTC so the session zone cannot
        # reorder samples.  Event-time timeouts make the state operator drop rows behind the watermark; no state
        # ever expires, since no timeout time is set.
        c = F.col(ts)
        event = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                 F.date_part(F.lit("SECOND"), c), F.lit("UTC"))
        samples = samples.withColumn("_event_time", event).withWatermark("_event_time", watermark)
        timeout = GroupStateTimeout.EventTimeTimeout
    return samples.groupBy(*keys).applyInPandasWithState(fn, out_schema, state_schema, "append", timeout)


def wait_delta_stream(samples: DataFrame, kinds: DataFrame, watermark: str | None = None) -> DataFrame:
    """The streaming DataFrame of wait deltas, from a stream of wait samples and the static catalogue.

    ``watermark`` bounds late samples (see :func:`counter_delta_stream`).
    """
    idle = F.broadcast(kinds.filter(F.col("is_idle")).select(rstrip_ws("wait_type").alias("wait_type"))
                       .distinct().withColumn("_idle", F.lit(True)))
    clean = samples.withColumn("wait_type", rstrip_ws("wait_type"))
    active = clean.join(idle, "wait_type", "left").filter(F.col("_idle").isNull()).drop("_idle")
    deltas = counter_delta_stream(active, ["server_id", "wait_type"],
                                  ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"],
                                  reset_on=["waiting_tasks_count", "wait_time_ms"], watermark=watermark)
    return deltas.select("server_id", "wait_type", "snapshot_ts", "prev_snapshot_ts",
                         F.col("delta_waiting_tasks_count").alias("delta_tasks"),
                         F.col("delta_wait_time_ms").alias("delta_wait_ms"),
                         F.col("delta_signal_wait_time_ms").alias("delta_signal_ms"), "was_reset")


def stream_files(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the sample files in a folder (or glob), in the declared schema of ``table``.

    By default all files present form one micro-batch.  A bound takes the oldest
    files first, so it suits only folders whose files were written in the order
    of their samples: a sample that a later micro-batch brings is late.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def append_stream(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending a stream to a Parquet table: over the files present, or once a minute until stopped."""
    writer = (rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_wait_deltas(spark: SparkSession, source: str, kinds: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      watermark: str | None = None) -> StreamingQuery:
    """Start the stream from a folder (or glob) of wait sample files into a Parquet sink.

    A key's group holds one server's samples of one wait type in a Python worker,
    about 100,000 small rows for a year's backlog.  ``max_files_per_trigger`` as
    in :func:`stream_files`.
    """
    samples = stream_files(spark, "wait_samples", source, max_files_per_trigger)
    return append_stream(wait_delta_stream(samples, kinds, watermark), sink, checkpoint, available_now)
