"""Streaming changes of the I/O counters of every database file.

Built on the counter stream: a file's state is its last kept sample, and its
samples are taken in the order of their time, whatever the order of the files present.  A sample that is not later than
the last kept one (a copy, or one that was sent again) is dropped.  When any of
the six counters fell, the server restarted: all changes are the new values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.streaming.wait_deltas import append_stream, counter_delta_stream, stream_files

FILE_KEY = ["server_id", "database_id", "file_id"]
# counter column -> name of its change
IO_CHANGES = {
    "num_of_reads": "delta_reads",
    "num_of_bytes_read": "delta_read_bytes",
    "io_stall_read_ms": "delta_read_stall_ms",
    "num_of_writes": "delta_writes",
    "num_of_bytes_written": "delta_write_bytes",
    "io_stall_write_ms": "delta_write_stall_ms",
}
IO_DELTA_SCHEMA = ("server_id long, database_id int, file_id int, snapshot_ts timestamp_ntz, "
                   "prev_snapshot_ts timestamp_ntz, " + ", ".join(f"{c} long" for c in IO_CHANGES.values())
                   + ", was_reset boolean")


def io_delta_stream(samples: DataFrame, watermark: str | None = None) -> DataFrame:
    """The streaming DataFrame of I/O changes per file, from a stream of file I/O samples."""
    needed = samples.select(*FILE_KEY, "snapshot_ts", *IO_CHANGES)
    deltas = counter_delta_stream(needed, FILE_KEY, list(IO_CHANGES), arrival="snapshot_ts", watermark=watermark)
    return deltas.select(*FILE_KEY, "snapshot_ts", "prev_snapshot_ts",
                         *[F.col(f"delta_{c}").alias(name) for c, name in IO_CHANGES.items()], "was_reset")


def start_io_deltas(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    watermark: str | None = None) -> StreamingQuery:
    """Start the stream from a folder (or glob) of file I/O samples into a Parquet sink; bound as in :func:`stream_files`."""
    samples = stream_files(spark, "file_io_samples", source, max_files_per_trigger)
    return append_stream(io_delta_stream(samples, watermark), sink, checkpoint, available_now)
