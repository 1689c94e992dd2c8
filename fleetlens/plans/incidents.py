"""One timeline of what went wrong on every server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.errorlog import clean_log
from fleetlens.operators.jobs import decode_history
from fleetlens.operators.sessions import blocking_incidents
from fleetlens.operators.waits import restarts
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table

ERROR_LINE = r"^Error: (\d+), Severity: \d+, State: \d+\.$"


def incident_timeline(samples: DataFrame, history: DataFrame, log: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per restart, failed job run, logged error and blocking incident, with its start and end."""

    def events(rows: DataFrame, kind: str, start, end, subject) -> DataFrame:
        return rows.select("server_id", start.alias("event_ts"), end.alias("end_ts"), F.lit(kind).alias("kind"),
                           subject.cast("string").alias("subject"))

    failed = decode_history(history.dropDuplicates(["instance_id"]).filter("step_id = 0 AND run_status = 0"))
    run_end = F.timestamp_add("SECOND", F.col("duration_s"), F.col("run_start"))
    errors = clean_log(log).filter(F.col("text").rlike(ERROR_LINE))
    ts, logged = F.col("snapshot_ts"), F.col("log_date")
    return (events(restarts(samples), "restart", ts, ts, F.lit(None))
            .unionByName(events(failed, "job_failed", F.col("run_start"), run_end, F.col("job_name")))
            .unionByName(events(errors, "error", logged, logged, F.regexp_extract("text", ERROR_LINE, 1)))
            .unionByName(events(blocking_incidents(sessions), "blocking", F.col("first_ts"), F.col("last_ts"),
                                F.col("root_session_id"))))


def run_incident_timeline(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the timeline as a table, in files by kind of event, and read it back."""
    path = path or new_table_root(spark, "incident_timeline")
    inputs = [read_table(spark, tables_dir, t) for t in ("wait_samples", "job_history", "error_log", "session_requests")]
    found = incident_timeline(*inputs)
    found.write.partitionBy("kind").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)
