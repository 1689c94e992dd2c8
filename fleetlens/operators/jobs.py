"""Job history reports.

``job_history`` holds one row per job step run plus one outcome row
(``step_id`` 0) per finished run; dates, times and durations are packed
integers (``yyyymmdd``, ``hhmmss``) that are decoded here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import JOB_STATUS_TEXT, code_text, packed_duration_seconds, packed_run_start
from fleetlens.operators.common import next_marker
from fleetlens.operators.databases import property_sheet

JOB = ["server_id", "job_id"]


def decode_history(history: DataFrame) -> DataFrame:
    """Add ``run_start`` (timestamp), ``duration_s`` and ``status_text``."""
    return (history.withColumn("run_start", packed_run_start("run_date", "run_time"))
            .withColumn("duration_s", packed_duration_seconds("run_duration"))
            .withColumn("status_text", code_text("run_status", JOB_STATUS_TEXT)))


def assign_job_runs(history: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Give every row the run it belongs to: the first outcome row at or after it in the same job.

    ``run_instance_id`` is NULL while a run is unfinished; ``notified`` is who
    the outcome row says was e-mailed.
    """
    rows = history.dropDuplicates(["instance_id"])
    payload = F.struct(F.col("instance_id").alias("id"), F.col("operator_emailed").alias("notified"))
    out = next_marker(rows, JOB, "instance_id", F.col("step_id") == 0, payload, "_run", bucket_width)
    return out.select("instance_id", "server_id", "job_id", "step_id", F.col("_run.id").alias("run_instance_id"),
                      F.col("_run.notified").alias("notified"))


def _job_facts(history: DataFrame) -> DataFrame:
    h = decode_history(history.dropDuplicates(["instance_id"]))
    outcome = F.col("step_id") == 0
    last_run = F.struct("run_start", "status_text", "message")
    agg = h.groupBy(*JOB).agg(
        F.max_by("job_name", "instance_id").alias("job_name"),
        F.count_distinct(F.when(F.col("step_id") > 0, F.col("step_id"))).alias("steps"),
        F.max_by("operator_emailed", F.when(F.col("operator_emailed").isNotNull(), F.col("instance_id"))).alias("email_operator"),
        F.count_if(outcome).alias("runs"),
        F.max_by(F.when(outcome, last_run), F.when(outcome, F.col("instance_id"))).alias("_last"))
    return agg.select(*JOB, "job_name", F.col("steps").cast("long"), F.col("runs").cast("long"),
                      F.col("_last.run_start").alias("last_run_start"), F.col("_last.status_text").alias("last_status"),
                      F.col("_last.message").alias("last_message"), "email_operator")


def job_status(history: DataFrame) -> DataFrame:
    """Per job: step count, finished runs and the latest run's start, outcome and message."""
    return _job_facts(history).drop("email_operator")


def job_property_sheet(history: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """What the history knows about each job, as ``(property, value)`` text rows."""
    facts = _job_facts(history).withColumnRenamed("steps", "job_steps").withColumn(
        "last_run_start", F.date_format("last_run_start", "yyyy-MM-dd HH:mm:ss"))
    return property_sheet(facts, JOB, [c for c in facts.columns if c not in JOB], keep_nulls)


def job_step_report(history: DataFrame) -> DataFrame:
    """Per job step, its last run decoded into a timestamp, seconds and outcome text."""
    h = decode_history(history.dropDuplicates(["instance_id"]).filter(F.col("step_id") > 0))
    last = F.max_by(F.struct("step_name", "run_start", "duration_s", "status_text"), "instance_id")
    agg = h.groupBy(*JOB, "step_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("runs"))
    return agg.select(*JOB, "step_id", F.col("_l.step_name").alias("step_name"),
                      F.col("_l.run_start").alias("last_run_start"), F.col("_l.duration_s").alias("last_duration_s"),
                      F.col("_l.status_text").alias("last_outcome"), "runs")


def job_timeline(history: DataFrame, day) -> DataFrame:
    """One day's finished runs as lanes with start hour and length, plus each job's all-time totals.

    ``lane`` is the dense rank of the job name (descending) among the server's
    runs of that day; totals cover every outcome row of the job.
    """
    runs = decode_history(history.dropDuplicates(["instance_id"]).filter(F.col("step_id") == 0))
    totals = runs.groupBy(*JOB).agg(F.min("run_start").alias("first_run"), F.count(F.lit(1)).alias("total_runs"),
                                    F.sum("duration_s").cast("long").alias("total_duration_s"))
    today = runs.filter((F.to_date("run_start") == F.lit(day).cast("date")) & (F.col("duration_s") > 0))
    lane = F.dense_rank().over(Window.partitionBy("server_id").orderBy(F.col("job_name").desc()))
    seconds = F.hour("run_start") * 3600 + F.minute("run_start") * 60 + F.second("run_start")
    laid = today.withColumn("lane", lane.cast("int")).join(totals, JOB, "left")
    return laid.select("instance_id", "server_id", "job_name", "lane", (seconds / 3600.0).alias("start_hour"),
                       (F.col("duration_s") / 3600.0).alias("length_h"), "run_status", "first_run",
                       F.col("total_runs").cast("long"), "total_duration_s")


def clean_message(col: Column) -> Column:
    """Drop control characters other than tab, LF and CR; make ``<``, ``>``, ``&`` full-width."""
    no_ctrl = F.regexp_replace(col, "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]", "")
    return F.translate(no_ctrl, "<>&", "＜＞＆")


def split_job_messages(history: DataFrame) -> DataFrame:
    """Cleaned job messages split into numbered parts.

    Splits at ``;``, at ``|``, at ``[SQLSTATE 01000]`` (removed) and before
    each ``Command:``.  Parts lose surrounding white space; empty parts are
    dropped.  The split marker is a control character, which cleaning has
    already removed from the text.
    """
    sep = "\u0001"
    text = clean_message(F.col("message"))
    marked = F.replace(text, F.lit("[SQLSTATE 01000]"), F.lit(sep))
    marked = F.translate(marked, ";|", sep + sep)
    marked = F.replace(marked, F.lit("Command:"), F.lit(sep + "Command:"))
    parts = F.transform(F.split(marked, sep), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    kept = F.filter(parts, lambda p: F.length(p) > 0)
    rows = history.filter(F.col("message").isNotNull())  # instance_id is unique
    exploded = rows.select("instance_id", F.posexplode(kept).alias("_i", "part"))
    return exploded.select("instance_id", (F.col("_i") + 1).cast("int").alias("part_no"), "part")


# Schedule frequency types and their descriptions.
FREQUENCY_TEXT = {1: "One time only", 4: "Daily", 8: "Weekly", 16: "Monthly", 32: "Monthly relative",
                  64: "When the agent service starts", 128: "When the computer is idle"}
# Weekday bits of a weekly schedule mask, from Sunday = 1.
WEEKDAY_BITS = [(1, "Sunday"), (2, "Monday"), (4, "Tuesday"), (8, "Wednesday"), (16, "Thursday"), (32, "Friday"),
                (64, "Saturday")]
# Week of the month of a relative monthly schedule.
RELATIVE_WEEK_TEXT = {1: "First", 2: "Second", 4: "Third", 8: "Fourth", 16: "Last"}
# Day of a relative monthly schedule.
RELATIVE_DAY_TEXT = {1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday", 5: "Thursday", 6: "Friday",
                     7: "Saturday", 8: "Day", 9: "Weekday", 10: "Weekend day"}
# Units of a sub-day interval.
SUBDAY_UNIT_TEXT = {2: "second(s)", 4: "minute(s)", 8: "hour(s)"}
# Send status of a mail item; any other code is a failure.
MAIL_STATUS_TEXT = {0: "Unsent", 1: "Sent", 3: "Retrying"}


def _lookup(col: Column, mapping: dict) -> Column:
    out = F.lit(None).cast("string")
    for code, text in mapping.items():
        out = F.when(col == code, F.lit(text)).otherwise(out)
    return out


def _clock(t: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", (t / 10000).cast("int"), ((t / 100).cast("int") % 100), t % 100)


def job_names(history: DataFrame) -> DataFrame:
    """The latest name of every job that ever ran."""
    return history.groupBy(*JOB).agg(F.max_by("job_name", "instance_id").alias("job_name"))


def schedule_report(history: DataFrame, schedules: DataFrame) -> DataFrame:
    """Describe each job's stored schedules; jobs without a schedule keep one row with NULLs.

    Gives the frequency, the days it covers (weekday names for weekly
    schedules, the day of the month, or the relative week and day), the
    sub-day interval, the recurrence, the next run and the active range.  It
    describes schedules only; nothing is scheduled.
    """
    ft, fi = F.col("freq_type"), F.col("freq_interval")
    weekdays = F.array_join(F.transform(
        F.filter(F.array(*[F.struct(F.lit(bit).alias("b"), F.lit(name).alias("n")) for bit, name in WEEKDAY_BITS]),
                 lambda d: (fi.bitwiseAND(d["b"])) != 0), lambda d: d["n"]), ", ")
    days = (F.when(ft == 4, F.when(fi == 1, F.lit("every day")).otherwise(
        F.concat(F.lit("every "), fi.cast("string"), F.lit(" days"))))
        .when(ft == 8, weekdays)
        .when(ft == 16, F.concat(F.lit("day "), fi.cast("string"), F.lit(" of the month")))
        .when(ft == 32, F.concat_ws(" ", _lookup(F.col("freq_relative_interval"), RELATIVE_WEEK_TEXT),
                                     _lookup(fi, RELATIVE_DAY_TEXT))))
    sub = F.col("freq_subday_type")
    subday = (F.when(sub == 1, F.concat(F.lit("at "), _clock(F.col("active_start_time"))))
              .when(sub.isin(2, 4, 8), F.concat(F.lit("every "), F.col("freq_subday_interval").cast("string"),
                                                F.lit(" "), _lookup(sub, SUBDAY_UNIT_TEXT))))
    rf = F.col("freq_recurrence_factor")
    recurrence = (F.when(ft == 8, F.when(rf == 1, F.lit("every week")).otherwise(
        F.concat(F.lit("every "), rf.cast("string"), F.lit(" weeks"))))
        .when(ft.isin(16, 32), F.when(rf == 1, F.lit("every month")).otherwise(
            F.concat(F.lit("every "), rf.cast("string"), F.lit(" months")))))
    described = schedules.select(
        *JOB, "schedule_id", "schedule_name", "enabled", code_text(ft, FREQUENCY_TEXT).alias("frequency"), days.alias("days"),
        subday.alias("subday"), recurrence.alias("recurrence"),
        F.when(F.col("next_run_date") != 0, packed_run_start("next_run_date", "next_run_time")).alias("next_run"),
        packed_run_start("active_start_date", "active_start_time").alias("active_from"),
        packed_run_start("active_end_date", "active_end_time").alias("active_to"))
    return job_names(history).join(described, JOB, "full")


def alert_report(alerts: DataFrame, messages: DataFrame, history: DataFrame, language_id: int = 1033) -> DataFrame:
    """Alerts with occurrence count, last occurrence (NULL for date 0), message text and response job."""
    text = messages.filter(F.col("language_id") == language_id).select("server_id", "message_id", F.col("text").alias("message"))
    last = F.when(F.col("last_occurrence_date") != 0, packed_run_start("last_occurrence_date", "last_occurrence_time"))
    return alerts.join(text, ["server_id", "message_id"], "left").join(job_names(history), JOB, "left").select(
        "server_id", "alert_id", F.col("name").alias("alert_name"), "enabled", "severity", "message_id", "message", "occurrence_count",
        last.alias("last_occurrence"), "job_name")


def mail_log(items: DataFrame, events: DataFrame) -> DataFrame:
    """Every mail item with its profile, account, decoded send status and non-informational events.

    An item with several such events gives one row each; one without any has ``N/A``.
    """
    told = events.filter(F.col("event_type").isNull() | (F.col("event_type") != "information")).select(
        "server_id", "mailitem_id", "event_id", F.col("description").alias("error_description"))
    status = F.coalesce(_lookup(F.col("sent_status"), MAIL_STATUS_TEXT), F.lit("Failed"))
    return items.join(told, ["server_id", "mailitem_id"], "left").select(
        "server_id", "mailitem_id", "event_id", "send_request_date", "sent_date", status.alias("sent_status"),
        F.coalesce("error_description", F.lit("N/A")).alias("error_description"), "subject", "recipients", "profile_name", "account_name")


def slow_job_runs(history: DataFrame, factor: float = 2.0, min_runs: int = 5) -> DataFrame:
    """Finished runs that took at least ``factor`` times their job's mean run time.

    Jobs are judged once they have ``min_runs`` finished runs with a known
    duration and a mean above zero.  The mean covers all of the job's
    finished runs (outcome rows).  It is a partial aggregate, so a job with a
    very large share of all runs adds one row per task, and it is joined back
    to the runs through a table with one row per job.
    """
    runs = decode_history(history.dropDuplicates(["instance_id"]).filter(F.col("step_id") == 0))
    per_job = runs.groupBy(*JOB).agg(F.avg("duration_s").alias("job_mean_s"), F.count("duration_s").alias("job_runs"))
    judged = per_job.filter((F.col("job_runs") >= min_runs) & (F.col("job_mean_s") > 0))
    slow = runs.join(judged, JOB).filter(F.col("duration_s") >= F.lit(float(factor)) * F.col("job_mean_s"))
    return slow.select(*JOB, "job_name", "instance_id", "run_start", "status_text", "duration_s", "job_mean_s",
                       "job_runs", (F.col("duration_s") / F.col("job_mean_s")).alias("ratio"))
