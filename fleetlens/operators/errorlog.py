"""Server error log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rstrip_ws

LINE_KEY = ["server_id", "log_date", "process_info", "text"]


def clean_log(log: DataFrame) -> DataFrame:
    """Lines without trailing white space, exact repeats once."""
    return log.withColumn("text", rstrip_ws("text")).dropDuplicates(LINE_KEY)


def stitch_error_log(log: DataFrame, errors_only: bool = False, search: str | None = None) -> DataFrame:
    """Join each ``Error:`` header with the message lines of the same time and process.

    Every header and partner line give ``header + ' ' + line``; a header alone
    gives nothing.  Unless ``errors_only``, lines with no header are kept as
    they are.  ``search`` keeps rows whose text contains it, ignoring case.
    """
    lines = clean_log(log).select(*LINE_KEY)
    is_header = F.col("text").startswith("Error:")
    headers = lines.filter(is_header).withColumnRenamed("text", "_header")
    body = lines.filter(~is_header)
    at = ["server_id", "log_date", "process_info"]
    stitched = headers.join(body, at, "inner").select(
        *at, F.concat(F.col("_header"), F.lit(" "), F.col("text")).alias("text"))
    out = stitched
    if not errors_only:
        out = out.unionByName(body.join(headers.select(*at).distinct(), at, "left_anti"))
    if search is not None:
        out = out.filter(F.lower(F.col("text")).contains(search.lower()))
    return out


# An error header line: "Error: <number>, Severity: <level>, State: <state>."
ERROR_HEADER = r"^Error: (\d+), Severity: (\d+)"


def error_trend(log: DataFrame) -> DataFrame:
    """Per server, day, error number and severity: how often the error was logged, first and last time seen.

    Counts header lines after cleaning (exact repeats once); a header is an
    error occurrence whether or not its message line survived.  Counting is a
    partial aggregate, so a recurring error is one row per task before the
    shuffle.
    """
    headers = clean_log(log).filter(F.col("text").rlike(ERROR_HEADER))
    return headers.groupBy(
        "server_id", F.to_date("log_date").alias("day"),
        F.regexp_extract("text", ERROR_HEADER, 1).cast("int").alias("error_number"),
        F.regexp_extract("text", ERROR_HEADER, 2).cast("int").alias("severity")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("log_date").alias("first_seen"),
        F.max("log_date").alias("last_seen"))
