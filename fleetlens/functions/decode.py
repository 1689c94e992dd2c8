"""Decoding of packed integers and status codes found in exported histories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes of job steps and runs, in code order 0-3.
JOB_STATUS_TEXT = {0: "failed", 1: "succeeded", 2: "retry", 3: "canceled"}

# Backup type letters and their descriptions.
BACKUP_TYPE_TEXT = {
    "D": "Database",
    "I": "Differential database",
    "L": "Log",
    "F": "File or filegroup",
    "G": "Differential file",
    "P": "Partial",
    "Q": "Differential partial",
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_text(col: Column | str, mapping: dict) -> Column:
    """Map codes to text with a literal lookup; unknown codes fall back to the code as text."""
    c = _c(col)
    expr = None
    for code, text in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(text)) if expr is None
                else expr.when(c == F.lit(code), F.lit(text)))
    return expr.otherwise(c.cast("string"))


def backup_type_text(col: Column | str) -> Column:
    return code_text(col, BACKUP_TYPE_TEXT)


def packed_run_start(run_date: Column | str, run_time: Column | str) -> Column:
    """Timestamp from a ``yyyymmdd`` date and an ``hhmmss`` time; NULL for date 0 or an invalid date."""
    d, t = _c(run_date), _c(run_time)
    ts = F.try_make_timestamp_ntz(
        (d / 10000).cast("int"), ((d / 100).cast("int") % 100), d % 100,
        (t / 10000).cast("int"), ((t / 100).cast("int") % 100), (t % 100).cast("decimal(16,6)"))
    return F.when(d > 0, ts)


def packed_duration_seconds(col: Column | str) -> Column:
    """Seconds of an ``hhmmss`` duration; hours keep every digit (a run may last over 99 hours)."""
    c = _c(col).cast("long")
    return F.floor(c / 10000).cast("long") * 3600 + (F.floor(c / 100).cast("long") % 100) * 60 + c % 100


def unsigned_32(col: Column | str) -> Column:
    """Read a signed 32-bit counter that wrapped past 2^31 as the unsigned value it stands for."""
    c = _c(col).cast("long")
    return F.when(c < 0, c + F.lit(4294967296)).otherwise(c)


def int_div(num: Column | str, den: Column | str, zero=0) -> Column:
    """Integer division of non-negative counters; ``zero`` when the divisor is 0."""
    n, d = _c(num), _c(den)
    return F.when(d == 0, F.lit(zero)).otherwise(F.floor(n / d)).cast("long")
