"""Typed scans of exported tables.

Every scan declares its schema, so a file written by an older server that
lacks a column yields NULLs for it instead of failing, and nothing is inferred
from the data.  Filters written after a scan reach the Parquet reader as
pushed filters; selecting columns prunes the read schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import RECORD_SCOPES, RECORDS, SCHEMAS, schema_of


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of exported tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one exported table with its declared schema (Parquet, JSON or CSV)."""
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    reader = spark.read.schema(schema_of(name)) if name in SCHEMAS else spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def read_records(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The records of one kind from the export that holds them, with the ids they belong to.

    Only this kind's struct is read; the structs of other kinds are not part of
    the scan's schema.
    """
    table = next(t for t, kinds in RECORDS.items() if kind in kinds)
    schema = f"{RECORD_SCOPES[table]}, {kind} struct<{RECORDS[table][kind]}>"
    rows = spark.read.schema(schema).parquet(table_path(tables_dir, table)).filter(F.col(kind).isNotNull())
    scope = [c for c in rows.columns[:-1] if c != "session_id" or kind == "workers"]
    return rows.select(*scope, f"{kind}.*")


def read_snapshots(spark: SparkSession, path: str, view: str, start: dt.datetime | str,
                   end: dt.datetime | str, fmt: str = "parquet") -> DataFrame:
    """Rows of a snapshot export with ``start <= snapshot_ts < end``, in the declared schema.

    Repeats are kept; only the time range is applied.  On a table stored
    partitioned by ``snapshot_date`` the range also prunes whole partitions.
    """
    reader = spark.read.schema(schema_of(view))
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.format(fmt).load(path)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.filter((F.col("snapshot_ts") >= lo) & (F.col("snapshot_ts") < hi))
