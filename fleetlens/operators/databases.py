"""Database configuration reports: rule checks, backup state and property sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DB_KEY = ["server_id", "database_id"]

# Columns shown on a database's property sheet, in display order.
PROPERTY_COLUMNS = ["name", "create_date", "state_desc", "recovery_model", "compatibility_level",
                    "user_access_desc", "is_read_only", "is_auto_shrink_on", "log_reuse_wait_desc",
                    "last_log_backup_lsn"]


def filter_databases(databases: DataFrame) -> DataFrame:
    """Every configuration rule each database matches, one row per match.

    1 full recovery, 2 bulk-logged, 3 simple, 4 not online, 5 compatibility
    level unlike database 1 of the same server, 6 not multi-user, 7 read-only,
    8 full recovery with no log backup.
    """
    dbs = databases.dropDuplicates(DB_KEY)
    master = dbs.filter(F.col("database_id") == 1).select("server_id", F.col("compatibility_level").alias("_m"))
    d = dbs.join(master, "server_id", "left")
    rm = F.col("recovery_model")
    rules = [
        (1, rm == "FULL"), (2, rm == "BULK_LOGGED"), (3, rm == "SIMPLE"),
        (4, F.col("state_desc") != "ONLINE"),
        (5, F.col("_m").isNotNull() & (F.col("compatibility_level") != F.col("_m"))),
        (6, F.col("user_access_desc") != "MULTI_USER"),
        (7, F.col("is_read_only")),
        (8, (rm == "FULL") & F.col("last_log_backup_lsn").isNull()),
    ]
    matched = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
                       lambda x: x.isNotNull())
    return d.select("server_id", "database_id", "name", F.explode(matched).alias("rule")).select(
        "server_id", "database_id", F.col("rule").cast("int"), "name")


def last_full_backups(backups: DataFrame) -> DataFrame:
    """Latest full backup finish per server and database name."""
    return (backups.filter(F.col("type") == "D").groupBy("server_id", "database_name")
            .agg(F.max("backup_finish_date").alias("last_full_ts")))


def backup_status(databases: DataFrame, backups: DataFrame) -> DataFrame:
    """Per database: latest full backup and whether the log backup chain is intact."""
    dbs = databases.dropDuplicates(DB_KEY)
    full = last_full_backups(backups).withColumnRenamed("database_name", "name")
    d = dbs.join(full, ["server_id", "name"], "left")
    return d.select(
        "server_id", "database_id", "name", "last_full_ts",
        F.when(F.col("database_id") == 2, F.lit("N/A")).when(F.col("last_full_ts").isNotNull(), F.lit("OK"))
        .otherwise(F.lit("Unknown")).alias("full_status"),
        F.when(F.col("recovery_model") == "FULL",
               F.when(F.col("last_log_backup_lsn").isNull(), F.lit("Broken")).otherwise(F.lit("Good")))
        .otherwise(F.lit("N/A")).alias("chain"))


def _as_text(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "boolean":
        return F.when(c, F.lit("ON")).when(~c, F.lit("OFF"))
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def property_sheet(df: DataFrame, ids: Sequence[str] = tuple(DB_KEY),
                   columns: Sequence[str] = tuple(PROPERTY_COLUMNS), keep_nulls: bool = False) -> DataFrame:
    """Turn wide settings rows into ``(property, value)`` text rows.

    Booleans read ON or OFF, timestamps ``yyyy-MM-dd HH:mm:ss.SSS`` and numbers
    plain digits.  NULL values give a row with a NULL value only when
    ``keep_nulls`` is set.
    """
    texts = df.select(*ids, *[_as_text(df, c).alias(c) for c in columns])
    long = texts.unpivot(list(ids), list(columns), "property", "value")
    return long if keep_nulls else long.filter(F.col("value").isNotNull())
