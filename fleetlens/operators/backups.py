"""Backup history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import backup_type_text


def decode_backups(backups: DataFrame) -> DataFrame:
    """Add type text, effective size (compressed when positive) and whole-second duration."""
    size = F.when(F.col("compressed_backup_size") > 0, F.col("compressed_backup_size")).otherwise(
        F.col("backup_size"))
    return (backups.withColumn("type_text", backup_type_text("type"))
            .withColumn("size_bytes", size)
            .withColumn("duration_s", F.timestamp_diff("SECOND", "backup_start_date", "backup_finish_date")))


def backup_history(backups: DataFrame, kind: str | None = None, database: str | None = None) -> DataFrame:
    """Backups of one kind (``D``, ``I``, ``L`` or ``other``; all by default), decoded.

    Adds midnights crossed with a ``(+n)`` marker, and for log backups whether
    no full backup (not copy-only) of the same database finished at or before
    the log backup started, which means the log chain has no base.
    """
    b = decode_backups(backups)
    first_full = (backups.filter((F.col("type") == "D") & ~F.col("is_copy_only"))
                  .groupBy("server_id", "database_name").agg(F.min("backup_finish_date").alias("_first_full")))
    b = b.join(first_full, ["server_id", "database_name"], "left")
    if kind in ("D", "I", "L"):
        b = b.filter(F.col("type") == kind)
    elif kind is not None:
        b = b.filter(~F.col("type").isin("D", "I", "L"))
    if database is not None:
        b = b.filter(F.col("database_name") == database)
    midnights = F.datediff(F.to_date("backup_finish_date"), F.to_date("backup_start_date"))
    no_base = (F.col("type") == "L") & (F.col("_first_full").isNull()
                                        | (F.col("_first_full") > F.col("backup_start_date")))
    return b.select(
        "backup_set_id", "server_id", "database_name", "type", "type_text", "backup_start_date",
        "backup_finish_date", "size_bytes", "duration_s", midnights.cast("int").alias("midnights"),
        F.when(midnights > 0, F.concat(F.lit("(+"), midnights.cast("string"), F.lit(")"))).otherwise(F.lit(""))
        .alias("marker"),
        F.coalesce(no_base, F.lit(False)).alias("no_base_full"))


def backup_media_check(backups: DataFrame, listing: DataFrame | None = None, newest: int = 1000) -> DataFrame:
    """Per media set: greatest file name and file count, checked against a file listing.

    The ``newest`` media sets of each server (by latest backup finish) are
    marked ``present`` when their greatest file name appears in ``listing``
    (a table of ``server_id, file_name``) and ``missing`` otherwise; older
    sets are ``unchecked``, and so is every set without a listing.
    """
    sets = backups.groupBy("server_id", "media_set_id").agg(
        F.max("physical_device_name").alias("file_name"), F.count(F.lit(1)).alias("files"),
        F.max("backup_finish_date").alias("last_finish"))
    order = Window.partitionBy("server_id").orderBy(F.col("last_finish").desc(), F.col("media_set_id").desc())
    ranked = sets.withColumn("recency", F.row_number().over(order))
    if listing is not None:
        found = listing.select("server_id", "file_name").distinct().withColumn("_found", F.lit(True))
        ranked = ranked.join(found, ["server_id", "file_name"], "left")
    else:
        ranked = ranked.withColumn("_found", F.lit(None).cast("boolean"))
    status = (F.when((F.col("recency") > newest) | F.lit(listing is None), F.lit("unchecked"))
              .when(F.col("_found"), F.lit("present")).otherwise(F.lit("missing")))
    return ranked.select("server_id", "media_set_id", "file_name", "files", "last_finish", "recency",
                         status.alias("status"))


def backup_trend(backups: DataFrame) -> DataFrame:
    """Per server, database, backup kind (``D``, ``I``, ``L`` or ``other``) and day of start: backups, total and
    largest effective size, total duration, and the change of total size since the previous day with backups
    of that kind (NULL on the first).

    Backups are summed per day first (a partial aggregate), so the window
    comparing days sees one row per database, kind and day, however many
    backups a database takes.
    """
    b = decode_backups(backups).withColumn(
        "kind", F.when(F.col("type").isin("D", "I", "L"), F.col("type")).otherwise(F.lit("other")))
    daily = b.groupBy("server_id", "database_name", "kind", F.to_date("backup_start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("backups"), F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"), F.sum("duration_s").alias("total_duration_s"))
    before = Window.partitionBy("server_id", "database_name", "kind").orderBy("day")
    return daily.withColumn("bytes_change", F.col("total_bytes") - F.lag("total_bytes").over(before))


def restore_plan(databases: DataFrame, backups: DataFrame) -> DataFrame:
    """Per database, the backups to restore, in order, to reach its latest recoverable state.

    Step 1 is the full backup that finished last, then comes the differential
    backup that finished last among those started since, then every log backup
    started after that.  Copy-only backups and other types are ignored.  A
    database without a full backup gives one row with step 0; the temporary
    database (id 2) gives none.
    """
    name = ["server_id", "database_name"]
    sets = decode_backups(backups.dropDuplicates(["backup_set_id"]).filter(
        F.col("type").isin("D", "I", "L") & ~F.coalesce("is_copy_only", F.lit(False))))
    done = F.struct(F.col("backup_finish_date").alias("ts"), F.col("backup_set_id").alias("id"))
    finished = sets.filter(F.col("backup_finish_date").isNotNull())
    base = finished.filter(F.col("type") == "D").groupBy(*name).agg(F.max(done).alias("base"))
    diff = (finished.filter(F.col("type") == "I").join(base, name).filter(F.col("backup_start_date") >= F.col("base.ts"))
            .groupBy(*name).agg(F.max(done).alias("diff")))
    start = base.join(diff, name, "left").withColumn("since", F.coalesce("diff.ts", "base.ts"))
    chosen = sets.join(start, name).filter(
        (F.col("backup_set_id") == F.col("base.id")) | (F.col("backup_set_id") == F.col("diff.id"))
        | ((F.col("type") == "L") & (F.col("backup_start_date") >= F.col("since"))))
    columns = ["backup_set_id", "type", "backup_start_date", "backup_finish_date", "size_bytes", "physical_device_name"]
    targets = databases.dropDuplicates(["server_id", "database_id"]).filter(F.col("database_id") != 2).select(
        "server_id", "database_id", "name")
    plan = targets.join(chosen.select("server_id", F.col("database_name").alias("name"), *columns), ["server_id", "name"], "left")
    # types sort in the order of restoring: D, I, L
    order = Window.partitionBy("server_id", "database_id").orderBy("type", "backup_start_date", "backup_set_id")
    step = F.when(F.col("backup_set_id").isNull(), 0).otherwise(F.row_number().over(order))
    return plan.select("server_id", "database_id", "name", step.cast("int").alias("step"), *columns)
