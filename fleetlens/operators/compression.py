"""Storage compression advice for tables stored as Parquet.

Sizes are measured, not modelled: a sample of each table is written under
each codec and its files' sizes on storage are read back through the scan's
``_metadata`` column, then scaled to the table's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

# Parquet codecs compared by default: no compression, fast, and dense.
DEFAULT_CODECS = ("none", "snappy", "zstd")


def stored_size(df: DataFrame) -> DataFrame:
    """``rows`` and ``stored_bytes`` (sum of distinct files' sizes) of a file-based table."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    per_file = files.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
    return per_file.agg(F.sum("n").cast("long").alias("rows"), F.sum("s").cast("long").alias("stored_bytes"))


def estimate_compression(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                         codecs: Sequence[str] = DEFAULT_CODECS, fraction: float = 0.1, top: int = 25,
                         seed: int = 7) -> DataFrame:
    """For the ``top`` largest tables, the estimated stored size under each codec.

    Each table's seeded sample is checkpointed once and written under every
    codec; the estimate is the sample's stored bytes scaled by total rows over
    sample rows.  The sample is ``fraction`` of the rows of every table.
    One row per table and codec:
    ``table_name, partition_number, codec, rows, sample_rows, sample_bytes,
    current_bytes, estimated_bytes, sample_fraction``.
    """
    checkpoint_dir(spark)
    sizes = {name: stored_size(df).first() for name, df in tables.items()}
    largest = sorted(sizes, key=lambda n: (-(sizes[n]["stored_bytes"] or 0), n))[:top]
    rows = []
    for name in largest:
        sample = tables[name].sample(fraction=fraction, seed=seed).checkpoint(eager=True)
        for codec in codecs:
            path = f"{out_dir}/{name}/{codec}"
            sample.write.mode("errorifexists").option("compression", codec).parquet(path)
            measured = stored_size(spark.read.parquet(path)).select(
                F.lit(name).alias("table_name"), F.lit(codec).alias("codec"), F.col("rows").alias("sample_rows"),
                F.col("stored_bytes").alias("sample_bytes"), F.lit(fraction).alias("sample_fraction"))
            rows.append(measured)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    totals = spark.createDataFrame([(n, int(sizes[n]["rows"] or 0), int(sizes[n]["stored_bytes"] or 0))
                                    for n in largest], "table_name string, rows long, current_bytes long")
    est = F.when(F.col("sample_rows") > 0, (F.col("sample_bytes") * F.col("rows") / F.col("sample_rows"))
                 .cast("long")).otherwise(F.lit(0).cast("long"))
    return out.join(F.broadcast(totals), "table_name").select(
        "table_name", F.lit(1).alias("partition_number"), "codec", "rows", "sample_rows", "sample_bytes",
        "current_bytes", est.alias("estimated_bytes"), "sample_fraction")


def recommend_compression(estimates: DataFrame, in_use: str = "snappy",
                          codecs: Sequence[str] = DEFAULT_CODECS) -> DataFrame:
    """Per table and partition: the strictly best codec, its gain, MB saved and an action.

    ``gain = 100 - 100 * estimated / current`` to three decimals (0 when
    either size is 0).  A tie for the best gain is ``UNDETERMINED``.  The
    action names the rewrite only when the winner is not the codec in use.
    """
    gains = estimates.withColumn("gain", F.when((F.col("current_bytes") == 0) | (F.col("estimated_bytes") == 0),
                                                F.lit(0.0)).otherwise(
        F.round(100 - 100 * F.col("estimated_bytes") / F.col("current_bytes"), 3)))
    wide = gains.groupBy("table_name", "partition_number", "current_bytes").pivot("codec", list(codecs)).agg(
        F.first("gain").alias("gain"), F.first("estimated_bytes").alias("est"))
    best = F.greatest(*[F.col(f"{c}_gain") for c in codecs])
    n_best = sum((F.col(f"{c}_gain") == best).cast("int") for c in codecs)
    winner = F.lit(None).cast("string")
    for c in codecs:
        winner = F.when(F.col(f"{c}_gain") == best, F.lit(c)).otherwise(winner)
    winner = F.when(n_best > 1, F.lit("UNDETERMINED")).otherwise(winner)
    best_est = F.lit(None).cast("long")
    for c in codecs:
        best_est = F.when(F.col("winner") == c, F.col(f"{c}_est")).otherwise(best_est)
    out = wide.withColumn("best_gain", best).withColumn("winner", winner)
    out = out.withColumn("mb_saved", F.when(F.col("winner") == "UNDETERMINED", F.lit(0.0)).otherwise(
        (F.col("current_bytes") - best_est) / 1048576.0))
    action = F.when((F.col("winner") != "UNDETERMINED") & (F.col("winner") != in_use), F.concat(
        F.lit("rewrite "), F.col("table_name"), F.lit(" with compression '"), F.col("winner"), F.lit("'")))
    return out.select("table_name", "partition_number", F.lit(in_use).alias("codec_in_use"),
                      *[F.col(f"{c}_gain").alias(f"gain_{c}") for c in codecs], "best_gain", "winner",
                      "mb_saved", action.alias("action"))
