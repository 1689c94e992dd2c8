"""Session helpers: a tuned SparkSession and the shared folder for stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every fleetlens job relies on.  AQE re-plans joins from runtime
# sizes (a small side becomes a broadcast only once its real size is known),
# merges tiny shuffle partitions and splits skewed ones.  Timestamps carry no
# zone, so the session zone is pinned to UTC for any zone-aware conversion.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting, and registers it with the context.  Only when neither is set does
    it fall back to a folder under the session's warehouse
    (``spark.sql.warehouse.dir``), which a cluster configures as shared
    storage like the tables themselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/fleetlens-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_table_root(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fleetlens-tables/{job}-{uuid.uuid4().hex[:12]}"
