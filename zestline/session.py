"""Session helpers: a sensible local session and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Spark settings the library relies on: UTC wall clock, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

LAKE_CONF = "zestline.lake.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "zestline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def lasting_lake_dir(spark: SparkSession) -> str | None:
    """The lake that jobs keep from run to run (``zestline.lake.dir``), if the session names one."""
    return _conf(spark, LAKE_CONF)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    Taken from ``zestline.lake.dir`` when set, else the cluster's checkpoint
    folder (``spark.checkpoint.dir``), else the SQL warehouse folder.
    """
    for key in (LAKE_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    raise RuntimeError("no shared folder configured")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one below the shared folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{shared_dir(spark)}/zestline-checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/zestline-runs/{purpose}-{uuid.uuid4().hex[:12]}"
