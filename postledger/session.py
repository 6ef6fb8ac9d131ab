"""Session settings and the shared working folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

APP_NAME = "postledger"
# Let the JIT compile large generated methods (see build_session).
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions from runtime sizes; the session time zone is pinned to UTC,
    although every timestamp here is zoneless and no result depends on it.

    The validation step fuses some forty parsing expressions into one
    generated method, larger than the size the JVM compiles by default; it
    would then run interpreted, about four times slower. JIT_OPTIONS lifts
    that limit on the driver and executors (it only applies to JVMs started
    with this configuration).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(APP_NAME)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
        .config("spark.executor.extraJavaOptions", JIT_OPTIONS)
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from `spark.checkpoint.dir` (or a directory already set on the
    context). Only when neither is set does it fall back to a folder under
    the session's warehouse directory, and it then sets that folder as the
    checkpoint directory so lineage cuts land in the same place.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_{APP_NAME}"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/{APP_NAME}-work/{name}-{uuid.uuid4().hex[:12]}"
