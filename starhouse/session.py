"""Session settings the warehouse jobs rely on."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job assumes: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC timestamps and ANSI SQL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starhouse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). It must be storage every executor can reach, since
    checkpoints cut lineage and must survive lost executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        # The warehouse root is shared storage as well; keep checkpoints there.
        configured = warehouse_root(spark) + "/_checkpoints"
        log.warning("spark.checkpoint.dir is unset; checkpointing under %s", configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding published warehouses.

    ``starhouse.warehouse.dir`` wins; otherwise a ``starhouse`` folder under
    ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get("starhouse.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/starhouse"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
