"""Session settings and the shared work folder.

Jobs that store tables or cut lineage write below the folder the cluster names
in ``spark.checkpoint.dir``, so every executor sees the same files. Only when a
session has no such setting (a laptop or a test) does a job pick one itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry: adaptive execution re-plans joins and
# splits skewed partitions at run time; UTC keeps timestamps zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "meteoflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to the session (the shuffle partition count on a remote session)."""
    try:
        return spark.sparkContext.defaultParallelism
    except PySparkNotImplementedError:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count(df: DataFrame) -> int | None:
    """Partitions of ``df``'s plan, or None where the session cannot tell (remote sessions)."""
    try:
        return df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster
    such a folder would be seen by one machine only, so the setting is required.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        sc = None
    current = sc.getCheckpointDir() if sc else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="meteoflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc:
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir() or configured
    return configured.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
