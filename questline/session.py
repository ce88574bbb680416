"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, ANSI semantics, adaptive
# execution with skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for a large cluster. Shuffle partitions are set high and
# adaptive execution merges them down to the advisory size at run time; files
# are split into 256 MB scan tasks; small sides up to 64 MB are broadcast by
# Spark's own estimate (the jobs add counted bounds for the calendars).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "questline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    With ``master=None`` the cluster's own master is used; pass
    ``extra=CLUSTER_CONF`` (and ``shuffle_partitions``) for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs depend on for correct results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")


# Stored bytes of input behind each partition that a shuffle starts with.
INPUT_PER_PARTITION = 32 << 20


def spread_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with more partitions for a larger input, so that the memory of one task does not grow with it.

    Adaptive execution merges partitions that turn out small. The number is only
    ever raised: a larger one set for the session stays.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes // INPUT_PER_PARTITION > now:
        spark.conf.set(name, str(input_bytes // INPUT_PER_PARTITION))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and stream progress.

    Taken from ``spark.checkpoint.dir`` as the cluster configures it, or from
    the checkpoint folder already set on the context. Only when neither is set
    (a local session) is a fresh folder made and set.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        local = tempfile.mkdtemp(prefix="questline-")
        if sc is not None:
            sc.setCheckpointDir(local)
            root = sc.getCheckpointDir()
        else:
            root = local
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return os.path.join(checkpoint_root(spark), *parts)
