"""Session settings and shared working folders."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting, join-strategy switching), a broadcast threshold that is the size check
# for dimension joins, and UTC so that dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files of DataFrames that are no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillwise", checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]):
    """Give some settings other values while a block runs."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_join_tasks(spark: SparkSession):
    """Let the shuffled joins that run in a block hold little in each task.

    * The small side is hashed instead of sorting both, so that a task holds its part of a
      dimension and not its part of the purchases. Spark decides once it knows the sizes: no
      partition of that side may be larger than partitions are meant to be.
    * Partitions of more than twice the usual size, as frequent articles make them, are split.
      What follows the join in the same task, such as an aggregation, holds less then, too.
    """
    factor = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    return changed_settings(spark, {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
        factor: str(min(2.0, float(spark.conf.get(factor))))})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep scratch output there, never on a machine-local disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback) -> str:
    """Use the session's checkpoint folder; only where none is set, use ``fallback``.

    ``fallback`` is a path or a function returning one, called only when it is needed.
    """
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(fallback() if callable(fallback) else fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tillwise-work/{name}-{uuid.uuid4().hex[:12]}"
