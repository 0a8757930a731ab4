"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on.  Time zone is pinned so that any
# stray timestamp formatting is stable, although calendar columns are computed
# zone-free (see ``functions.calendar``).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tunestack") -> SparkSession:
    """Create (or reuse) a session configured for the package's jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The cluster names it in ``spark.checkpoint.dir``.  Only when the setting is
    absent (a local session, as in tests) is a fresh private folder created and
    registered, so that ``DataFrame.checkpoint`` and the jobs' work tables land
    in one place.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tunestack-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
