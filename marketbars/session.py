"""Where jobs keep checkpoints and scratch data.

On a cluster the shared folder comes from the session: `spark.checkpoint.dir`
(or a checkpoint directory already set on the SparkContext).  Only a local
session without one gets a private temporary folder, so tests and notebooks
work out of the box while cluster jobs never write to a machine-local disk.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="marketbars-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A unique catalog table name with a readable prefix."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# Session settings the jobs are designed for: adaptive execution coalesces small
# shuffle partitions, splits skewed joins and rebalances a hot symbol over several
# writers; table files aim at 256 MB; stream state lives in RocksDB on local disk
# with checkpoints in the shared folder; dates and timestamps are read in UTC.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each `RECOMMENDED` key the application did not set itself; returns what was set."""
    given = spark.sparkContext.getConf()
    applied = {}
    for key, value in RECOMMENDED.items():
        if not given.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this library made under the shared folder.

    Refuses any other path, so data, arguments and settings are never removed.
    """
    root = shared_dir(spark) + "/"
    rest = path[len(root):]
    if not path.startswith(root) or not rest or any(part in ("", ".", "..") for part in rest.split("/")):
        raise ValueError(f"not a scratch folder of this session: {path}")
    try:
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    except Exception as err:  # a leftover copy must not fail a finished step
        log.warning("could not remove scratch folder %s: %s", path, err)
