"""Session helpers: the shared work folder and Spark settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a session whose tasks all
    run in this process (master ``local``) gets a temporary folder if that is
    unset; on a cluster it is an error.  The folder is also registered as the
    checkpoint directory of the Spark context, so ``DataFrame.checkpoint``
    writes there.
    """
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="run-")
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with skew-join
    splitting and partition coalescing, and a session time zone that does not
    shift the naive timestamps of the sources."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
