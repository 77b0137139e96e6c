"""Shared working folders for jobs that write tables or cut lineage.

Jobs that write (loads, raw-zone copies, iterative grouping) work under the
cluster's shared checkpoint folder, taken from the session setting
``spark.checkpoint.dir`` or from the SparkContext. Each run takes a new,
uniquely named subfolder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"No shared checkpoint folder: set {CHECKPOINT_SETTING} to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/chartlake-{purpose}-{uuid.uuid4().hex}"
