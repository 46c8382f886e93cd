"""Session-level helpers: where jobs keep state, checkpoints and scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Streaming state, written intermediate tables and saved models of the jobs
    live under it, so that a lost executor or a restarted job finds them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/cerrado/{name}/run-{uuid.uuid4().hex}"
