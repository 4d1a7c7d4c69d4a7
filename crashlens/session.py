"""Where jobs keep intermediate and staged data.

Lineage is cut, and staged tables are kept, under the session's checkpoint directory, the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting is required; only a local session
without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting it from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="crashlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint directory for one job's staged outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/crashlens/{job}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
