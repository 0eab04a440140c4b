"""Where jobs that write put their output: a fresh folder under the cluster's shared folder.

The shared folder is the session's checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at storage every executor can reach.  Each run gets a new, uniquely named
sub-folder, so reruns never overwrite or delete earlier output.  Only a local session without a
configured checkpoint directory gets a temporary one, so tests and laptops work out of the box.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; set to a temporary folder only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path for one run of job ``label``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark).rstrip('/')}/tillroll/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
