"""Session settings the jobs rely on.

Jobs never create a session; they take the caller's. Two things are read
from it:

* the shared checkpoint folder (``spark.checkpoint.dir``), where lineage is
  cut and intermediate tables are written. On a cluster it must be a shared
  file system; it is only filled in here when the session has none, which
  is the case in local runs and tests.
* adaptive execution, whose skew-join splitting and partition coalescing
  the plans count on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; on a cluster it must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="eventide-checkpoint-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
