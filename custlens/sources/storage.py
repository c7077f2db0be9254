"""Working locations for jobs that write: a shared root taken from the Spark session.

Jobs never invent machine-local folders on a cluster. The root is ``spark.checkpoint.dir`` (the
cluster's shared checkpoint folder); only a local-mode session without one gets a fresh temporary
folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="custlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise ValueError("Set spark.checkpoint.dir to a folder every executor can reach.")


def new_version() -> str:
    """A sortable, unique version token: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/custlens/{purpose}/{new_version()}"
