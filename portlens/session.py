"""Where jobs put the tables they write when the caller names no location.

Jobs that must write before they can answer (lake builds, round trips, resumable
loads) need a folder every executor can reach. On a cluster that is the shared
folder named by ``spark.checkpoint.dir``; a session without one only gets a
private temporary folder when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portlens-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder, for one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
