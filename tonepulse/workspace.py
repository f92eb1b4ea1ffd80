"""Folders for the stores, snapshots and stream checkpoints a job writes.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. Only a local-mode session without that setting gets a scratch
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is made if unset."""
    try:
        sc = spark.sparkContext
    except (PySparkNotImplementedError, AttributeError):
        # Sessions without a SparkContext (Spark Connect) must name the folder.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonepulse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/tonepulse/{job}/{uuid.uuid4().hex}"
