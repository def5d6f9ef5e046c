"""Where jobs may write their tables and checkpoints.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage on a cluster. Only
a local-mode session without that setting gets a fresh temporary folder of
its own, set once for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="ticketlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "ticketlens", name, uuid.uuid4().hex)
