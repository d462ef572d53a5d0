"""Session-level helpers: the shared work folder and Spark settings.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is missing (a local run
or a test) is a temporary folder chosen and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a local temporary
    folder only when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="reelhouse-checkpoint-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random subfolder; read back what Spark uses.
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
