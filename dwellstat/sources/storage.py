"""Where jobs keep the tables they write when the caller names no location.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(the Spark context's checkpoint directory), so every executor and a restarted
Spark driver see the same files.  When the session has none, a folder under the
warehouse directory becomes the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = warehouse.rstrip("/") + "/dwellstat-checkpoints"
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh location under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
