"""Where jobs keep intermediate and staged data.

Intermediate results are cut from their lineage with reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``, a location every
executor can reach and that survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the SparkContext if needed.

    Uses the SparkContext's folder, else ``spark.checkpoint.dir``.  Only a
    local-mode session without either gets a fresh temporary folder; on a
    cluster a machine-local folder would be wrong, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tracefold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The parquet table at ``path``, or None where nothing has been written yet.

    Any other failure to read is raised, so a table that exists is never taken for
    a missing one and overwritten.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
