"""Session-level helpers: shared work folders and materialised tables.

Jobs that materialise intermediate tables or stream state write under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be
shared storage, so any executor can be lost and another can pick the work
up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a single-machine session
    (``local`` master) without that setting gets a fresh folder of its own;
    on a cluster the setting is required, since a folder on one machine is
    invisible to the executors of others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        # Set after the context started: make checkpoint() use it too.
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints and intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="tripcraft-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there yet, and not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a reliable checkpoint in the shared folder.

    Used for small derived tables (one row per day or per instant) that a
    report reads several times: without it Catalyst re-derives each use
    from the trip scan, so the trips would be read once per use.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for Python file APIs; other paths unchanged."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    return path
