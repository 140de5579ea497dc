"""Session-level helpers: reading input tables and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_local_roots: dict[str, str] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """The Parquet table ``name`` as a path pattern: a stream takes a single file only that way,
    and a folder of part files as well."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a fresh temporary folder; a cluster session must name a shared folder, because
    executors cannot see a machine-local path.  The session's settings stay as they are.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    application = spark.sparkContext.applicationId
    if application not in _local_roots:
        _local_roots[application] = tempfile.mkdtemp(prefix="stratum-")
    return _local_roots[application]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    return f"{work_root(spark)}/stratum-runs/{label}-{uuid.uuid4().hex[:12]}"
