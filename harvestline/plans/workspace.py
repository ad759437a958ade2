"""Shared storage for jobs that write tables.

Jobs that publish or checkpoint tables keep them under the shared folder the
cluster names in ``spark.checkpoint.dir``; it must be storage every executor
can reach (HDFS, an object store or a shared mount), never a node-local disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir`` (or the context's checkpoint folder); raises when unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over the inputs at ``source``, under the checkpoint root."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/harvestline/{job}/{tag}"
