"""Shared working folders for staged tables and streaming checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Staged tables and checkpoints must outlive any one executor, so they go
    to that shared folder.  Only a local session without the setting gets
    a folder of its own (which it then records as its checkpoint folder).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="satstream-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created with :func:`fresh_folder`.

    Only for folders made in the same run; paths from arguments, settings
    or data are never removed.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
