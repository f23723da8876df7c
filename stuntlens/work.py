"""Shared working folders: the checkpoint folder, fresh output folders under it and numbered versions.

Jobs that cut lineage or write intermediate tables use the folder the cluster names in
`spark.checkpoint.dir`, which must be on storage every executor can reach. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job")
    root = tempfile.mkdtemp(prefix="stuntlens-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point DataFrame.checkpoint() at the session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder under the checkpoint folder, for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "stuntlens", f"{name}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the folders under path that were written to their end, ascending."""
    return sorted(int(name) for name in list_children(spark, path)
                  if name.isdigit() and path_exists(spark, posixpath.join(path, name, "_SUCCESS")))


def version_folder(path: str, number: int) -> str:
    return posixpath.join(path, f"{number:012d}")
