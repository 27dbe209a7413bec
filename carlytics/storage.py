"""Where jobs keep files they make for themselves.

Jobs that need scratch space (stream checkpoints, cut lineage, exports made on
the caller's behalf) place it under the shared folder the cluster names in
`spark.checkpoint.dir`, never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found if found else None
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for `name` under the shared root, new for each call by default."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_root(spark)}/carlytics/{name}{suffix}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and `path` as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """`path` as ordinary file calls take it, or None on a storage service that has no mount."""
    files, location = _file_system(spark, path)
    return location.toUri().getPath() if files.getUri().getScheme() == "file" else None


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` that a Spark job has written to the end."""
    files, location = _file_system(spark, f"{path}/*/_SUCCESS")
    return [found.getPath().getParent().getName() for found in files.globStatus(location) or []]

