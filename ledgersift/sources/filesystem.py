"""Path and directory helpers for any Hadoop-compatible file system configured in Spark."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, qualified with its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``, accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return f"{(root or _local_root(spark)).rstrip('/')}/ledgersift-{purpose}-{uuid.uuid4().hex}"


def _local_root(spark: SparkSession) -> str:
    """Create a fallback checkpoint directory in local mode. It is deleted when the application exits."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    root = Path(tempfile.mkdtemp(prefix="ledgersift-")).as_uri()
    fs, hadoop_path = _get_fs_and_path(spark, root)
    fs.deleteOnExit(hadoop_path)
    return root


def new_temporary_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    path = new_shared_path(spark, "stage")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared temporary directory and delete it when the context exits."""
    path = new_temporary_folder(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
