"""Folder operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def has_children(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` with a single rename. Do nothing and return False if ``target`` exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
    return True


def remove_folder(spark: SparkSession, own_folder: str) -> None:
    """Delete a folder recursively. Use only on a uniquely named folder created by the current run."""
    fs, hadoop_path = _resolve_path(spark, own_folder)
    fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging folder hidden from readers of ``parent``, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    make_folder(spark, path)
    try:
        yield path
    finally:
        remove_folder(spark, path)
