"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def mark(spark: SparkSession, folder: str, marker: str, note: str = "") -> None:
    """Write a marker file named ``marker`` to ``folder``, with ``note`` as its contents."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    with closing(file_system.create(path)) as stream:
        stream.write(note.encode())


def read_marker(spark: SparkSession, folder: str, marker: str) -> str:
    """Return the contents of a marker file written by ``mark``."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain ``marker``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    statuses = file_system.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def delete(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on paths this process generated and wrote."""
    file_system, path = _resolve_hadoop_path(spark, own_folder)
    file_system.delete(path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Schedule a directory created by this process for deletion when the application exits."""
    file_system, path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(path)
