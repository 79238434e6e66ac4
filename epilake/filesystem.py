"""File and metadata utilities for any Hadoop file system available to the Spark session."""

import json
import posixpath
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with scheme and authority, as it appears in Spark's file listings."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or folder in seconds since the Unix epoch."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getModificationTime() / 1000


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a metadata folder's non-hidden entries, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a JSON record atomically. An existing record is never overwritten."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.tmp")
    filesystem, hadoop_path = resolve_path(spark, temp_path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if `new_path` already exists."""
    filesystem, source = resolve_path(spark, path)
    _, target = resolve_path(spark, new_path)
    if filesystem.exists(target):
        raise FileExistsError(f"{new_path} was already written by another run")
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")
