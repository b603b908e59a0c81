"""Small-file I/O and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory in ``parent`` that is deleted on application exit, and return its URI."""
    fs, path = _resolve_hadoop_path(spark, f"{parent}/larder-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory in ``parent`` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    write_bytes(spark, location, json.dumps(document).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
