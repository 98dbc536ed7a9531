"""Helpers for directory listings and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, matching how Spark reports input files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a directory, if it exists, skipping the hidden ones that Spark readers ignore."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.isDirectory(hadoop_path):
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains any non-hidden entries."""
    return any(list_entries(spark, folder))


def list_files_recursively(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the relative paths of all non-hidden files in a directory and its subdirectories."""
    for name in list_entries(spark, folder):
        if is_directory(spark, f"{folder}/{name}"):
            yield from (
                f"{name}/{subpath}"
                for subpath in list_files_recursively(spark, f"{folder}/{name}")
            )
        else:
            yield name


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, or merge one directory into another. Does nothing if the source no longer exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    if fs.isDirectory(target_path):
        for name in list_entries(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif fs.exists(source_path):
        fs.mkdirs(target_path.getParent())
        if (
            fs.exists(target_path) or not fs.rename(source_path, target_path)
        ) and exists(spark, source):
            raise OSError(f"{source} could not be moved to {target}")


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the entries named ``<prefix>N`` in ``folder``, in ascending order."""
    matches = (
        re.fullmatch(f"{re.escape(prefix)}([0-9]+)", name)
        for name in list_entries(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def create_version_folder(spark: SparkSession, root: str) -> str:
    """Create the next version directory (``v1``, ``v2``, ...) under ``root`` and return its path."""
    path = f"{root}/v{max(list_entry_numbers(spark, root, 'v'), default=0) + 1}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def create_temp_folder(spark: SparkSession, root: str, label: str) -> str:
    """Create a uniquely named directory under ``root``. Only that directory is deleted on application exit."""
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small JSON document, such as a report, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: object) -> None:
    """Atomically create a JSON document, so that it can serve as a commit marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"{path} could not be published; has another run written it?"
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json` or :func:`publish_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def count_json_versions(spark: SparkSession, folder: str) -> int:
    """Count the versioned documents (``1.json``, ``2.json``, ...) in a directory. Versions must be contiguous.

    A streaming query adds one per micro-batch, so this uses binary search instead of listing the directory.
    """

    def is_missing(version: int) -> bool:
        return not exists(spark, f"{folder}/{version}.json")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_latest_json(spark: SparkSession, folder: str) -> Any | None:
    """Read the latest versioned document in a directory, or return None if there is none."""
    latest_version = count_json_versions(spark, folder)
    return (
        read_json(spark, f"{folder}/{latest_version}.json") if latest_version else None
    )


def publish_next_json(spark: SparkSession, folder: str, document: object) -> None:
    """Publish a document as the next version in a directory."""
    publish_json(
        spark, f"{folder}/{count_json_versions(spark, folder) + 1}.json", document
    )
