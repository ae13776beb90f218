"""Path and JSON metadata utilities for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Spark writes this marker last, so its absence indicates an incomplete write.
SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI so that the catalog and the caller resolve it identically."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_committed_versions(
    spark: SparkSession, directory: str, marker: str
) -> list[int]:
    """Return the version numbers n for which `<directory>/v<n>/<marker>` exists, in ascending order."""
    return sorted(
        int(path.split("/")[-2][1:])
        for path in glob_paths(spark, f"{directory}/v[0-9]*/{marker}")
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    fs, target_path = _resolve(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file, such as one written by `write_json`."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
